"""Formats of personal identifiers (PII): how each is matched, validated, encoded as digits and rendered."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_prepend,
    char,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_to_date,
    when,
    zip_with,
)

from crossfoot.functions.columns import alias_columns
from crossfoot.llm.documents import bind_once


class IdentifierFormat(NamedTuple):
    """A textual format for one kind of identifier.

    `digits` encodes the sensitive part of a valid value as an array of `make_digit` structs. `written` takes the
    original value and the same number of replacement digits, and must render a valid value in the same format for
    any such digits. Formats of the same kind encode an identifier to the same digits, so its pseudonyms are
    consistent across formats.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    digits: Callable[[Column], Column]
    written: Callable[[Column, Column], Column]


def make_digit(value: Column, radix: Column | int) -> Column:
    """Build a mixed-radix digit struct, where `0 <= value < radix`."""
    return struct(
        *alias_columns(value=value.cast("long"), radix=lit(radix).cast("long"))
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regex pattern as an array."""
    return regexp_extract_all(text, lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of a regex pattern with the corresponding element of `replacements`."""
    return concat_ws(
        "",
        zip_with(
            split(text, pattern),
            replacements,
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
    )


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return find_matches(value, pattern).cast("array<long>")


def _to_decimal_digits(numbers: Column) -> Column:
    return transform(numbers, lambda number: make_digit(number, 10))


def _always_valid(_: Column) -> Column:
    return lit(True)


def _luhn_sum(numbers: Column) -> Column:
    def apply_weight(number: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, number)
            .when(number < 5, 2 * number)
            .otherwise(2 * number - 9)
        )

    return aggregate(
        transform(reverse(numbers), apply_weight),
        lit(0).cast("long"),
        lambda acc, x: acc + x,
    )


def _render_card(value: Column, digits: Column) -> Column:
    payload = array_prepend(digits, _extract_numbers(value)[0])
    return replace_matches(
        value,
        r"\d",
        array_append(payload, pmod(-_luhn_sum(array_append(payload, 0)), 10)),
    )


# The first digit identifies the card network and is preserved. The last is the Luhn check digit.
CARD = IdentifierFormat(
    "card",
    r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    lambda value: _luhn_sum(_extract_numbers(value)) % 10 == 0,
    lambda value: _to_decimal_digits(_extract_numbers(value, r"(?<!^)\d(?!$)")),
    _render_card,
)


def _iban_remainder(account: Column, prefix: Column) -> Column:
    decimal_values = transform(
        find_matches(concat(account, prefix), r"\w"),
        lambda character: conv(character, 36, 10),
    )
    return aggregate(
        _extract_numbers(concat_ws("", decimal_values)),
        lit(0).cast("long"),
        lambda acc, x: (acc * 10 + x) % 97,
    )


def _iban_account(value: Column) -> Column:
    return substr(value, lit(5))


def _with_iban_check_digits(value: Column, account: Column) -> Column:
    country_code = substring(value, 1, 2)
    check_digits = 98 - _iban_remainder(account, concat(country_code, lit("00")))
    return format_string("%s%02d%s", country_code, check_digits, account)


# The country code and any letters in the account number are preserved. The two check digits are recomputed (mod 97).
IBAN = IdentifierFormat(
    "iban",
    r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    lambda value: _with_iban_check_digits(value, _iban_account(value)) == value,
    lambda value: _to_decimal_digits(_extract_numbers(_iban_account(value))),
    lambda value, digits: _with_iban_check_digits(
        value, replace_matches(_iban_account(value), r"\d", digits)
    ),
)


def _ssn_digits(value: Column) -> Column:
    area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
    return array(
        make_digit(area - 1 - (area > 666).cast("long"), 898),
        make_digit(group - 1, 99),
        make_digit(serial - 1, 9999),
    )


def _render_ssn(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("long")
    return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


# In a valid US Social Security number, no part is zero, and the area number is below 900 and not 666.
SSN = IdentifierFormat(
    "ssn",
    r"\d{3}-\d{2}-\d{4}",
    lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    _ssn_digits,
    _render_ssn,
)

# One- and two-digit country calling codes are listed explicitly. All others have three digits.
_COUNTRY_CODE_PATTERN = (
    r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)


def _strip_country_code(value: Column) -> Column:
    return regexp_replace(value, _COUNTRY_CODE_PATTERN, "")


# Matches North American numbers and international numbers of 8 to 15 digits. The country code is preserved.
PHONE = IdentifierFormat(
    "phone",
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
    r"|\+1(?:[ .-]?\d){10}"
    r"|\+[2-9]\d{0,2}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){5,12}",
    lambda value: value.rlike(rf"{_COUNTRY_CODE_PATTERN}|^[^+]")
    & size(_extract_numbers(value)).between(8, 15),
    lambda value: _to_decimal_digits(_extract_numbers(_strip_country_code(value))),
    lambda value, digits: concat(
        regexp_extract(value, _COUNTRY_CODE_PATTERN, 0),
        replace_matches(_strip_country_code(value), r"\d", digits),
    ),
)


def _octet_lower_bound(octet: Column) -> Column:
    return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


def _octet_to_digit(octet: Column) -> Column:
    return make_digit(
        octet - _octet_lower_bound(octet),
        when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
    )


def _render_ipv4(value: Column, digits: Column) -> Column:
    octets = zip_with(
        _extract_numbers(value, r"\d+"),
        digits,
        lambda octet, digit: _octet_lower_bound(octet) + digit,
    )
    return replace_matches(value, r"\d+", octets)


# The number of digits in each octet is preserved.
IPV4 = IdentifierFormat(
    "ipv4",
    r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
    lambda value: ~value.rlike(r"\b0\d")
    & (array_max(_extract_numbers(value, r"\d+")) <= 255),
    lambda value: transform(_extract_numbers(value, r"\d+"), _octet_to_digit),
    _render_ipv4,
)

# Dates are permuted within the 73,049 days from 1900 through 2099, encoded as two digits with radices 17 and 4,297.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"


def make_date_format(pattern: str, datetime_pattern: str) -> IdentifierFormat:
    """Build the format for calendar dates that match the regex `pattern` and use the given Spark datetime pattern."""
    high_radix, low_radix = _DAY_RADICES

    def to_day_offset(value: Column) -> Column:
        return datediff(
            try_to_date(value, datetime_pattern), lit(_FIRST_DAY).cast("date")
        )

    def render_date(_: Column, digits: Column) -> Column:
        days = (digits[0] * low_radix + digits[1]).cast("int")
        return date_format(
            date_add(lit(_FIRST_DAY).cast("date"), days), datetime_pattern
        )

    return IdentifierFormat(
        "date",
        pattern,
        lambda value: to_day_offset(value).between(0, high_radix * low_radix - 1),
        lambda value: bind_once(
            to_day_offset(value),
            lambda days: array(
                make_digit(floor(days / low_radix), high_radix),
                make_digit(days % low_radix, low_radix),
            ),
        ),
        render_date,
    )


DATE_FORMATS = (
    make_date_format(r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"),
    make_date_format(r"\d{2}\.\d{2}\.\d{4}", "dd.MM.yyyy"),
    make_date_format(r"\d{2}/\d{2}/\d{4}", "MM/dd/yyyy"),
    make_date_format(rf"\d{{1,2}} {_MONTH_PATTERN} \d{{4}}", "d MMMM yyyy"),
    make_date_format(rf"{_MONTH_PATTERN} \d{{1,2}}, \d{{4}}", "MMMM d, yyyy"),
)

_LOCAL_PART_CHAR_PATTERN = "[A-Za-z0-9](?=.*@)"


def _char_class_base(character: Column) -> Column:
    return (
        when(character <= "9", ord("0"))
        .when(character <= "Z", ord("A"))
        .otherwise(ord("a"))
    )


def _char_to_digit(character: Column) -> Column:
    return make_digit(
        F.ascii(character) - _char_class_base(character),
        when(character <= "9", 10).otherwise(26),
    )


def _render_email(value: Column, digits: Column) -> Column:
    original_chars = find_matches(value, _LOCAL_PART_CHAR_PATTERN)
    return replace_matches(
        value,
        _LOCAL_PART_CHAR_PATTERN,
        zip_with(
            original_chars,
            digits,
            lambda character, digit: char(_char_class_base(character) + digit),
        ),
    )


# In the local part, letters map to letters of the same case and digits map to digits. The domain is preserved.
EMAIL = IdentifierFormat(
    "email",
    r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    _always_valid,
    lambda value: transform(
        find_matches(value, _LOCAL_PART_CHAR_PATTERN), _char_to_digit
    ),
    _render_email,
)

_SECRET_CHAR_PATTERN = r"\p{XDigit}(?=\p{XDigit}*$)"


def _render_secret(value: Column, digits: Column) -> Column:
    is_uppercase = value.rlike(r"[A-F][0-9]*$")
    hex_chars = transform(
        digits,
        lambda digit: when(is_uppercase, F.hex(digit)).otherwise(lower(F.hex(digit))),
    )
    return replace_matches(value, _SECRET_CHAR_PATTERN, hex_chars)


# Matches a long hexadecimal value assigned to a name such as `token`.
SECRET = IdentifierFormat(
    "secret",
    r"""(?i:key|password|secret|token)["']? ?[:=] ?["']?\p{XDigit}{20,128}""",
    _always_valid,
    lambda value: transform(
        find_matches(value, _SECRET_CHAR_PATTERN),
        lambda hex_char: make_digit(conv(hex_char, 16, 10), 16),
    ),
    _render_secret,
)

# When two formats match at the same position, the one listed first takes precedence.
FORMATS = (EMAIL, SECRET, IBAN, CARD, SSN, PHONE, IPV4, *DATE_FORMATS)
