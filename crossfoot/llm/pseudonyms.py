"""Keyed, format-preserving pseudonymization of personal identifiers, using only built-in Spark expressions.

An identifier's digits are encrypted by a Feistel network with HMAC-SHA-256 as its round function. This permutes
the valid values: equal inputs get the same pseudonym across documents and runs, distinct inputs never collide, and
no lookup table has to be stored or joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    concat_ws,
    lit,
    pmod,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from crossfoot.functions.columns import alias_columns
from crossfoot.llm.documents import bind_once, sanitized_text, with_struct_fields
from crossfoot.llm.identifiers import (
    FORMATS,
    IdentifierFormat,
    find_matches,
    replace_matches,
)

FEISTEL_PASSES = 10

# The block size of SHA-256, and the inner and outer pads of HMAC.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[IdentifierFormat] = FORMATS,
    restore: bool = False,
) -> DataFrame:
    """Replace every valid identifier with a pseudonym, or reverse the mapping with `restore` and the same key.

    Returns every row with its updated `text` and `pseudonyms` (the `kind` and new `value` of each replacement, in
    order). Matches that fail validation, such as a bad check digit or February 30, are left unchanged. Null or empty
    text yields an empty string and no pseudonyms. Texts are never truncated. Duplicate rows and rows with a null id
    each get a result. Input columns named like an output column are overwritten, and empty input produces empty
    output. No shuffle is required.

    The key is embedded in the query plan, so treat plans and event logs as secrets. Low-cardinality formats, such as
    dates, are vulnerable to frequency analysis: pseudonymization masks values but does not anonymize the text.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    # A date may be followed by the time component of an ISO timestamp.
    pattern = rf"(?<![A-Za-z0-9])(?:{'|'.join(fmt.pattern for fmt in formats)})(?:(?![A-Za-z0-9])|(?=T\d\d:))"

    def apply_replacements(text: Column, replacements: Column) -> Column:
        pseudonyms = F.filter(
            replacements, lambda replacement: replacement["kind"].isNotNull()
        )
        new_text = when(
            size(replacements) > 0,
            replace_matches(text, pattern, replacements["value"]),
        ).otherwise(text)
        return struct(*alias_columns(text=new_text, pseudonyms=pseudonyms))

    def pseudonymize_text(text: Column) -> Column:
        replacements = transform(
            find_matches(text, pattern),
            lambda value: _pseudonymize_match(value, key, formats, restore),
        )
        return bind_once(replacements, lambda bound: apply_replacements(text, bound))

    return with_struct_fields(docs, bind_once(sanitized_text(), pseudonymize_text))


def _pseudonymize_match(
    value: Column, key: str, formats: Sequence[IdentifierFormat], restore: bool
) -> Column:
    """Return the `kind` and new `value` of one match. An invalid match has a null kind and keeps its value."""

    def parse_identifier(format_index: int, fmt: IdentifierFormat) -> Column:
        fields = alias_columns(
            number=lit(format_index), kind=lit(fmt.kind), digits=fmt.digits(value)
        )
        return when(
            value.rlike(rf"^(?:{fmt.pattern})\z"),
            when(fmt.is_valid(value), struct(*fields)),
        )

    def format_identifier(format_index: Column, digits: Column) -> Column:
        return coalesce(
            *(
                when(format_index == i, fmt.written(value, digits))
                for i, fmt in enumerate(formats)
            )
        )

    def build_replacement(parsed: Column) -> Column:
        digits = feistel_permute(parsed["digits"], key, parsed["kind"], restore)
        new_value = when(parsed.isNull(), value).otherwise(
            bind_once(
                digits,
                lambda new_digits: format_identifier(parsed["number"], new_digits),
            )
        )
        return struct(*alias_columns(kind=parsed["kind"], value=new_value))

    return bind_once(
        coalesce(
            *(
                parse_identifier(format_index, fmt)
                for format_index, fmt in enumerate(formats)
            )
        ),
        build_replacement,
    )


def feistel_permute(
    digits: Column, key: str, tweak: Column, inverse: bool = False
) -> Column:
    """Apply a keyed mixed-radix permutation to an array of `make_digit` structs and return the new digit values.

    The two Feistel halves are the even and odd positions. Each round adds offsets derived from the HMAC of one half
    to the digits of the other half, modulo each digit's radix.
    """
    radices = digits["radix"]
    sign = -1 if inverse else 1

    def apply_round(values: Column, round_index: Column) -> Column:
        fixed_half = F.filter(
            values, lambda _, position: position % 2 != round_index % 2
        )
        message = concat_ws(
            ",",
            tweak,
            round_index,
            radices.cast("array<string>"),
            fixed_half.cast("array<string>"),
        )

        def shift_digit(digest: Column, value: Column, position: Column) -> Column:
            shift = sign * pmod(xxhash64(digest, position), radices[position])
            return when(
                position % 2 == round_index % 2, pmod(value + shift, radices[position])
            ).otherwise(value)

        return bind_once(
            hmac_sha256(key, message),
            lambda digest: transform(values, lambda v, i: shift_digit(digest, v, i)),
        )

    return aggregate(
        lit(list(range(FEISTEL_PASSES))[::sign]), digits["value"], apply_round
    )


def hmac_sha256(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of a string column."""
    key_bytes = key.encode()
    key_bytes = (
        hashlib.sha256(key_bytes).digest()
        if len(key_bytes) > _BLOCK_BYTES
        else key_bytes
    ).ljust(_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key_bytes)) for pad in (_INNER_PAD, _OUTER_PAD)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )
