"""Test that pseudonyms are valid, consistent, reversible and computed without Python UDFs. All identifiers and keys are fake."""

from __future__ import annotations

import hmac
import ipaddress
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, floor, lit

from crossfoot.llm.identifiers import make_digit
from crossfoot.llm.pseudonyms import feistel_permute, hmac_sha256, pseudonymize
from tests.checking import rows
from tests.llm.corpus import column, documents, collect_sorted

SECRET_KEY = "made-up key"


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in re.findall(r"\d", value)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(value: str) -> bool:
    return (
        int(
            "".join(
                str(int(character, 36))
                for character in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


VALID_IDENTIFIERS = {
    "4111111111111111": ("card", passes_luhn),
    "4111 1111 1111 1111": ("card", passes_luhn),
    "3782-822463-10005": ("card", passes_luhn),
    "DE89 3704 0044 0532 0130 00": ("iban", passes_mod_97),
    "GB82WEST12345698765432": ("iban", passes_mod_97),
    "667-01-0001": (
        "ssn",
        lambda value: not re.search("^(000|666|9)|-00-|-0000", value),
    ),
    "+1 (212) 555-0142": ("phone", lambda value: value.startswith("+1 (")),
    "212-555-0142": ("phone", bool),
    "+44 20 7946 0958": ("phone", lambda value: value.startswith("+44 ")),
    "192.0.2.55": ("ipv4", ipaddress.ip_address),
    "2024-02-29": ("date", date.fromisoformat),
    "29.02.2024": ("date", lambda value: datetime.strptime(value, "%d.%m.%Y")),
    "Ann.Lee78@mail.example.com": (
        "email",
        lambda value: value.endswith("@mail.example.com"),
    ),
}
OTHER_FORMATS = [
    "February 29, 2024",
    "2024-02-29T10:30:00",
    'token = "0123456789abcdef0123456789abcdef01234567"',
]
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "DE88 3704 0044 0532 0130 00",
    "666-12-3456",
    "256.1.1.1",
    "1.2.3.4.5",
    "2023-02-29",
    "1899-12-31",
    "x4111111111111111",
    "41111111111111111111111",
    "version 4.0, page 12 of 2024, +5 points, @home",
]


@pytest.fixture(scope="module")
def hidden(spark) -> dict[str, dict]:
    values = [
        *VALID_IDENTIFIERS,
        *OTHER_FORMATS,
        *INVALID_IDENTIFIERS,
        " ".join(VALID_IDENTIFIERS),
    ]
    return dict(
        zip(
            values,
            collect_sorted(
                pseudonymize(
                    documents(spark, [f"See ({value})." for value in values]),
                    SECRET_KEY,
                )
            ),
        )
    )


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("value", VALID_IDENTIFIERS)
def test_pseudonym_is_different_valid_value_with_same_format(hidden, value):
    (kind, is_valid), (pseudonym,) = (
        VALID_IDENTIFIERS[value],
        hidden[value]["pseudonyms"],
    )
    assert hidden[value]["text"] == f"See ({pseudonym['value']})."
    assert pseudonym["kind"] == kind and pseudonym["value"] != value
    assert is_valid(pseudonym["value"]) and shape(pseudonym["value"]) == shape(value)


@pytest.mark.parametrize("value", INVALID_IDENTIFIERS)
def test_invalid_identifiers_are_unchanged(hidden, value):
    assert (hidden[value]["text"], hidden[value]["pseudonyms"]) == (
        f"See ({value}).",
        [],
    )


def test_pseudonyms_are_consistent_across_documents_and_formats(hidden):
    pseudonyms = {value: row["text"][5:-2] for value, row in hidden.items()}
    assert pseudonyms[" ".join(VALID_IDENTIFIERS)] == " ".join(
        pseudonyms[value] for value in VALID_IDENTIFIERS
    )
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.findall(r"\d", pseudonyms["+1 (212) 555-0142"])[1:] == re.findall(
        r"\d", pseudonyms["212-555-0142"]
    )
    new_date = date.fromisoformat(pseudonyms["2024-02-29"])
    assert (pseudonyms["29.02.2024"], pseudonyms["2024-02-29T10:30:00"]) == (
        f"{new_date:%d.%m.%Y}",
        f"{new_date}T10:30:00",
    )
    assert (
        pseudonyms["February 29, 2024"]
        == f"{new_date:%B} {new_date.day}, {new_date.year}"
    )


def test_restore_requires_same_key(spark, hidden):
    docs = documents(spark, [row["text"] for row in hidden.values()])
    originals = [f"See ({value})." for value in hidden]
    assert column(pseudonymize(docs, SECRET_KEY, restore=True), "text") == originals
    wrong_key_texts = column(
        pseudonymize(docs, "another made-up key", restore=True), "text"
    )
    assert set(wrong_key_texts) & set(originals) == {
        f"See ({value})." for value in INVALID_IDENTIFIERS
    }


def test_feistel_network_permutes_entire_domain(spark):
    id_col = col("id")
    digits = array(
        make_digit(id_col % 7, 7),
        make_digit(floor(id_col / 7) % 10, 10),
        make_digit(floor(id_col / 70), 3),
    )
    pairs = rows(
        spark.range(210).select(
            digits["value"].alias("old"),
            feistel_permute(digits, SECRET_KEY, lit("t")).alias("new"),
        )
    )
    assert sorted(new for _, new in pairs) == sorted(old for old, _ in pairs)
    assert sum(old == new for old, new in pairs) < 8


@pytest.mark.parametrize("key", [SECRET_KEY, "long made-up key " * 9])
def test_hmac_sha256_matches_standard_library(spark, key):
    expected = hmac.new(key.encode(), "méssage".encode(), "sha256").hexdigest()
    assert (
        spark.range(1).select(hmac_sha256(key, lit("méssage"))).first()[0] == expected
    )


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = (
        pseudonymize(spark.read.parquet(f"{sample_dir}/documents.parquet"), SECRET_KEY)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan.toString())
