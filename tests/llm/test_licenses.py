"""Test license detection: phrases must match exactly, while notices tolerate edits but not reordering."""

from __future__ import annotations

import pytest

from crossfoot.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from crossfoot.llm.licenses import scan_licenses
from tests.llm.corpus import column, documents, replace_words, generate_text

LICENSE_NOTICE = generate_text(1, 50)
NOTICE_WORDS = LICENSE_NOTICE.split()
TEMPLATES = [
    LicenseTemplate("long", LICENSE_NOTICE),
    LicenseTemplate("echo", "la la la la"),
    LicenseTemplate("word", "Copyleft"),
]

CASES = {
    f"{generate_text(2, 7)} {LICENSE_NOTICE.upper()} {generate_text(3, 5)}": [
        ("long", 7, 57, 1)
    ],
    replace_words(LICENSE_NOTICE, 10, 30): [("long", 0, 50, 48 / 50)],
    " ".join([*NOTICE_WORDS[:20], "five more words stand here", *NOTICE_WORDS[20:]]): [
        ("long", 0, 55, 50 / 55)
    ],
    " ".join(NOTICE_WORDS[:20] + NOTICE_WORDS[24:]): [("long", 0, 46, 46 / 50)],
    f"{LICENSE_NOTICE}\n{LICENSE_NOTICE}": [("long", 0, 50, 1), ("long", 50, 100, 1)],
    " ".join(NOTICE_WORDS[:35]): [("long", 0, 35, 0.7)],
    " ".join(NOTICE_WORDS[:34]): [],
    " ".join(NOTICE_WORDS[25:] + NOTICE_WORDS[:25]): [],
    " ".join([*NOTICE_WORDS[:25], generate_text(4, 9), *NOTICE_WORDS[25:]]): [],
    "La-la-la-la-la!": [("echo", 0, 4, 1), ("echo", 1, 5, 1)],
    "la la la and la la la": [],
    "copyleft": [("word", 0, 1, 1)],
}


def test_reports_match_labels_spans_and_coverage(spark):
    matches_per_doc = column(
        scan_licenses(documents(spark, CASES), TEMPLATES), "licenses"
    )
    actual = [
        [
            (match["label"], match["start_word"], match["end_word"], match["coverage"])
            for match in matches
        ]
        for matches in matches_per_doc
    ]
    assert actual == list(CASES.values())


def test_detects_standard_notices_with_leading_words_removed(spark):
    matches_per_doc = column(
        scan_licenses(
            documents(
                spark, [notice.text.split(" ", 4)[4] for notice in LICENSE_NOTICES]
            )
        ),
        "licenses",
    )
    assert all(
        notice.label in {match["label"] for match in matches}
        for notice, matches in zip(LICENSE_NOTICES, matches_per_doc)
    )


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(documents(spark, []), [LicenseTemplate("none", "...")])
