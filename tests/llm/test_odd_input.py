"""Test every operator and stage on null, empty and very long texts, duplicate rows, column collisions and empty input."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from crossfoot.llm import bpe
from crossfoot.llm.bpe_vocabulary import Vocabulary, resolve_tokenizer_path
from crossfoot.llm.decontamination import find_contamination, split_answers
from crossfoot.llm.documents import read_table
from crossfoot.llm.language import identify_language, train_language_model
from crossfoot.llm.licenses import scan_licenses
from crossfoot.llm.line_dedup import drop_frequent_lines
from crossfoot.llm.near_dedup import find_near_duplicates
from crossfoot.llm.passage_dedup import remove_repeated_paragraphs
from crossfoot.llm.pseudonyms import pseudonymize
from crossfoot.llm.quality import clean_lines
from crossfoot.llm.queries import DEFAULT_TOKENIZER
from tests.checking import side_by_side
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    collect_sorted,
    generate_text,
    write_input,
)

ITEM = generate_text(1, 30)
ORDINARY = generate_text(2, 60)

# Over 1 MB of text, with everything the operators should detect at the very end. The email address is synthetic.
LONG = f"{generate_text(3, 170_000, line_words=50_000)} {ITEM} Write to nobody@example.com. Licensed CC BY."
NULL_TEXT = 100
EMPTY_TEXT = 101
LONG_TEXT = 1
REPEATED = 2
SHARED_ID = 3
ROWS = [
    (LONG_TEXT, LONG, "xx"),
    (REPEATED, ORDINARY, "xx"),
    (REPEATED, ORDINARY, "xx"),
    (SHARED_ID, generate_text(4, 60)),
    (SHARED_ID, generate_text(5, 60)),
    (None, ORDINARY),
    (None, None),
    *enumerate(EDGE_CASE_TEXTS, NULL_TEXT),
]

# Names the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = """doc line position words kept n_words n_lines group node text_key block gram size label hash score rows
    spans leaks aside contaminated token_ids pseudonyms language is_kept removed""".split()


def _bpe_round_trip(docs, _):
    vocabulary = Vocabulary(resolve_tokenizer_path(DEFAULT_TOKENIZER))
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


def _run_contamination_check(docs, data_dir):
    return find_contamination(
        docs, split_answers(read_table(docs.sparkSession, data_dir, "benchmark"))
    )


# Operator name -> (operator, expected output for null or empty text, predicate on the output for the long text).
OPERATORS = {
    "line_dedup": (
        lambda docs, _: drop_frequent_lines(docs),
        {"text": "", "n_lines": 1, "n_dropped": 0},
        lambda row: row["text"] == LONG,
    ),
    "pseudonyms": (
        lambda docs, _: pseudonymize(docs, "made-up key"),
        {"text": "", "pseudonyms": []},
        lambda row: len(row["text"]) == len(LONG) and "nobody@" not in row["text"],
    ),
    "near_dedup": (
        lambda docs, _: find_near_duplicates(docs),
        {"group_id": NULL_TEXT, "group_size": 3},
        lambda row: row["is_kept"] and row["group_size"] == 1,
    ),
    "language": (
        lambda docs, _: identify_language(docs, train_language_model(docs, order=2)),
        {
            "language": "und",
            "nearest_lang": "und",
            "confidence": 0,
            "cross_entropy": None,
            "rejected": True,
        },
        lambda row: row["language"] == "xx",
    ),
    "passage_dedup": (
        lambda docs, _: remove_repeated_paragraphs(docs),
        {"text": "", "n_removed_words": 0, "removed": []},
        lambda row: row["text"] == LONG,
    ),
    "licenses": (
        lambda docs, _: scan_licenses(docs),
        {"n_words": 0, "licenses": []},
        lambda row: [license_match["end_word"] for license_match in row["licenses"]]
        == [row["n_words"]],
    ),
    "decontamination": (
        _run_contamination_check,
        {"contaminated": False, "leaks": []},
        lambda row: row["contaminated"],
    ),
    "bpe": (
        _bpe_round_trip,
        {"token_ids": [], "decoded": ""},
        lambda row: row["decoded"].endswith("cc</w> by</w> .</w>"),
    ),
    "quality": (
        lambda docs, _: clean_lines(docs),
        {
            "text": "",
            "n_words": 0,
            "kept": False,
            "reject_reason": "too_short",
            "lost_share": 0,
        },
        lambda row: row["kept"] and row["n_words"] == len(LONG.split()),
    ),
}

# Document IDs each stage is expected to drop.
DROPPED_IDS_BY_STAGE = {
    "quality_rules": [None, *range(NULL_TEXT, NULL_TEXT + len(EDGE_CASE_TEXTS))],
    "line_dedup": [],
    "near_dedup": [REPEATED, None, None, EMPTY_TEXT],
    "decontamination": [LONG_TEXT],
    "bpe_encoding": [],
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    data_dir = write_input(
        tmp_path_factory.mktemp("odd_corpus"), ROWS, [ITEM, ITEM, None, ""]
    )
    docs = read_table(spark, data_dir, "documents").withColumns(
        dict.fromkeys([*COLLIDING_COLUMN_NAMES, "a.b"], lit("mine"))
    )
    return data_dir, (docs, docs.filter("doc_id < 0"))


@pytest.fixture(scope="module")
def results(request, inputs):
    data_dir, input_dfs = inputs

    def run_operator(name):
        return [
            collect_sorted(OPERATORS[name][0](docs, data_dir)) for docs in input_dfs
        ]

    with side_by_side(
        request, run_operator, test_an_operator_gives_every_row_its_defined_result
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def stage_results(spark, request, inputs):
    data_dir, input_dfs = inputs

    def run_stage(name):
        return [
            collect_sorted(dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir))
            for docs in input_dfs
        ]

    with side_by_side(
        request, run_stage, test_a_stage_drops_only_what_it_should
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", OPERATORS)
def test_an_operator_gives_every_row_its_defined_result(results, name):
    (rows, empty_input_rows), (_, expected_for_empty, check_long_text) = (
        results[name].result(),
        OPERATORS[name],
    )
    assert empty_input_rows == []
    assert Counter(row["doc_id"] for row in rows) == Counter(row[0] for row in ROWS)
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert all(
        rows_by_id[doc_id] | expected_for_empty == rows_by_id[doc_id]
        for doc_id in (NULL_TEXT, EMPTY_TEXT)
    )
    assert check_long_text(rows_by_id[LONG_TEXT])
    assert [row for row in rows if row["doc_id"] == REPEATED] == [
        rows_by_id[REPEATED]
    ] * 2
    assert all(
        row.get(passthrough_col, "mine") == "mine"
        for row in rows
        for passthrough_col in ("position", "node", "a.b")
    )


@pytest.mark.parametrize("name", DROPPED_IDS_BY_STAGE)
def test_a_stage_drops_only_what_it_should(stage_results, name):
    rows, empty_input_rows = stage_results[name].result()
    assert empty_input_rows == []
    assert Counter(row["doc_id"] for row in rows) + Counter(
        DROPPED_IDS_BY_STAGE[name]
    ) == Counter(row[0] for row in ROWS)
    assert name == "bpe_encoding" or list(rows[0]) == DOCUMENT_SCHEMA.names
