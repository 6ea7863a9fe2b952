"""Test the queries against reference SQL, for the columns that SQL can express, and against the sample's labels."""

from __future__ import annotations

from importlib import resources

import duckdb
import pytest

from crossfoot.llm import queries
from crossfoot.llm.documents import read_table
from tests.checking import LARGE_INPUT_SETTINGS, assert_results_equal, rows, settings
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_input

QUERIES_WITH_SQL = {
    "deduplicated_lines": queries.deduplicated_lines,
    "archived_pages": queries.archived_pages,
    "license_phrases": queries.license_findings,
    "word_statistics": queries.quality_verdicts,
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "é" * 49 + "e",
        "CC-BY cc by, All\nrights RESERVED cc",
    ] * 10
    texts += [
        "go " * 9,
        "a b c d e f g h\n" * 3 + generate_text(1, 56),
        "general public licenſe cc_by ccby",
        "É\nK",
    ]
    return write_input(tmp_path_factory.mktemp("awkward"), enumerate(texts))


def assert_matches_sql(spark, data_dir: str, query_name: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            (resources.files("crossfoot.llm") / f"sql/{query_name}.sql").read_text()
        ).to_arrow_table()
    assert_results_equal(
        QUERIES_WITH_SQL[query_name](spark, data_dir).select(*expected.column_names),
        expected,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(spark, sample_dir, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases_with_large_input_settings(
    spark, awkward_dir, name
):
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert_matches_sql(spark, awkward_dir, name)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    held_out = rows(
        predictions_df.filter("held_out"), "lang", "lang_pred", "rejected", "score"
    )
    assert len(held_out) > 100 and all(0 <= score <= 1 for *_, score in held_out)
    assert sum(
        lang == prediction and not rejected
        for lang, prediction, rejected, _ in held_out
    ) >= 0.95 * len(held_out)


def test_quality_verdicts_match_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    verdicts = rows(verdicts_df.filter("n_words >= 20"), "quality", "kept")
    assert len(verdicts) > 100 and sum(
        bool(quality) == kept for quality, kept in verdicts
    ) >= 0.98 * len(verdicts)
