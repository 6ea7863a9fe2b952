"""Test frequent-line detection and the reassembly of documents from the remaining lines."""

from crossfoot.llm.line_dedup import drop_frequent_lines
from tests.llm.corpus import column, make_document_table, documents, collect_sorted


def test_drops_all_occurrences_of_line_that_reaches_min_docs(spark):
    texts = [
        "one\n Menu\t\n\ntwice\nMENU\nlast",
        "menu\r\ntwice\n",
        "menu",
        "É\n",
        "é",
        "É",
    ]
    cleaned = collect_sorted(drop_frequent_lines(documents(spark, texts), min_docs=3))
    expected = [
        ("one\n\ntwice\nlast", 6, 2),
        ("twice\n", 3, 1),
        ("", 1, 1),
        ("É\n", 2, 0),
        ("é", 1, 0),
        ("É", 1, 0),
    ]
    assert [
        (row["text"], row["n_lines"], row["n_dropped"]) for row in cleaned
    ] == expected


def test_duplicate_lines_and_rows_count_once_but_distinct_documents_with_same_id_count_separately(
    spark,
):
    docs = spark.createDataFrame(
        make_document_table([(1, "a\na"), (1, "a\na"), (2, "b\nc"), (2, "c\nb\nd")])
    )
    assert sorted(column(drop_frequent_lines(docs, min_docs=2), "text")) == [
        "",
        "a\na",
        "a\na",
        "d",
    ]


def test_keeps_lines_shorter_than_min_length(spark):
    docs = documents(spark, [" ab \nabc"] * 2)
    assert (
        column(drop_frequent_lines(docs, min_docs=2, min_length=3), "text")
        == [" ab "] * 2
    )


def test_preserves_line_order_in_large_document(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    docs = documents(spark, ["\nmenu\n".join(unique_lines), "menu"])
    assert column(drop_frequent_lines(docs, min_docs=2), "text") == [
        "\n".join(unique_lines),
        "",
    ]
