"""Line-level deduplication of boilerplate shared by many documents, such as headers, footers and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
)

from crossfoot.functions.columns import alias_columns
from crossfoot.llm.documents import (
    ASCII_WHITESPACE,
    ascii_lower,
    fingerprint,
    document_key,
    bind_once,
    sanitized_text,
    join_document_results,
)
from crossfoot.primitives.joins import skew_safe_join
from crossfoot.sources.scratch import materialize


def drop_frequent_lines(
    docs: DataFrame, min_docs: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove lines that occur in at least `min_docs` documents from every document.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing A-Z.
    Lines shorter than `min_length` after trimming are always kept. Kept lines retain their order and original text.

    Every row is returned with its updated `text`, `n_lines` (before removal) and `n_dropped`, even if all its lines
    are removed. A null or empty text counts as one empty line and is returned empty. A line counts once per document,
    even if the line or the document's row is duplicated. Texts are never truncated. Duplicate rows and rows without
    an id each get a result. Existing columns with the same name as an output column are overwritten. Empty input
    produces empty output.

    Only line hashes and positions are aggregated and joined. The texts are shuffled at most once.
    """
    lines = materialize(_explode_hashed_lines(docs, min_length))
    doc_counts = lines.groupBy("line").agg(count_distinct("doc").alias("n_docs"))
    frequent_lines = materialize(
        doc_counts.filter(col("n_docs") >= min_docs).select("line")
    )
    dropped_df = (
        skew_safe_join(lines, frequent_lines, "line", "left_semi")
        .groupBy("doc")
        .agg(collect_set("position").alias("at"))
    )
    return join_document_results(
        docs, materialize(dropped_df), lambda result: _rebuild_text(result["at"])
    )


def _explode_hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = docs.select(document_key(), sanitized_text().alias("text"))
    lines = lines.select(
        "doc", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(ASCII_WHITESPACE))).filter(
        length("line") >= min_length
    )
    return trimmed.withColumn("line", fingerprint(ascii_lower(col("line"))))


def _rebuild_text(dropped_positions: Column) -> Column:
    dropped_positions = coalesce(dropped_positions, array())

    def build_result(lines: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), size(lines) - 1), dropped_positions
        )
        text = array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )
        return struct(
            *alias_columns(
                text=text,
                n_lines=size(lines).cast("long"),
                n_dropped=size(dropped_positions).cast("long"),
            )
        )

    return bind_once(split(sanitized_text(), "\n"), build_result)
