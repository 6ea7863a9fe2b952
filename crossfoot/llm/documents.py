"""Helpers for reading corpus tables, building document keys and adding result columns without name collisions."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    make_valid_utf8,
    md5,
    octet_length,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from crossfoot.functions.columns import alias_columns
from crossfoot.primitives.sieve import split_by_prefilter
from crossfoot.sources.files import join_path

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = " \t\n\v\f\r"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory `<table>.parquet` from `data_dir`."""
    return spark.read.parquet(join_path(data_dir, f"{table}.parquet"))


def sanitized_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def document_key() -> Column:
    """Return the composite key `doc`, which identifies a document even when ids are null or duplicated."""
    return struct(
        *alias_columns(
            doc_id=col("doc_id").cast("long"), text_hash=xxhash64(sanitized_text())
        )
    ).alias("doc")


def fingerprint(value: Column) -> Column:
    """Return a 128-bit hash of a value. A 64-bit hash would collide on the lines or texts of a large corpus."""
    return unhex(md5(value))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at every reference."""
    return transform(array(value), lambda bound: func(bound))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any existing columns with the same names.

    The struct goes through a generator (`explode`), as Spark would otherwise recompute it for a downstream filter.
    """
    temp_col = temp_column_name()
    packed_df = df.select("*", explode(array(struct_col)).alias(temp_col))
    return packed_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in packed_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_document_results(
    docs_df: DataFrame,
    findings_df: DataFrame,
    build_results: Callable[[Column], Column],
    *,
    rare: bool = False,
) -> DataFrame:
    """Left-join a materialized table with at most one row per `doc`, and add the result columns derived from it.

    `build_results` receives the matching row as a struct, or null if there is none. Findings grow with the corpus,
    so they are never broadcast. With a shuffle hash join, the texts are shuffled once, distributed by their ids,
    and never sorted. Set `rare` when few documents have findings: it is then cheaper to scan the documents twice
    and shuffle only those that may match.
    """
    key_col = temp_column_name()
    finding_col = temp_column_name()
    keyed_df = docs_df.withColumn(key_col, document_key())
    lookup_df = findings_df.select(
        col("doc").alias(key_col),
        struct(*findings_df.drop("doc").columns).alias(finding_col),
    )
    candidates_df, unmatched_df = (
        split_by_prefilter(keyed_df, lookup_df, key_col)
        if rare
        else (keyed_df, keyed_df.filter("false"))
    )
    joined_df = candidates_df.join(
        lookup_df.hint("shuffle_hash"), key_col, "left"
    ).drop(key_col)
    joined_df = joined_df.union(
        unmatched_df.drop(key_col).withColumn(finding_col, lit(None))
    )
    return with_struct_fields(joined_df, build_results(col(finding_col))).drop(
        finding_col
    )
