"""Helpers for unioning, sorting, replicating and comparing rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, spark_partition_id

from crossfoot.functions.columns import ColumnOrName
from crossfoot.session import get_shuffle_partitions

COPIES_PER_CHUNK = 10_000


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a column that labels each row with its source."""
    return union_all(
        *(
            df.select(lit(label).alias(label_col), "*")
            for label, df in dfs_by_label.items()
        )
    )


def skew_safe_sort(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Sort a large DataFrame without sending all rows of a frequent sort key to a single task.

    Ties are broken by input partition ID, which is stable across task retries.
    """
    return df.orderBy(*order, spark_partition_id())


def sort_small_result(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Sort a small result produced by scanning a large table.

    A global sort evaluates its input twice, first to sample it. Shuffling the result beforehand avoids a second scan.
    """
    return skew_safe_sort(df.hint("rebalance"), *order)


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row `num_copies` times to expand a duplicate count. Large counts are spread across tasks."""
    with_counts = df.withColumn("_times", num_copies).filter("_times > 0")
    chunks = with_counts.withColumn(
        "_done", explode(sequence(lit(0), col("_times") - 1, lit(COPIES_PER_CHUNK)))
    )
    # Set the partition count explicitly: chunks are small until exploded, so Spark would otherwise coalesce them.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    chunk_size = least(col("_times") - col("_done"), lit(COPIES_PER_CHUNK))
    exploded = chunks.repartition(num_partitions, *chunks.columns).withColumn(
        "_copy", explode(sequence(lit(1), chunk_size))
    )
    return exploded.select(*df.columns)


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames contain the same rows, counting duplicates and ignoring order."""
    signed = union_all(
        left.withColumn("_sign", lit(1)), right.withColumn("_sign", lit(-1))
    )
    return (
        signed.groupBy(*left.columns)
        .agg(F.sum("_sign").alias("_net"))
        .filter("_net != 0")
        .isEmpty()
    )
