"""Pre-aggregated tables in which each row carries a row count, so many reports can share one scan of a large table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from crossfoot.functions.columns import (
    as_column,
    alias_columns,
    all_not_null,
    nan_to_null,
)

ROW_COUNT_COLUMN = "_rows"


def pre_aggregate(
    df: DataFrame, group_cols: Collection[str], **extra_aggs: Column
) -> DataFrame:
    """Count rows and compute `extra_aggs`, grouping by `group_cols` and by the nullness of every other column.

    Those other columns become null where the value was null or NaN, and true otherwise.
    """
    group_exprs = {
        name: (
            as_column(name)
            if name in group_cols
            else when(all_not_null(nan_to_null(df, name)), True)
        )
        for name in df.columns
    }
    return df.groupBy(*alias_columns(**group_exprs)).agg(
        count("*").alias(ROW_COUNT_COLUMN), *alias_columns(**extra_aggs)
    )


def is_pre_aggregated(df: DataFrame) -> bool:
    """Return whether the DataFrame has the row count column added by `pre_aggregate`."""
    return ROW_COUNT_COLUMN in df.columns


def count_rows(df: DataFrame, where: Column | None = None) -> Column:
    """Return an aggregate that counts rows matching `where`, weighted by row count if `df` is pre-aggregated."""
    if not is_pre_aggregated(df):
        return count("*") if where is None else count_if(where)
    return coalesce(
        F.sum(
            ROW_COUNT_COLUMN if where is None else when(where, col(ROW_COUNT_COLUMN))
        ),
        lit(0),
    )


def sum_rows(df: DataFrame, value: Column) -> Column:
    """Return an aggregate that sums `value`, weighted by row count if `df` is pre-aggregated."""
    return F.sum(value * col(ROW_COUNT_COLUMN) if is_pre_aggregated(df) else value)
