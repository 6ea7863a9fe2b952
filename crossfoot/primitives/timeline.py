"""Time series, interval and sessionization primitives.

Rows are pre-aggregated into calendar time buckets (ticks), so each window partition holds at most one row
per tick, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from crossfoot.functions.columns import alias_columns, all_not_null
from crossfoot.functions.dates import to_calendar_date, interval_lit, time_bucket
from crossfoot.functions.numbers import null_to_zero
from crossfoot.primitives.joins import skew_safe_join
from crossfoot.sources.scratch import materialize_if_large

# Sentinel epoch days outside the valid date range, used for open-ended periods.
_NO_START, _NO_END = -(2**40), 2**40


def build_dense_series(
    df: DataFrame,
    group_cols: Sequence[str],
    tick: Column,
    num_ticks: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate `measures` per group and `tick` from 0 to `num_ticks - 1`, filling gaps with 0.

    Rows with a null or out-of-range tick are excluded from the aggregates, but their group still gets a series.
    """
    bucket = when(tick.between(0, num_ticks - 1), tick).otherwise(-1).cast("int")
    sparse_df = df.groupBy(*group_cols, bucket.alias("_filled")).agg(
        *alias_columns(**measures)
    )

    # Each populated tick also generates the empty ticks after it, which avoids a join to a calendar table.
    window = Window.partitionBy(*group_cols).orderBy("_filled")
    start_tick = when(row_number().over(window) == 1, -1).otherwise(col("_filled"))
    spans_df = sparse_df.withColumn(
        "_ticks",
        sequence(start_tick, lead("_filled", default=num_ticks).over(window) - 1),
    )
    is_populated = col("tick") == col("_filled")
    return (
        spans_df.withColumn("tick", explode("_ticks"))
        .filter("tick >= 0")
        .select(
            *group_cols,
            "tick",
            *(
                null_to_zero(when(is_populated, col(name))).alias(name)
                for name in measures
            ),
        )
    )


def compute_backlog_series(
    items_df: DataFrame,
    group_cols: Sequence[str],
    num_ticks: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute `open_<measure>` and `overdue_<measure>` per group and tick. Measures must be additive.

    An item is open from tick `opens` (inclusive) to tick `closes` (exclusive), and overdue from tick
    `falls_due` onwards; null means never. The series is a cumulative sum of deltas, so the cost does not
    depend on how long an item stays open.
    """

    # Clamp first so that items before and after the range collapse in the first aggregation.
    def clamp(tick_col: str) -> Column:
        return greatest(least(col(tick_col), lit(num_ticks)), lit(0))

    open_tick = clamp("opens")
    close_tick = greatest(clamp("closes"), open_tick)
    due_tick = greatest(least(clamp("falls_due"), close_tick), open_tick)
    grouped_df = items_df.groupBy(
        *group_cols,
        *alias_columns(opens=open_tick, falls_due=due_tick, closes=close_tick),
    ).agg(*alias_columns(**measures))

    def build_delta(tick_col: str, open_sign: int, overdue_sign: int) -> Column:
        signs = {"open": open_sign, "overdue": overdue_sign}
        deltas = [
            (col(name) * sign).alias(f"{state}_{name}")
            for state, sign in signs.items()
            for name in measures
        ]
        return struct(col(tick_col).alias("_at"), *deltas)

    deltas_df = grouped_df.select(
        *group_cols,
        inline(
            array(
                build_delta("opens", 1, 0),
                build_delta("falls_due", 0, 1),
                build_delta("closes", -1, -1),
            )
        ),
    )
    backlog_cols = [
        f"{state}_{name}" for state in ("open", "overdue") for name in measures
    ]
    series_df = build_dense_series(
        deltas_df,
        group_cols,
        col("_at"),
        num_ticks,
        {column: F.sum(column) for column in backlog_cols},
    )
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy("tick")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return series_df.withColumns(
        {column: F.sum(column).over(cumulative_window) for column in backlog_cols}
    )


def merge_spans(
    spans_df: DataFrame, group_cols: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Group spans (`first_time`, `last_time`) at most `max_gap` apart into sessions, identified by `run_start`."""
    window = Window.partitionBy(*group_cols).orderBy("first_time", "last_time")
    prev_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = prev_max_end.isNull() | (
        col("first_time") - prev_max_end > interval_lit(max_gap)
    )
    flagged_df = spans_df.withColumn(
        "_opens", when(is_session_start, col("first_time"))
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return flagged_df.withColumn(
        "run_start", F.max("_opens").over(cumulative_window)
    ).drop("_opens")


def aggregate_spans_by_slot(
    df: DataFrame, group_cols: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Aggregate rows into one span per group and `slot` of width `max_gap`. A session cannot split within a slot."""
    return df.groupBy(*group_cols, time_bucket(time_col, max_gap).alias("slot")).agg(
        *alias_columns(
            first_time=F.min(time_col), last_time=F.max(time_col), span_rows=count("*")
        )
    )


def sessionize(
    df: DataFrame, group_cols: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Return the rows within `max_gap` of another row in their group, each with its session's `run_start`."""
    spans_df = merge_spans(
        aggregate_spans_by_slot(df, group_cols, time_col, max_gap), group_cols, max_gap
    )
    session_row_count = F.sum("span_rows").over(
        Window.partitionBy(*group_cols, "run_start")
    )
    session_slots_df = (
        spans_df.withColumn("_run_rows", session_row_count)
        .filter("_run_rows > 1")
        .select(*group_cols, "slot", "run_start")
    )
    bucketed_df = df.withColumn("slot", time_bucket(time_col, max_gap))
    return skew_safe_join(
        bucketed_df,
        materialize_if_large(session_slots_df),
        [*group_cols, "slot"],
        "inner",
    ).drop("slot")


def period_day_bounds(start_col: str, end_col: str) -> list[Column]:
    """Return a period's bounds as epoch days `first_day` and `last_day`, with sentinels so open ends compare correctly."""
    return alias_columns(
        first_day=coalesce(unix_date(start_col), lit(_NO_START)),
        last_day=coalesce(unix_date(end_col), lit(_NO_END)),
    )


def flag_covered(
    df: DataFrame,
    periods_df: DataFrame,
    key_col: str,
    time_col: str,
    bound_cols: tuple[str, str],
    flag_col: str,
) -> DataFrame:
    """Add `flag_col`: whether the row's timestamp falls in any period for its key, or null if the key has no periods.

    Both bounds are dates interpreted as 00:00, and a null bound is open-ended. Overlapping periods are merged,
    and each merged period's join range extends to the start of the next, so a row matches exactly one.
    """
    bounds_df = periods_df.filter(all_not_null(key_col)).select(
        key_col, *period_day_bounds(*bound_cols)
    )
    bounds_df = bounds_df.groupBy(key_col, "first_day").agg(
        F.max("last_day").alias("last_day")
    )

    key_window = Window.partitionBy(key_col)
    ordered_window = key_window.orderBy("first_day")
    max_ends_df = bounds_df.withColumns(
        {
            "_before": F.max("last_day").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_overall": F.max("last_day").over(key_window),
        }
    )
    is_first = col("_before").isNull()
    range_cols = {
        "_from": when(is_first, _NO_START).otherwise(col("first_day")),
        "_until": lead("first_day", default=_NO_END).over(ordered_window),
        "_first": col("first_day"),
        "_last": coalesce(lead("_before").over(ordered_window), col("_overall")),
    }
    merged_df = max_ends_df.filter(
        is_first | (col("first_day") > col("_before"))
    ).select(key_col, *alias_columns(**range_cols))

    epoch_day = unix_date(to_calendar_date(time_col))
    epoch_day_ceil = epoch_day + (
        col(time_col) > to_calendar_date(time_col).cast("timestamp_ntz")
    ).cast("int")
    joined_df = skew_safe_join(
        df,
        materialize_if_large(merged_df),
        key_col,
        where=(epoch_day >= col("_from")) & (epoch_day < col("_until")),
    )
    return joined_df.withColumn(
        flag_col, (epoch_day >= col("_first")) & (epoch_day_ceil <= col("_last"))
    ).drop(*range_cols)
