"""Exact running totals, ranks, quantiles and as-of joins that never sort an entire group in a single task.

Each operation splits the ordering column into range buckets. A window partition then holds either one bucket's
distinct values or one group's bucket totals, so its size is bounded by the bucket width rather than the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    call_function,
    coalesce,
    col,
    desc_nulls_first,
    floor,
    lit,
    stack,
    struct,
    when,
)

from crossfoot.functions.columns import ColumnOrName, alias_columns, all_not_null
from crossfoot.functions.dates import time_bucket_start, time_bucket
from crossfoot.functions.numbers import null_to_zero, signed_log
from crossfoot.primitives.joins import flag_matches, skew_safe_join
from crossfoot.primitives.rows import union_all
from crossfoot.sources.scratch import materialize, materialize_if_large

TIME_BUCKET_WIDTH = timedelta(minutes=15)
_BUCKETS_PER_LOG_UNIT = 128

PositionFn = Callable[[Column], Column]


def log_bucket(column: ColumnOrName) -> Column:
    """Return a non-decreasing log-scale bucket index. Buckets are 0.8% wide, so 11,200 cover all 64-bit integers."""
    return floor(signed_log(column) * _BUCKETS_PER_LOG_UNIT)


def time_band(column: ColumnOrName) -> Column:
    """Return a timestamp's bucket index, using buckets of `TIME_BUCKET_WIDTH`."""
    return time_bucket(column, TIME_BUCKET_WIDTH)


def running(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    bucket: Column,
    measures: Sequence[str],
    *,
    combine: Callable[[str], Column] = F.sum,
    descending: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add a `running_<measure>` column with the cumulative aggregate of each measure within its group.

    `df` must have one row per group and non-null `order` value, and `bucket` must be non-decreasing in `order`.
    `combine` is an associative aggregate such as sum or min. The result is null if there are no values to aggregate.
    """
    sort_order = desc_nulls_first if descending else asc_nulls_first
    bucketed = df.withColumn("_band", bucket)

    # Seed each bucket with an offset row that has a null order value and holds the aggregate of all preceding buckets.
    preceding_buckets = (
        Window.partitionBy(*by)
        .orderBy(sort_order("_band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        bucketed.groupBy(*by, "_band")
        .agg(*(combine(measure).alias(measure) for measure in measures))
        .withColumns(
            {measure: combine(measure).over(preceding_buckets) for measure in measures}
        )
    )
    running_window = (
        Window.partitionBy("_band", *by)
        .orderBy(sort_order(order))
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        union_all(bucketed, bucket_offsets)
        .withColumns(
            {
                f"running_{measure}": combine(measure).over(running_window)
                for measure in measures
            }
        )
        .filter(all_not_null(order))
        .drop("_band")
    )


def rank_descending(
    df: DataFrame, by: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`: 1 plus the number of rows in the group with a greater `value_col`, which must be non-null."""
    value_counts = df.groupBy(*by, value_col).count()
    greater_counts = running(
        value_counts,
        by,
        value_col,
        log_bucket(value_col),
        ["count"],
        descending=True,
        inclusive=False,
    )
    ranks = greater_counts.select(
        *by, value_col, (null_to_zero("running_count") + 1).alias(rank_col)
    )
    return skew_safe_join(df, ranks, [*by, value_col], null_safe=True)


def percentile_position(percent: int) -> PositionFn:
    """Return a function that maps a value count to the nearest-rank percentile position, ceil(count * percent / 100)."""
    return lambda count: call_function("div", count * percent + 99, lit(100))


def compute_order_statistics(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    positions: Mapping[str, PositionFn],
    weight_col: str | None = None,
) -> DataFrame:
    """Return the value at each named position in sorted order, with one row per group that has non-null values.

    Each position function maps the group's value count to a 1-based index. `weight_col` holds optional frequency
    weights. The first pass counts values per bucket; the second sorts only the buckets containing a requested position.
    """
    count_expr = F.sum(weight_col) if weight_col else F.count("*")
    bucketed = df.filter(all_not_null(value_col)).withColumn(
        "_band", log_bucket(value_col)
    )

    group_window = Window.partitionBy(*by)
    histogram = bucketed.groupBy(*by, "_band").agg(count_expr.alias("_size"))
    histogram = histogram.withColumns(
        {
            "_below": F.sum("_size").over(group_window.orderBy("_band")) - col("_size"),
            "_count": F.sum("_size").over(group_window),
        }
    )
    offsets = {
        name: position_fn(col("_count")) - col("_below")
        for name, position_fn in positions.items()
    }
    offset_cols = {
        f"_at_{name}": when(offset.between(1, col("_size")), offset)
        for name, offset in offsets.items()
    }
    target_buckets = (
        histogram.withColumns(offset_cols)
        .filter(coalesce(*offset_cols).isNotNull())
        .select(*by, "_band", *offset_cols)
    )

    candidates = skew_safe_join(
        bucketed,
        materialize_if_large(target_buckets),
        [*by, "_band"],
        "inner",
        null_safe=True,
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*by, "_band").orderBy(value_col)
    )
    return (
        candidates.groupBy(*by, "_band", *offset_cols, value_col)
        .agg(count_expr.alias("_size"))
        .withColumn("_reached", cumulative_count)
        .groupBy(*by)
        .agg(
            *(
                F.min(when(col("_reached") >= col(f"_at_{n}"), col(value_col))).alias(n)
                for n in positions
            )
        )
    )


def compute_medians(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    median_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Compute the exact median of each group, averaging the two middle values when the count is even."""
    middle_positions = {
        "_lower": percentile_position(50),
        "_upper": lambda count: percentile_position(50)(count + 1),
    }
    middle_values = compute_order_statistics(
        df, by, value_col, middle_positions, weight_col
    )
    return middle_values.select(
        *by, ((col("_lower") + col("_upper")) / 2).alias(median_col)
    )


def _aggregate_following(
    points: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    time_col: str,
    combine: Callable[[str], Column],
    strictly_later: bool = False,
) -> DataFrame:
    """For each point, aggregate each measure in `events` over the group's events at or after the point's timestamp.

    Both DataFrames must have at most a few rows per group and timestamp.
    """
    measures = [name for name in events.columns if name not in (*by, time_col)]
    timeline = union_all(
        points.withColumn("_is_step", lit(False)),
        events.withColumn("_is_step", lit(True)),
    )

    # Tie-breaker: in descending time order, an event counts for points with the same timestamp only if it sorts first.
    sort_key = struct(time_col, col("_is_step") != strictly_later)
    timeline = timeline.filter(all_not_null(time_col)).withColumn("_turn", sort_key)
    cumulative = running(
        timeline,
        by,
        "_turn",
        time_band(time_col),
        measures,
        combine=combine,
        descending=True,
    )
    aggregate_cols = (col(f"running_{name}").alias(name) for name in measures)
    return cumulative.filter("NOT _is_step").select(*points.columns, *aggregate_cols)


def add_next_event(
    points: DataFrame,
    events: DataFrame,
    point_time_col: str,
    event_time_col: str,
    by: Sequence[str] = (),
    *,
    strictly_later: bool = False,
) -> DataFrame:
    """Add the columns of the group's first event at or after each point's timestamp, or nulls if there is none.

    Points with a null timestamp are dropped. Both DataFrames must have one row per group and timestamp.
    Use `join_next_event` for rows that may share a timestamp.
    """
    payload = struct(
        event_time_col,
        *(name for name in events.columns if name not in (event_time_col, *by)),
    )
    event_structs = events.select(
        *by, col(event_time_col).alias(point_time_col), payload.alias("event")
    )
    return _aggregate_following(
        points, event_structs, by, point_time_col, F.min, strictly_later
    ).select(*points.columns, "event.*")


def join_next_event(
    df: DataFrame,
    events: DataFrame,
    row_time_col: str,
    event_time_col: str,
    by: Sequence[str] = (),
    *,
    strictly_later: bool = False,
) -> DataFrame:
    """Perform a forward as-of join. `add_next_event` is applied to distinct timestamps, so many rows may share one."""
    # Alias the timestamp so it is shuffled only once; otherwise Spark does not recognise the two uses as identical.
    timestamps = df.select(*by, col(row_time_col).alias("_instant")).distinct()
    next_events = add_next_event(
        timestamps,
        events,
        "_instant",
        event_time_col,
        by,
        strictly_later=strictly_later,
    )
    return skew_safe_join(
        df, next_events.withColumnRenamed("_instant", row_time_col), [*by, row_time_col]
    )


def compute_interval_totals(
    intervals: DataFrame,
    bounds: tuple[str, str],
    df: DataFrame,
    time_col: str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute additive aggregates of `df` over each distinct half-open interval [start, end).

    A null end is unbounded, and an empty interval yields 0. Each total is the difference of two running totals, so
    intervals may overlap or span years. Timestamps are truncated to the bucket start unless the bucket contains a bound.
    """
    intervals = materialize(intervals)
    start_col, end_col = bounds
    signed_bounds = stack(lit(2), start_col, lit(1), end_col, lit(-1)).alias(
        "_at", "_sign"
    )
    boundaries = intervals.select("*", signed_bounds).filter(all_not_null("_at"))

    bucketed = df.filter(all_not_null(time_col)).withColumn(
        "_of_band", time_band(time_col)
    )
    bucketed = flag_matches(
        bucketed,
        boundaries.select(time_band("_at").alias("_of_band")),
        "_of_band",
        "_is_cut",
    )
    time_key = when(col("_is_cut"), col(time_col)).otherwise(
        time_bucket_start("_of_band", TIME_BUCKET_WIDTH)
    )
    partial_sums = bucketed.groupBy(time_key.alias("_at")).agg(
        *alias_columns(**measures)
    )

    suffix_sums = _aggregate_following(
        boundaries.select("_at").distinct(), partial_sums, [], "_at", F.sum
    )
    totals = {name: null_to_zero(F.sum(col(name) * col("_sign"))) for name in measures}
    return (
        skew_safe_join(boundaries, suffix_sums, "_at")
        .groupBy(*intervals.columns)
        .agg(*alias_columns(**totals))
    )
