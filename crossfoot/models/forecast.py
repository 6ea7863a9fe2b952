"""Forecast daily volume per program to distinguish failed loads from normal dips such as weekends.

Expected volume is a program's base rate times a seasonal index shared by all programs: a day-of-week factor,
a month-end factor and a growth trend. Pooling the index gives small programs the benefit of large programs'
data, and estimating it with medians makes it robust to past load failures.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    dayofweek,
    exp,
    explode,
    greatest,
    last_day,
    least,
    lit,
    ln,
    median,
    percentile,
    sequence,
    try_divide,
    when,
)

from crossfoot.functions.columns import alias_columns, all_not_null
from crossfoot.functions.dates import calendar_days, days_since
from crossfoot.functions.numbers import null_to_zero
from crossfoot.primitives.joins import add_totals
from crossfoot.primitives.rows import union_all
from crossfoot.sources.scratch import materialize

# Number of days at the end of a month when claim volume spikes ahead of the close.
_MONTH_END_DAYS = 3

# Faster change indicates a one-off level shift rather than growth, and is not extrapolated.
_MAX_DAILY_GROWTH = 0.02

# Cap the trend so that extrapolating a decline back to a mistyped date centuries ago cannot overflow the index.
_MAX_TREND = 50.0

# Radius of the rolling window used to estimate each day's level.
_WINDOW_RADIUS_DAYS = 14

# A load counts as failed if it has under half the expected rows and the expected count is large enough to rule out noise.
_FAILED_SHARE, _FAILED_MIN_ROWS = 0.5, 20


def forecast_daily_volume(
    ledger: DataFrame, start_date: date, end_date: date, half_life_days: float = 14.0
) -> DataFrame:
    """Return actual and expected daily row counts per known program from `start_date` to `end_date`, inclusive.

    The model is fitted on all earlier days. Days are weighted equally for the seasonal index. For a program's
    base rate, weights decay exponentially with a half-life of `half_life_days`.
    """
    day_offset = col("tick")
    record_count = col("record_count")
    horizon = (end_date - start_date).days
    txn_date = date_add(lit(start_date), day_offset).alias("txn_date")
    valid_df = ledger.filter(all_not_null("program_code", "transaction_date"))
    daily_counts = valid_df.groupBy(
        "program_code", days_since(start_date, "transaction_date").alias("tick")
    )
    daily_counts = materialize(daily_counts.agg(count("*").alias("record_count")))
    history = daily_counts.filter(day_offset < 0)
    forecast_offsets = explode(sequence(lit(0), lit(horizon))).alias("tick")

    # Train on an empty day only if there is data shortly before it from which to estimate its expected volume.
    padded_days = (
        history.select("tick")
        .distinct()
        .select(
            explode(sequence(day_offset, day_offset + _WINDOW_RADIUS_DAYS)).alias(
                "tick"
            )
        )
    )
    by_day = union_all(
        history, padded_days, ledger.sparkSession.range(1).select(forecast_offsets)
    ).groupBy("tick")
    seasonality = _compute_seasonal_index(
        by_day.agg(
            txn_date,
            when(day_offset < 0, null_to_zero(F.sum(record_count))).alias("total"),
        )
    )
    seasonality = materialize(
        seasonality.withColumn(
            "weight", when(col("is_sound"), F.pow(2.0, day_offset / half_life_days))
        )
    )

    weighted_counts = (
        history.join(seasonality, "tick")
        .groupBy("program_code")
        .agg(F.sum(col("weight") * record_count).alias("rows"))
    )
    rates = add_totals(
        weighted_counts,
        seasonality.agg(F.sum(col("weight") * col("index")).alias("due")),
    )
    return (
        rates.select(
            "program_code",
            null_to_zero(try_divide("rows", "due")).alias("rate"),
            forecast_offsets,
        )
        .join(seasonality, "tick")
        .join(daily_counts, ["program_code", "tick"], "left")
        .select(
            "program_code",
            txn_date,
            *alias_columns(
                record_count=null_to_zero(record_count),
                expected_count=col("rate") * col("index"),
            ),
        )
    )


def _compute_seasonal_index(daily_totals: DataFrame) -> DataFrame:
    """Compute each day's seasonal `index` and successful-load flag `is_sound` from its `total` (null if unknown)."""
    ordered_window = Window.orderBy("tick")
    global_window = Window.partitionBy()
    days_to_month_end = least(
        calendar_days("txn_date", last_day("txn_date")), lit(_MONTH_END_DAYS)
    )
    log_total, level, weekly, monthly = (
        col(name) for name in ("size", "level", "weekly", "monthly")
    )
    mid_month_residual = when(days_to_month_end == _MONTH_END_DAYS, log_total - level)
    deseasonalized = log_total - weekly - monthly
    expected_total = exp(level + weekly + monthly)
    is_failed_load = (expected_total >= _FAILED_MIN_ROWS) & (
        col("total") < _FAILED_SHARE * expected_total
    )
    clamped_growth = greatest(
        least("growth", lit(_MAX_DAILY_GROWTH)), lit(-_MAX_DAILY_GROWTH)
    )
    return (
        daily_totals.withColumn("size", ln("total"))
        .withColumn(
            "level",
            percentile(log_total, 0.5).over(
                ordered_window.rangeBetween(
                    -_WINDOW_RADIUS_DAYS, _WINDOW_RADIUS_DAYS - 1
                )
            ),
        )
        .withColumn(
            "weekly",
            null_to_zero(
                median(mid_month_residual).over(
                    Window.partitionBy(dayofweek("txn_date"))
                )
            ),
        )
        .withColumn(
            "monthly",
            null_to_zero(
                median(log_total - level - weekly).over(
                    Window.partitionBy(days_to_month_end)
                )
            ),
        )
        .withColumn(
            "growth",
            (
                deseasonalized
                - F.max(deseasonalized).over(ordered_window.rangeBetween(-28, -28))
            )
            / 28,
        )
        .withColumn("growth", null_to_zero(median("growth").over(global_window)))
        .withColumn(
            "index",
            exp(
                weekly + monthly + least(clamped_growth * col("tick"), lit(_MAX_TREND))
            ),
        )
        .select(
            "tick", "index", (all_not_null("total") & ~is_failed_load).alias("is_sound")
        )
    )
