"""Daily volume metrics for detecting failed and partial loads."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_sub, desc, lag, lit

from crossfoot.functions.columns import alias_columns, all_not_null
from crossfoot.functions.dates import (
    to_calendar_date,
    days_since,
    subtract_period,
    is_since,
)
from crossfoot.functions.numbers import null_to_zero
from crossfoot.policy import LOOKBACK_MONTHS, TREND_DAYS
from crossfoot.primitives.timeline import build_dense_series


def daily_volume_trend(
    df: DataFrame,
    as_of: datetime,
    days: int = TREND_DAYS,
    fill_gaps: bool = False,
    date_column: str = "transaction_date",
    amount_column: str = "incentive_amount",
) -> DataFrame:
    """Compute each recent day's row count, total and change in count from the previous listed day, latest first.

    The first day is partial because the lookback starts at the time of day of `as_of`. Days without rows are
    omitted unless `fill_gaps` is set, which exposes loads that failed entirely.
    """
    daily_totals = (
        df.filter(is_since(date_column, as_of, days=days))
        .groupBy(to_calendar_date(date_column).alias("load_date"))
        .agg(
            *alias_columns(
                record_count=count("*"), total_incentive_amount=F.sum(amount_column)
            )
        )
    )
    if fill_gaps:
        date_spine = df.sparkSession.range(days + 1)
        date_spine = date_spine.select(
            date_sub(lit(as_of.date()), col("id").cast("int")).alias("load_date")
        )
        daily_totals = daily_totals.join(date_spine, "load_date", "full").withColumn(
            "record_count", null_to_zero("record_count")
        )
    # An unpartitioned window is safe here because there is only one row per day.
    return (
        daily_totals.withColumn(
            "prev_day_count", lag("record_count").over(Window.orderBy("load_date"))
        )
        .withColumn("day_over_day_change", col("record_count") - col("prev_day_count"))
        .orderBy(desc("load_date"))
    )


def compute_program_daily_counts(
    ledger: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute `record_count` for every program in the ledger and every `txn_date` in the range, filling gaps with 0."""
    series = build_dense_series(
        ledger.filter(all_not_null("program_code")),
        ["program_code"],
        days_since(start_date, "transaction_date"),
        (end_date - start_date).days + 1,
        {"record_count": count("*")},
    )
    return series.select(
        "program_code",
        date_add(lit(start_date), "tick").alias("txn_date"),
        "record_count",
    )


def volume_drop_alerts(
    ledger: DataFrame,
    as_of: datetime,
    months: int = LOOKBACK_MONTHS,
    weeks: int = 4,
    drop_threshold: float = 0.5,
) -> DataFrame:
    """Flag each program's recent days with volume below `drop_threshold` times the same weekday's mean over prior weeks."""
    start_date = subtract_period(as_of, months=months).date() + timedelta(days=1)
    daily_counts = compute_program_daily_counts(
        ledger, start_date - timedelta(weeks=weeks), as_of.date()
    )
    window = Window.partitionBy("program_code").orderBy("txn_date")
    record_count = col("record_count")
    return (
        daily_counts.withColumns(
            {
                "day_over_day_change": record_count - lag(record_count).over(window),
                "expected_count": sum(
                    lag(record_count, 7 * week).over(window)
                    for week in range(1, weeks + 1)
                )
                / weeks,
            }
        )
        .withColumn("is_drop", record_count < drop_threshold * col("expected_count"))
        .filter(col("txn_date") >= start_date)
    )
