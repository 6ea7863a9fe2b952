"""SLA compliance metrics for support cases. Open cases are evaluated on their elapsed hours so far."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    try_add,
    unix_date,
    when,
)

from crossfoot.functions.columns import (
    first_matching_label,
    alias_columns,
    all_not_null,
    nan_to_null,
)
from crossfoot.functions.dates import (
    HOUR,
    subtract_period,
    time_bucket_start,
    time_bucket,
    week_start,
)
from crossfoot.functions.numbers import percentage, rounded_mean
from crossfoot.functions.rules import breaches_sla, sla_limit_hours
from crossfoot.functions.tallies import count_rows
from crossfoot.policy import LOOKBACK_MONTHS, SLA_LIMIT_HOURS
from crossfoot.primitives.joins import equijoin
from crossfoot.primitives.ordered import compute_order_statistics, percentile_position
from crossfoot.primitives.timeline import sessionize, compute_backlog_series
from crossfoot.sources.scratch import materialize_if_large

SLA_BREACH = "SLA_BREACH"
WITHIN_SLA = "WITHIN_SLA"


def classify_sla(
    cases: DataFrame, limits: Mapping[str, int] = SLA_LIMIT_HOURS
) -> DataFrame:
    """Add `sla_threshold` (in hours) and `sla_status`. A case with no threshold or no resolution hours is not a breach."""
    is_breach = nan_to_null(cases, "resolution_hours") > col("sla_threshold")
    with_threshold = cases.withColumn("sla_threshold", sla_limit_hours(limits))
    return with_threshold.withColumn(
        "sla_status", first_matching_label({SLA_BREACH: is_breach}, WITHIN_SLA)
    )


def compute_breach_rates(
    classified_cases: DataFrame, *by: str, **extra_aggs: Column
) -> DataFrame:
    """Compute `total`, `breaches` and `breach_pct` per group of classified cases, plus any `extra_aggs`."""
    case_count = count_rows(classified_cases)
    breach_count = count_rows(classified_cases, col("sla_status") == SLA_BREACH)
    breach_pct = percentage(breach_count, case_count, 1, to_even=True)
    return classified_cases.groupBy(*by).agg(
        *alias_columns(
            total=case_count, breaches=breach_count, breach_pct=breach_pct, **extra_aggs
        )
    )


def sla_overview(classified_cases: DataFrame) -> DataFrame:
    """Return a single row with the case count, breach count and breach percentage."""
    return compute_breach_rates(classified_cases).toDF(
        "total_cases", "sla_breaches", "breach_pct"
    )


def sla_by_priority(classified_cases: DataFrame) -> DataFrame:
    """Compute the breach rate and mean resolution hours per priority."""
    mean_hours = rounded_mean(classified_cases, "resolution_hours", 1)
    return compute_breach_rates(
        classified_cases.filter(all_not_null("priority")),
        "priority",
        avg_res_hours=mean_hours,
    ).orderBy("priority")


def sla_by_team(classified_cases: DataFrame) -> DataFrame:
    """Compute the breach rate per team, highest first."""
    return compute_breach_rates(
        classified_cases.filter(all_not_null("assigned_team")), "assigned_team"
    ).orderBy(desc("breach_pct"))


def sla_weekly_trend(
    cases: DataFrame, limits: Mapping[str, int] = SLA_LIMIT_HOURS
) -> DataFrame:
    """Compute breaches, exact median and p90 resolution hours, and the rolling four-week breach rate per team and week."""
    group_keys = ["assigned_team", "week_start"]
    counts_by_hours = materialize_if_large(
        cases.filter(all_not_null("assigned_team", "created_date"))
        .groupBy(
            "assigned_team",
            week_start("created_date").alias("week_start"),
            "resolution_hours",
        )
        .agg(*alias_columns(total=count("*"), breaches=count_if(breaches_sla(limits))))
    )
    weekly_counts = counts_by_hours.groupBy(*group_keys).agg(
        *alias_columns(total=F.sum("total"), breaches=F.sum("breaches"))
    )
    positions = {
        "median_hours": percentile_position(50),
        "p90_hours": percentile_position(90),
    }
    percentiles = compute_order_statistics(
        counts_by_hours, group_keys, "resolution_hours", positions, "total"
    )
    four_week_window = (
        Window.partitionBy("assigned_team")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    return equijoin(weekly_counts, percentiles, group_keys).withColumn(
        "breach_pct_4w",
        100.0
        * F.sum("breaches").over(four_week_window)
        / F.sum("total").over(four_week_window),
    )


def compute_hourly_backlog(
    cases: DataFrame,
    as_of: datetime,
    months: int = LOOKBACK_MONTHS,
    limits: Mapping[str, int] = SLA_LIMIT_HOURS,
) -> DataFrame:
    """Count each team's open and overdue cases at the start of every hour in the lookback period."""
    first_bucket = -((datetime.min - subtract_period(as_of, months=months)) // HOUR)
    num_buckets = (as_of - datetime.min) // HOUR - first_bucket + 1

    created_bucket = time_bucket("created_date", HOUR)
    floor_offset = created_bucket - first_bucket
    ceil_offset = floor_offset + (
        col("created_date") > time_bucket_start(created_bucket, HOUR)
    ).cast("int")
    case_intervals = cases.filter(
        all_not_null("assigned_team", "created_date") & (col("resolution_hours") > 0)
    ).withColumns(
        {
            "opens": ceil_offset,
            "falls_due": floor_offset + sla_limit_hours(limits) + 1,
            "closes": try_add(ceil_offset, "resolution_hours"),
        }
    )
    return compute_backlog_series(
        case_intervals, ["assigned_team"], num_buckets, {"cases": count("*")}
    ).select(
        "assigned_team",
        time_bucket_start(col("tick") + first_bucket, HOUR).alias("at_hour"),
        "open_cases",
        "overdue_cases",
    )


def repeat_case_episodes(
    cases: DataFrame,
    gap: timedelta = timedelta(days=7),
    limits: Mapping[str, int] = SLA_LIMIT_HOURS,
) -> DataFrame:
    """Find recurring issues: two or more cases with the same customer and type, each created within `gap` of the previous one."""
    session_keys = ["customer_id", "case_type"]
    valid_cases = cases.filter(all_not_null("case_id", *session_keys, "created_date"))
    return (
        sessionize(valid_cases, session_keys, "created_date", gap)
        .groupBy(*session_keys, *alias_columns(first_created="run_start"))
        .agg(
            *alias_columns(
                last_created=F.max("created_date"),
                case_count=count_distinct("case_id"),
                team_count=count_distinct("assigned_team"),
                breached_cases=count_distinct(
                    when(breaches_sla(limits), col("case_id"))
                ),
            )
        )
        .filter("case_count > 1")
    )
