"""Upstream feed monitoring: load latency, reliability, completeness and outage impact."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    mode,
    struct,
    trim,
    upper,
    when,
)

from crossfoot.functions.columns import (
    first_matching_label,
    alias_columns,
    all_not_null,
)
from crossfoot.functions.dates import (
    clock_minutes,
    to_calendar_date,
    timestamp_ntz_lit,
    is_since,
    week_start,
)
from crossfoot.functions.numbers import cast_money, null_to_zero
from crossfoot.functions.rules import has_status, is_late_settlement
from crossfoot.policy import (
    BOOKING_KEY,
    FINANCIAL_FEEDS,
    INCENTIVE_FEED,
    LOOKBACK_MONTHS,
    SETTLEMENT_THRESHOLD_DAYS,
)
from crossfoot.primitives.joins import equijoin
from crossfoot.primitives.ordered import (
    compute_interval_totals,
    join_next_event,
    add_next_event,
    compute_order_statistics,
    percentile_position,
)
from crossfoot.primitives.rows import sort_small_result, union_all
from crossfoot.sources.scratch import materialize_if_large


def _delay_minutes() -> Column:
    return clock_minutes("expected_load_time", "load_timestamp")


def _filter_load_attempts(load_log: DataFrame, status: str, *feeds: str) -> DataFrame:
    return load_log.filter(
        col("source_system").isin(*feeds)
        & has_status(status)
        & all_not_null("load_timestamp")
    )


def load_delay_trace(
    load_log: DataFrame,
    as_of: datetime,
    sources: Sequence[str] = FINANCIAL_FEEDS,
    days: int = 7,
) -> DataFrame:
    """Return recent loads with their delay in minutes, latest first. Early loads have a negative delay."""
    recent_loads = load_log.filter(
        col("source_system").isin(*sources)
        & is_since("load_timestamp", as_of, days=days)
    )
    load_delays = recent_loads.select(
        "load_id",
        "source_system",
        "load_timestamp",
        "record_count",
        *alias_columns(load_status="status", load_delay_minutes=_delay_minutes()),
    )
    return sort_small_result(load_delays, desc("load_timestamp"))


def load_count_control(
    load_log: DataFrame, lake: DataFrame, feed: str = INCENTIVE_FEED
) -> DataFrame:
    """Reconcile the daily record counts of successful loads against the row counts in the lake.

    Only days within the log's date range are included. Duplicate log entries are counted once.
    """
    successful_loads = _filter_load_attempts(load_log, "SUCCESS", feed).distinct()
    combined = union_all(
        successful_loads.select(
            *alias_columns(
                load_date=to_calendar_date("load_timestamp"),
                claimed="record_count",
                logged=lit(True),
            )
        ),
        lake.select("load_date", lit(False).alias("logged")),
    )
    daily_counts = combined.groupBy("load_date").agg(
        *alias_columns(
            load_count=count_if("logged"),
            logged_records=null_to_zero(F.sum("claimed")),
            lake_records=count_if(~col("logged")),
        )
    )
    # An unpartitioned window is safe here because the input has only one row per day.
    logged_date = when(col("load_count") > 0, col("load_date"))
    global_window = Window.partitionBy()
    in_log_range = col("load_date").between(
        F.min(logged_date).over(global_window), F.max(logged_date).over(global_window)
    )
    count_variance = col("logged_records") - col("lake_records")
    return (
        daily_counts.withColumn("in_log", in_log_range)
        .filter("in_log")
        .select(
            *daily_counts.columns,
            *alias_columns(
                count_variance=count_variance,
                control_status=first_matching_label(
                    {"MATCHED": count_variance == 0}, "VARIANCE"
                ),
            ),
        )
    )


def transaction_load_wait(
    ledger: DataFrame,
    load_log: DataFrame,
    as_of: datetime,
    feed: str = INCENTIVE_FEED,
    months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Join each recent transaction to the feed's next successful load and compute the wait in minutes."""
    recent_transactions = ledger.filter(
        is_since("transaction_date", as_of, months=months)
    ).select(*BOOKING_KEY)
    loads = _filter_load_attempts(load_log, "SUCCESS", feed).filter(
        is_since("load_timestamp", as_of, months=months)
    )
    loads = loads.groupBy("load_timestamp").agg(F.min("load_id").alias("load_id"))
    return join_next_event(
        recent_transactions, loads, "transaction_date", "load_timestamp"
    ).select(
        *BOOKING_KEY,
        "load_id",
        "load_timestamp",
        clock_minutes("transaction_date", "load_timestamp").alias("wait_minutes"),
    )


def get_first_failure_time(
    load_log: DataFrame, feeds: Sequence[str] = FINANCIAL_FEEDS
) -> datetime | None:
    """Return the timestamp of the earliest failed load across the feeds, or None if no load failed."""
    return (
        _filter_load_attempts(load_log, "FAILED", *feeds)
        .agg(F.min("load_timestamp"))
        .toArrow()[0][0]
        .as_py()
    )


def find_load_outages(
    load_log: DataFrame, feeds: Sequence[str] = FINANCIAL_FEEDS
) -> DataFrame:
    """Return each feed's outages, from first failure to next success. Ongoing outages have a null `outage_end`."""
    failures = (
        _filter_load_attempts(load_log, "FAILED", *feeds)
        .groupBy("source_system", "load_timestamp")
        .count()
    )
    successes = _filter_load_attempts(load_log, "SUCCESS", *feeds).select(
        "source_system", *alias_columns(outage_end="load_timestamp")
    )
    failures_with_recovery = add_next_event(
        failures,
        successes.distinct(),
        "load_timestamp",
        "outage_end",
        ["source_system"],
        strictly_later=True,
    )
    return (
        failures_with_recovery.groupBy("source_system", "outage_end")
        .agg(
            *alias_columns(
                outage_start=F.min("load_timestamp"), failed_attempts=F.sum("count")
            )
        )
        .select("source_system", "outage_start", "outage_end", "failed_attempts")
    )


def load_outage_impact(
    load_log: DataFrame,
    ledger: DataFrame,
    feeds: Sequence[str] = FINANCIAL_FEEDS,
    threshold_days: int = SETTLEMENT_THRESHOLD_DAYS,
) -> DataFrame:
    """Return the count, total amount and late-settlement count of the transactions booked during each outage."""
    measures = {
        "transaction_count": count("*"),
        "total_incentive": F.sum("incentive_amount"),
        "breach_count": count_if(is_late_settlement(threshold_days)),
    }
    outages = find_load_outages(load_log, feeds)
    impact = compute_interval_totals(
        outages, ("outage_start", "outage_end"), ledger, "transaction_date", measures
    )
    return impact.withColumn("total_incentive", cast_money("total_incentive"))


def unrecovered_loads(load_log: DataFrame, as_of: datetime) -> DataFrame:
    """Return loads with no successful attempt by `as_of`, with their last attempt and minutes overdue.

    Attempts are grouped by `load_id` alone because the feed name may be missing or misspelled. The most frequent
    name is reported, with ties going to the lowest value. SUCCESS is matched ignoring case and surrounding spaces,
    since re-requesting a delivered load would duplicate its rows. An attempt with a null timestamp is still running
    and is treated as the latest.
    """
    attempted_at = col("load_timestamp")
    is_running = col("load_timestamp").isNull()
    return (
        load_log.filter(
            all_not_null("load_id")
            & (is_running | (attempted_at <= timestamp_ntz_lit(as_of)))
        )
        .groupBy("load_id")
        .agg(
            *alias_columns(
                source_system=mode("source_system", deterministic=True),
                successes=count_if(upper(trim("status")) == "SUCCESS"),
                attempt_count=count("*"),
                last_attempt_at=F.max(attempted_at),
                last_status=F.max(struct(is_running, attempted_at, "status"))["status"],
                expected_load_time=F.min("expected_load_time"),
            )
        )
        .filter("successes = 0")
        .select(
            "source_system",
            "load_id",
            "attempt_count",
            "last_attempt_at",
            "last_status",
            "expected_load_time",
        )
        .withColumn(
            "overdue_minutes",
            clock_minutes("expected_load_time", timestamp_ntz_lit(as_of)),
        )
    )


def feed_reliability(load_log: DataFrame) -> DataFrame:
    """Summarize attempts, failures, records loaded and exact delay percentiles of successful loads by feed and week."""
    group_keys = ["source_system", "week_start"]
    attempts = load_log.filter(all_not_null("load_timestamp")).withColumn(
        "week_start", week_start("load_timestamp")
    )
    volumes = attempts.groupBy(*group_keys).agg(
        *alias_columns(
            attempt_count=count("*"),
            load_count=count_distinct("load_id"),
            failed_count=count_if(has_status("FAILED")),
            records_loaded=null_to_zero(
                F.sum(when(has_status("SUCCESS"), col("record_count")))
            ),
        )
    )
    delay_counts = materialize_if_large(
        attempts.filter(has_status("SUCCESS"))
        .groupBy(*group_keys, _delay_minutes().alias("delay"))
        .count()
    )
    positions = {
        "median_delay": percentile_position(50),
        "p95_delay": percentile_position(95),
        "max_delay": percentile_position(100),
    }
    return equijoin(
        volumes,
        compute_order_statistics(delay_counts, group_keys, "delay", positions, "count"),
        group_keys,
        null_safe=True,
    )
