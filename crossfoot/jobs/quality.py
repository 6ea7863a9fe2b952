"""Data-quality jobs: daily checks, history backfill, quarantine and deduplication."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from crossfoot.clock import now
from crossfoot.functions.columns import first_matching_label, alias_columns
from crossfoot.functions.dates import is_since
from crossfoot.functions.numbers import null_to_zero
from crossfoot.operators import quality
from crossfoot.operators.duplicates import deduplicate, dropped_duplicates
from crossfoot.operators.outliers import (
    compute_amount_baseline,
    find_outliers_against_baseline,
)
from crossfoot.operators.volume import daily_volume_trend
from crossfoot.policy import (
    CRITICAL_FIELDS,
    LOOKBACK_MONTHS,
    RECENT_DAYS,
    DEFAULT_DAILY_CONFIG,
    TREND_DAYS,
    DailyJobConfig,
)
from crossfoot.primitives.joins import add_totals
from crossfoot.primitives.rows import union_with_label
from crossfoot.sources.files import join_path
from crossfoot.sources.history import DayRange, replace_days
from crossfoot.sources.reports import (
    write_report,
    write_reports,
    write_partitioned_report,
)
from crossfoot.sources.scratch import new_scratch_path, materialize_if_large
from crossfoot.sources.tables import Tables


def daily_quality_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
    rules: DailyJobConfig = DEFAULT_DAILY_CONFIG,
) -> DataFrame:
    """Run the six daily data-quality checks, write the findings of each, and return a scorecard.

    Five of the checks only need recent rows, so the ledger is filtered once and the result is reused.
    """
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    trend_df = materialize_if_large(
        tables.ledger_since(as_of, days=TREND_DAYS).drop("settlement_date")
    )
    recent_df = trend_df.filter(is_since("transaction_date", as_of, days=RECENT_DAYS))
    baseline = compute_amount_baseline(
        tables.ledger_since(as_of, months=LOOKBACK_MONTHS)
    )
    reports = {
        "null_check": quality.null_check(trend_df, as_of),
        "duplicate_keys": quality.duplicate_keys(tables.ledger),
        "orphan_records": quality.orphan_records(trend_df, tables.partners, as_of),
        "group_outliers": find_outliers_against_baseline(
            recent_df, baseline, threshold=rules.z_threshold
        ),
        "status_distribution": quality.status_distribution(trend_df, as_of),
        "daily_volume_trend": daily_volume_trend(
            trend_df, as_of, fill_gaps=rules.fill_gaps
        ),
    }
    written = write_reports(
        reports, output_dir or new_scratch_path(spark, "quality_checks")
    )

    def score_aggregate_report(
        name: str, count_col: str, findings: Column
    ) -> DataFrame:
        return written[name].agg(
            *alias_columns(
                rows_checked=null_to_zero(F.sum(count_col)),
                findings=null_to_zero(findings),
            )
        )

    def score_detail_report(name: str, checked_df: DataFrame) -> DataFrame:
        findings = written[name].agg(count("*").alias("findings"))
        return add_totals(checked_df.agg(count("*").alias("rows_checked")), findings)

    total_nulls = F.sum(
        sum(col(null_count_col) for null_count_col in CRITICAL_FIELDS.values())
    )
    scorecard = {
        "nulls": score_aggregate_report("null_check", "total_records", total_nulls),
        "duplicates": score_detail_report("duplicate_keys", tables.ledger),
        "orphans": score_detail_report("orphan_records", recent_df),
        "outliers": score_detail_report("group_outliers", recent_df),
        "statuses": score_aggregate_report(
            "status_distribution", "record_count", count("*")
        ),
        "volume": score_aggregate_report(
            "daily_volume_trend",
            "record_count",
            count_if(col("day_over_day_change") < 0),
        ),
    }
    return union_with_label("check_name", scorecard)


def quality_history_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill the daily history of the null, duplicate and orphan checks. A rerun overwrites only its date range."""
    tables = Tables(spark, data_dir)
    date_range = DayRange(first_day, last_day)
    ledger = (
        tables.ledger_since(datetime.combine(first_day, time.min))
        if first_day
        else tables.ledger
    )
    history = quality.quality_history(
        ledger.filter(date_range.contains("transaction_date")), tables.partners
    )
    path = join_path(
        output_dir or new_scratch_path(spark, "quality_history"), "quality_history"
    )
    return replace_days(history, path, "txn_date", date_range)


def transaction_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every transaction, write the clean and quarantined rows, and return the latter with failure reasons.

    The two outputs are the `verdict=clean` and `verdict=quarantined` partitions of `validated_transactions`.
    A single write overwrites both, so the ledger is validated once and both always come from the same run.
    """
    tables = Tables(spark, data_dir)
    validated = quality.validate_transactions(
        tables.ledger, tables.partners, tables.programs
    )
    labeled = validated.withColumn(
        "verdict", first_matching_label({"clean": col("reasons") == ""}, "quarantined")
    )
    output_dir = output_dir or new_scratch_path(spark, "quarantine")
    return write_partitioned_report(
        labeled,
        output_dir,
        "validated_transactions",
        "verdict",
        ("clean", "quarantined"),
    )["quarantined"]


def transaction_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the ledger, keeping each transaction's row furthest along in settlement, and write dropped rows separately."""
    output_dir = output_dir or new_scratch_path(spark, "dedup")
    ledger = Tables(spark, data_dir).ledger
    deduplicated = write_report(
        deduplicate(ledger), output_dir, "deduplicated_transactions"
    )
    write_report(
        dropped_duplicates(ledger, deduplicated), output_dir, "dropped_duplicates"
    )
    return deduplicated
