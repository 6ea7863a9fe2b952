"""Jobs that reconcile the lake with the reporting table each day and maintain the audit trail."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from crossfoot.clock import now
from crossfoot.functions.columns import alias_columns
from crossfoot.operators.reconciliation import (
    recon_breaks,
    reconcile_history,
    recon_phantoms,
    recon_summary,
)
from crossfoot.policy import DEFAULT_DAILY_CONFIG, DailyJobConfig
from crossfoot.primitives.rows import union_with_label
from crossfoot.sources.audit_log import append_run, read_audit_log
from crossfoot.sources.files import join_path
from crossfoot.sources.history import DayRange, replace_days
from crossfoot.sources.reports import write_reports
from crossfoot.sources.scratch import new_scratch_path
from crossfoot.sources.tables import Tables

AUDIT_LOG = "recon_audit_log"
AUDIT_HISTORY = "recon_audit_history"


def daily_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
    run_id: str | None = None,
    rules: DailyJobConfig = DEFAULT_DAILY_CONFIG,
) -> DataFrame:
    """Reconcile one day: write the summary, breaks and phantoms, append to the audit log, and return finding counts.

    The append is idempotent per `run_id`: retries with the same id produce a single audit log entry.
    """
    as_of = as_of or now()
    output_dir = output_dir or new_scratch_path(spark, "reconciliation")
    tables = Tables(spark, data_dir)
    run_date = as_of.date()
    recon_inputs = (tables.lake, tables.reporting)
    reports = {
        "recon_summary": recon_summary(
            *recon_inputs, run_date, null_safe=rules.null_safe
        ),
        "recon_breaks": recon_breaks(
            *recon_inputs, run_date, null_safe=rules.null_safe
        ),
        "recon_phantoms": recon_phantoms(*recon_inputs, run_date),
    }
    summary, breaks, phantoms = write_reports(reports, output_dir).values()
    log_path = join_path(output_dir, AUDIT_LOG)
    append_run(summary, log_path, run_date, run_id)

    findings = {
        "summary": summary.select(*alias_columns(finding="reconciliation_status")),
        "breaks": breaks.select(*alias_columns(finding="break_type")),
        "phantoms": phantoms.select(*alias_columns(finding="issue_type")),
        "audit": read_audit_log(spark, log_path).select(
            *alias_columns(finding="reconciliation_status")
        ),
    }
    return (
        union_with_label("report", findings)
        .groupBy("report", "finding")
        .agg(count("*").alias("row_count"))
    )


def append_audit_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append one day's summary to the audit log without computing the breaks report, and return the full log."""
    as_of = as_of or now()
    path = join_path(output_dir or new_scratch_path(spark, "audit"), AUDIT_LOG)
    tables = Tables(spark, data_dir)
    run_date = as_of.date()
    append_run(
        recon_summary(tables.lake, tables.reporting, run_date), path, run_date, run_id
    )
    return read_audit_log(spark, path)


def backfill_audit_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Rebuild the null-safe audit history for a date range, overwriting only those days, and return the full history.

    The range defaults to all days up to and including the `as_of` date.
    """
    as_of = as_of or now()
    path = join_path(output_dir or new_scratch_path(spark, "audit"), AUDIT_HISTORY)
    tables = Tables(spark, data_dir)
    date_range = DayRange(first_day, last_day or as_of.date())
    return replace_days(
        reconcile_history(tables.lake, tables.reporting, date_range),
        path,
        "run_date",
        date_range,
    )
