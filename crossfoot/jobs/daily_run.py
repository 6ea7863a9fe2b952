"""Resumable orchestration of the five daily jobs with a shared `as_of` timestamp."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from crossfoot.clock import now
from crossfoot.functions.columns import alias_columns
from crossfoot.jobs.extract import bi_extract
from crossfoot.jobs.quality import daily_quality_checks
from crossfoot.jobs.reconciliation import daily_reconciliation
from crossfoot.jobs.root_cause import root_cause_investigation
from crossfoot.jobs.support import support_report
from crossfoot.policy import DEFAULT_DAILY_CONFIG, DailyJobConfig
from crossfoot.primitives.rows import union_all
from crossfoot.sources.files import Location, join_path
from crossfoot.sources.scratch import new_scratch_path

# Jobs in execution order, each with the output tables included in the run summary.
JOB_OUTPUTS = {
    "root_cause_investigation": (
        "settlement_lag_breaches",
        "settlement_lag_by_program",
        "eligibility_check",
        "load_delay_trace",
    ),
    "daily_quality_checks": (
        "null_check",
        "duplicate_keys",
        "orphan_records",
        "group_outliers",
        "status_distribution",
        "daily_volume_trend",
    ),
    "daily_reconciliation": (
        "recon_summary",
        "recon_breaks",
        "recon_phantoms",
        "recon_audit_log",
    ),
    "support_report": ("support_report",),
    "bi_extract": ("bi_extract",),
}


def run_daily_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: datetime,
    stop_after: str | None = None,
    rules: DailyJobConfig = DEFAULT_DAILY_CONFIG,
) -> list[str]:
    """Run the jobs not yet completed for `as_of` and `rules`, through `stop_after` if given, and return their names.

    A job's completion marker in `run_log` is invalidated before it writes anything and set only after all writes
    finish, so partial output is never treated as complete, even for the previous run. The audit run id is derived
    from `as_of`, so rerunning the reconciliation does not duplicate its audit entry.
    """
    if stop_after is not None and stop_after not in JOB_OUTPUTS:
        raise ValueError(f"There is no daily job named {stop_after!r}")
    jobs = {
        "root_cause_investigation": partial(root_cause_investigation, rules=rules),
        "daily_quality_checks": partial(daily_quality_checks, rules=rules),
        "daily_reconciliation": partial(
            daily_reconciliation, run_id=f"daily-{as_of:%H%M%S%f}", rules=rules
        ),
        "support_report": partial(support_report, rules=rules),
        "bi_extract": bi_extract,
    }
    run_log = Location(spark, output_dir) / "run_log"
    finished_status = f"finished as of {as_of} under {rules}\n"
    executed_jobs = []
    for name, job in jobs.items():
        marker = run_log / name
        if not (marker.exists() and marker.read_text() == finished_status):
            marker.write_text(f"started as of {as_of}\n")
            job(spark, data_dir, output_dir, as_of)
            marker.write_text(finished_status)
            executed_jobs.append(name)
        if name == stop_after:
            break
    return executed_jobs


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
    rules: DailyJobConfig = DEFAULT_DAILY_CONFIG,
) -> DataFrame:
    """Run the five daily jobs with a shared `as_of`, skipping completed ones, and return each output's row count."""
    as_of = as_of or now()
    output_dir = output_dir or new_scratch_path(spark, "daily_run")
    run_daily_jobs(spark, data_dir, output_dir, as_of, rules=rules)

    def count_output_rows(job: str, output: str) -> DataFrame:
        # Counting reads no columns, so a placeholder schema avoids opening a file for schema inference.
        output_df = spark.read.schema("unread int").parquet(
            join_path(output_dir, output)
        )
        label_cols = alias_columns(
            job=lit(job), output=lit(output), run_date=lit(as_of.date())
        )
        return output_df.agg(*label_cols, count("*").alias("row_count"))

    return union_all(
        *(
            count_output_rows(job, output)
            for job, outputs in JOB_OUTPUTS.items()
            for output in outputs
        )
    )
