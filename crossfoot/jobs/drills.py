"""Operational drills for the procedures that modify stored tables: reruns, resumed runs and incremental updates.

Each drill runs one such procedure on the full input in an empty scratch directory and returns the final stored
state. Use them to validate a new cluster or file system before running against production tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crossfoot.clock import now
from crossfoot.functions.dates import timestamp_ntz_lit, subtract_period
from crossfoot.jobs.daily_run import daily_run, run_daily_jobs
from crossfoot.jobs.dated_store import (
    PARTITION_COLUMNS,
    add_partition_columns,
    load_stores,
    update_dated_stores,
)
from crossfoot.jobs.extract import (
    refresh_extract,
    roll_extract_forward,
    get_rolling_extract,
)
from crossfoot.jobs.reconciliation import append_audit_run, backfill_audit_history
from crossfoot.jobs.version_history import (
    HISTORY_TABLE,
    merge_daily_versions,
    update_version_history,
)
from crossfoot.sources.files import Location, join_path
from crossfoot.sources.scratch import new_scratch_path
from crossfoot.sources.tables import Tables
from crossfoot.sources.versioned import VersionedTable


def daily_support_run(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Stop the daily run after its third job and resume it; no job may rerun and no audit row may be duplicated."""
    as_of = as_of or now()
    scratch_dir = new_scratch_path(spark, "drill")
    run_daily_jobs(
        spark, data_dir, scratch_dir, as_of, stop_after="daily_reconciliation"
    )
    return daily_run(spark, data_dir, scratch_dir, as_of)


def recon_audit_append(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Log yesterday's reconciliation once and today's twice; the audit log must retain all three runs."""
    as_of = as_of or now()
    scratch_dir = new_scratch_path(spark, "drill")
    append_audit_run(spark, data_dir, scratch_dir, subtract_period(as_of, days=1))
    append_audit_run(spark, data_dir, scratch_dir, as_of)
    return append_audit_run(spark, data_dir, scratch_dir, as_of)


def recon_audit_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Backfill the full audit history, then the current month again; no day may be lost or duplicated."""
    as_of = as_of or now()
    scratch_dir = new_scratch_path(spark, "drill")
    backfill_audit_history(spark, data_dir, scratch_dir, as_of=as_of)
    return backfill_audit_history(
        spark, data_dir, scratch_dir, first_day=as_of.date().replace(day=1), as_of=as_of
    )


def bi_extract_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build the extract as of a month ago, then refresh it incrementally; the result must match a full rebuild."""
    as_of = as_of or now()
    scratch_dir = new_scratch_path(spark, "drill")
    tables = Tables(spark, data_dir)
    month_ago = subtract_period(as_of, months=1)
    prior_ledger = tables.ledger.filter(
        col("transaction_date") <= timestamp_ntz_lit(month_ago)
    )
    refresh_extract(
        get_rolling_extract(spark, scratch_dir),
        prior_ledger,
        tables.partners,
        tables.programs,
        month_ago,
    )
    return roll_extract_forward(spark, data_dir, scratch_dir, as_of)


def dated_store_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Load the partitions before today, then load the full input; the stores must match their sources."""
    as_of = as_of or now()
    store_dir = output_dir or new_scratch_path(spark, "drill")
    inputs = add_partition_columns(Tables(spark, data_dir))
    stores, verified = Tables(spark, store_dir), {}
    new_tables = [
        name for name in inputs if not Location(spark, stores.path(name)).exists()
    ]
    load_stores(
        {
            name: inputs[name].filter(col(PARTITION_COLUMNS[name]) < as_of.date())
            for name in new_tables
        },
        stores,
        verified,
    )
    return update_dated_stores(spark, data_dir, store_dir, verified)


def lake_version_history(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build the lake's version history through yesterday, then merge the rest; it must match a full rebuild."""
    as_of = as_of or now()
    scratch_dir = new_scratch_path(spark, "drill")
    lake = Tables(spark, data_dir).lake
    merge_daily_versions(
        VersionedTable(spark, join_path(scratch_dir, HISTORY_TABLE)),
        lake.filter(col("load_date") < as_of.date()),
    )
    return update_version_history(spark, data_dir, scratch_dir)
