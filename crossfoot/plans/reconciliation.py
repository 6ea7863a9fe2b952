"""Query plans for reconciling the data lake with the reporting system."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crossfoot.clock import now
from crossfoot.operators import break_analysis, reconciliation, versions
from crossfoot.sources.tables import Tables


def recon_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compare one day's row counts and totals per program."""
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    return reconciliation.recon_summary(tables.lake, tables.reporting, as_of.date())


def recon_breaks(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """List the day's lake records that are missing from reporting or have an amount or status mismatch."""
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    return reconciliation.recon_breaks(tables.lake, tables.reporting, as_of.date())


def recon_phantoms(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """List the day's reporting records that have no match anywhere in the lake."""
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    return reconciliation.recon_phantoms(tables.lake, tables.reporting, as_of.date())


def recon_by_partner(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Reconcile month-to-date records per partner using null-safe equality."""
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    return reconciliation.reconcile_month_to_date(
        tables.lake, tables.reporting, as_of.date()
    )


def recon_variance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a program failed to reconcile."""
    tables = Tables(spark, data_dir)
    return reconciliation.recon_variance_streaks(tables.lake, tables.reporting)


def recon_full_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a field-level diff of each transaction's latest version in the lake and in reporting."""
    tables = Tables(spark, data_dir)
    return break_analysis.recon_full_diff(tables.lake, tables.reporting)


def month_end_variance_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each program's monthly variance by cause for the month-end close."""
    tables = Tables(spark, data_dir)
    return break_analysis.month_end_variance_bridge(tables.lake, tables.reporting)


def recon_break_aging(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Report the age of open reconciliation breaks."""
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    return break_analysis.recon_break_aging(tables.lake, tables.reporting, as_of.date())


def recon_rekey_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match lake-only records to reporting-only records that are likely the same payment under a different ID."""
    tables = Tables(spark, data_dir)
    return break_analysis.recon_rekey_matches(tables.lake, tables.reporting)


def approx_missing_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs missing from either side across the full history, reading only the ID columns.

    A few false negatives would be acceptable, but the result is exact. A Bloom filter over the full history is
    too large to broadcast, and a partitioned one costs more than the single shuffle the exact result needs.
    """
    tables = Tables(spark, data_dir)
    return break_analysis.find_unmatched_ids(tables.lake, tables.reporting)


def transaction_flow_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every transaction from the ledger through the lake to reporting."""
    tables = Tables(spark, data_dir)
    return break_analysis.transaction_flow_trace(
        tables.ledger, tables.lake, tables.reporting
    )


def lake_amount_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that were truncated, lost or altered during ingestion from the ledger into the lake."""
    tables = Tables(spark, data_dir)
    return break_analysis.lake_amount_faults(tables.ledger, tables.lake)


def closed_month_restatements(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Report each program's closed-month restatements from late-arriving data, amount corrections and status changes."""
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    return versions.closed_month_restatements(tables.ledger, tables.lake, as_of.date())
