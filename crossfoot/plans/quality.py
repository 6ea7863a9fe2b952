"""Query plans for ledger data quality checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crossfoot.clock import now
from crossfoot.operators import duplicates, quality
from crossfoot.policy import RECENT_DAYS
from crossfoot.sources.tables import Tables


def null_check(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count nulls in the critical fields of today's transactions."""
    as_of = as_of or now()
    ledger = Tables(spark, data_dir).ledger_since(as_of, days=RECENT_DAYS)
    return quality.null_check(ledger, as_of)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate booking keys in the ledger."""
    return quality.duplicate_keys(Tables(spark, data_dir).ledger)


def orphan_records(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """List the last day's transactions that have no matching partner record."""
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    ledger = tables.ledger_since(as_of, days=RECENT_DAYS)
    return quality.orphan_records(ledger, tables.partners, as_of)


def status_distribution(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count today's transactions by status to reveal unexpected values."""
    as_of = as_of or now()
    ledger = Tables(spark, data_dir).ledger_since(as_of, days=RECENT_DAYS)
    return quality.status_distribution(ledger, as_of)


def conflicting_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction IDs with conflicting rows, including reused IDs."""
    return duplicates.find_conflicting_ids(Tables(spark, data_dir).ledger)


def duplicate_payment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster transaction IDs that are likely duplicate submissions of the same claim."""
    return duplicates.duplicate_payment_clusters(Tables(spark, data_dir).ledger)
