"""Query plans for partner master data and performance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crossfoot.clock import now
from crossfoot.operators import duplicates, partners
from crossfoot.policy import DASHBOARD_YEARS
from crossfoot.sources.tables import Tables


def partner_master_audit(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Find invalid partner records and report the affected transactions."""
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    return partners.partner_master_audit(tables.partners, tables.ledger, as_of.date())


def partner_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build a two-year scorecard for each partner, ranked within its region."""
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    ledger = tables.ledger_since(as_of, years=DASHBOARD_YEARS)
    return partners.partner_scorecard(ledger, tables.partners, as_of)


def top_partners_by_month(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the top ten partners by earnings for each program and month."""
    as_of = as_of or now()
    ledger = Tables(spark, data_dir).ledger_since(as_of, years=DASHBOARD_YEARS)
    return partners.top_partners_by_month(ledger, as_of)


def partner_activity_trend(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count new, retained, returning and lapsed partners per program and month."""
    as_of = as_of or now()
    return partners.partner_activity_trend(Tables(spark, data_dir).ledger, as_of.date())


def duplicate_partner_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies registered under multiple partner IDs and total the incentives for each."""
    tables = Tables(spark, data_dir)
    return duplicates.duplicate_partner_clusters(tables.partners, tables.ledger)
