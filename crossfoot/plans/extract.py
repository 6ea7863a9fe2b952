"""Queries for each stage of the dashboard extract."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crossfoot.clock import now
from crossfoot.operators import extract
from crossfoot.policy import DASHBOARD_YEARS
from crossfoot.sources.tables import Tables


def date_dimensions(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Add calendar attributes and days to settle to the last two years of transactions."""
    as_of = as_of or now()
    ledger = Tables(spark, data_dir).ledger_since(as_of, years=DASHBOARD_YEARS)
    return extract.date_dimensions(ledger, as_of)


def enrich_dimensions(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Enrich the last two years of transactions with partner and program attributes."""
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    return extract.enrich_dimensions(
        date_dimensions(spark, data_dir, as_of), tables.partners, tables.programs
    )


def settlement_tiers(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Classify the last two years of transactions into tiers by time to settle."""
    as_of = as_of or now()
    return extract.settlement_tiers(date_dimensions(spark, data_dir, as_of))


def monthly_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute each program's monthly volume, amount, partner and error metrics for the last two years."""
    as_of = as_of or now()
    return extract.monthly_metrics(date_dimensions(spark, data_dir, as_of))


def budget_utilization(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute each program's monthly total as a share of its budget."""
    as_of = as_of or now()
    return extract.budget_utilization(
        monthly_metrics(spark, data_dir, as_of), Tables(spark, data_dir).programs
    )
