"""Query plans for incentive program trends, budgets and KPIs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crossfoot.clock import now
from crossfoot.operators import programs
from crossfoot.policy import DASHBOARD_YEARS
from crossfoot.sources.tables import Tables


def program_monthly_trend(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute month-over-month, year-over-year and year-to-date metrics for each program."""
    as_of = as_of or now()
    return programs.program_monthly_trend(Tables(spark, data_dir).ledger, as_of)


def budget_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each program exceeded its budget and what was booked afterwards."""
    tables = Tables(spark, data_dir)
    return programs.compute_budget_exhaustion(tables.ledger, tables.programs)


def incentive_kpi_cube(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute dashboard KPIs for every combination of quarter, program, region and tier."""
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    ledger = tables.ledger_since(as_of, years=DASHBOARD_YEARS)
    return programs.incentive_kpi_cube(ledger, tables.partners, as_of)
