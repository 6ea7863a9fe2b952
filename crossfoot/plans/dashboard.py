"""Queries for the support dashboard's four panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossfoot.operators import dashboard
from crossfoot.operators.sla import classify_sla
from crossfoot.sources.tables import Tables


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 40-bin histogram of amounts, along with the mean amount."""
    return dashboard.amount_histogram(Tables(spark, data_dir).ledger)


def status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status's share of all transactions."""
    return dashboard.status_mix(Tables(spark, data_dir).ledger)


def breach_rate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breach rate for each priority that has an SLA."""
    return dashboard.breach_rate_panel(classify_sla(Tables(spark, data_dir).cases))


def team_resolution_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's mean resolution time."""
    return dashboard.team_resolution_hours(Tables(spark, data_dir).cases)
