"""Query plans for support cases and SLA compliance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crossfoot.clock import now
from crossfoot.operators import sla
from crossfoot.sources.tables import Tables


def sla_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the SLA limit and breach status to each case."""
    return sla.classify_sla(Tables(spark, data_dir).cases)


def sla_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall SLA breach count and rate."""
    return sla.sla_overview(sla_classify(spark, data_dir))


def sla_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the breach rate and mean resolution time per priority."""
    return sla.sla_by_priority(sla_classify(spark, data_dir))


def sla_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by SLA breach rate."""
    return sla.sla_by_team(sla_classify(spark, data_dir))


def sla_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SLA breaches and resolution times per team and week."""
    return sla.sla_weekly_trend(Tables(spark, data_dir).cases)


def case_backlog_hourly(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Reconstruct each team's hourly backlog of open and overdue cases over three months."""
    as_of = as_of or now()
    return sla.compute_hourly_backlog(Tables(spark, data_dir).cases, as_of)


def repeat_case_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring issues raised by the same customer."""
    return sla.repeat_case_episodes(Tables(spark, data_dir).cases)
