"""Queries on upstream feed loads and their impact on transactions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crossfoot.clock import now
from crossfoot.operators import loads
from crossfoot.policy import LOOKBACK_MONTHS
from crossfoot.sources.tables import Tables


def load_delay_trace(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the arrival delay of each financial feed load in the last seven days."""
    as_of = as_of or now()
    return loads.load_delay_trace(Tables(spark, data_dir).load_log, as_of)


def load_count_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the load log's daily record counts against the lake's actual row counts."""
    tables = Tables(spark, data_dir)
    return loads.load_count_control(tables.load_log, tables.lake)


def transaction_load_wait(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the wait time from each recent transaction to the next successful incentive load."""
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    ledger = tables.ledger_since(as_of, months=LOOKBACK_MONTHS)
    return loads.transaction_load_wait(ledger, tables.load_log, as_of)


def load_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find financial feed outages and the transactions booked during each."""
    tables = Tables(spark, data_dir)
    ledger = tables.ledger_since(
        loads.get_first_failure_time(tables.load_log) or datetime.max
    )
    return loads.load_outage_impact(tables.load_log, ledger)


def feed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly reliability metrics for each feed: failures, records delivered and delays."""
    return loads.feed_reliability(Tables(spark, data_dir).load_log)


def unrecovered_loads(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """List the loads that have no successful retry and must be requested again."""
    as_of = as_of or now()
    return loads.unrecovered_loads(Tables(spark, data_dir).load_log, as_of)
