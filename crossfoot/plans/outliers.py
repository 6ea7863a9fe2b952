"""Query plans for outlier and anomaly detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crossfoot.clock import now
from crossfoot.models.anomalies import find_multivariate_anomalies
from crossfoot.operators import outliers
from crossfoot.policy import LOOKBACK_MONTHS
from crossfoot.sources.tables import Tables


def group_outliers(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Flag the last day's amounts more than three standard deviations from their program's three-month mean."""
    as_of = as_of or now()
    ledger = Tables(spark, data_dir).ledger_since(as_of, months=LOOKBACK_MONTHS)
    return outliers.group_outliers(ledger, as_of)


def global_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List amounts more than three standard deviations from the ledger-wide mean."""
    return outliers.global_outliers(Tables(spark, data_dir).ledger)


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation and outlier count of the ledger amounts."""
    return outliers.summarize_outliers(Tables(spark, data_dir).ledger)


def outlier_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill outlier detection over the full history, using a rolling three-month baseline for each day."""
    return outliers.outlier_history(Tables(spark, data_dir).ledger)


def robust_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers relative to each program's median, which is robust to extreme amounts."""
    return outliers.robust_outliers(Tables(spark, data_dir).ledger)


def amount_drift(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Measure this month's drift in each program's amount distribution."""
    as_of = as_of or now()
    ledger = Tables(spark, data_dir).ledger_since(as_of, months=LOOKBACK_MONTHS + 1)
    return outliers.amount_drift(ledger, as_of)


def multivariate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transactions whose amount, settlement lag and booking time are anomalous jointly or for their partner."""
    tables = Tables(spark, data_dir)
    return find_multivariate_anomalies(tables.ledger, tables.partners)
