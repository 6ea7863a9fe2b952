"""Query plans for daily volume trends, alerts and forecasts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from crossfoot.clock import now
from crossfoot.models.forecast import forecast_daily_volume
from crossfoot.operators import volume
from crossfoot.policy import TREND_DAYS
from crossfoot.sources.tables import Tables


def daily_volume_trend(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Report daily volume and day-over-day change for the last 14 days."""
    as_of = as_of or now()
    ledger = Tables(spark, data_dir).ledger_since(as_of, days=TREND_DAYS)
    return volume.daily_volume_trend(ledger, as_of)


def volume_drop_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Flag days on which a program's volume fell below half of its baseline for that weekday."""
    as_of = as_of or now()
    return volume.volume_drop_alerts(Tables(spark, data_dir).ledger, as_of)


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compare each program's last 14 days of volume with a forecast based on earlier data."""
    as_of = as_of or now()
    today = as_of.date()
    return forecast_daily_volume(
        Tables(spark, data_dir).ledger, today - timedelta(days=13), today
    )
