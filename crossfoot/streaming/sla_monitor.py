"""Streaming monitor for rolling SLA breach rates by team and priority."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, date_add, explode
from pyspark.sql.streaming import StreamingQuery

from crossfoot.functions.columns import all_not_null
from crossfoot.functions.dates import to_calendar_date
from crossfoot.operators.sla import compute_breach_rates, classify_sla
from crossfoot.policy import SLA_LIMIT_HOURS
from crossfoot.sources.files import join_path
from crossfoot.sources.scratch import new_scratch_path
from crossfoot.sources.tables import CASES, Tables
from crossfoot.streaming.feeds import replay_table
from crossfoot.streaming.runner import start_stream, get_work_dir
from crossfoot.streaming.sinks import UpsertTable

NAME = "rolling_breach_rates"

_PERIOD_KEYS = ("assigned_team", "priority", "period_end")


def rolling_breach_rates(
    cases: DataFrame,
    window_days: int = 7,
    limit_hours: Mapping[str, int] = SLA_LIMIT_HOURS,
) -> DataFrame:
    """Compute breach rates by team and priority over a sliding window of `window_days` ending on each `period_end`."""
    classified_df = classify_sla(cases, limit_hours).filter(
        all_not_null("assigned_team", "created_date", "sla_threshold")
    )
    period_ends = array(
        *(
            date_add(to_calendar_date("created_date"), offset)
            for offset in range(window_days)
        )
    )
    return compute_breach_rates(
        classified_df.withColumn("period_end", explode(period_ends)), *_PERIOD_KEYS
    )


def breach_rates_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the sink table for rolling breach rates."""
    return UpsertTable(spark, join_path(output_dir, NAME), _PERIOD_KEYS)


def start_sla_monitor(
    cases: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the breach rates for the windows affected by each micro-batch."""
    rates_df = rolling_breach_rates(cases)
    table = breach_rates_table(cases.sparkSession, output_dir)
    table.create_if_absent(rates_df.schema)
    return start_stream(
        rates_df, table.upsert, get_work_dir(output_dir, NAME), trigger_interval
    )


def stream_sla_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain rolling seven-day SLA breach rates for each team."""
    output_dir = output_dir or new_scratch_path(spark, NAME)
    cases = replay_table(Tables(spark, data_dir), CASES, get_work_dir(output_dir, NAME))
    start_sla_monitor(cases, output_dir).awaitTermination()
    return breach_rates_table(spark, output_dir).read()
