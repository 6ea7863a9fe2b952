"""Streaming data quality monitor for hourly transaction volume and null counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from crossfoot.functions.columns import alias_columns
from crossfoot.functions.dates import HOUR, time_bucket_start, time_bucket
from crossfoot.functions.rules import has_status
from crossfoot.policy import CRITICAL_FIELDS
from crossfoot.sources.files import join_path
from crossfoot.sources.scratch import new_scratch_path
from crossfoot.sources.tables import LEDGER, Tables
from crossfoot.streaming.feeds import replay_table
from crossfoot.streaming.runner import start_stream, get_work_dir
from crossfoot.streaming.sinks import UpsertTable

NAME = "hourly_quality"


def hourly_quality(transactions: DataFrame) -> DataFrame:
    """Aggregate quality metrics by transaction hour; rows with a null date are grouped under a null hour."""
    null_counts = {
        metric_name: count_if(col(column).isNull())
        for column, metric_name in CRITICAL_FIELDS.items()
        if column != "transaction_date"
    }
    return transactions.groupBy(
        time_bucket_start(time_bucket("transaction_date", HOUR), HOUR).alias(
            "hour_start"
        )
    ).agg(
        *alias_columns(
            total_records=count("*"),
            **null_counts,
            error_count=count_if(has_status("ERROR")),
            total_incentive=F.sum("incentive_amount"),
        )
    )


def hourly_quality_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the sink table for hourly quality metrics."""
    return UpsertTable(spark, join_path(output_dir, NAME), ["hour_start"])


def start_quality_monitor(
    transactions: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the metrics for the hours affected by each micro-batch."""
    metrics_df = hourly_quality(transactions)
    table = hourly_quality_table(transactions.sparkSession, output_dir)
    table.create_if_absent(metrics_df.schema)
    return start_stream(
        metrics_df, table.upsert, get_work_dir(output_dir, NAME), trigger_interval
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly volume and null counts for the ledger."""
    output_dir = output_dir or new_scratch_path(spark, NAME)
    transactions = replay_table(
        Tables(spark, data_dir), LEDGER, get_work_dir(output_dir, NAME)
    )
    start_quality_monitor(transactions, output_dir).awaitTermination()
    return hourly_quality_table(spark, output_dir).read()
