"""Streaming deduplication that emits each booking once, no matter how late its duplicates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from crossfoot.policy import BOOKING_KEY
from crossfoot.sources.files import join_path
from crossfoot.sources.scratch import new_scratch_path
from crossfoot.sources.tables import LEDGER, SCHEMAS, Tables
from crossfoot.streaming.feeds import replay_table
from crossfoot.streaming.runner import start_stream, get_work_dir
from crossfoot.streaming.sinks import AppendTable

NAME = "unique_transactions"


def deduplicate_stream(transactions_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by booking key across micro-batches. Only the keys are kept in state.

    A single `dropDuplicates` would shuffle every duplicate of a booking to one task, so each input partition
    is deduplicated first to avoid skew.
    """
    partially_deduped_df = transactions_df.withColumn(
        "_origin", spark_partition_id()
    ).dropDuplicates([*BOOKING_KEY, "_origin"])
    return partially_deduped_df.drop("_origin").dropDuplicates(list(BOOKING_KEY))


def unique_transactions_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the sink table that stores the first occurrence of each booking."""
    return AppendTable(spark, join_path(output_dir, NAME), SCHEMAS[LEDGER])


def start_duplicate_filter(
    transactions_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends each micro-batch's new bookings to the sink table."""
    table = unique_transactions_table(transactions_df.sparkSession, output_dir)
    deduped_df = deduplicate_stream(transactions_df)
    return start_stream(
        deduped_df,
        table.append,
        get_work_dir(output_dir, NAME),
        interval,
        large_state=True,
    )


def stream_duplicate_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the ledger as a stream, emitting each booking exactly once."""
    output_dir = output_dir or new_scratch_path(spark, NAME)
    transactions_df = replay_table(
        Tables(spark, data_dir), LEDGER, get_work_dir(output_dir, NAME)
    )
    start_duplicate_filter(transactions_df, output_dir).awaitTermination()
    return unique_transactions_table(spark, output_dir).read()
