"""Streaming upsert of the current version of each lake transaction, handling out-of-order corrections and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from crossfoot.functions.columns import alias_columns, all_not_null
from crossfoot.functions.rules import record_version_key
from crossfoot.sources.files import join_path
from crossfoot.sources.scratch import new_scratch_path
from crossfoot.sources.tables import LAKE, SCHEMAS, Tables
from crossfoot.streaming.feeds import replay_table
from crossfoot.streaming.runner import start_stream, get_work_dir
from crossfoot.streaming.sinks import AppendTable, UpsertTable

NAME = "current_transactions"
UNKEYED = "unkeyed_deliveries"


def merge_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each transaction, keeping its first load date and total delivery count.

    The merge is order-independent, so the job needs no state beyond the target table.
    """
    history_aggs = {
        "first_load_date": F.min("first_load_date"),
        "delivery_count": F.sum("delivery_count"),
    }
    merged_df = versions.groupBy("transaction_id").agg(
        *alias_columns(version=F.max(record_version_key("load_date")), **history_aggs)
    )
    version_fields = (
        "partner_id",
        "program_code",
        "incentive_amount",
        "status",
        "load_date",
    )
    return merged_df.select(
        "transaction_id", *(f"version.{name}" for name in version_fields), *history_aggs
    )


def get_current_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest version of each transaction in `deliveries`, excluding rows with a null ID."""
    keyed_df = deliveries.filter(all_not_null("transaction_id"))
    return merge_versions(
        keyed_df.withColumns(
            {"first_load_date": col("load_date"), "delivery_count": lit(1)}
        )
    )


def current_transactions_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the sink table for current transaction versions."""
    return UpsertTable(
        spark, join_path(output_dir, NAME), ["transaction_id"], merge_versions
    )


def unkeyed_deliveries_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the quarantine table for deliveries with a null transaction ID."""
    return AppendTable(spark, join_path(output_dir, UNKEYED), SCHEMAS[LAKE])


def start_lake_upsert(
    deliveries: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each micro-batch into the current transactions table and quarantines null-ID rows."""
    spark = deliveries.sparkSession
    current_table = current_transactions_table(spark, output_dir)
    unkeyed_table = unkeyed_deliveries_table(spark, output_dir)
    current_table.create_if_absent(get_current_versions(deliveries).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_table.upsert(get_current_versions(batch_df), batch_id)
        unkeyed_table.append(batch_df.filter(~all_not_null("transaction_id")), batch_id)

    return start_stream(
        deliveries, write_batch, get_work_dir(output_dir, NAME), trigger_interval
    )


def stream_lake_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table with the current version of every lake transaction."""
    output_dir = output_dir or new_scratch_path(spark, NAME)
    deliveries = replay_table(
        Tables(spark, data_dir), LAKE, get_work_dir(output_dir, NAME)
    )
    start_lake_upsert(deliveries, output_dir).awaitTermination()
    return current_transactions_table(spark, output_dir).read()
