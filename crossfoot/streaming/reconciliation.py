"""Continuous reconciliation: a break opens when source and target differ and clears once they match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from crossfoot.functions.columns import first_matching_label, all_not_null
from crossfoot.functions.numbers import null_to_zero
from crossfoot.operators.reconciliation import (
    union_source_and_target,
    source_target_aggs,
)
from crossfoot.sources.files import join_path
from crossfoot.sources.scratch import new_scratch_path
from crossfoot.sources.tables import LAKE, REPORTING, Tables
from crossfoot.streaming.feeds import replay_table
from crossfoot.streaming.runner import start_stream, get_work_dir
from crossfoot.streaming.sinks import UpsertTable

NAME = "open_breaks"


def compute_id_balances(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compute source and target row counts and totals per transaction ID, with a `break_type` that is null if they match.

    The aggregation keeps four values of state per ID, whereas a stream-stream join would retain every row.
    """
    totals_df = (
        union_source_and_target(source, target)
        .filter(all_not_null("transaction_id"))
        .groupBy("transaction_id")
        .agg(*source_target_aggs())
    )
    totals_df = totals_df.withColumns(
        {name: null_to_zero(name) for name in ("source_total", "target_total")}
    )
    break_conditions = {
        "NOT_IN_TARGET": col("target_count") == 0,
        "PHANTOM_IN_TARGET": col("source_count") == 0,
        "COUNT_MISMATCH": col("source_count") != col("target_count"),
        "AMOUNT_MISMATCH": col("source_total") != col("target_total"),
    }
    return totals_df.withColumn("break_type", first_matching_label(break_conditions))


def open_breaks_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the sink table for open reconciliation breaks."""
    return UpsertTable(spark, join_path(output_dir, NAME), ["transaction_id"])


def start_reconciliation(
    source: DataFrame,
    target: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that inserts, updates or deletes the breaks for the transaction IDs in each micro-batch."""
    balances_df = compute_id_balances(source, target)
    table = open_breaks_table(source.sparkSession, output_dir)
    table.create_if_absent(balances_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, batch_id, delete_where=col("break_type").isNull())

    return start_stream(
        balances_df,
        write_batch,
        get_work_dir(output_dir, NAME),
        trigger_interval,
        large_state=True,
    )


def stream_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Continuously reconcile the lake and reporting tables, maintaining a table of open breaks."""
    output_dir = output_dir or new_scratch_path(spark, NAME)
    tables = Tables(spark, data_dir)
    work_dir = get_work_dir(output_dir, NAME)
    source, target = (
        replay_table(tables, table, work_dir) for table in (LAKE, REPORTING)
    )
    start_reconciliation(source, target, output_dir).awaitTermination()
    return open_breaks_table(spark, output_dir).read()
