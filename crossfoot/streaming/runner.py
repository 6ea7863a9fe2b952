"""Shared configuration and startup logic for streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crossfoot.session import default_settings, is_local
from crossfoot.sources.files import join_path

# Per-transaction state outgrows the executor heap, so use RocksDB to keep it on local disk.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_work_dir(output_dir: str, job_name: str) -> str:
    """Return the directory for a job's checkpoint and other recovery state."""
    return join_path(output_dir, "stream_state", job_name)


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    work_dir: str,
    trigger_interval: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `write_batch`, which must be idempotent.

    With a `trigger_interval` such as "1 minute", the query runs until stopped. Otherwise it processes all
    available data and terminates.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    settings = dict(_LARGE_STATE_SETTINGS) if large_state else {}
    if is_local(spark):
        # Every micro-batch commits one state store per shuffle partition, so the default of 200 is wasteful locally.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # The query copies the session config at startup, so the settings only need to apply during start().
    with default_settings(spark, settings):
        return writer.option(
            "checkpointLocation", join_path(work_dir, "checkpoint")
        ).start()
