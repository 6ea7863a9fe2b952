"""Intermediate tables in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from crossfoot.session import is_local
from crossfoot.sources.files import Location, join_path

_FEW_FILES, _TINY_FILE_BYTES = 64, 64 * 1024

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crossfoot-"))
    return spark.sparkContext.getCheckpointDir()


@cache
def _get_session_dir(spark: SparkSession, shared: str) -> str:
    return Location(spark, shared).new_temporary_folder("crossfoot").path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, cleaned up when the scratch scope or application ends."""
    return join_path(
        _scratch_scope.get() or _get_session_dir(spark, get_checkpoint_dir(spark)),
        f"{prefix}-{uuid.uuid4().hex[:12]}",
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables created in this context, so they do not accumulate in long runs."""
    with Location(spark, get_checkpoint_dir(spark)).temporary_folder(
        "crossfoot"
    ) as scope_dir:
        token = _scratch_scope.set(scope_dir.path)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage."""
    stored_df = store(df)
    # Compact small files: when thousands of tasks write a few rows each, Parquet footers inflate the size estimate.
    if not is_broadcastable(stored_df) and len(stored_df.inputFiles()) > max(
        _FEW_FILES, estimate_size_bytes(stored_df) / _TINY_FILE_BYTES
    ):
        return store(stored_df.hint("rebalance"))
    return stored_df


def store(df: DataFrame) -> DataFrame:
    """Like `materialize`, but without small-file compaction, for tables that will not be broadcast."""
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: accurate for a stored table, but far too high after a filter or join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame unless it is known to be small. Use before joining to a large table or reading twice.

    Spark estimates an aggregate or filter of a large table as large, and shuffles the other side of the join
    before runtime statistics are available. A materialized table has a known size: it is broadcast if that is
    within `spark.sql.autoBroadcastJoinThreshold`, and shuffled otherwise.
    """
    return df if is_broadcastable(df) else materialize(df)
