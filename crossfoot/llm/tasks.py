"""Helpers for running NumPy and Arrow code in Spark tasks with bounded batch sizes."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from crossfoot.llm.segments import slice_by_size
from crossfoot.session import default_settings

# Maximum size of an Arrow batch sent to a Python worker, unless overridden in the session config.
BATCH_BYTES = 4 << 20

# Intermediate arrays use tens of bytes per character, so each batch is processed in smaller slices.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and add this package's parent directory to the Python workers' PYTHONPATH.

    If that directory does not exist on the executors, ship the package with `--py-files`.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, BATCH_BYTES)
    environment = spark.sparkContext.environment
    python_paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys(filter(None, python_paths))
    )


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array of texts into slices of at most `limit` bytes. An oversized text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, limit)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files after each query instead of waiting for garbage collection.

    This is safe for queries that materialize their results, since their shuffle files are never read again.
    """
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
