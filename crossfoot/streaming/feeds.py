"""Streaming sources for the input tables."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from crossfoot.sources.files import Location, join_path
from crossfoot.sources.tables import SCHEMAS, Tables, conform_to_schema

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 4_000
_MIN_ROWS_PER_FILE = 25_000


def read_folder_stream(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory, using the declared schema of `table`."""
    max_files = min(max(files_per_batch, 1), MAX_FILES_PER_BATCH)
    # Raise maxFileAge: by default, Spark ignores files more than a week older than the newest one seen.
    reader = spark.readStream.options(maxFilesPerTrigger=max_files, maxFileAge="36500d")
    return conform_to_schema(reader.schema(SCHEMAS[table]).parquet(path), table)


def replay_table(
    tables: Tables, table: str, work_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of several micro-batches.

    A directory is streamed in place, in batches of whole files, including any files that arrive later.
    A single-file table cannot be monitored for new data; it is split once into smaller files under `work_dir`.
    """
    source = Location(tables.spark, tables.path(table))
    if source.is_file():
        source = Location(tables.spark, join_path(work_dir, "pieces", table))
        if not source.is_complete():
            _write_replay_files(tables.read(table), source.path, num_batches)
    input_files = (
        tables.spark.read.schema(SCHEMAS[table]).parquet(source.path).inputFiles()
    )
    return read_folder_stream(
        tables.spark,
        source.path,
        table,
        _files_per_batch(len(input_files), num_batches),
    )


def _write_replay_files(df: DataFrame, path: str, num_batches: int) -> None:
    """Write rows in order to at least `num_batches` files, splitting large inputs further to use all cores."""
    rows_per_batch = ceil(df.count() / num_batches)
    rows_per_file = min(
        rows_per_batch,
        max(
            rows_per_batch // df.sparkSession.sparkContext.defaultParallelism,
            _MIN_ROWS_PER_FILE,
        ),
    )
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(path)


def _files_per_batch(num_files: int, num_batches: int) -> int:
    """Return the number of files per batch, rounded up unless that would leave the last batch empty."""
    batch_size = ceil(num_files / num_batches)
    return batch_size if batch_size * (num_batches - 1) < num_files else batch_size - 1
