"""Reconciliation audit log, which permanently retains the summary of every run."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crossfoot.sources.reports import replace_partitions

_COLUMN_TYPES = {
    "run_date": "date",
    "program_code": "string",
    "source_count": "bigint",
    "target_count": "bigint",
    "count_variance": "bigint",
    "source_total": "decimal(28,2)",
    "target_total": "decimal(28,2)",
    "amount_variance": "decimal(28,2)",
    "reconciliation_status": "string",
}


def append_run(
    summary_df: DataFrame, path: str, run_date: date, run_id: str | None = None
) -> None:
    """Append a run's summary to the log in its own partition, leaving earlier runs unchanged.

    Without a `run_id`, every call is logged as a new run. Schedulers that may retry should pass one to make
    the write idempotent: a retry then overwrites the previous attempt.
    """
    run_df = summary_df.withColumns(
        {"run_date": lit(run_date), "run_id": lit(run_id or uuid.uuid4().hex)}
    )
    if run_id:
        replace_partitions(run_df, path, "run_date", "run_id")
    else:
        run_df.write.mode("append").partitionBy("run_date", "run_id").parquet(path)


def read_audit_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the summaries of all logged runs."""
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {**_COLUMN_TYPES, "run_id": "string"}.items()
    )
    return spark.read.schema(schema).parquet(path).select(*_COLUMN_TYPES)
