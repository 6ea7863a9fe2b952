"""Report tables: plain Parquet directories under a job's output directory, overwritten on each run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from crossfoot.session import run_concurrently
from crossfoot.sources.files import Location, join_path

# Unlike Spark's defaults, these preserve microseconds and surrounding whitespace, and follow RFC 4180 quoting.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
EXPORT_FORMATS = {
    "parquet": {},
    "orc": {},
    "csv": _CSV_OPTIONS | _TIMESTAMP_OPTIONS,
    "json": _TIMESTAMP_OPTIONS,
}


def write_report(report: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the table `name` in the output directory and read it back."""
    path = join_path(output_dir, name)
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def write_reports(
    reports: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write independent reports concurrently and read each one back."""
    write_steps = {
        name: partial(write_report, report, output_dir, name)
        for name, report in reports.items()
    }
    return run_concurrently(next(iter(reports.values())).sparkSession, write_steps)


def write_partitioned_report(
    df: DataFrame,
    output_dir: str,
    name: str,
    partition_col: str,
    partition_values: Sequence[str],
) -> dict[str, DataFrame]:
    """Overwrite one table `<name>/<partition_col>=<value>` per value in a single pass, and read each one back."""
    spark = df.sparkSession
    path = join_path(output_dir, name)
    schema = df.drop(partition_col).schema
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        partition_col
    ).parquet(path)
    partition_dirs = {
        value: Location(spark, path) / f"{partition_col}={value}"
        for value in partition_values
    }
    for partition_dir in partition_dirs.values():
        if not partition_dir.exists():
            df.drop(partition_col).filter("false").write.parquet(partition_dir.path)
    return {
        value: spark.read.schema(schema).parquet(partition_dir.path)
        for value, partition_dir in partition_dirs.items()
    }


def export_report(
    report: DataFrame, output_dir: str, name: str, file_format: str
) -> str:
    """Export a report as `<name>.<file_format>`, overwriting any previous export, and return its path."""
    path = join_path(output_dir, f"{name}.{file_format}")
    report.write.mode("overwrite").format(file_format).options(
        **EXPORT_FORMATS[file_format]
    ).save(path)
    return path


def replace_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write to a partitioned table, overwriting only the partitions present in `df`."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).parquet(path)
