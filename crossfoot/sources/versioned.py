"""A versioned Parquet table with atomic commits, so an interrupted job cannot leave a partial update.

Spark's built-in overwrite deletes before it renames, and cannot empty a partition. That is acceptable for
a report, which can be recomputed, but not for a table that is its own input. Here each commit writes
to a new directory and becomes visible once a small manifest references it:

    <path>/data/<write>/partition=<value>/*.parquet
    <path>/versions/<number>.json

Only one application may write to a table at a time. Nothing is deleted, so concurrent readers are unaffected.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, month, year
from pyspark.sql.types import StructType

from crossfoot.functions.columns import ColumnOrName
from crossfoot.sources.files import Location, join_path

_PARTITION_COLUMN = "partition"


def month_partition(column: ColumnOrName) -> Column:
    """Return the YYYYMM partition value of a date or timestamp column (e.g. 202401), or 0 for null."""
    return coalesce(100 * year(column) + month(column), lit(0))


def month_partition_value(day: date) -> int:
    """Return the YYYYMM partition value of a Python date, matching `month_partition`."""
    return 100 * day.year + day.month


class VersionedTable:
    """A table with integer partition values, in which any set of partitions can be replaced atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path)
        versions_dir = self._root / "versions"
        manifest_names = [
            name for name in versions_dir.names() if name.endswith(".json")
        ]
        empty_manifest = {"version": 0, "folders": {}, "notes": {}}
        self._manifest = (
            json.loads((versions_dir / manifest_names[-1]).read_text())
            if manifest_names
            else empty_manifest
        )

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the table does not exist yet."""
        return self._manifest["version"]

    @property
    def partitions(self) -> set[int]:
        """The values of the non-empty partitions."""
        return {int(value) for value in self._manifest["folders"]}

    @property
    def notes(self) -> dict[str, str]:
        """The metadata recorded with the latest commit."""
        return self._manifest["notes"]

    def folders(self, partitions: Iterable[int] | None = None) -> list[str]:
        """Return the current Parquet directories of the given partitions (default: all)."""
        partition_values = (
            self.partitions if partitions is None else self.partitions & set(partitions)
        )
        return [
            join_path(self._root.path, self._manifest["folders"][str(value)])
            for value in sorted(partition_values)
        ]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all). Later commits do not affect the DataFrame."""
        if not self.version:
            raise FileNotFoundError(f"No table has been written to {self._root.path}")
        reader = self._root.spark.read.schema(
            StructType.fromJson(self._manifest["schema"])
        )
        return reader.option("recursiveFileLookup", "true").parquet(
            *self.folders(partitions)
        )

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if none exists, so that it can be read before any data is committed."""
        if not self.version:
            self._publish(schema, {}, {})

    def commit(
        self,
        df: DataFrame,
        partition_expr: Column,
        replacing: Iterable[int] = (),
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically overwrite the partitions present in `df`, and drop any other partitions listed in `replacing`."""
        relative_dir = f"data/{self.version + 1}-{uuid.uuid4().hex[:8]}"
        commit_dir = self._root / relative_dir
        df.withColumn(_PARTITION_COLUMN, partition_expr).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(commit_dir.path)

        retained_partitions = self.partitions - set(replacing)
        partition_dirs = {
            value: path
            for value, path in self._manifest["folders"].items()
            if int(value) in retained_partitions
        }
        for name in commit_dir.names():
            if name.startswith(f"{_PARTITION_COLUMN}="):
                partition_dirs[name.removeprefix(f"{_PARTITION_COLUMN}=")] = join_path(
                    relative_dir, name
                )
        self._publish(df.schema, partition_dirs, notes or {})

    def _publish(
        self,
        schema: StructType,
        partition_dirs: dict[str, str],
        notes: Mapping[str, str],
    ) -> None:
        manifest = {
            "version": self.version + 1,
            "schema": schema.jsonValue(),
            "folders": partition_dirs,
            "notes": dict(notes),
        }
        (self._root / f"versions/{self.version + 1:010d}.json").publish_text(
            json.dumps(manifest)
        )
        self._manifest = manifest

    def superseded_folders(self) -> list[str]:
        """List directories the current version does not reference, for a retention job to expire while no writer is active."""
        data_dir = self._root / "data"
        all_partition_dirs = {
            join_path(data_dir.path, commit_name, name)
            for commit_name in data_dir.names()
            for name in (data_dir / commit_name).names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }
        return sorted(all_partition_dirs - set(self.folders()))
