"""Idempotent table sinks that tolerate a micro-batch being replayed after a restart."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import LongType, StructField, StructType

from crossfoot.primitives.joins import equijoin
from crossfoot.primitives.sieve import filter_by_keys
from crossfoot.sources.files import Location
from crossfoot.sources.reports import replace_partitions
from crossfoot.sources.scratch import materialize, scratch_scope
from crossfoot.sources.versioned import VersionedTable


class AppendTable:
    """An append-only Parquet table partitioned by `batch_id`."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._folder = Location(spark, path)
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, overwriting the output of any previous attempt with the same `batch_id`."""
        replace_partitions(
            df.withColumn("batch_id", lit(batch_id)), self._folder.path, "batch_id"
        )

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        paths = [self._folder.path] if self._folder.exists() else []
        return (
            self._folder.spark.read.schema(self._schema)
            .parquet(*paths)
            .drop("batch_id")
        )


class UpsertTable:
    """A `VersionedTable` that holds exactly one current row per key after every micro-batch, regardless of table size.

    A new row replaces the existing row for its key, unless a `merge` function is given to combine them into one.

    Rows are partitioned by the `batch_id` that last updated them. Each upsert looks up its keys in a single
    scan and rewrites only the partitions that contain a match.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._table = VersionedTable(spark, path)
        self._keys = list(keys)
        self._merge = merge

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._table.create_if_absent(
            StructType([*schema.fields, StructField("batch_id", LongType())])
        )

    def upsert(
        self, df: DataFrame, batch_id: int, delete_where: Column | bool = False
    ) -> None:
        """Upsert `df`, which must have unique keys, and delete the keys of rows matching `delete_where`."""
        if self._table.notes.get("batch_id") == str(batch_id):
            # This batch is already committed, but it must still be evaluated for the streaming state to advance.
            df.write.format("noop").mode("append").save()
            return
        with scratch_scope(df.sparkSession):
            self.create_if_absent(df.schema)
            changes_df = materialize(df)
            matched_df = materialize(
                filter_by_keys(self._table.read(), changes_df, self._keys)
            )
            affected_partitions = matched_df.agg(collect_set("batch_id")).first()[0]
            if self._merge:
                changes_df = self._merge(
                    changes_df.unionByName(matched_df.drop("batch_id"))
                )
            upserts_df = changes_df.filter(~lit(delete_where)).withColumn(
                "batch_id", lit(batch_id).cast("long")
            )
            matched_keys_df = matched_df.select(*self._keys)
            unchanged_df = equijoin(
                self._table.read(affected_partitions),
                matched_keys_df,
                self._keys,
                "left_anti",
                null_safe=True,
            )
            self._table.commit(
                upserts_df.unionByName(unchanged_df),
                col("batch_id"),
                affected_partitions,
                {"batch_id": str(batch_id)},
            )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._table.read().drop("batch_id")
