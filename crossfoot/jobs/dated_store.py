"""Maintain date-partitioned copies of the ledger, lake and reporting tables so daily checks can prune partitions."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit

from crossfoot.functions.columns import alias_columns
from crossfoot.functions.dates import to_calendar_date
from crossfoot.functions.digests import checksum_agg
from crossfoot.primitives.rows import union_with_label
from crossfoot.session import default_settings, get_shuffle_partitions, run_concurrently
from crossfoot.sources.files import Location
from crossfoot.sources.reports import replace_partitions
from crossfoot.sources.scratch import new_scratch_path
from crossfoot.sources.tables import (
    LAKE,
    LEDGER,
    LEDGER_PARTITION_COLUMN,
    REPORTING,
    Tables,
)

PARTITION_COLUMNS = {
    LEDGER: LEDGER_PARTITION_COLUMN,
    LAKE: "load_date",
    REPORTING: "report_date",
}

# Spark's partition name for rows with a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Without this limit, Spark launches one task per daily partition directory whenever it lists a store.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Cache of each store's DataFrame and control totals as verified by a completed load, keyed by path.
VerifiedStores = dict[str, tuple[DataFrame, dict[str, tuple]]]


class ControlTotalError(RuntimeError):
    """Raised when a store's control totals do not match its source after a load."""


def add_partition_columns(tables: Tables) -> dict[str, DataFrame]:
    """Return the ledger, lake and reporting tables, each with its partition column."""
    ledger = tables.ledger.withColumn(
        LEDGER_PARTITION_COLUMN, to_calendar_date("transaction_date")
    )
    return {LEDGER: ledger, LAKE: tables.lake, REPORTING: tables.reporting}


def load_days(
    rows: DataFrame, path: str, day: str, verified: VerifiedStores | None = None
) -> DataFrame:
    """Sync a table partitioned by `day` with `rows`, overwriting only changed partitions, and return the table.

    Changes are detected from the stored files themselves, so the next load repairs an interrupted one. Partitions
    no longer in the source are truncated. Consecutive loads with no other writer in between can share the
    `verified` cache to reuse the previous load's control totals instead of rescanning the table.
    """
    store = Location(rows.sparkSession, path)
    verified = {} if verified is None else verified
    store.make_folder()
    source_totals = _compute_control_totals(rows, day)
    if path in verified:
        # Evict the entry until this load is verified, so an interruption cannot leave stale totals in the cache.
        target_df, target_totals = verified.pop(path)
    else:
        target_df = _read_with_schema(rows, path)
        target_totals = _compute_control_totals(target_df, day)

    if stale_partitions := {
        name for name, _ in source_totals.items() ^ target_totals.items()
    }:
        is_stale = _in_partitions(day, stale_partitions)
        replace_partitions(rows.filter(is_stale).hint("rebalance", day), path, day)
        for removed_partition in stale_partitions - source_totals.keys():
            rows.drop(day).filter("false").write.mode("overwrite").parquet(
                (store / f"{day}={removed_partition}").path
            )

        target_df = _read_with_schema(rows, path)
        loaded_totals = _compute_control_totals(target_df.filter(is_stale), day)
        if mismatched := [
            name
            for name in stale_partitions
            if loaded_totals.get(name) != source_totals.get(name)
        ]:
            raise ControlTotalError(
                f"{path} differs from its input on {', '.join(sorted(mismatched))}"
            )
    verified[path] = target_df, source_totals
    return target_df


def _read_with_schema(template_df: DataFrame, path: str) -> DataFrame:
    return (
        template_df.sparkSession.read.schema(template_df.schema)
        .parquet(path)
        .select(*template_df.columns)
    )


def _partition_name(day: str) -> Column:
    return coalesce(col(day).cast("string"), lit(_NULL_PARTITION))


def _in_partitions(day: str, partitions: Collection[str]) -> Column:
    """Return a filter for the given partitions. It compares date literals to allow Parquet predicate pushdown."""
    dates = [expr(f"DATE '{name}'") for name in partitions if name != _NULL_PARTITION]
    return col(day).isin(dates) | (
        col(day).isNull() & lit(_NULL_PARTITION in partitions)
    )


def _compute_control_totals(rows: DataFrame, day: str) -> dict[str, tuple]:
    """Return the row count, total amount and checksum of each partition."""
    totals_df = rows.groupBy(day).agg(
        count("*"), F.sum("incentive_amount"), checksum_agg(rows.columns)
    )
    return {
        row[0]: row[1:]
        for row in totals_df.withColumn(day, _partition_name(day)).collect()
    }


def load_stores(
    inputs: Mapping[str, DataFrame],
    stores: Tables,
    verified: VerifiedStores | None = None,
) -> dict[str, DataFrame]:
    """Load the tables returned by `add_partition_columns` concurrently."""
    load = partial(load_days, verified=verified)
    load_tasks = {
        name: partial(load, df, stores.path(name), PARTITION_COLUMNS[name])
        for name, df in inputs.items()
    }
    with default_settings(
        stores.spark,
        {_LISTING_PARALLELISM_KEY: str(get_shuffle_partitions(stores.spark))},
    ):
        return run_concurrently(stores.spark, load_tasks)


def update_dated_stores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    verified: VerifiedStores | None = None,
) -> DataFrame:
    """Update the daily partitions of the ledger, lake and reporting tables, and return per-partition totals.

    The output directory can then be used as an input. List it before the original directory, which provides the
    remaining tables. See `load_days` for `verified`.
    """
    stores = Tables(spark, output_dir or new_scratch_path(spark, "stores"))
    distinct_ids = count_distinct("transaction_id")
    total_amount = F.sum("incentive_amount")
    metrics = alias_columns(
        row_count=count("*"), distinct_ids=distinct_ids, total_amount=total_amount
    )
    totals = {
        name: df.groupBy(*alias_columns(partition_date=PARTITION_COLUMNS[name])).agg(
            *metrics
        )
        for name, df in load_stores(
            add_partition_columns(Tables(spark, data_dir)), stores, verified
        ).items()
    }
    return union_with_label("table_name", totals)
