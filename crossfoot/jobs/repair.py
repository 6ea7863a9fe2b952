"""Job that repairs a stored copy of the reporting table using the lake as the source of truth."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit

from crossfoot.clock import now
from crossfoot.functions.columns import all_not_null
from crossfoot.operators.repair import (
    build_corrections,
    find_ids_to_repair,
    mark_for_repair,
)
from crossfoot.primitives.rows import have_same_rows
from crossfoot.primitives.sieve import prefilter_by_keys
from crossfoot.sources.files import join_path
from crossfoot.sources.scratch import new_scratch_path, materialize_if_large
from crossfoot.sources.tables import Tables
from crossfoot.sources.versioned import (
    VersionedTable,
    month_partition_value,
    month_partition,
)

REPAIRED_TABLE = "reporting_repaired"
DISPLACED_ROWS_TABLE = "reporting_displaced"


def repair_day(
    table: VersionedTable, displaced_log: VersionedTable, lake: DataFrame, day: date
) -> None:
    """Upsert the day's lake records into `table` and delete its phantoms, rewriting only the affected month partitions.

    Replaced and deleted rows are first saved to `displaced_log`, partitioned by the table version they came from.
    If the job fails before the table commit, a retry therefore overwrites the same log entry. A repair that
    would change nothing skips both writes.
    """
    corrections = materialize_if_large(build_corrections(lake, day))
    repair_ids = materialize_if_large(
        find_ids_to_repair(
            table.read([month_partition_value(day)]), corrections, lake, day
        )
    )
    candidates = materialize_if_large(
        prefilter_by_keys(table.read(), repair_ids, "transaction_id")
    )
    displaced = materialize_if_large(
        mark_for_repair(candidates, repair_ids, day).filter(all_not_null("action"))
    )
    if have_same_rows(displaced.drop("action"), corrections):
        return
    displaced_log.commit(
        displaced.withColumn("repair_date", lit(day)), lit(table.version)
    )

    partition_expr = month_partition("report_date")
    affected_months = {
        month_partition_value(day),
        *displaced.agg(collect_set(partition_expr)).first()[0],
    }
    unchanged = (
        mark_for_repair(table.read(affected_months), repair_ids, day)
        .filter(~all_not_null("action"))
        .drop("action")
    )
    table.commit(
        unchanged.unionByName(corrections), partition_expr, replacing=affected_months
    )


def reporting_repair_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Repair one day in a stored copy of the reporting table and return the table. The first run creates the copy."""
    as_of = as_of or now()
    output_dir = output_dir or new_scratch_path(spark, "repair")
    tables = Tables(spark, data_dir)
    table = VersionedTable(spark, join_path(output_dir, REPAIRED_TABLE))
    if not table.version:
        table.commit(tables.reporting, month_partition("report_date"))
    repair_day(
        table,
        VersionedTable(spark, join_path(output_dir, DISPLACED_ROWS_TABLE)),
        tables.lake,
        as_of.date(),
    )
    return table.read()
