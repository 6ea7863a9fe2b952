"""SCD Type 2 history of the lake, for point-in-time lookups of any transaction's state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from crossfoot.functions.columns import all_not_null
from crossfoot.operators.versions import get_daily_snapshots, build_scd2_versions
from crossfoot.primitives.rows import have_same_rows
from crossfoot.primitives.sieve import filter_by_keys
from crossfoot.sources.files import join_path
from crossfoot.sources.reports import write_report
from crossfoot.sources.scratch import materialize, new_scratch_path
from crossfoot.sources.tables import Tables
from crossfoot.sources.versioned import VersionedTable, month_partition

HISTORY_TABLE = "lake_versions"
MISSING_KEY_TABLE = "lake_rows_without_id_or_date"

_HISTORY_SCHEMA = (
    "transaction_id string, version_no int, valid_from date, valid_to date, "
    "partner_id string, program_code string, incentive_amount decimal(18,2), status string"
)


def merge_daily_versions(
    history: VersionedTable, lake: DataFrame, first_day: date | None = None
) -> None:
    """Merge lake rows loaded on or after `first_day` into the history table in a single commit.

    `first_day` defaults to, and is capped at, the high-water mark: the last day merged, which may have late-arriving rows.
    Pass an earlier day if older loads have changed. Only month partitions with added, changed or closed versions are rewritten.
    """
    history.create_if_absent(StructType.fromDDL(_HISTORY_SCHEMA))
    first_day = min(
        first_day or date.max,
        date.fromisoformat(history.notes.get("through", str(date.min))),
    )
    start_date = lit(str(first_day)).cast("date")
    snapshots = materialize(
        get_daily_snapshots(lake.filter(col("load_date") >= start_date))
    )

    needs_rebuild = col("valid_from") >= start_date
    candidates = history.read().filter(
        col("valid_to").isNull() | (col("valid_to") >= start_date)
    )
    affected_ids = materialize(
        snapshots.select("transaction_id").union(
            candidates.filter(needs_rebuild).select("transaction_id")
        )
    )
    old_versions = materialize(
        filter_by_keys(candidates, affected_ids, ["transaction_id"])
    )
    new_versions = materialize(
        build_scd2_versions(snapshots, old_versions.filter(~needs_rebuild))
    )
    if have_same_rows(old_versions, new_versions):
        return

    partition_expr = month_partition("valid_from")
    affected_months = (
        old_versions.union(new_versions).agg(collect_set(partition_expr)).first()[0]
    )
    unchanged = history.read(affected_months).join(
        old_versions, ["transaction_id", "version_no"], "left_anti"
    )
    high_water_mark = snapshots.agg(F.max("valid_from")).first()[0] or first_day
    history.commit(
        new_versions.unionByName(unchanged),
        partition_expr,
        affected_months,
        {"through": str(high_water_mark)},
    )


def update_version_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Incrementally merge new lake loads into the transaction version history, and return the full history."""
    output_dir = output_dir or new_scratch_path(spark, "versions")
    lake = Tables(spark, data_dir).lake
    history = VersionedTable(spark, join_path(output_dir, HISTORY_TABLE))
    merge_daily_versions(history, lake, first_day)
    write_report(
        lake.filter(~all_not_null("transaction_id", "load_date")),
        output_dir,
        MISSING_KEY_TABLE,
    )
    return history.read()
