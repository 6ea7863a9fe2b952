"""Compute the upserts and deletes that sync the reporting table with one load date of the lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from crossfoot.functions.columns import first_matching_label, all_not_null
from crossfoot.functions.rules import record_version_key
from crossfoot.operators.reconciliation import recon_phantoms
from crossfoot.primitives.joins import skew_safe_join
from crossfoot.primitives.rows import union_all


def build_corrections(lake: DataFrame, day: date) -> DataFrame:
    """Build the expected reporting row for each ID loaded on `day`, using its highest-precedence version of that day."""
    return (
        lake.filter((col("load_date") == day) & all_not_null("transaction_id"))
        .groupBy("transaction_id")
        .agg(F.max(record_version_key("load_date")).alias("version"))
        .select("transaction_id", "version.*")
        .select(*lake.columns)
        .withColumnRenamed("load_date", "report_date")
    )


def find_ids_to_repair(
    reporting: DataFrame, corrections: DataFrame, lake: DataFrame, day: date
) -> DataFrame:
    """Return the IDs of the corrections and of the day's phantom records, distinguished by `is_corrected`.

    The two sets are disjoint because phantom IDs do not exist in the lake.
    """
    phantom_ids = (
        recon_phantoms(lake, reporting, day).select("transaction_id").distinct()
    )
    return union_all(
        corrections.select("transaction_id").withColumn("is_corrected", lit(True)),
        phantom_ids.withColumn("is_corrected", lit(False)),
    )


def mark_for_repair(
    reporting: DataFrame, repair_ids: DataFrame, day: date
) -> DataFrame:
    """Add `action`: REPLACED if the row's ID has a correction, REMOVED for a phantom reported on `day`, otherwise null."""
    is_corrected = col("is_corrected")
    action = first_matching_label(
        {
            "REPLACED": is_corrected,
            "REMOVED": ~is_corrected & (col("report_date") == day),
        }
    )
    return skew_safe_join(
        reporting, repair_ids, "transaction_id", null_safe=True
    ).select(*reporting.columns, action.alias("action"))
