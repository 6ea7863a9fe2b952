"""Deduplication and entity resolution for records duplicated under the same ID or different IDs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, struct, translate

from crossfoot.functions.columns import (
    all_matching_labels,
    all_of,
    alias_columns,
    all_not_null,
)
from crossfoot.functions.numbers import cast_money, null_to_zero
from crossfoot.policy import BOOKING_KEY
from crossfoot.primitives.graph import cluster_members
from crossfoot.primitives.joins import skew_safe_join, find_duplicate_candidates
from crossfoot.primitives.rows import repeat_rows
from crossfoot.primitives.timeline import sessionize
from crossfoot.sources.scratch import materialize_if_large

# Deduplication keeps the row with the highest values in these columns, compared in order.
_PRECEDENCE_COLUMNS = ("settlement_date", "incentive_amount", "status", "program_code")

# Characters stripped when normalizing company names, since they vary between spellings.
_NAME_PUNCTUATION = " ,."


def deduplicate(ledger: DataFrame) -> DataFrame:
    """Keep the highest-precedence row per booking key, adding the key's original number of rows as `row_count`."""
    deduplicated = ledger.groupBy(*BOOKING_KEY).agg(
        *alias_columns(best=F.max(struct(*_PRECEDENCE_COLUMNS)), row_count=count("*"))
    )
    return deduplicated.select("*", "best.*").select(*ledger.columns, "row_count")


def dropped_duplicates(ledger: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the rows removed by `deduplicate`. Together with the retained rows, they reproduce the ledger exactly."""
    survivors = deduplicated.filter("row_count > 1").select(
        *BOOKING_KEY, struct(*_PRECEDENCE_COLUMNS).alias("winner")
    )
    duplicate_rows = skew_safe_join(
        ledger, materialize_if_large(survivors), BOOKING_KEY, "inner", null_safe=True
    )
    matches_survivor = all_of(
        col(name).eqNullSafe(col("winner")[name]) for name in _PRECEDENCE_COLUMNS
    )
    versions = duplicate_rows.groupBy(
        *ledger.columns, matches_survivor.cast("int").alias("kept_copies")
    ).count()
    return repeat_rows(versions, col("count") - col("kept_copies")).select(
        *ledger.columns
    )


def find_conflicting_ids(
    df: DataFrame,
    key_column: str = "transaction_id",
    amount_column: str = "incentive_amount",
) -> DataFrame:
    """Return IDs with conflicting rows and the columns that differ. Exact duplicates do not count as conflicts."""
    versions = (
        find_duplicate_candidates(df.filter(all_not_null(key_column)), [key_column])
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
    )

    def has_conflict(column: str) -> Column:
        return (F.min(column) < F.max(column)) | count(column).between(
            1, count("*") - 1
        )

    return (
        versions.groupBy(key_column)
        .agg(
            *alias_columns(
                row_count=F.sum("copies"),
                version_count=count("*"),
                conflicting_columns=all_matching_labels(
                    {
                        name: has_conflict(name)
                        for name in df.columns
                        if name != key_column
                    }
                ),
                amount_spread=F.max(amount_column) - F.min(amount_column),
            )
        )
        .filter("version_count > 1")
    )


def duplicate_payment_clusters(
    ledger: DataFrame, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Cluster transaction IDs that appear to be resubmissions of the same claim, following links transitively.

    Two IDs are linked if they have the same partner, program and amount and are within `max_gap` of each other.
    """
    payment_keys = ["partner_id", "program_code", "incentive_amount"]
    columns = ["transaction_id", *payment_keys, "transaction_date"]
    candidates = materialize_if_large(
        find_duplicate_candidates(
            ledger.filter(all_not_null(*columns)).select(*columns), payment_keys
        ).distinct()
    )
    sessions = sessionize(candidates, payment_keys, "transaction_date", max_gap)
    return cluster_members(sessions, "transaction_id", [*payment_keys, "run_start"])


def duplicate_partner_clusters(partners: DataFrame, ledger: DataFrame) -> DataFrame:
    """Cluster partner IDs of the same company, including across renames, and add each cluster's total incentives.

    Two IDs are linked if they share a country and a name, ignoring case, spaces, commas and periods.
    """
    normalized_name = translate(lower("partner_name"), _NAME_PUNCTUATION, "")
    normalized_partners = partners.withColumn("name", normalized_name).filter(
        all_not_null("partner_id", "country") & (normalized_name != "")
    )
    clusters = materialize_if_large(
        cluster_members(normalized_partners, "partner_id", ["name", "country"])
    )
    claims_by_cluster = skew_safe_join(ledger, clusters, "partner_id", "inner").groupBy(
        "cluster_id"
    )
    totals = materialize_if_large(
        claims_by_cluster.agg(F.sum("incentive_amount").alias("cluster_total"))
    )
    return skew_safe_join(clusters, totals, "cluster_id").withColumn(
        "cluster_total", cast_money(null_to_zero("cluster_total"))
    )
