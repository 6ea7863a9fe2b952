"""Write the dashboard extract, either as a full rebuild or as an incremental refresh."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit

from crossfoot.clock import now
from crossfoot.functions.columns import any_of, alias_columns
from crossfoot.functions.dates import is_since
from crossfoot.functions.digests import checksum_agg
from crossfoot.operators import extract
from crossfoot.policy import DASHBOARD_YEARS
from crossfoot.primitives.joins import skew_safe_join
from crossfoot.primitives.rows import skew_safe_sort
from crossfoot.sources.files import join_path
from crossfoot.sources.history import DayRange
from crossfoot.sources.reports import write_report
from crossfoot.sources.scratch import new_scratch_path, materialize_if_large
from crossfoot.sources.tables import LEDGER_PARTITION_COLUMN, Tables
from crossfoot.sources.versioned import VersionedTable, month_partition


def bi_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Overwrite the denormalized two-year dashboard extract and return the written rows."""
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    ledger = tables.ledger_since(as_of, years=DASHBOARD_YEARS)
    extract_df = extract.bi_extract(
        ledger, tables.partners, tables.programs, as_of, ordered=ordered
    )
    written_df = write_report(
        extract_df, output_dir or new_scratch_path(spark, "extract"), "bi_extract"
    )
    # Sort again after reading back, because Spark reads the largest files first regardless of file name.
    return (
        skew_safe_sort(written_df, desc("transaction_date")) if ordered else written_df
    )


def refresh_extract(
    store: VersionedTable,
    ledger: DataFrame,
    partners: DataFrame,
    programs: DataFrame,
    as_of: datetime,
) -> set[int]:
    """Incrementally refresh the stored extract to match a full rebuild at `as_of`, and return the changed months.

    Each month is stored with a checksum of its claims and the partners and programs they reference, and is rebuilt
    only if that checksum changes. This detects late-arriving claims and updates to old ones, which a date comparison
    would miss. If the ledger has its partition column, only the partitions of the changed months are reread.
    """
    partition_expr = month_partition("transaction_date")
    facts = ledger.filter(is_since("transaction_date", as_of, years=DASHBOARD_YEARS))
    checksums = _compute_month_checksums(
        facts.drop(LEDGER_PARTITION_COLUMN), partners, programs
    )
    changed_months = {
        int(month) for month, _ in checksums.items() ^ store.notes.items()
    }
    if changed_months or not store.version:
        date_col = (
            LEDGER_PARTITION_COLUMN
            if LEDGER_PARTITION_COLUMN in facts.columns
            else "transaction_date"
        )
        affected_facts = facts.filter(
            any_of(
                [
                    lit(False),
                    *(
                        DayRange.of_month(month).contains(date_col)
                        for month in changed_months
                    ),
                ]
            )
        )
        store.commit(
            extract.bi_extract(affected_facts, partners, programs, as_of),
            partition_expr,
            replacing=changed_months,
            notes=checksums,
        )
    return changed_months


def _compute_month_checksums(
    facts: DataFrame, partners: DataFrame, programs: DataFrame
) -> dict[str, str]:
    dimensions = {
        "partner_id": extract.build_partner_dimension(partners),
        "program_code": extract.build_program_dimension(programs),
    }
    fact_groups = facts.groupBy(
        month_partition("transaction_date").alias("month"), *dimensions
    )
    joined_df = fact_groups = materialize_if_large(
        fact_groups.agg(checksum_agg(facts.columns).alias("claims"))
    )
    for join_key, dim_df in dimensions.items():
        dim_checksums = dim_df.groupBy(join_key).agg(
            checksum_agg(dim_df.columns).alias(f"{join_key}_records")
        )
        joined_df = skew_safe_join(
            joined_df,
            materialize_if_large(dim_checksums),
            join_key,
            keys_like=fact_groups,
        )
    month_checksums = joined_df.groupBy("month").agg(checksum_agg(joined_df.columns))
    return {str(month): checksum for month, checksum in month_checksums.collect()}


def get_rolling_extract(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the versioned extract table that `roll_extract_forward` maintains in `output_dir`."""
    return VersionedTable(spark, join_path(output_dir, "bi_extract_rolling"))


def roll_extract_forward(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Refresh the stored extract, rewriting only the changed months, and return its control totals."""
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    store = get_rolling_extract(spark, output_dir or new_scratch_path(spark, "extract"))
    ledger = tables.dated_ledger_since(as_of, years=DASHBOARD_YEARS)
    refresh_extract(store, ledger, tables.partners, tables.programs, as_of)

    # Also group by the monthly metrics, so a month with inconsistent values shows up as multiple rows.
    group_cols = ("txn_year", "txn_month", "program_code")
    metric_cols = (
        "monthly_txn_count",
        "monthly_total_incentive",
        "monthly_active_partners",
    )
    counts_df = (
        store.read()
        .groupBy(*group_cols, *metric_cols)
        .agg(*alias_columns(extract_rows=count("*")))
    )
    return counts_df.select(*group_cols, "extract_rows", *metric_cols)
