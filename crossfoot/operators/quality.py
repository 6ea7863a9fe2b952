"""Data quality checks: nulls, duplicate keys, orphan records and unexpected values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when

from crossfoot.functions.columns import all_matching_labels, alias_columns, all_not_null
from crossfoot.functions.dates import to_calendar_date, start_of_day, is_since
from crossfoot.functions.numbers import null_to_zero, percentage
from crossfoot.policy import BOOKING_KEY, CRITICAL_FIELDS, KNOWN_STATUSES, RECENT_DAYS
from crossfoot.primitives.joins import flag_matches, skew_safe_join, add_totals
from crossfoot.primitives.rows import sort_small_result


def null_check(
    df: DataFrame,
    as_of: datetime,
    columns: Mapping[str, str] = CRITICAL_FIELDS,
    table_name: str = "transactions",
    date_column: str = "transaction_date",
) -> DataFrame:
    """Return one row of null counts for the rows dated on or after the day of `as_of`.

    `columns` maps each input column to the name of its output count column. If no rows match, the null counts
    are null rather than 0, so that an empty load is not mistaken for a clean one.
    """
    null_counts = {
        output_name: F.sum(col(column).isNull().cast("long"))
        for column, output_name in columns.items()
    }
    return df.filter(is_since(date_column, start_of_day(as_of))).agg(
        *alias_columns(
            check_type=lit("NULL_CHECK"),
            table_name=lit(table_name),
            total_records=count("*"),
            **null_counts,
        )
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str] = BOOKING_KEY) -> DataFrame:
    """Return keys that occur more than once, with their `duplicate_count`. Nulls are treated as equal."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("duplicate_count"))
        .filter("duplicate_count > 1")
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str] = BOOKING_KEY) -> DataFrame:
    """Report duplicate keys across the full history, sorted by descending `duplicate_count`."""
    return sort_small_result(find_duplicate_keys(df, keys), desc("duplicate_count"))


def orphan_records(
    child: DataFrame,
    parent: DataFrame,
    as_of: datetime,
    key: str = "partner_id",
    days: int = RECENT_DAYS,
    date_column: str = "transaction_date",
    columns: Sequence[str] = (*BOOKING_KEY, "incentive_amount"),
) -> DataFrame:
    """Return recent child rows with no matching key in the parent table. Rows with a null key are always orphans."""
    recent_records = child.filter(is_since(date_column, as_of, days=days))
    return skew_safe_join(
        recent_records, parent.select(key).distinct(), key, "left_anti"
    ).select(*columns)


def status_distribution(
    df: DataFrame,
    as_of: datetime,
    column: str = "status",
    date_column: str = "transaction_date",
) -> DataFrame:
    """Return the count and percentage of each value, including null, for rows dated on or after the day of `as_of`."""
    counts = (
        df.filter(is_since(date_column, start_of_day(as_of)))
        .groupBy(column)
        .agg(count("*").alias("record_count"))
    )
    return (
        add_totals(counts, counts.agg(F.sum("record_count").alias("total")))
        .select(
            column,
            "record_count",
            percentage("record_count", "total", 2).alias("pct_of_total"),
        )
        .orderBy(desc("record_count"))
    )


def quality_history(ledger: DataFrame, partners: DataFrame) -> DataFrame:
    """Count the rows that fail the null, duplicate and orphan checks, and those that pass all three, per booking day."""
    is_complete = all_not_null(*CRITICAL_FIELDS).alias("complete")
    row_count = col("copies")
    complete = col("complete")
    is_known_partner = col("known")
    return (
        flag_matches(
            ledger.select(*BOOKING_KEY, is_complete), partners, "partner_id", "known"
        )
        .groupBy(*BOOKING_KEY, "known")
        .agg(*alias_columns(copies=count("*"), complete=count_if(complete)))
        .groupBy(to_calendar_date("transaction_date").alias("txn_date"))
        .agg(
            *alias_columns(
                total_records=F.sum(row_count),
                null_records=F.sum(row_count - complete),
                duplicate_records=null_to_zero(F.sum(when(row_count > 1, row_count))),
                orphan_records=null_to_zero(F.sum(when(~is_known_partner, row_count))),
                clean_records=null_to_zero(
                    F.sum(when(is_known_partner & (row_count == 1), complete))
                ),
            )
        )
        .withColumn("clean_pct", percentage("clean_records", "total_records", 2))
    )


def validate_transactions(
    ledger: DataFrame,
    partners: DataFrame,
    programs: DataFrame,
    statuses: Sequence[str] = KNOWN_STATUSES,
) -> DataFrame:
    """Add a `reasons` column listing each transaction's failed checks, comma-separated, or an empty string if none."""
    flagged = flag_matches(
        ledger, find_duplicate_keys(ledger), BOOKING_KEY, "repeated", null_safe=True
    )
    flagged = flag_matches(
        flagged, partners, "partner_id", "known_partner", keys_like=ledger
    )
    flagged = flag_matches(
        flagged, programs, "program_code", "known_program", keys_like=ledger
    )
    failure_conditions = {
        "NULL_FIELD": ~all_not_null(*CRITICAL_FIELDS),
        "DUPLICATE": col("repeated"),
        "ORPHAN": ~col("known_partner"),
        "UNKNOWN_PROGRAM": all_not_null("program_code") & ~col("known_program"),
        "NEGATIVE_AMOUNT": col("incentive_amount") < 0,
        "UNEXPECTED_STATUS": ~col("status").isin(*statuses),
    }
    return flagged.select(
        *ledger.columns, all_matching_labels(failure_conditions).alias("reasons")
    )
