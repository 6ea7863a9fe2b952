"""Reconcile the lake (source) against the reporting system (target): totals, breaks and phantom records.

Nulls follow SQL semantics by default: a null key never matches, and comparing a value with null is not a mismatch.
With `null_safe`, comparisons use null-safe equality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    nullifzero,
    when,
)

from crossfoot.functions.columns import (
    first_matching_label,
    alias_columns,
    all_not_null,
)
from crossfoot.functions.numbers import cast_money, null_to_zero
from crossfoot.primitives.joins import skew_safe_join
from crossfoot.primitives.rows import repeat_rows, skew_safe_sort, union_all
from crossfoot.primitives.sieve import prefilter_by_keys
from crossfoot.sources.history import DayRange
from crossfoot.sources.scratch import materialize_if_large


@dataclass(frozen=True)
class ColumnMapping:
    """Names of the columns to compare. Override the defaults to reconcile other pairs of tables."""

    key: str = "transaction_id"
    amount: str = "incentive_amount"
    status: str = "status"
    source_date: str = "load_date"
    target_date: str = "report_date"
    context: tuple[str, ...] = ("partner_id", "program_code")


TRANSACTION_MAPPING = ColumnMapping()


def union_source_and_target(
    source: DataFrame, target: DataFrame, layout: ColumnMapping = TRANSACTION_MAPPING
) -> DataFrame:
    """Union both tables, adding an `in_source` flag and renaming each side's date column to `run_date`.

    Aggregating the union compares the sides in one shuffle; aggregating each side and then joining takes more.
    """
    return union_all(
        source.withColumnRenamed(layout.source_date, "run_date").withColumn(
            "in_source", lit(True)
        ),
        target.withColumnRenamed(layout.target_date, "run_date").withColumn(
            "in_source", lit(False)
        ),
    )


def source_target_aggs(amount: str = TRANSACTION_MAPPING.amount) -> list[Column]:
    """Return aggregates for `union_source_and_target` output: each side's row count and total (null if no amounts)."""
    in_source = col("in_source")
    return alias_columns(
        source_count=count_if(in_source),
        target_count=count_if(~in_source),
        source_total=cast_money(F.sum(when(in_source, col(amount)))),
        target_total=cast_money(F.sum(when(~in_source, col(amount)))),
    )


def compare_totals(
    source: DataFrame,
    target: DataFrame,
    by: Sequence[str],
    null_safe: bool = True,
    layout: ColumnMapping = TRANSACTION_MAPPING,
) -> DataFrame:
    """Return each side's row count and total, the variances (source minus target) and `reconciliation_status` per group.

    Metrics are null for a missing side. Unless `null_safe` is set, a group with a null key produces a separate
    MISSING_IN_TARGET row for each side, and two null totals are reported as a VARIANCE.
    """
    is_unmatchable = lit(False) if null_safe else ~all_not_null(*by)
    totals = (
        union_source_and_target(source, target, layout)
        .groupBy(*by, (is_unmatchable & col("in_source")).alias("_apart"))
        .agg(*source_target_aggs(layout.amount))
    )
    source_count = nullifzero("source_count")
    target_count = nullifzero("target_count")
    source_total = col("source_total")
    target_total = col("target_total")
    totals_match = (
        source_total.eqNullSafe(target_total)
        if null_safe
        else source_total == target_total
    )
    status_conditions = {
        "MISSING_IN_TARGET": target_count.isNull() | is_unmatchable,
        "MISSING_IN_SOURCE": source_count.isNull(),
        "MATCHED": (source_count == target_count) & totals_match,
    }
    return totals.select(
        *by,
        *alias_columns(
            source_count=source_count,
            target_count=target_count,
            count_variance=source_count - target_count,
            source_total=source_total,
            target_total=target_total,
            amount_variance=cast_money(source_total - target_total),
            reconciliation_status=first_matching_label(status_conditions, "VARIANCE"),
        ),
    )


def _compare_totals_for_days(
    source: DataFrame,
    target: DataFrame,
    date_range: DayRange,
    by: Sequence[str],
    null_safe: bool,
    layout: ColumnMapping,
) -> DataFrame:
    source = source.filter(date_range.contains(layout.source_date))
    target = target.filter(date_range.contains(layout.target_date))
    return compare_totals(source, target, by, null_safe, layout)


def recon_summary(
    source: DataFrame,
    target: DataFrame,
    day: date,
    by: str = "program_code",
    null_safe: bool = False,
    layout: ColumnMapping = TRANSACTION_MAPPING,
) -> DataFrame:
    """Compare one day's counts and totals per program, sorted by status and then by absolute variance descending."""
    summary = _compare_totals_for_days(
        source, target, DayRange(day, day), [by], null_safe, layout
    )
    return summary.orderBy(
        "reconciliation_status", F.abs("amount_variance").desc_nulls_last()
    )


def reconcile_month_to_date(
    source: DataFrame,
    target: DataFrame,
    day: date,
    by: str = "partner_id",
    layout: ColumnMapping = TRANSACTION_MAPPING,
) -> DataFrame:
    """Compare counts and totals per partner from the first of the month through `day`, using null-safe equality."""
    return _compare_totals_for_days(
        source, target, DayRange(day.replace(day=1), day), [by], True, layout
    )


def reconcile_history(
    source: DataFrame,
    target: DataFrame,
    date_range: DayRange,
    by: str = "program_code",
    layout: ColumnMapping = TRANSACTION_MAPPING,
) -> DataFrame:
    """Compute the null-safe summary for every `run_date` in `date_range` in a single pass over the tables."""
    return _compare_totals_for_days(
        source, target, date_range, ["run_date", by], True, layout
    )


def recon_breaks(
    source: DataFrame,
    target: DataFrame,
    day: date,
    null_safe: bool = False,
    layout: ColumnMapping = TRANSACTION_MAPPING,
) -> DataFrame:
    """Return the day's source rows missing from the target, and each joined pair that differs in amount or status.

    Rows are matched against the target's full history, so being reported on a different day is not a break.
    Exact duplicates are counted before the join, so a million identical rows on both sides need only one comparison.
    """
    key, context = layout.key, layout.context

    def count_duplicates(df: DataFrame, side: str, *extra_columns: str) -> DataFrame:
        compared_columns = {
            f"{side}_amount": layout.amount,
            f"{side}_status": layout.status,
        }
        return df.groupBy(key, *extra_columns, *alias_columns(**compared_columns)).agg(
            count("*").alias(f"{side}_copies")
        )

    def is_mismatch(field: str) -> Column:
        source_value = col(f"source_{field}")
        target_value = col(f"target_{field}")
        return (
            ~source_value.eqNullSafe(target_value)
            if null_safe
            else source_value != target_value
        )

    break_conditions = {
        "NOT_IN_TARGET": col("target_copies").isNull(),
        "AMOUNT_MISMATCH": is_mismatch("amount"),
        "STATUS_MISMATCH": is_mismatch("status"),
    }
    source_counts = materialize_if_large(
        count_duplicates(
            source.filter(DayRange(day, day).contains(layout.source_date)),
            "source",
            *context,
        )
    )
    joined = skew_safe_join(
        source_counts,
        materialize_if_large(
            count_duplicates(
                prefilter_by_keys(target.filter(all_not_null(key)), source_counts, key),
                "target",
            )
        ),
        key,
    )
    distinct_breaks = joined.withColumn(
        "break_type", first_matching_label(break_conditions)
    ).filter(all_not_null("break_type"))
    breaks = repeat_rows(
        distinct_breaks, col("source_copies") * coalesce("target_copies", lit(1))
    ).select(
        key,
        *context,
        "source_amount",
        "target_amount",
        (col("source_amount") - col("target_amount")).alias("amount_difference"),
        "source_status",
        "target_status",
        "break_type",
    )
    abs_difference = F.abs(col("source_amount") - null_to_zero("target_amount"))
    return skew_safe_sort(breaks, "break_type", abs_difference.desc_nulls_last())


def recon_phantoms(
    source: DataFrame,
    target: DataFrame,
    day: date,
    layout: ColumnMapping = TRANSACTION_MAPPING,
) -> DataFrame:
    """Return the day's target rows whose key never appears in the source. A row with a null key is always a phantom.

    Nearly all keys match a same-day load, so only the few unmatched keys are looked up in the source's full history.
    """
    key = layout.key
    is_on_day = DayRange(day, day).contains
    daily_target = materialize_if_large(target.filter(is_on_day(layout.target_date)))
    daily_source_keys = (
        source.filter(is_on_day(layout.source_date)).select(key).distinct()
    )
    unmatched = materialize_if_large(
        skew_safe_join(daily_target, daily_source_keys, key, "left_anti")
    )
    historical_keys = materialize_if_large(
        prefilter_by_keys(source, unmatched, key).select(key).distinct()
    )
    return skew_safe_join(unmatched, historical_keys, key, "left_anti").select(
        key,
        *layout.context,
        layout.amount,
        layout.target_date,
        lit("PHANTOM_IN_TARGET").alias("issue_type"),
    )


def recon_variance_streaks(source: DataFrame, target: DataFrame) -> DataFrame:
    """Find each program's streaks of consecutive unmatched days. Days without rows neither end nor extend a streak."""
    daily_totals = (
        union_source_and_target(source, target)
        .filter(all_not_null("program_code", "run_date"))
        .groupBy("program_code", "run_date")
        .agg(*source_target_aggs())
    )
    count_variance = col("source_count") - col("target_count")
    amount_variance = null_to_zero("source_total") - null_to_zero("target_total")
    is_matched = (count_variance == 0) & (amount_variance == 0)

    # Gaps and islands: all unmatched days in a streak have the same number of later matched days.
    latest_first_window = Window.partitionBy("program_code").orderBy(desc("run_date"))
    return (
        daily_totals.withColumn(
            "matches_ahead", count_if(is_matched).over(latest_first_window)
        )
        .filter(~is_matched)
        .groupBy("program_code", "matches_ahead")
        .agg(
            *alias_columns(
                first_day=F.min("run_date"),
                last_day=F.max("run_date"),
                day_count=count("*"),
                net_count_variance=F.sum(count_variance),
                net_amount_variance=cast_money(F.sum(amount_variance)),
                still_open=col("matches_ahead") == 0,
            )
        )
        .drop("matches_ahead")
    )
