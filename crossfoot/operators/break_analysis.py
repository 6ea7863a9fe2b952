"""Full-history analysis of reconciliation breaks between the ledger, lake and reporting tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_add,
    desc_nulls_last,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
)

from crossfoot.functions.columns import (
    changed_fields,
    first_matching_label,
    alias_columns,
    all_not_null,
)
from crossfoot.functions.dates import calendar_days, to_calendar_date, month_start
from crossfoot.functions.numbers import money_sum
from crossfoot.functions.rules import record_version_key
from crossfoot.operators.reconciliation import (
    union_source_and_target,
    source_target_aggs,
)
from crossfoot.primitives.joins import flag_matches, skew_safe_join
from crossfoot.primitives.rows import union_all
from crossfoot.primitives.sieve import prefilter_by_keys
from crossfoot.sources.scratch import materialize_if_large

_COMPARED_FIELDS = ("partner_id", "program_code", "incentive_amount", "status")

# Aging buckets for open items, mapped to their inclusive upper bound in days.
AGE_BUCKETS = {"0-3": 3, "4-7": 7, "8-14": 14}
OLDEST_AGE_BUCKET = "15+"


def recon_full_diff(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return IDs that are missing from one side or whose latest versions differ, using null-safe comparison."""
    version = record_version_key("run_date")
    in_source = col("in_source")
    latest_versions = (
        union_source_and_target(source, target)
        .filter(all_not_null("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            *alias_columns(
                ours=F.max(when(in_source, version)),
                theirs=F.max(when(~in_source, version)),
            )
        )
    )
    source_version = col("ours")
    target_version = col("theirs")
    changed = changed_fields(source_version, target_version, _COMPARED_FIELDS)
    diff_conditions = {
        "NOT_IN_TARGET": target_version.isNull(),
        "PHANTOM_IN_TARGET": source_version.isNull(),
        "CHANGED": changed != "",
    }
    return latest_versions.select(
        "transaction_id",
        *alias_columns(
            diff_type=first_matching_label(diff_conditions),
            changed_columns=changed,
            source_amount=source_version["incentive_amount"],
            target_amount=target_version["incentive_amount"],
            load_date=source_version["run_date"],
            report_date=target_version["run_date"],
        ),
    ).filter(all_not_null("diff_type"))


def month_end_variance_bridge(source: DataFrame, target: DataFrame) -> DataFrame:
    """Break down the variance (source minus target) per month and program into six additive causes.

    Each ID's variance is attributed to the first matching cause: null ID, missing from the target,
    missing from the source, recorded under another month or program on the other side, duplicate rows,
    or changed amount.
    """
    id_totals = (
        union_source_and_target(source, target)
        .groupBy(
            "transaction_id",
            month_start("run_date").alias("month_start"),
            "program_code",
        )
        .agg(*source_target_aggs())
    )
    # Pre-aggregation limits each ID's window to one row per month and program, regardless of its input row count.
    id_window = Window.partitionBy("transaction_id")
    source_count = col("source_count")
    target_count = col("target_count")
    causes = {
        "unkeyed_amount": col("transaction_id").isNull(),
        "missing_amount": F.sum(target_count).over(id_window) == 0,
        "phantom_amount": F.sum(source_count).over(id_window) == 0,
        "moved_amount": least(source_count, target_count) == 0,
        "repeated_amount": source_count != target_count,
        "changed_amount": lit(True),
    }
    total_aggs = alias_columns(
        source_total=money_sum("source_total"), target_total=money_sum("target_total")
    )
    difference = col("source_total") - col("target_total")
    return (
        id_totals.withColumn("cause", first_matching_label(causes))
        .filter(all_not_null("month_start"))
        .groupBy("month_start", "program_code", "cause")
        .agg(*total_aggs)
        .groupBy("month_start", "program_code")
        .agg(
            *total_aggs,
            *(
                money_sum(when(col("cause") == cause, difference)).alias(cause)
                for cause in causes
            ),
        )
    )


def recon_break_aging(source: DataFrame, target: DataFrame, as_of: date) -> DataFrame:
    """Summarize open items by program, side and age bucket on the `as_of` date.

    Source and target rows with the same ID, program, amount and status offset one-to-one in FIFO order;
    the rest are open. Matching uses daily counts, which avoids numbering or pairing individual rows.
    """
    match_keys = ["transaction_id", "program_code", "incentive_amount", "status"]
    daily_counts = (
        union_source_and_target(source, target)
        .groupBy(*match_keys, "run_date")
        .agg(*source_target_aggs())
    )

    # With FIFO matching, the open items are the newest rows on the side that has a surplus.
    item_window = Window.partitionBy(*match_keys)
    surplus = F.sum(col("source_count") - col("target_count")).over(item_window)
    unbalanced = daily_counts.withColumn("surplus", surplus).filter("surplus != 0")
    has_source_surplus = col("surplus") > 0
    row_count = when(has_source_surplus, col("source_count")).otherwise(
        col("target_count")
    )
    newer_count = (
        F.sum(row_count).over(item_window.orderBy(desc_nulls_last("run_date")))
        - row_count
    )
    open_items = unbalanced.withColumn(
        "open", least(row_count, F.abs("surplus") - newer_count)
    ).filter("open > 0")

    age = calendar_days("run_date", lit(as_of))
    buckets = {
        "unknown": age.isNull(),
        **{label: age <= days for label, days in AGE_BUCKETS.items()},
    }
    return open_items.groupBy(
        "program_code",
        *alias_columns(
            side=first_matching_label({"SOURCE": has_source_surplus}, "TARGET"),
            age_bucket=first_matching_label(buckets, OLDEST_AGE_BUCKET),
        ),
    ).agg(
        *alias_columns(
            open_rows=F.sum("open"),
            open_amount=money_sum(col("open") * col("incentive_amount")),
            oldest_date=F.min("run_date"),
        )
    )


def find_unmatched_ids(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the non-null IDs present on only one side, with their `issue_type` and `row_count`."""
    id_counts = (
        union_source_and_target(source, target)
        .filter(all_not_null("transaction_id"))
        .groupBy("transaction_id")
        .agg(*source_target_aggs())
    )
    source_count = col("source_count")
    target_count = col("target_count")
    issue_type = first_matching_label(
        {"NOT_IN_TARGET": target_count == 0, "PHANTOM_IN_TARGET": source_count == 0}
    )
    classified = id_counts.select(
        "transaction_id",
        *alias_columns(issue_type=issue_type, row_count=source_count + target_count),
    )
    return classified.filter(all_not_null("issue_type"))


def recon_rekey_matches(
    source: DataFrame, target: DataFrame, max_days: int = 3
) -> DataFrame:
    """Pair source-only and target-only IDs that appear to be the same payment, reported within `max_days` of loading.

    Candidate report dates are exploded into the join key to avoid a range join. A pair is `unambiguous` if
    neither of its IDs appears in another pair.
    """
    payment_keys = ["partner_id", "program_code", "incentive_amount"]
    unmatched_ids = materialize_if_large(
        find_unmatched_ids(source, target).select("transaction_id")
    )

    def get_unmatched_rows(
        df: DataFrame, id_column: str, date_column: str
    ) -> DataFrame:
        rows = skew_safe_join(
            df.filter(all_not_null(*payment_keys, date_column)),
            unmatched_ids,
            "transaction_id",
            "left_semi",
        )
        return rows.select(
            col("transaction_id").alias(id_column), *payment_keys, date_column
        ).distinct()

    source_candidates = (
        get_unmatched_rows(source, "source_id", "load_date")
        .withColumn("days_apart", explode(sequence(lit(0), lit(max_days))))
        .withColumn("report_date", date_add("load_date", "days_apart"))
    )
    matches = skew_safe_join(
        source_candidates,
        get_unmatched_rows(target, "target_id", "report_date"),
        [*payment_keys, "report_date"],
        "inner",
    )
    pairs = materialize_if_large(
        matches.groupBy("source_id", "target_id").agg(
            F.min("days_apart").alias("days_apart")
        )
    )

    flagged = pairs
    for id_column in ("source_id", "target_id"):
        ambiguous_ids = pairs.groupBy(id_column).count().filter("count > 1")
        flagged = flag_matches(
            flagged, ambiguous_ids, id_column, f"shared_{id_column}", keys_like=pairs
        )
    return flagged.select(
        *pairs.columns,
        expr("NOT (shared_source_id OR shared_target_id)").alias("unambiguous"),
    )


def transaction_flow_trace(
    ledger: DataFrame, lake: DataFrame, reporting: DataFrame
) -> DataFrame:
    """Trace each ID through ledger, lake and reporting, returning its flow status and the lag in days between stages."""
    stages = [
        (ledger, to_calendar_date("transaction_date")),
        (lake, "load_date"),
        (reporting, "report_date"),
    ]
    stage_rows = union_all(
        *(
            df.select("transaction_id", *alias_columns(stop=lit(stage), day=stage_date))
            for stage, (df, stage_date) in enumerate(stages)
        )
    )

    def count_stage_rows(stage: int) -> Column:
        return count_if(col("stop") == stage)

    def min_stage_date(stage: int) -> Column:
        return F.min(when(col("stop") == stage, col("day")))

    in_ledger, in_lake, in_reporting = (
        count_stage_rows(stage) > 0 for stage in range(len(stages))
    )
    booked_date, load_date, report_date = (
        min_stage_date(stage) for stage in range(len(stages))
    )
    status_conditions = {
        "COMPLETE": in_ledger & in_lake & in_reporting,
        "NOT_REPORTED": in_ledger & in_lake,
        "BYPASSED_LAKE": in_ledger & in_reporting,
        "NOT_LOADED": in_ledger,
        "NOT_IN_LEDGER": in_lake,
    }
    return (
        stage_rows.filter(all_not_null("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            *(
                count_stage_rows(stage).alias(f"{name}_rows")
                for stage, name in enumerate(("ledger", "lake", "reporting"))
            ),
            *alias_columns(
                booked_date=booked_date,
                days_to_load=calendar_days(booked_date, load_date),
                days_to_report=calendar_days(load_date, report_date),
                flow_status=first_matching_label(
                    status_conditions, "PHANTOM_IN_TARGET"
                ),
            ),
        )
    )


def lake_amount_faults(ledger: DataFrame, lake: DataFrame) -> DataFrame:
    """Return ledger amounts whose ID was loaded into the lake but has no row with a matching amount.

    These errors propagate unchanged to reporting, so the daily reconciliation cannot detect them. `fault` is
    CENTS_CUT if the lake truncated the cents, AMOUNT_LOST if all its amounts are null, and ALTERED otherwise.
    """
    match_keys = ["transaction_id", "incentive_amount"]
    amount = col("incentive_amount")
    combined = union_all(
        ledger.filter(all_not_null(amount)).select(
            *match_keys, lit(False).alias("loaded")
        ),
        lake.select(*match_keys, lit(True).alias("loaded")),
    )
    amounts = (
        combined.filter(all_not_null("transaction_id"))
        .groupBy(*match_keys)
        .agg(bool_or("loaded").alias("loaded"))
    )
    unmatched = materialize_if_large(
        amounts.filter("NOT loaded").select(
            "transaction_id", amount.alias("ledger_amount")
        )
    )

    lake_amounts = materialize_if_large(
        prefilter_by_keys(lake, unmatched, "transaction_id")
        .select(*match_keys)
        .distinct()
    )
    lake_ranges = lake_amounts.groupBy("transaction_id").agg(
        *alias_columns(least_loaded=F.min(amount), greatest_loaded=F.max(amount))
    )
    truncated_amount = (col("ledger_amount") - col("ledger_amount") % 1).alias(
        "incentive_amount"
    )
    mismatches = skew_safe_join(unmatched, lake_ranges, "transaction_id", "inner")
    fault = first_matching_label(
        {"CENTS_CUT": col("cut"), "AMOUNT_LOST": col("least_loaded").isNull()},
        "ALTERED",
    )
    flagged = flag_matches(
        mismatches.select("*", truncated_amount), lake_amounts, match_keys, "cut"
    )
    return flagged.select(*mismatches.columns, fault.alias("fault"))
