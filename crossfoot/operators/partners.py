"""Partner reports: master data audits, performance, retention and churn."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lead,
    lit,
    row_number,
    stack,
    try_divide,
    unix_date,
    when,
)

from crossfoot.functions.columns import (
    all_matching_labels,
    first_matching_label,
    alias_columns,
    all_not_null,
)
from crossfoot.functions.dates import month_start, is_since
from crossfoot.functions.numbers import mean, money_sum, null_to_zero
from crossfoot.functions.rules import (
    has_status,
    settlement_gap_days,
    is_late_settlement,
)
from crossfoot.operators.eligibility import ELIGIBILITY_PERIOD_COLUMNS
from crossfoot.policy import DASHBOARD_YEARS, SETTLEMENT_THRESHOLD_DAYS
from crossfoot.primitives.joins import equijoin
from crossfoot.primitives.ordered import rank_descending
from crossfoot.primitives.timeline import period_day_bounds
from crossfoot.sources.scratch import materialize_if_large


def active_partners(partners: DataFrame) -> DataFrame:
    """Return the partner records flagged as active."""
    return partners.filter(col("active_flag") == 1)


def get_partner_attributes(partners: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per active partner, taking the minimum of each attribute across its active records."""
    active_records = active_partners(partners).filter(all_not_null("partner_id"))
    return active_records.groupBy("partner_id").agg(
        *(F.min(name).alias(name) for name in attributes)
    )


def partner_master_audit(
    partners: DataFrame, ledger: DataFrame, as_of_date: date
) -> DataFrame:
    """Find partners whose records would fan out extract rows or distort eligibility checks, with transaction counts."""
    records = partners.filter(all_not_null("partner_id")).select(
        "*", *period_day_bounds(*ELIGIBILITY_PERIOD_COLUMNS)
    )
    is_active = col("active_flag") == 1
    first_day = col("first_day")
    last_day = col("last_day")
    valid_end = when(first_day <= last_day, last_day)
    periods_by_start = records.groupBy("partner_id", "first_day").agg(
        *alias_columns(
            records=count("*"),
            active=count_if(is_active),
            reversed=bool_or(first_day > last_day),
            stale=bool_or(is_active & (last_day < unix_date(lit(as_of_date)))),
            soonest_end=F.min(valid_end),
            latest_end=F.max(valid_end),
        )
    )
    # Periods overlap if they share a start date but have different end dates, or if one starts before an earlier one has ended.
    preceding_window = (
        Window.partitionBy("partner_id")
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = (col("soonest_end") < col("latest_end")) | (
        all_not_null("latest_end")
        & (first_day <= F.max("latest_end").over(preceding_window))
    )
    failure_conditions = {
        "MULTIPLE_ACTIVE": F.sum("active") > 1,
        "REVERSED_PERIOD": bool_or("reversed"),
        "OVERLAP": bool_or("overlaps"),
        "STALE_FLAG": bool_or("stale"),
    }
    invalid_partners = materialize_if_large(
        periods_by_start.withColumn("overlaps", has_overlap)
        .groupBy("partner_id")
        .agg(
            *alias_columns(
                faults=all_matching_labels(failure_conditions),
                row_count=F.sum("records"),
            )
        )
        .filter(col("faults") != "")
    )
    transaction_counts = ledger.groupBy("partner_id").agg(
        count("*").alias("transaction_count")
    )
    return equijoin(invalid_partners, transaction_counts, "partner_id").withColumn(
        "transaction_count", null_to_zero("transaction_count")
    )


def partner_scorecard(
    ledger: DataFrame,
    partners: DataFrame,
    as_of: datetime,
    years: int = DASHBOARD_YEARS,
    threshold_days: int = SETTLEMENT_THRESHOLD_DAYS,
) -> DataFrame:
    """Summarize each partner's volume, errors and settlement time, and rank it by total incentive within its region."""
    amount = col("incentive_amount")
    measures = {
        "transaction_count": count("*"),
        "program_count": count_distinct("program_code"),
        "error_count": count_if(has_status("ERROR")),
        "total_incentive": money_sum(amount),
        "pending_amount": money_sum(when(has_status("PENDING"), amount)),
        "breach_count": count_if(is_late_settlement(threshold_days)),
        "avg_gap_days": mean(settlement_gap_days()),
    }
    recent_transactions = ledger.filter(
        is_since("transaction_date", as_of, years=years) & all_not_null("partner_id")
    )
    scorecards = recent_transactions.groupBy("partner_id").agg(
        *alias_columns(**measures)
    )
    scorecards = materialize_if_large(
        equijoin(scorecards, get_partner_attributes(partners, "region"), "partner_id")
    )
    ranked = rank_descending(scorecards, ["region"], "total_incentive", "region_rank")
    return ranked.select("partner_id", "region", *measures, "region_rank")


def top_partners_by_month(
    ledger: DataFrame, as_of: datetime, top_n: int = 10, years: int = DASHBOARD_YEARS
) -> DataFrame:
    """Return the top-earning partners per program and month, with their share and previous month's total."""
    month_keys = ["program_code", "month_start"]
    partner_month_keys = ["program_code", "month_start", "partner_id"]
    recent_transactions = ledger.filter(
        is_since("transaction_date", as_of, years=years)
    )
    earnings = materialize_if_large(
        recent_transactions.filter(
            all_not_null("program_code", "partner_id", "incentive_amount")
        )
        .withColumn("month_start", month_start("transaction_date"))
        .groupBy(*partner_month_keys)
        .agg(F.sum("incentive_amount").alias("total_incentive"))
    )
    # Filtering on the rank lets Spark keep only each task's top N rows per group before the shuffle.
    partner_rank = row_number().over(
        Window.partitionBy(*month_keys).orderBy(desc("total_incentive"), "partner_id")
    )
    top_partners = materialize_if_large(
        earnings.withColumn("partner_rank", partner_rank).filter(
            col("partner_rank") <= top_n
        )
    )

    shifted_earnings = earnings.withColumn("month_start", add_months("month_start", 1))
    prev_month_earnings = equijoin(
        shifted_earnings,
        top_partners.select(*partner_month_keys),
        partner_month_keys,
        "left_semi",
    )
    prev_month_earnings = prev_month_earnings.withColumnRenamed(
        "total_incentive", "prev_month_total"
    )
    monthly_totals = earnings.groupBy(*month_keys).agg(
        F.sum("total_incentive").cast("double").alias("month_total")
    )
    share_pct = try_divide((100 * col("total_incentive")).cast("double"), "month_total")
    return equijoin(
        equijoin(top_partners, monthly_totals, month_keys),
        prev_month_earnings,
        partner_month_keys,
    ).select(
        *month_keys,
        "partner_rank",
        "partner_id",
        "total_incentive",
        share_pct.alias("share_pct"),
        "prev_month_total",
    )


def partner_activity_trend(ledger: DataFrame, as_of_date: date) -> DataFrame:
    """Count new, retained, returning and lapsed partners per program and month, through the month of `as_of_date`."""
    month = col("month_start")
    activity = (
        ledger.filter(all_not_null("program_code", "partner_id", "transaction_date"))
        .select(
            "program_code",
            "partner_id",
            month_start("transaction_date").alias("month_start"),
        )
        .distinct()
    )
    # Skew is not a concern: each window partition has at most one row per month.
    partner_window = Window.partitionBy("program_code", "partner_id").orderBy(month)
    prev_active_month = lag(month).over(partner_window)
    next_active_month = lead(month).over(partner_window)
    next_month = add_months(month, 1)
    activity_status = first_matching_label(
        {
            "new": prev_active_month.isNull(),
            "retained": add_months(prev_active_month, 1) == month,
        },
        "returning",
    )
    labeled_activity = activity.withColumns(
        {
            "arrival": activity_status,
            "departure": when(~next_active_month.eqNullSafe(next_month), "lapsed"),
        }
    )
    transitions = stack(lit(2), month, "arrival", next_month, "departure").alias(
        "month_start", "move"
    )
    transition = col("move")
    transition_types = ("new", "retained", "returning", "lapsed")
    return (
        labeled_activity.select("program_code", transitions)
        .filter(all_not_null(transition) & (month <= as_of_date))
        .groupBy("program_code", "month_start")
        .agg(
            count_if(transition != "lapsed").alias("active_partners"),
            *(
                count_if(transition == transition_type).alias(
                    f"{transition_type}_partners"
                )
                for transition_type in transition_types
            ),
        )
    )
