"""The denormalized extract for BI dashboards and its reusable transformation steps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    month,
    quarter,
    when,
    year,
)

from crossfoot.functions.columns import first_matching_label, alias_columns
from crossfoot.functions.dates import month_name, is_since, week_start
from crossfoot.functions.numbers import mean, cast_money, percentage
from crossfoot.functions.rules import has_status, settlement_gap_days
from crossfoot.functions.tallies import ROW_COUNT_COLUMN
from crossfoot.operators.partners import active_partners
from crossfoot.policy import DASHBOARD_YEARS, SETTLEMENT_TIER_DAYS, SETTLEMENT_TIERS
from crossfoot.primitives.joins import equijoin, skew_safe_join
from crossfoot.primitives.rows import skew_safe_sort
from crossfoot.sources.scratch import materialize_if_large

_PROGRAM_MONTH_KEYS = ("program_code", "txn_year", "txn_month")
_CALENDAR_COLUMNS = (
    "txn_year",
    "txn_month",
    "txn_month_name",
    "txn_quarter",
    "week_start",
)
_PARTNER_COLUMNS = (
    "partner_id",
    "partner_name",
    "partner_tier",
    "region",
    "country",
    "partner_type",
)
_PROGRAM_COLUMNS = ("program_code", "program_name", "program_type", "program_budget")
_MONTHLY_METRIC_COLUMNS = {
    "monthly_txn_count": "transaction_count",
    "monthly_total_incentive": "total_incentive",
    "monthly_active_partners": "active_partners",
    "monthly_error_count": "error_count",
}

EXTRACT_COLUMNS = (
    "transaction_id",
    "transaction_date",
    *_CALENDAR_COLUMNS,
    *_PARTNER_COLUMNS,
    *_PROGRAM_COLUMNS,
    "incentive_amount",
    "status",
    "days_to_settle",
    "settlement_tier",
    *_MONTHLY_METRIC_COLUMNS,
    "budget_utilization_pct",
)


def date_dimensions(
    ledger: DataFrame, as_of: datetime, years: int = DASHBOARD_YEARS
) -> DataFrame:
    """Build fact rows from the last `years` years of transactions, adding date attributes and calendar days to settle."""
    transaction_date = col("transaction_date")
    return ledger.filter(is_since(transaction_date, as_of, years=years)).withColumns(
        {
            "txn_year": year(transaction_date),
            "txn_month": month(transaction_date),
            "txn_month_name": month_name(month(transaction_date)),
            "txn_quarter": quarter(transaction_date),
            "week_start": week_start(transaction_date),
            "days_to_settle": settlement_gap_days(),
        }
    )


def build_partner_dimension(partners: DataFrame) -> DataFrame:
    """Select the extract's partner attributes from active partner records."""
    return active_partners(partners).select(*_PARTNER_COLUMNS)


def build_program_dimension(programs: DataFrame) -> DataFrame:
    """Select the extract's program attributes."""
    return programs.withColumnRenamed("budget_amount", "program_budget").select(
        *_PROGRAM_COLUMNS
    )


def enrich_dimensions(
    facts: DataFrame, partners: DataFrame, programs: DataFrame
) -> DataFrame:
    """Left join partner and program attributes. Unmatched facts get nulls; facts with multiple matches fan out."""
    with_partner = skew_safe_join(
        facts, build_partner_dimension(partners), "partner_id"
    )
    return skew_safe_join(
        with_partner, build_program_dimension(programs), "program_code", keys_like=facts
    )


def monthly_metrics(facts: DataFrame) -> DataFrame:
    """Aggregate volume, amounts, active partners and errors per program and month. Totals include all statuses."""
    amount = col("incentive_amount")

    def sum_for_status(status: str) -> Column:
        return F.sum(when(has_status(status), amount).otherwise(0))

    return facts.groupBy(*_PROGRAM_MONTH_KEYS).agg(
        *alias_columns(
            txn_month_name=month_name("txn_month"),
            transaction_count=count("*"),
            total_incentive=F.sum(amount),
            avg_incentive=mean(amount),
            active_partners=count_distinct("partner_id"),
            settled_amount=sum_for_status("SETTLED"),
            pending_amount=sum_for_status("PENDING"),
            error_count=count_if(has_status("ERROR")),
        )
    )


def settlement_tiers(
    facts: DataFrame, tier_max_days: Sequence[int] = SETTLEMENT_TIER_DAYS
) -> DataFrame:
    """Add `settlement_tier` based on `days_to_settle`. Facts with no settlement date get the worst tier."""
    *bounded_tiers, worst_tier = SETTLEMENT_TIERS
    tier_conditions = {
        tier: col("days_to_settle") <= days
        for tier, days in zip(bounded_tiers, tier_max_days, strict=True)
    }
    return facts.withColumn(
        "settlement_tier", first_matching_label(tier_conditions, worst_tier)
    )


def _add_budget_utilization(monthly: DataFrame, programs: DataFrame) -> DataFrame:
    with_budget = equijoin(monthly, build_program_dimension(programs), "program_code")
    return with_budget.withColumn(
        "budget_utilization_pct", percentage("total_incentive", "program_budget", 2)
    )


def budget_utilization(monthly: DataFrame, programs: DataFrame) -> DataFrame:
    """Return each month's non-cumulative total as a percentage of the full program budget, or null without a budget."""
    return _add_budget_utilization(monthly, programs).select(
        *_PROGRAM_MONTH_KEYS,
        "total_incentive",
        "program_budget",
        "budget_utilization_pct",
    )


def bi_extract(
    ledger: DataFrame,
    partners: DataFrame,
    programs: DataFrame,
    as_of: datetime,
    years: int = DASHBOARD_YEARS,
    ordered: bool = False,
) -> DataFrame:
    """Build one denormalized row per fact with its dimensions, settlement tier and monthly metrics.

    Monthly metrics repeat across rows and must not be summed. All columns at the program-month grain are
    combined first, so they need only one join to the facts. `ordered` sorts by descending transaction date,
    at the cost of a full shuffle.
    """
    facts = settlement_tiers(date_dimensions(ledger, as_of, years))
    # The first pass computes the monthly metrics and provides key counts for skew detection in the second.
    measures = {
        ROW_COUNT_COLUMN: count("*"),
        "amount": F.sum("incentive_amount"),
        "errors": count_if(has_status("ERROR")),
    }
    partner_monthly = materialize_if_large(
        facts.groupBy(*_PROGRAM_MONTH_KEYS, "partner_id").agg(
            *alias_columns(**measures)
        )
    )
    monthly = partner_monthly.groupBy(*_PROGRAM_MONTH_KEYS).agg(
        *alias_columns(
            transaction_count=F.sum(ROW_COUNT_COLUMN),
            total_incentive=cast_money(F.sum("amount")),
        ),
        *alias_columns(
            active_partners=count("partner_id"), error_count=F.sum("errors")
        ),
    )
    monthly_lookup = _add_budget_utilization(monthly, programs).select(
        "txn_year",
        "txn_month",
        *_PROGRAM_COLUMNS,
        *alias_columns(**_MONTHLY_METRIC_COLUMNS),
        "budget_utilization_pct",
    )
    with_partner = skew_safe_join(
        facts,
        build_partner_dimension(partners),
        "partner_id",
        keys_like=partner_monthly,
    )
    extract = skew_safe_join(
        with_partner,
        materialize_if_large(monthly_lookup),
        _PROGRAM_MONTH_KEYS,
        keys_like=partner_monthly,
    ).select(*EXTRACT_COLUMNS)
    return skew_safe_sort(extract, desc("transaction_date")) if ordered else extract
