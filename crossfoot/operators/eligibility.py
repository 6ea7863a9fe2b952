"""Validation of claims against partner and program eligibility periods.

Period bounds are dates interpreted as 00:00, so a claim at 09:00 on the end date is outside the period.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from crossfoot.functions.columns import (
    first_matching_label,
    alias_columns,
    all_not_null,
)
from crossfoot.functions.dates import is_since
from crossfoot.functions.numbers import money_sum
from crossfoot.functions.rules import has_status
from crossfoot.policy import LOOKBACK_MONTHS
from crossfoot.primitives.joins import skew_safe_join
from crossfoot.primitives.timeline import flag_covered

ELIGIBILITY_PERIOD_COLUMNS = ("eligibility_start_date", "eligibility_end_date")


def eligibility_check(
    ledger: DataFrame,
    partners: DataFrame,
    as_of: datetime,
    status: str = "PENDING",
    months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Classify recent transactions against each record of their partner, active or not. Unknown partners are excluded."""
    recent = ledger.filter(
        has_status(status) & is_since("transaction_date", as_of, months=months)
    )
    start, end = (
        col(bound).cast("timestamp_ntz") for bound in ELIGIBILITY_PERIOD_COLUMNS
    )
    transaction_date = col("transaction_date")
    label = first_matching_label(
        {
            "BEFORE_ELIGIBILITY": transaction_date < start,
            "AFTER_ELIGIBILITY": transaction_date > end,
        },
        "IN_SCOPE",
    )
    return skew_safe_join(recent, partners, "partner_id", "inner").select(
        "transaction_id",
        "partner_id",
        "partner_name",
        *ELIGIBILITY_PERIOD_COLUMNS,
        "transaction_date",
        label.alias("eligibility_status"),
    )


def flag_eligible(
    claims: DataFrame, partners: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`: whether the claim falls in any of its partner's eligibility periods; null for unknown partners."""
    return flag_covered(
        claims,
        partners,
        "partner_id",
        "transaction_date",
        ELIGIBILITY_PERIOD_COLUMNS,
        flag_column,
    )


def ineligible_payouts(
    ledger: DataFrame, partners: DataFrame, programs: DataFrame
) -> DataFrame:
    """Summarize settled claims booked outside the partner's or program's eligibility periods, per partner and program."""
    payouts = flag_eligible(
        ledger.filter(has_status("SETTLED") & all_not_null("transaction_date")),
        partners,
        "eligible",
    )
    payouts = flag_covered(
        payouts,
        programs,
        "program_code",
        "transaction_date",
        ("start_date", "end_date"),
        "running",
    )
    outside_partner_period = ~col("eligible")
    outside_program_period = ~col("running")
    return (
        payouts.filter(outside_partner_period | outside_program_period)
        .groupBy("partner_id", "program_code")
        .agg(
            *alias_columns(
                outside_partner_count=count_if(outside_partner_period),
                outside_program_count=count_if(outside_program_period),
                payout_count=count("*"),
                payout_amount=money_sum("incentive_amount"),
                last_payout_date=F.max("transaction_date"),
            )
        )
    )
