"""Settlement lag metrics and root cause analysis for late settlements.

The gap is measured in two ways. The investigation counts date boundaries crossed, because the settlement rule
is defined in calendar days. The profile counts whole elapsed days. The two differ by one for half of all rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    count,
    count_if,
    date_add,
    dayofweek,
    desc,
    grouping_id,
    lit,
    nullifzero,
    try_divide,
    when,
)

from crossfoot.functions.columns import (
    first_matching_label,
    alias_columns,
    all_not_null,
)
from crossfoot.functions.dates import (
    calendar_days,
    days_since,
    timestamp_ntz_lit,
    subtract_period,
    is_since,
    whole_days,
)
from crossfoot.functions.numbers import cast_money, percentage, rounded_ratio
from crossfoot.functions.rules import (
    has_status,
    settlement_gap_days,
    is_late_settlement,
)
from crossfoot.functions.tallies import count_rows, sum_rows
from crossfoot.operators.eligibility import flag_eligible
from crossfoot.operators.partners import get_partner_attributes
from crossfoot.policy import DASHBOARD_YEARS, LOOKBACK_MONTHS, SETTLEMENT_THRESHOLD_DAYS
from crossfoot.primitives.joins import flag_matches, skew_safe_join, add_totals
from crossfoot.primitives.rows import sort_small_result
from crossfoot.primitives.sieve import prefilter_by_keys
from crossfoot.primitives.timeline import compute_backlog_series
from crossfoot.sources.scratch import materialize_if_large

_CLAIM_COLUMNS = ("transaction_id", "partner_id", "program_code", "transaction_date")
_SEGMENT_ATTRIBUTES = (
    "program_code",
    "weekday",
    "region",
    "partner_tier",
    "partner_type",
)


def _find_recent_breaches(
    ledger: DataFrame, as_of: datetime, status: str, threshold_days: int, months: int
) -> DataFrame:
    recent = ledger.filter(
        has_status(status) & is_since("transaction_date", as_of, months=months)
    )
    return recent.filter(is_late_settlement(threshold_days)).select(
        *_CLAIM_COLUMNS,
        "settlement_date",
        settlement_gap_days().alias("days_gap"),
        "incentive_amount",
        "status",
    )


def settlement_lag_breaches(
    ledger: DataFrame,
    as_of: datetime,
    status: str = "PENDING",
    threshold_days: int = SETTLEMENT_THRESHOLD_DAYS,
    months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Return recent transactions with the given status that settle late, sorted by gap descending."""
    return sort_small_result(
        _find_recent_breaches(ledger, as_of, status, threshold_days, months),
        desc("days_gap"),
    )


def settlement_lag_by_program(
    ledger: DataFrame,
    as_of: datetime,
    threshold_days: int = SETTLEMENT_THRESHOLD_DAYS,
    months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Compute each program's recent breach rate, mean gap (truncated to days) and maximum gap, highest rate first.

    Transactions without a settlement date are included in the rate's denominator but excluded from the mean.
    """
    gap_days = settlement_gap_days()
    breach_count = count_if(is_late_settlement(threshold_days))
    return (
        ledger.filter(is_since("transaction_date", as_of, months=months))
        .groupBy("program_code")
        .agg(
            *alias_columns(
                total_transactions=count("*"),
                breach_count=breach_count,
                breach_pct=percentage(breach_count, count("*"), 2),
                avg_gap_days=call_function(
                    "div", F.sum(gap_days), nullifzero(count(gap_days))
                ).cast("int"),
                max_gap_days=F.max(gap_days),
            )
        )
        .orderBy(desc("breach_pct"))
    )


def add_days_to_settle(
    df: DataFrame, start: str = "transaction_date", end: str = "settlement_date"
) -> DataFrame:
    """Add `days_to_settle`: the whole days from `start` to `end`, which may be timestamp, date or string columns."""
    with_timestamps = df.withColumns(
        {column: col(column).cast("timestamp_ntz") for column in (start, end)}
    )
    return with_timestamps.withColumn("days_to_settle", whole_days(start, end))


def settlement_gap_summary(
    df: DataFrame, threshold_days: int = SETTLEMENT_THRESHOLD_DAYS
) -> DataFrame:
    """Summarize `add_days_to_settle` output in one row: the breach rate and the mean gap, overall and for breaches."""
    gap_days = col("days_to_settle")
    record_count = count_rows(df)
    breach_count = count_rows(df, gap_days > threshold_days)

    def mean_gap(condition: Column) -> Column:
        return rounded_ratio(
            sum_rows(df, when(condition, gap_days)),
            count_rows(df, condition),
            1,
            to_even=True,
        )

    return df.agg(
        *alias_columns(
            total_records=record_count,
            gap_breaches=breach_count,
            breach_pct=percentage(breach_count, record_count, 1, to_even=True),
            avg_gap_all=mean_gap(all_not_null(gap_days)),
            avg_gap_breaches=mean_gap(gap_days > threshold_days),
        )
    )


def late_settlement_causes(
    ledger: DataFrame,
    partners: DataFrame,
    lake: DataFrame,
    as_of: datetime,
    threshold_days: int = SETTLEMENT_THRESHOLD_DAYS,
    months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Label each recent late pending settlement with the first matching root cause.

    Partner setup is checked first, then whether the claim was loaded. The cause of a loaded claim is LATE_ARRIVAL if
    its settlement date is within the threshold of its first load into the lake, and PROCESSING otherwise.
    """
    breaches = materialize_if_large(
        _find_recent_breaches(ledger, as_of, "PENDING", threshold_days, months)
    )
    first_loads = prefilter_by_keys(lake, breaches, "transaction_id").groupBy(
        "transaction_id"
    )
    first_loads = materialize_if_large(
        first_loads.agg(F.min("load_date").alias("first_load_date"))
    )
    enriched = skew_safe_join(
        flag_eligible(breaches, partners, "eligible"),
        first_loads,
        "transaction_id",
        keys_like=breaches,
    )
    cause_conditions = {
        "UNKNOWN_PARTNER": col("eligible").isNull(),
        "ELIGIBILITY": ~col("eligible"),
        "NOT_LOADED": col("first_load_date").isNull(),
        "LATE_ARRIVAL": calendar_days("first_load_date", "settlement_date")
        <= threshold_days,
    }
    return enriched.select(
        *_CLAIM_COLUMNS,
        "incentive_amount",
        "days_gap",
        "first_load_date",
        first_matching_label(cause_conditions, "PROCESSING").alias("cause"),
    )


def stalled_claims(
    ledger: DataFrame, as_of: datetime, threshold_days: int = SETTLEMENT_THRESHOLD_DAYS
) -> DataFrame:
    """Return claims of any age that are still pending beyond the threshold and have no upcoming settlement.

    The breach report misses these because it measures up to the planned date. `stall` is SUPERSEDED if another row
    with the same ID has settled, regardless of the planned date; otherwise UNSCHEDULED if that date is null, else PAST_DUE.
    """
    days_pending = calendar_days("transaction_date", timestamp_ntz_lit(as_of))
    planned_date = col("settlement_date")
    no_upcoming_settlement = planned_date.isNull() | (
        planned_date < timestamp_ntz_lit(as_of)
    )
    pending = materialize_if_large(
        ledger.filter(has_status("PENDING") & (days_pending > threshold_days))
    )
    settled = prefilter_by_keys(
        ledger.filter(has_status("SETTLED")), pending, "transaction_id"
    )
    stalled = flag_matches(pending, settled, "transaction_id", "settled").filter(
        no_upcoming_settlement | col("settled")
    )
    stall_reason = first_matching_label(
        {"SUPERSEDED": col("settled"), "UNSCHEDULED": planned_date.isNull()}, "PAST_DUE"
    )
    return stalled.select(
        *_CLAIM_COLUMNS,
        "settlement_date",
        "incentive_amount",
        *alias_columns(days_pending=days_pending, stall=stall_reason),
    )


def breach_hotspots(
    ledger: DataFrame,
    partners: DataFrame,
    as_of: datetime,
    min_share: float = 0.005,
    min_lift: float = 1.5,
    max_attributes: int = 3,
    threshold_days: int = SETTLEMENT_THRESHOLD_DAYS,
    months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Find segments (combinations of program, weekday and partner attributes) with a high late settlement rate.

    A segment qualifies if it has at least `min_share` of recent settlements and at least `min_lift` times the
    overall breach rate. Segments are rolled up from counts pre-aggregated at the finest grain, not from raw transactions.
    """
    recent = ledger.filter(
        is_since("transaction_date", as_of, months=months)
        & all_not_null("settlement_date")
    )
    partner_attributes = materialize_if_large(
        get_partner_attributes(partners, "region", "partner_tier", "partner_type")
    )
    base_counts = materialize_if_large(
        skew_safe_join(recent, partner_attributes, "partner_id")
        .withColumn("weekday", dayofweek("transaction_date"))
        .groupBy(*_SEGMENT_ATTRIBUTES)
        .agg(
            *alias_columns(
                cell_rows=count("*"),
                cell_breaches=count_if(is_late_settlement(threshold_days)),
            )
        )
    )
    grouping_sets = [
        subset
        for size in range(max_attributes)
        for subset in combinations(_SEGMENT_ATTRIBUTES, size + 1)
    ]
    segments = base_counts.groupingSets(grouping_sets, *_SEGMENT_ATTRIBUTES).agg(
        *alias_columns(
            row_count=F.sum("cell_rows"),
            breach_count=F.sum("cell_breaches"),
            free=bit_count(grouping_id()),
        )
    )
    grouping_keys_not_null = sum(
        col(name).isNull().cast("int") for name in _SEGMENT_ATTRIBUTES
    ) == col("free")
    grand_totals = base_counts.agg(
        *alias_columns(all_rows=F.sum("cell_rows"), all_breaches=F.sum("cell_breaches"))
    )

    # Cross-multiply the counts to avoid rounding errors for segments that fall exactly on a threshold.
    row_count, breach_count, total_rows, total_breaches = (
        col(name).cast("decimal(16,0)")
        for name in ("row_count", "breach_count", "all_rows", "all_breaches")
    )
    share, lift = (
        Fraction(threshold).limit_denominator(10_000)
        for threshold in (min_share, min_lift)
    )
    return (
        add_totals(
            segments.filter(grouping_keys_not_null & (breach_count > 0)), grand_totals
        )
        .filter(row_count * share.denominator >= total_rows * share.numerator)
        .filter(
            breach_count * total_rows * lift.denominator
            >= row_count * total_breaches * lift.numerator
        )
        .withColumn(
            "lift",
            try_divide(
                (breach_count * total_rows).cast("double"),
                (row_count * total_breaches).cast("double"),
            ),
        )
        .select(*_SEGMENT_ATTRIBUTES, "row_count", "breach_count", "lift")
    )


def unsettled_balance_daily(
    ledger: DataFrame,
    as_of: datetime,
    years: int = DASHBOARD_YEARS,
    threshold_days: int = SETTLEMENT_THRESHOLD_DAYS,
) -> DataFrame:
    """Compute each program's end-of-day balance of booked but unsettled incentives, and the overdue portion."""
    start_date = subtract_period(as_of, years=years).date() + timedelta(days=1)
    booking_offset = days_since(start_date, "transaction_date")
    claims = ledger.filter(
        col("status").isin("SETTLED", "PENDING") & all_not_null("transaction_date")
    ).withColumns(
        {
            "opens": booking_offset,
            "falls_due": booking_offset + threshold_days + 1,
            "closes": days_since(start_date, "settlement_date"),
        }
    )
    measures = {"count": count("*"), "amount": F.sum("incentive_amount")}
    return compute_backlog_series(
        claims, ["program_code"], (as_of.date() - start_date).days + 1, measures
    ).select(
        "program_code",
        *alias_columns(
            balance_date=date_add(lit(start_date), "tick"),
            open_count="open_count",
            open_amount=cast_money("open_amount"),
            overdue_count="overdue_count",
            overdue_amount=cast_money("overdue_amount"),
        ),
    )
