"""Program reports: monthly trends, budget exhaustion and the drill-down KPI cube."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat,
    count,
    count_if,
    grouping,
    lag,
    lit,
    month,
    quarter,
    rank,
    row_number,
    trunc,
    when,
    year,
)

from crossfoot.functions.columns import alias_columns, all_not_null
from crossfoot.functions.dates import to_calendar_date, subtract_period, is_since
from crossfoot.functions.numbers import cast_money, null_to_zero, percentage
from crossfoot.functions.rules import has_status, settlement_gap_days
from crossfoot.operators.partners import get_partner_attributes
from crossfoot.policy import DASHBOARD_YEARS, SETTLEMENT_TIER_DAYS
from crossfoot.primitives.joins import equijoin, skew_safe_join
from crossfoot.primitives.ordered import running, time_band
from crossfoot.primitives.timeline import build_dense_series
from crossfoot.sources.scratch import materialize, materialize_if_large


def program_monthly_trend(
    ledger: DataFrame, as_of: datetime, years: int = DASHBOARD_YEARS
) -> DataFrame:
    """Return gap-filled monthly totals per program, with prior-month, prior-year and year-to-date totals."""
    num_months = 12 * (years + 1)
    first_month = subtract_period(as_of, months=num_months - 1).date().replace(day=1)
    month_index = (
        12 * (year("transaction_date") - first_month.year)
        + month("transaction_date")
        - first_month.month
    )
    measures = {
        "transaction_count": count("*"),
        "total_incentive": F.sum("incentive_amount"),
    }
    monthly_totals = build_dense_series(
        ledger.filter(all_not_null("program_code")),
        ["program_code"],
        month_index,
        num_months,
        measures,
    )
    monthly_totals = monthly_totals.select(
        "program_code",
        "tick",
        add_months(lit(first_month), "tick").alias("month_start"),
        *measures,
    )

    total = col("total_incentive")
    prev_month_total = col("prev_month_total")
    program_window = Window.partitionBy("program_code").orderBy("tick")
    ytd_window = Window.partitionBy("program_code", year("month_start")).orderBy("tick")
    return (
        monthly_totals.withColumns(
            {
                "prev_month_total": lag(total, 1).over(program_window),
                "prev_year_total": lag(total, 12).over(program_window),
                "year_to_date_total": cast_money(F.sum(total).over(ytd_window)),
            }
        )
        .filter("tick >= 12")
        .withColumn(
            "change_pct",
            percentage(total - prev_month_total, F.abs(prev_month_total), 2),
        )
        .drop("tick")
    )


def compute_budget_exhaustion(ledger: DataFrame, programs: DataFrame) -> DataFrame:
    """Return each program's spend against budget, when it first exceeded the budget, and the booking count since then.

    Refunds make the running total non-monotonic, which rules out binary search. Daily totals narrow the
    search to a few candidate days, and only the bookings on those days are sorted.
    """
    budgets = programs.filter(all_not_null("program_code")).groupBy("program_code")
    budgets = budgets.agg(F.max("budget_amount").alias("program_budget"))
    amount = col("incentive_amount")
    bookings = ledger.filter(all_not_null("transaction_date", amount)).withColumn(
        "day", to_calendar_date("transaction_date")
    )
    measures = alias_columns(spent=F.sum(amount), booked=count("*"))

    day_keys = ["program_code", "day"]
    daily_totals = bookings.groupBy(*day_keys).agg(
        *measures, F.sum(when(amount > 0, amount)).alias("rise")
    )
    preceding_window = (
        Window.partitionBy("program_code")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_totals = daily_totals.withColumns(
        {
            f"{name}_before": null_to_zero(F.sum(name).over(preceding_window))
            for name in ("spent", "booked")
        }
    )
    daily_totals = materialize(
        daily_totals.withColumn(
            "peak_before",
            F.max(col("spent_before") + col("spent")).over(preceding_window),
        )
    )

    budget = col("program_budget")
    may_exceed_budget = col("spent_before") + null_to_zero("rise") > budget
    not_yet_exceeded = coalesce(col("peak_before") <= budget, lit(True))
    candidate_days = materialize(
        equijoin(
            daily_totals,
            budgets,
            "program_code",
            "inner",
            where=may_exceed_budget & not_yet_exceeded,
        )
    )

    timestamp_totals = (
        skew_safe_join(
            bookings, candidate_days.select(*day_keys), day_keys, "left_semi"
        )
        .groupBy(*day_keys, "transaction_date")
        .agg(*measures)
    )
    running_totals = running(
        materialize_if_large(timestamp_totals),
        day_keys,
        "transaction_date",
        time_band("transaction_date"),
        ["spent", "booked"],
    )
    is_over_budget = col("spent_before") + col("running_spent") > budget
    cumulative_bookings = col("booked_before") + col("running_booked")
    first_overruns = (
        skew_safe_join(
            running_totals.drop("spent", "booked"),
            candidate_days,
            day_keys,
            "inner",
            where=is_over_budget,
        )
        .groupBy("program_code")
        .agg(
            *alias_columns(
                exhausted_at=F.min("transaction_date"), until=F.min(cumulative_bookings)
            )
        )
    )
    program_totals = daily_totals.groupBy("program_code").agg(
        *alias_columns(spent=F.sum("spent"), booked=F.sum("booked"))
    )
    return equijoin(
        equijoin(budgets, program_totals, "program_code"),
        first_overruns,
        "program_code",
    ).select(
        "program_code",
        "program_budget",
        *alias_columns(
            total_incentive=cast_money(null_to_zero("spent")),
            remaining_budget=cast_money(budget - cast_money(null_to_zero("spent"))),
            exhausted_at="exhausted_at",
            bookings_after=null_to_zero(col("booked") - col("until")),
        ),
    )


def incentive_kpi_cube(
    ledger: DataFrame,
    partners: DataFrame,
    as_of: datetime,
    years: int = DASHBOARD_YEARS,
    on_time_days: int = SETTLEMENT_TIER_DAYS[0],
) -> DataFrame:
    """Compute KPIs for all 16 grouping sets of quarter, program, region and tier, with exact distinct partner counts.

    `grouped_by` has a 1 for each dimension in the row's grouping set, which distinguishes null values from
    subtotals. Each partner has one region and tier, so it is enough to flag its first row overall, per quarter
    and per program. Distinct partner counts then become sums of flags, so the cube can be rolled up from the
    finest-grained aggregates instead of expanding the ledger 16 times.
    """
    dimensions = ["quarter", "program_code", "region", "partner_tier"]
    additive_measures = {
        "transaction_count": count("*"),
        "total_incentive": F.sum("incentive_amount"),
        "error_count": count_if(has_status("ERROR")),
        "on_time_count": count_if(settlement_gap_days() <= on_time_days),
    }
    partner_totals = (
        ledger.filter(is_since("transaction_date", as_of, years=years))
        .groupBy(
            "partner_id",
            "program_code",
            trunc(to_calendar_date("transaction_date"), "quarter").alias("quarter"),
        )
        .agg(*alias_columns(**additive_measures))
    )
    quarter_window, program_window = (
        Window.partitionBy("partner_id").orderBy(name) for name in dimensions[:2]
    )
    first_row_flags = {
        "first_overall": row_number().over(quarter_window) == 1,
        "first_in_quarter": row_number().over(quarter_window)
        == rank().over(quarter_window),
        "first_in_program": row_number().over(program_window)
        == rank().over(program_window),
        "first_in_both": lit(True),
    }
    base_aggregates = (
        equijoin(
            partner_totals.withColumns(first_row_flags),
            get_partner_attributes(partners, *dimensions[2:]),
            "partner_id",
        )
        .groupBy(*dimensions)
        .agg(
            *(F.sum(name).alias(name) for name in additive_measures),
            *(
                count_if(col(flag) & all_not_null("partner_id")).alias(flag)
                for flag in first_row_flags
            ),
        )
    )
    grouped_by_quarter, grouped_by_program = (
        grouping(name) == 0 for name in dimensions[:2]
    )
    partner_count = (
        when(grouped_by_quarter & grouped_by_program, F.sum("first_in_both"))
        .when(grouped_by_quarter, F.sum("first_in_quarter"))
        .when(grouped_by_program, F.sum("first_in_program"))
        .otherwise(F.sum("first_overall"))
    )
    grouped_by = concat(*((1 - grouping(name)).cast("string") for name in dimensions))
    cube = base_aggregates.cube(*dimensions).agg(
        *alias_columns(grouped_by=grouped_by, active_partners=partner_count),
        *(F.sum(name).alias(name) for name in additive_measures),
    )
    return cube.select(
        "grouped_by",
        concat(year("quarter"), lit("-Q"), quarter("quarter")).alias("quarter"),
        *dimensions[1:],
        "transaction_count",
        cast_money("total_incentive").alias("total_incentive"),
        "active_partners",
        "error_count",
        "on_time_count",
    )
