"""Approximate aggregations using bounded-size sketches, for metrics that need a full shuffle to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)

from crossfoot.functions.columns import alias_columns, all_not_null
from crossfoot.functions.dates import (
    to_calendar_date,
    hours_between,
    month_start,
    is_since,
    week_start,
)
from crossfoot.policy import DASHBOARD_YEARS

# HyperLogLog sketches of 2**12 registers take at most 4 KB and have a standard error of 1.6%.
HLL_LG_CONFIG_K = 12

# At this accuracy, approximate quantiles have a relative rank error of at most 1/1,000.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def _distinct_sketch(column: str) -> Column:
    # HLL sketches accept only integers and strings, and skip empty strings; hash first so every non-null value is counted.
    return hll_sketch_agg(when(all_not_null(column), xxhash64(column)), HLL_LG_CONFIG_K)


def daily_partner_sketches(
    ledger: DataFrame, as_of: datetime, years: int = DASHBOARD_YEARS
) -> DataFrame:
    """Compute the transaction count and a mergeable HLL sketch of partner IDs per program and `txn_date`."""
    return (
        ledger.filter(is_since("transaction_date", as_of, years=years))
        .groupBy("program_code", to_calendar_date("transaction_date").alias("txn_date"))
        .agg(
            *alias_columns(
                transaction_count=count("*"), partners=_distinct_sketch("partner_id")
            )
        )
    )


def estimate_active_partners(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into each program's transaction count and estimated distinct partners per week, month and year."""
    period_starts = {
        "week": week_start("txn_date"),
        "month": month_start("txn_date"),
        "year": trunc("txn_date", "year"),
    }
    periods = array(
        *(
            struct(*alias_columns(grain=lit(grain), period_start=start))
            for grain, start in period_starts.items()
        )
    )
    return (
        sketches.select("*", inline(periods))
        .groupBy("program_code", "grain", "period_start")
        .agg(
            *alias_columns(
                transaction_count=F.sum("transaction_count"),
                active_partners=hll_sketch_estimate(hll_union_agg("partners")),
            )
        )
    )


def estimate_settlement_quantiles(
    ledger: DataFrame, as_of: datetime, years: int = DASHBOARD_YEARS
) -> DataFrame:
    """Estimate quantiles of amount and hours to settle per program and month."""
    measures = {
        "amount": col("incentive_amount").cast("double"),
        "hours_to_settle": hours_between("transaction_date", "settlement_date"),
    }

    def summarize_measure(name: str, value: Column) -> Column:
        estimates = percentile_approx(
            value, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        return struct(
            *alias_columns(
                measure=lit(name), value_count=count(value), estimates=estimates
            )
        )

    group_keys = ["program_code", "month_start"]
    return (
        ledger.filter(is_since("transaction_date", as_of, years=years))
        .groupBy("program_code", month_start("transaction_date").alias("month_start"))
        .agg(
            array(
                *(summarize_measure(name, value) for name, value in measures.items())
            ).alias("summaries")
        )
        .select(*group_keys, inline("summaries"))
        .filter("value_count > 0")
        .select(
            *group_keys,
            "measure",
            "value_count",
            *(col("estimates")[i].alias(q) for i, q in enumerate(QUANTILES)),
        )
    )


def profile_loads(
    df: DataFrame, by: str = "load_date", columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per load and column, in a single pass."""

    def profile_column(column: str) -> Column:
        non_null_count = count(column)
        distinct_estimate = least(
            hll_sketch_estimate(_distinct_sketch(column)), non_null_count
        )
        return struct(
            *alias_columns(
                column_name=lit(column),
                row_count=count("*"),
                null_count=count("*") - non_null_count,
                distinct_estimate=distinct_estimate,
            )
        )

    profiles = array(
        *(profile_column(column) for column in columns or df.columns if column != by)
    )
    return df.groupBy(by).agg(profiles.alias("profiles")).select(by, inline("profiles"))
