"""Aggregations for the four panels of the support dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    floor,
    least,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from crossfoot.functions.columns import alias_columns, all_not_null, nan_to_null
from crossfoot.functions.numbers import mean, null_to_zero, percentage, rounded_mean
from crossfoot.operators.profiling import count_values
from crossfoot.operators.sla import compute_breach_rates
from crossfoot.policy import SLA_LIMIT_HOURS
from crossfoot.primitives.joins import add_totals


def amount_histogram(
    df: DataFrame,
    column: str = "incentive_amount",
    bins: int = 40,
    moments: DataFrame | None = None,
) -> DataFrame:
    """Build an equal-width histogram from the column's minimum to its maximum, including empty bins and the mean.

    Bins are half-open, [start, end), except the last, which includes its end. A constant column gets a range
    of width 1. Decimals and integers are binned with exact arithmetic. Pass the result of
    `compute_pooled_moments` as `moments` to avoid an extra scan.
    """
    values = df.select(nan_to_null(df, column).alias("value")).filter(
        all_not_null("value")
    )
    if moments is None:
        moments = values.agg(
            *alias_columns(
                low=F.min("value"), high=F.max("value"), table_mean=mean("value")
            )
        )
    padding = when(col("low") == col("high"), Decimal("0.5")).otherwise(Decimal(0))
    bounds = moments.select(
        *alias_columns(
            low=col("low") - padding,
            high=col("high") + padding,
            mean_value="table_mean",
        )
    )

    low = col("low")
    span = col("high") - col("low")
    scaled = (col("value") - low) * bins
    is_floating = isinstance(values.schema["value"].dataType, (FloatType, DoubleType))
    bin_index = (
        floor(scaled / span) if is_floating else call_function("div", scaled, span)
    )
    counts = (
        add_totals(values, bounds)
        .groupBy(least(bin_index, lit(bins - 1)).alias("id"))
        .count()
    )

    all_bins = df.sparkSession.range(0, bins, numPartitions=1).join(
        counts, "id", "left"
    )
    start, end = (
        (low * bins + span * (col("id") + offset)).cast("double") / bins
        for offset in (0, 1)
    )
    return (
        add_totals(all_bins, bounds)
        .filter(all_not_null("low"))
        .select(
            *alias_columns(
                bin_index=col("id").cast("int"),
                bin_start=start,
                bin_end=end,
                frequency=null_to_zero("count"),
            ),
            "mean_value",
        )
        .orderBy("bin_index")
    )


def status_mix(df: DataFrame, column: str = "status") -> DataFrame:
    """Return the count and percentage share of each non-null status, most frequent first."""
    counts = count_values(df, column)
    return (
        add_totals(counts, counts.agg(F.sum("record_count").alias("total")))
        .select(
            column,
            "record_count",
            percentage("record_count", "total", 1, to_even=True).alias("share_pct"),
        )
        .orderBy(desc("record_count"))
    )


def breach_rate_panel(
    classified_cases: DataFrame, priorities: Sequence[str] = tuple(SLA_LIMIT_HOURS)
) -> DataFrame:
    """Return the breach rate for each of `priorities` in the given order, or null for a priority with no cases."""
    priority_order = classified_cases.sparkSession.range(0, 1, numPartitions=1)
    priority_order = priority_order.select(
        posexplode(lit(list(priorities))).alias("position", "priority")
    )
    rates = compute_breach_rates(
        classified_cases.filter(col("priority").isin(*priorities)), "priority"
    )
    return (
        priority_order.join(rates, "priority", "left")
        .orderBy("position")
        .select("priority", "breach_pct")
    )


def team_resolution_hours(cases: DataFrame) -> DataFrame:
    """Return each team's mean case resolution time in hours."""
    return (
        cases.filter(all_not_null("assigned_team"))
        .groupBy("assigned_team")
        .agg(rounded_mean(cases, "resolution_hours", 1).alias("avg_res_hours"))
        .orderBy("assigned_team")
    )
