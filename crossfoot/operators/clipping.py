"""Iterative outlier removal (sigma clipping) for computing a robust baseline per program.

Each round removes amounts more than `threshold` standard deviations from the mean of the remaining amounts,
until a round removes nothing. The retained amounts always form an interval, so two bounds describe a round.

Rounds only remove values from the tails. Each Spark pass therefore reduces a program to a bounded set of
bins: one per distinct tail amount, and one holding the moments of each log bucket in between. The pass runs
as many rounds as those bins determine exactly. If a bound falls inside a bucket, another pass is needed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    when,
)

from crossfoot.functions.columns import alias_columns, all_not_null
from crossfoot.functions.numbers import (
    SCORE_TOLERANCE,
    stable_stddev,
    mean,
    null_to_zero,
)
from crossfoot.policy import Z_THRESHOLD
from crossfoot.primitives.joins import skew_safe_join
from crossfoot.primitives.ordered import log_bucket
from crossfoot.primitives.rows import union_all
from crossfoot.sources.scratch import materialize, materialize_if_large

# Maximum number of distinct amounts in each tail of a program that one pass tracks individually.
TAIL_AMOUNTS = 100_000

_BOUNDS_SCHEMA = "program_code string, round int, least double, greatest double, low double, high double, unfinished boolean"


def _prepare_claims(ledger: DataFrame) -> DataFrame:
    claims = ledger.where(all_not_null("program_code", "incentive_amount"))
    return claims.withColumn("value", col("incentive_amount").cast("double"))


def _within_bounds(lower_column: str, upper_column: str) -> Column:
    return col("value").between(col(lower_column), col(upper_column))


def compute_clipping_bounds(
    ledger: DataFrame, threshold: float = Z_THRESHOLD, tail_amounts: int = TAIL_AMOUNTS
) -> DataFrame:
    """Return the input range [`least`, `greatest`] and retained range [`low`, `high`] per program and round that removed rows."""
    amounts = materialize_if_large(
        _prepare_claims(ledger)
        .groupBy("program_code", "value")
        .agg(count("*").alias("copies"))
    )
    remaining = amounts.withColumn("round", lit(0))
    pass_results = []
    while True:
        grouped_bins = _bin_amounts(remaining, tail_amounts).groupBy("program_code")
        pass_results.append(
            materialize(
                grouped_bins.applyInPandas(_make_bin_clipper(threshold), _BOUNDS_SCHEMA)
            )
        )
        unfinished = pass_results[-1].where("unfinished")
        if unfinished.isEmpty():
            return union_all(*pass_results).drop("unfinished")
        remaining = skew_safe_join(
            amounts,
            unfinished,
            "program_code",
            "inner",
            where=_within_bounds("low", "high"),
        )
        remaining = remaining.select(*amounts.columns, "round")


def _bin_amounts(amounts: DataFrame, tail_amounts: int) -> DataFrame:
    """Reduce each program to at most `2 * tail_amounts` single-value bins, plus one bin per inner log bucket."""
    bucket_keys = ["program_code", "band"]
    bucketed = amounts.withColumn("band", log_bucket("value"))
    program_window = Window.partitionBy("program_code")
    depth = least(
        *(
            F.sum("size").over(program_window.orderBy(sort_order))
            for sort_order in (asc("band"), desc("band"))
        )
    )
    buckets = (
        bucketed.groupBy(*bucket_keys)
        .agg(*alias_columns(size=count("*"), base=F.min("value")))
        .withColumn("depth", depth)
    )
    inner_buckets = materialize_if_large(
        buckets.where(col("depth") > tail_amounts).select(*bucket_keys, "base")
    )

    # Compute moments relative to each bin's minimum to avoid catastrophic cancellation on large amounts.
    binned = skew_safe_join(bucketed, inner_buckets, bucket_keys).withColumn(
        "least", coalesce("base", "value")
    )
    frequency = col("copies")
    offset = col("value") - col("least")
    n = F.sum(frequency)
    offset_sum = F.sum(frequency * offset)
    return binned.groupBy("program_code", "round", "least").agg(
        *alias_columns(
            greatest=F.max("value"),
            n=n,
            centre=col("least") + offset_sum / n,
            squares=F.sum(frequency * offset * offset) - offset_sum * offset_sum / n,
        )
    )


def _make_bin_clipper(threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    columns = [field.split()[0] for field in _BOUNDS_SCHEMA.split(", ")]

    def clip_bins(bins: pd.DataFrame) -> pd.DataFrame:
        program_code = bins["program_code"].iloc[0]
        round_number = bins["round"].iloc[0]
        remaining = bins.sort_values("least")[
            ["least", "greatest", "n", "centre", "squares"]
        ].to_numpy(float)
        bounds, unfinished = [], False
        while not unfinished and len(remaining) and remaining[0, 0] < remaining[-1, 1]:
            bin_min, bin_max, n, bin_mean, sum_squared_deviations = remaining.T
            pooled_mean = np.average(bin_mean, weights=n)
            max_deviation = (threshold + SCORE_TOLERANCE) * np.sqrt(
                np.sum(sum_squared_deviations + n * (bin_mean - pooled_mean) ** 2)
                / (n.sum() - 1)
            )
            low = max(pooled_mean - max_deviation, bin_min[0])
            high = min(pooled_mean + max_deviation, bin_max[-1])
            in_bounds = (bin_min >= low) & (bin_max <= high)
            if in_bounds.all():
                break
            unfinished = bool(np.any(~in_bounds & (bin_max >= low) & (bin_min <= high)))
            round_number += 1
            bounds.append(
                (
                    program_code,
                    round_number,
                    bin_min[0],
                    bin_max[-1],
                    low,
                    high,
                    unfinished,
                )
            )
            remaining = remaining[in_bounds]
        return pd.DataFrame(bounds, columns=columns)

    return clip_bins


def _with_final_bounds(ledger: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add a `kept` flag to each claim, plus its program's round count and first and last bounds, if any."""
    program_bounds = bounds.groupBy("program_code").agg(
        *alias_columns(
            rounds=F.max("round"),
            first_low=F.min("low"),
            first_high=F.max("high"),
            last_low=F.max("low"),
            last_high=F.min("high"),
        )
    )
    joined = skew_safe_join(_prepare_claims(ledger), program_bounds, "program_code")
    return joined.withColumn(
        "kept", coalesce(_within_bounds("last_low", "last_high"), lit(True))
    )


def get_clipped_rows(ledger: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the transactions outside the clipping bounds, with a `removed_in_round` column."""
    removed = _with_final_bounds(ledger, bounds).where("NOT kept")
    is_clipped_in_round = _within_bounds("least", "greatest") & ~_within_bounds(
        "low", "high"
    )
    with_round = skew_safe_join(
        removed, bounds, "program_code", "inner", where=is_clipped_in_round
    )
    return with_round.select(*ledger.columns, *alias_columns(removed_in_round="round"))


def clipped_baselines(ledger: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return each program's clipped row counts and the mean, standard deviation, min and max of the retained amounts."""
    retained_amount = when(col("kept"), col("incentive_amount"))
    return (
        _with_final_bounds(ledger, bounds)
        .groupBy("program_code")
        .agg(
            *alias_columns(
                rounds=null_to_zero(F.max("rounds")),
                first_round_removed=count_if(
                    ~_within_bounds("first_low", "first_high")
                ),
                removed_count=count_if(~col("kept")),
                kept_count=count(retained_amount),
                avg_amount=mean(retained_amount),
                std_amount=stable_stddev(retained_amount),
                min_kept=F.min(retained_amount),
                max_kept=F.max(retained_amount),
            )
        )
    )
