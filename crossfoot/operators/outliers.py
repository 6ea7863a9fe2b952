"""Outlier and drift detection for amounts, per program or across the whole table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from crossfoot.functions.columns import alias_columns, all_not_null, nan_to_null
from crossfoot.functions.dates import (
    to_calendar_date,
    timestamp_ntz_lit,
    subtract_period,
    start_of_day,
    month_start,
    is_since,
)
from crossfoot.functions.numbers import (
    stable_stddev,
    exceeds_threshold,
    mean,
    null_to_zero,
    round_to_even,
    rounded_mean,
    z_score,
)
from crossfoot.policy import LOOKBACK_MONTHS, RECENT_DAYS, Z_THRESHOLD
from crossfoot.primitives.joins import equijoin, skew_safe_join, add_totals
from crossfoot.primitives.ordered import log_bucket, compute_medians
from crossfoot.primitives.rows import sort_small_result
from crossfoot.sources.scratch import materialize, materialize_if_large

CLAIM_COLUMNS = ("transaction_id", "partner_id", "program_code")

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def compute_amount_baseline(
    df: DataFrame, by: str = "program_code", column: str = "incentive_amount"
) -> DataFrame:
    """Compute the mean (`avg_amount`) and sample standard deviation (`std_amount`) for each non-null group key."""
    return (
        df.filter(all_not_null(by))
        .groupBy(by)
        .agg(*alias_columns(avg_amount=mean(column), std_amount=stable_stddev(column)))
    )


def find_outliers_against_baseline(
    df: DataFrame,
    baseline: DataFrame,
    by: str = "program_code",
    threshold: float = Z_THRESHOLD,
    column: str = "incentive_amount",
    id_columns: Sequence[str] = CLAIM_COLUMNS,
) -> DataFrame:
    """Return rows whose unrounded absolute z-score within their group exceeds `threshold`, most extreme first.

    `baseline` is the output of `compute_amount_baseline`.
    """
    z = z_score(column, "avg_amount", "std_amount")
    outliers = skew_safe_join(
        df,
        materialize_if_large(baseline),
        by,
        "inner",
        where=exceeds_threshold(z, threshold),
    )
    report = outliers.select(
        *id_columns, column, "avg_amount", "std_amount", F.round(z, 2).alias("z_score")
    )
    return sort_small_result(report, F.abs(z).desc())


def group_outliers(
    df: DataFrame,
    as_of: datetime,
    by: str = "program_code",
    threshold: float = Z_THRESHOLD,
    baseline_months: int = LOOKBACK_MONTHS,
    days: int = RECENT_DAYS,
    column: str = "incentive_amount",
    date_column: str = "transaction_date",
    id_columns: Sequence[str] = CLAIM_COLUMNS,
) -> DataFrame:
    """Return recent rows more than `threshold` standard deviations from their group's baseline mean, most extreme first.

    The baseline includes the rows being scored.
    """
    baseline = compute_amount_baseline(
        df.filter(is_since(date_column, as_of, months=baseline_months)), by, column
    )
    return find_outliers_against_baseline(
        df.filter(is_since(date_column, as_of, days=days)),
        baseline,
        by,
        threshold,
        column,
        id_columns,
    )


def group_moments_agg(column: str) -> Column:
    """Return an aggregate expression for the struct of per-group statistics that `compute_pooled_moments` needs."""
    variance = var_pop(col(column).cast("double"))
    return struct(
        *alias_columns(
            n=count(column),
            total=F.sum(column),
            var=variance,
            low=F.min(column),
            high=F.max(column),
        )
    )


def compute_pooled_moments(group_moments: DataFrame) -> DataFrame:
    """Pool the `group_moments_agg` fields into one row: `n`, `total`, `low`, `high`, `table_mean` and `table_std`."""
    global_mean = group_moments.agg(
        try_divide(F.sum("total").cast("double"), F.sum("n")).alias("centre")
    )
    mean_offset = try_divide(col("total").cast("double"), "n") - col("centre")
    stddev = sqrt(
        try_divide(
            F.sum(col("n") * (col("var") + mean_offset * mean_offset)), F.sum("n") - 1
        )
    )
    return add_totals(group_moments, global_mean).agg(
        *alias_columns(
            n=F.sum("n"), total=F.sum("total"), low=F.min("low"), high=F.max("high")
        ),
        *alias_columns(
            table_mean=F.max("centre"),
            table_std=stddev * (F.min("low") < F.max("high")).cast("int"),
        ),
    )


def _add_global_z_score(
    df: DataFrame, column: str, moments: DataFrame | None = None
) -> DataFrame:
    cleaned_df = df.withColumn(column, nan_to_null(df, column))
    if moments is None:
        moments = cleaned_df.agg(
            *alias_columns(table_mean=mean(column), table_std=stable_stddev(column))
        )
    z = z_score(column, "table_mean", "table_std")
    return add_totals(cleaned_df, moments).withColumn("z_score", round_to_even(z, 2))


def global_outliers(
    df: DataFrame,
    column: str = "incentive_amount",
    threshold: float = Z_THRESHOLD,
    id_columns: Sequence[str] = CLAIM_COLUMNS,
    context_columns: Sequence[str] = ("status",),
    moments: DataFrame | None = None,
) -> DataFrame:
    """Return rows whose absolute table-wide z-score, rounded to two decimals, exceeds `threshold`.

    Pass the output of `compute_pooled_moments` as `moments` to avoid an extra table scan.
    """
    outliers = _add_global_z_score(df, column, moments).filter(
        F.abs("z_score") > threshold
    )
    return outliers.select(*id_columns, column, "z_score", *context_columns)


def summarize_outliers(
    df: DataFrame, column: str = "incentive_amount", threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return one row with the mean, standard deviation and outlier count for `global_outliers`."""
    return _add_global_z_score(df, column).agg(
        *alias_columns(
            mean_value=rounded_mean(df, column, 2),
            std_value=round_to_even(F.max("table_std"), 2),
            anomaly_count=count_if(F.abs("z_score") > threshold),
        )
    )


def compute_rolling_baselines(
    claims: DataFrame, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Compute the mean and standard deviation of amounts over the trailing `months`, per program and booking `day`.

    Daily moments are aggregated once and then pooled, so rows are not rescanned for every window that
    contains them. The standard deviation is null when all amounts in the window are equal.
    """
    amount = col("incentive_amount").cast("double")
    moment_aggs = alias_columns(
        n=count("*"),
        total=F.sum("incentive_amount"),
        centre=mean("incentive_amount"),
        variance=var_pop(amount),
        low=F.min(amount),
        high=F.max(amount),
    )
    daily_moments = materialize(
        claims.groupBy(
            "program_code", to_calendar_date("transaction_date").alias("past_day")
        ).agg(*moment_aggs)
    )
    daily_moments = daily_moments.withColumn("month", month_start("past_day"))

    # Bucket the range join by month, so each day joins only to the months that its lookback window overlaps.
    target_days = daily_moments.select(
        "program_code",
        *alias_columns(
            day="past_day", first_day=add_months("past_day", -months), pivot="centre"
        ),
        explode(
            array(
                *(
                    add_months("month", -months_back)
                    for months_back in range(months + 1)
                )
            )
        ).alias("month"),
    )
    in_lookback = col("past_day").between(col("first_day"), col("day"))
    window_moments = equijoin(
        target_days,
        daily_moments,
        ["program_code", "month"],
        "inner",
        where=in_lookback,
    )

    # Center the sums on the target day's mean to avoid catastrophic cancellation with large amounts.
    n = col("n")
    mean_offset = col("centre") - col("pivot")
    mean_shift = F.sum(n * mean_offset) / F.sum(n)
    sum_of_squares = (
        F.sum(n * (col("variance") + mean_offset * mean_offset))
        - F.sum(n) * mean_shift * mean_shift
    )
    stddev = when(
        F.min("low") < F.max("high"),
        sqrt(try_divide(F.abs(sum_of_squares), F.sum(n) - 1)),
    )
    average = F.sum("total").cast("double") / F.sum(n)
    return window_moments.groupBy("program_code", "day").agg(
        *alias_columns(avg_amount=average, std_amount=stddev)
    )


def outlier_history(
    ledger: DataFrame, threshold: float = Z_THRESHOLD, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Backtest the outlier rule over all history, scoring each transaction against its booking day's rolling baseline."""
    claims = ledger.filter(
        all_not_null("program_code", "transaction_date", "incentive_amount")
    )
    baselines = materialize_if_large(compute_rolling_baselines(claims, months))
    z = z_score("incentive_amount", "avg_amount", "std_amount")
    claims_with_day = claims.withColumn("day", to_calendar_date("transaction_date"))
    return skew_safe_join(
        claims_with_day,
        baselines,
        ["program_code", "day"],
        "inner",
        where=exceeds_threshold(z, threshold),
    ).select(
        *CLAIM_COLUMNS,
        "transaction_date",
        "incentive_amount",
        "avg_amount",
        "std_amount",
        z.alias("z_score"),
    )


def robust_outliers(ledger: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Find outliers by robust z-score, using each program's exact median and median absolute deviation (MAD).

    A few extreme values can inflate the standard deviation and mask smaller anomalies, whereas the median is
    robust to them. The ledger is scanned twice: once to count each program's amounts and once to filter the rows.
    """
    group_keys = ["program_code"]
    claims = ledger.filter(all_not_null("program_code", "incentive_amount"))
    amount_counts = materialize(claims.groupBy(*group_keys, "incentive_amount").count())
    medians = materialize_if_large(
        compute_medians(
            amount_counts, group_keys, "incentive_amount", "centre", "count"
        )
    )
    abs_deviations = skew_safe_join(amount_counts, medians, group_keys, "inner")
    abs_deviations = abs_deviations.withColumn(
        "distance", F.abs(col("incentive_amount") - col("centre"))
    )
    median_deviations = materialize_if_large(
        compute_medians(
            abs_deviations, [*group_keys, "centre"], "distance", "spread", "count"
        )
    )

    baselines = median_deviations.select(
        *group_keys,
        *alias_columns(
            median_amount=col("centre").cast("double"),
            median_deviation=col("spread").cast("double"),
        ),
    )
    z = z_score(
        "incentive_amount", "median_amount", MAD_TO_SIGMA * col("median_deviation")
    )
    return skew_safe_join(
        claims, baselines, group_keys, "inner", where=exceeds_threshold(z, threshold)
    ).select(
        *CLAIM_COLUMNS,
        "incentive_amount",
        "median_amount",
        "median_deviation",
        z.alias("robust_z"),
    )


def amount_drift(
    ledger: DataFrame, as_of: datetime, baseline_months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Measure each program's distribution drift between the current month's amounts and the preceding full months.

    `drift` is the exact two-sample Kolmogorov-Smirnov statistic. The distributions are first compared by
    bucket; individual amounts are evaluated only in buckets that could contain the maximum CDF difference.
    """
    current_month_start = start_of_day(as_of).replace(day=1)
    in_range = is_since(
        "transaction_date", current_month_start, months=baseline_months
    ) & (
        col("transaction_date")
        < timestamp_ntz_lit(subtract_period(current_month_start, months=-1))
    )
    is_current = is_since("transaction_date", current_month_start)
    amount = col("incentive_amount")
    claims = ledger.filter(in_range & all_not_null("program_code", amount)).withColumn(
        "band", log_bucket(amount)
    )
    count_aggs = alias_columns(old=count_if(~is_current), new=count_if(is_current))
    buckets = claims.groupBy("program_code", "band").agg(
        *count_aggs,
        *alias_columns(
            old_total=F.sum(when(~is_current, amount)),
            new_total=F.sum(when(is_current, amount)),
        ),
    )
    candidate_buckets = materialize_if_large(_filter_candidate_buckets(buckets))

    bucket_keys = ["program_code", "band"]
    amount_counts = (
        skew_safe_join(
            claims, candidate_buckets.select(*bucket_keys), bucket_keys, "left_semi"
        )
        .groupBy(*bucket_keys, amount)
        .agg(*count_aggs)
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(amount)
    cumulative_counts = amount_counts.select(
        *bucket_keys,
        *alias_columns(
            old=F.sum("old").over(bucket_window), new=F.sum("new").over(bucket_window)
        ),
    )
    cdf_diff = _cdf_difference(
        col("old_below") + col("old"), col("new_below") + col("new")
    )
    return (
        equijoin(cumulative_counts, candidate_buckets, bucket_keys, "inner")
        .groupBy(
            "program_code",
            "baseline_count",
            "current_count",
            "baseline_mean",
            "current_mean",
        )
        .agg(F.max(cdf_diff).alias("drift"))
    )


def _cdf_difference(baseline_cumulative: Column, current_cumulative: Column) -> Column:
    return F.abs(
        baseline_cumulative / col("baseline_count")
        - current_cumulative / col("current_count")
    )


def _filter_candidate_buckets(buckets: DataFrame) -> DataFrame:
    """Keep buckets whose upper bound on the CDF difference is at least the largest difference at any bucket's upper edge."""
    program_window = Window.partitionBy("program_code")
    preceding_window = program_window.orderBy("band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    baseline_count = F.sum("old").over(program_window)
    current_count = F.sum("new").over(program_window)
    stat_columns = alias_columns(
        baseline_count=baseline_count,
        current_count=current_count,
        baseline_mean=try_divide(
            F.sum("old_total").over(program_window).cast("double"), baseline_count
        ),
        current_mean=try_divide(
            F.sum("new_total").over(program_window).cast("double"), current_count
        ),
        old_below=null_to_zero(F.sum("old").over(preceding_window)),
        new_below=null_to_zero(F.sum("new").over(preceding_window)),
    )
    bucket_stats = buckets.select("program_code", "band", "old", "new", *stat_columns)
    baseline_below = col("old_below")
    current_below = col("new_below")
    baseline_cumulative = baseline_below + col("old")
    current_cumulative = current_below + col("new")
    upper_bound = greatest(
        _cdf_difference(baseline_cumulative, current_below),
        _cdf_difference(baseline_below, current_cumulative),
    )
    return (
        bucket_stats.filter("baseline_count > 0 AND current_count > 0")
        .withColumn(
            "to_beat",
            F.max(_cdf_difference(baseline_cumulative, current_cumulative)).over(
                program_window
            ),
        )
        .filter(upper_bound >= col("to_beat"))
        .drop("old", "new", "to_beat")
    )
