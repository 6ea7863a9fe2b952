"""Sums, means and rounding whose results do not depend on how the rows are partitioned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    log1p,
    rint,
    signum,
    stddev_samp,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType

from crossfoot.functions.columns import ColumnOrName, as_column, nan_to_null
from crossfoot.functions.tallies import count_rows, sum_rows

MONEY_TOTAL_TYPE = "decimal(28,2)"
_EXACT_DECIMAL_TYPE = "decimal(30,2)"

# Floating-point tolerance: a z-score of exactly 3 can come out this much higher, depending on summation order.
SCORE_TOLERANCE = 1e-9


def cast_money(column: ColumnOrName) -> Column:
    """Cast an amount to the decimal type shared by all totals. Spark widens the precision with each nested sum."""
    return as_column(column).cast(MONEY_TOTAL_TYPE)


def null_to_zero(column: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(as_column(column), lit(0))


def money_sum(column: ColumnOrName) -> Column:
    """Aggregate amounts into an exact sum, or 0 if there are none."""
    return cast_money(null_to_zero(F.sum(column)))


def mean(column: ColumnOrName) -> Column:
    """Aggregate values into their mean as a double. `avg` would round the mean of decimals to six places."""
    return try_divide(F.sum(column).cast("double"), F.count(column))


def stable_stddev(column: ColumnOrName) -> Column:
    """Aggregate values into their sample standard deviation: null for one value, exactly 0 for a constant column.

    Merging partial aggregates can leave a floating-point error of 1e-14 for a constant column, which would
    produce spurious z-scores.
    """
    value = as_column(column).cast("double")
    return stddev_samp(value) * (F.min(value) < F.max(value)).cast("int")


def z_score(value: ColumnOrName, center: ColumnOrName, scale: ColumnOrName) -> Column:
    """Return `(value - center) / scale`, or null if `scale` is zero or null."""
    return try_divide(
        as_column(value).cast("double") - as_column(center), as_column(scale)
    )


def exceeds_threshold(score: Column, threshold: float) -> Column:
    """Return whether the absolute score exceeds the threshold by more than the floating-point tolerance."""
    return F.abs(score) > threshold + SCORE_TOLERANCE


def signed_log(column: ColumnOrName) -> Column:
    """Apply a monotonic log transform that is also defined for zero and negative values."""
    value = as_column(column).cast("double")
    return signum(value) * log1p(F.abs(value))


def round_to_even(column: ColumnOrName, places: int) -> Column:
    """Round a double half to even, matching NumPy and pandas."""
    return rint(as_column(column) * 10**places) / 10**places


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    places: int,
    *,
    to_even: bool = False,
) -> Column:
    """Return `numerator / denominator` as a double, rounded in exact arithmetic; null if `denominator` is zero.

    Both must be counts or amounts with at most two decimal places. Ties round away from zero unless `to_even` is set.
    """
    return _round_quotient(numerator, denominator, 10**places, to_even) / 10**places


def rounded_mean(df: DataFrame, column: str, places: int) -> Column:
    """Aggregate a column of `df` into its mean, rounded half to even. Exact for integers and monetary amounts."""
    data_type = df.schema[column].dataType
    value = nan_to_null(df, column)
    count = count_rows(df, value.isNotNull())
    if isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale <= 2
    ):
        return rounded_ratio(
            sum_rows(df, cast_money(value)), count, places, to_even=True
        )
    return round_to_even(try_divide(sum_rows(df, value).cast("double"), count), places)


def percentage(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    places: int,
    *,
    to_even: bool = False,
) -> Column:
    """Return `100 * numerator / denominator`, rounded like `rounded_ratio`."""
    return (
        _round_quotient(numerator, denominator, 100 * 10**places, to_even) / 10**places
    )


def _round_quotient(
    numerator: ColumnOrName, denominator: ColumnOrName, factor: int, to_even: bool
) -> Column:
    # Round based on the remainder to avoid the double rounding that decimal division would cause.
    dividend = as_column(numerator).cast(_EXACT_DECIMAL_TYPE) * factor
    divisor = as_column(denominator).cast(_EXACT_DECIMAL_TYPE)
    remainder = try_mod(dividend, divisor)
    truncated = try_divide(dividend - remainder, divisor).cast("double")
    midpoint_cmp = signum(2 * F.abs(remainder) - F.abs(divisor))
    round_away_from_zero = (
        midpoint_cmp + F.abs(truncated % 2) / 2 > 0 if to_even else midpoint_cmp >= 0
    )
    return truncated + when(
        round_away_from_zero, signum(dividend) * signum(divisor)
    ).otherwise(0)
