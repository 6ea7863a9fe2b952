"""Test date arithmetic and rounding against the Python standard library."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from crossfoot.functions import dates, numbers
from tests.checking import rows
from tests.made_up import make_df, generate_edge_case_tables


@pytest.mark.parametrize(
    ("as_of", "span", "expected"),
    [
        ("2024-05-31 18:00", {"months": 3}, "2024-02-29 18:00"),
        ("2024-02-29 06:30", {"years": 2}, "2022-02-28 06:30"),
        ("2024-01-30 18:00", {"months": 3}, "2023-10-30 18:00"),
        ("2024-01-01 00:00", {"days": 14}, "2023-12-18 00:00"),
        ("2023-12-01 00:00", {"months": -1}, "2024-01-01 00:00"),
    ],
)
def test_subtract_period_preserves_time_and_clamps_to_month_end(as_of, span, expected):
    assert dates.subtract_period(
        datetime.fromisoformat(as_of), **span
    ) == datetime.fromisoformat(expected)


def test_time_differences_ignore_dst_and_preserve_microseconds(spark):
    columns = ("transaction_date", "settlement_date")
    ledger_df = make_df(
        spark, "ledger", generate_edge_case_tables(seed=2, size=400)["ledger"]
    ).dropna(subset=columns)
    diff_functions = (
        dates.calendar_days,
        dates.whole_days,
        dates.clock_minutes,
        dates.hours_between,
    )
    result_df = ledger_df.select(
        *columns,
        *(diff(*columns) for diff in diff_functions),
        dates.week_start(columns[0]),
    )
    for start, end, calendar_days, whole_days, minutes, hours, week_start in rows(
        result_df
    ):
        assert calendar_days == (end.date() - start.date()).days
        assert whole_days == (end - start).days
        assert (
            minutes
            == (end - datetime.min) // dates.MINUTE
            - (start - datetime.min) // dates.MINUTE
        )
        assert hours == pytest.approx((end - start) / dates.HOUR, rel=1e-12)
        assert week_start.isoweekday() == 7 and timedelta(
            0
        ) <= start.date() - week_start < timedelta(days=7)


def test_percentage_rounding_matches_exact_arithmetic(spark):
    pairs = [
        (Decimal(part), Decimal(whole))
        for part in range(-9, 10)
        for whole in (-32, -16, 0, 3, 16, 32, 400, 4000)
    ]
    pairs += [
        (Decimal("49999999999999.99"), Decimal(10**18)),
        (Decimal(10**20), Decimal("0.01")),
    ]
    rounded_df = spark.createDataFrame(
        pairs, "part decimal(28,2), whole decimal(28,2)"
    ).select(
        "*",
        numbers.percentage("part", "whole", 2).alias("away"),
        numbers.percentage("part", "whole", 1, to_even=True),
    )
    for part, whole, half_up, half_even in rows(rounded_df):
        if not whole:
            assert half_up is None and half_even is None
            continue
        exact = 100 * Fraction(part) / Fraction(whole)
        expected = (
            math.copysign(math.floor(abs(exact) * 100 + Fraction(1, 2)), exact) / 100
        )
        assert half_up == pytest.approx(expected, rel=1e-15, abs=0)
        assert half_even == pytest.approx(float(round(exact, 1)), rel=1e-15, abs=0)


def test_stable_stddev_is_zero_for_constant_values_across_partitions(spark):
    constant_df = spark.range(0, 1000, numPartitions=7).select(
        lit(Decimal("0.10")).alias("x")
    )
    assert rows(constant_df.agg(numbers.stable_stddev("x"))) == [(0.0,)]
