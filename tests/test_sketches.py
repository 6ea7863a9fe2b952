"""Tests that sketch-based estimates stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, lit, make_dt_interval

from crossfoot.functions.dates import timestamp_ntz_lit
from crossfoot.jobs.learning import approx_active_partners
from crossfoot.operators.sketches import (
    estimate_active_partners,
    daily_partner_sketches,
)
from crossfoot.plans.profiling import (
    approx_daily_load_profile,
    approx_settlement_quantiles,
)
from tests.checking import rows, run_sql
from tests.made_up import AS_OF

RECENT_TRANSACTIONS_SQL = (
    "(FROM incentive_transactions WHERE transaction_date >= '2022-01-30 18:00')"
)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir", "blank_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_estimates_close(actual, expected) -> None:
    """Assert that rows match exactly, except for the last column: a distinct count that must be within tolerance."""
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in rows(result)} for result in (actual, expected)
    )
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - exact), exact) for key, exact in exact_counts.items()
    ]
    assert all(
        error <= (max(3, 0.15 * exact) if exact else 0) for error, exact in errors
    )
    assert sum(error <= max(2, 0.05 * exact) for error, exact in errors) >= 0.95 * len(
        errors
    )


def test_active_partners(spark, data_dir):
    sql = f"""SELECT program_code, grain, period_start, count(*), count(DISTINCT partner_id)
              FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain,
                           unnest([transaction_date::DATE - dayofweek(transaction_date)::INT,
                                   date_trunc('month', transaction_date)::DATE,
                                   date_trunc('year', transaction_date)::DATE]) AS period_start
                    FROM {RECENT_TRANSACTIONS_SQL})
              GROUP BY ALL"""
    assert_estimates_close(
        approx_active_partners(spark, data_dir), run_sql(data_dir, sql)
    )


def test_sketches_stay_small_and_deduplicate_partners_across_days(spark):
    ledger = spark.range(300_000).select(
        lit("A").alias("program_code"),
        (col("id") % 100_000).cast("string").alias("partner_id"),
        (
            timestamp_ntz_lit(AS_OF) - make_dt_interval((col("id") % 3).cast("int"))
        ).alias("transaction_date"),
    )
    sketches = daily_partner_sketches(ledger, AS_OF)
    assert all(len(sketch) < 5000 for (sketch,) in rows(sketches, "partners"))
    assert (
        rows(estimate_active_partners(sketches), "active_partners")
        == [(pytest.approx(100_000, rel=0.05),)] * 3
    )


def test_daily_load_profile(spark, data_dir):
    sql = " UNION ALL ".join(
        f"""SELECT load_date, '{column}' AS column_name, count(*) AS n, n - count({column}), count(DISTINCT {column})
            FROM edl_transactions GROUP BY load_date"""
        for column in (
            "transaction_id",
            "partner_id",
            "program_code",
            "incentive_amount",
            "status",
        )
    )
    profile = approx_daily_load_profile(spark, data_dir).toArrow()
    assert_estimates_close(profile, run_sql(data_dir, sql))
    assert all(
        estimate <= row_count - null_count
        for *_, row_count, null_count, estimate in rows(profile)
    )


def test_settlement_quantiles(spark, data_dir):
    sql = f"""SELECT program_code, date_trunc('month', transaction_date)::DATE, measure, count(*), list(x ORDER BY x)
              FROM (SELECT *, unnest(['amount', 'hours_to_settle']) AS measure,
                           (epoch_us(settlement_date) - epoch_us(transaction_date)) / 3600e6 AS hours,
                           unnest([incentive_amount, hours]) AS x
                    FROM {RECENT_TRANSACTIONS_SQL})
              WHERE x IS NOT NULL GROUP BY ALL"""
    groups = {row[:4]: row[4] for row in rows(run_sql(data_dir, sql))}
    estimates = {
        row[:4]: row[4:] for row in rows(approx_settlement_quantiles(spark, data_dir))
    }
    assert estimates.keys() == groups.keys()
    for group, values in groups.items():
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates[group]):
            min_rank = math.floor((quantile - 0.005) * len(values))
            max_rank = math.ceil((quantile + 0.005) * len(values))
            assert values[max(min_rank, 1) - 1] <= estimate <= values[max_rank - 1]
