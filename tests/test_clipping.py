"""Test iterative sigma clipping against a pure-Python reference implementation."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from decimal import Decimal

import pytest

from crossfoot.jobs.learning import iterative_outlier_clipping
from crossfoot.operators.clipping import (
    TAIL_AMOUNTS,
    clipped_baselines,
    get_clipped_rows,
    compute_clipping_bounds,
)
from crossfoot.sources.tables import Tables
from tests.checking import rows
from tests.made_up import make_df


def clip(amounts: list[Decimal]) -> tuple[list[list[Decimal]], list[Decimal]]:
    """Apply 3-sigma clipping until convergence. Return the outliers removed in each round and the remaining amounts."""
    outliers_by_round = []
    while len(amounts) > 1:
        mean, max_deviation = statistics.mean(amounts), 3 * statistics.stdev(amounts)
        if not (
            outliers := [
                amount for amount in amounts if abs(amount - mean) > max_deviation
            ]
        ):
            break
        outliers_by_round.append(outliers)
        amounts = [amount for amount in amounts if abs(amount - mean) <= max_deviation]
    return outliers_by_round, amounts


def assert_clipped(ledger_df, baselines_df, removed_df) -> None:
    claims = rows(
        ledger_df.dropna(subset=["program_code", "incentive_amount"]),
        "program_code",
        "incentive_amount",
    )
    stats_by_program = {program: stats for program, *stats in rows(baselines_df)}
    expected_removed = Counter()
    assert stats_by_program.keys() == {program for program, _ in claims}
    for program, stats in stats_by_program.items():
        removals, inliers = clip([amount for code, amount in claims if code == program])
        counts = [
            len(removals),
            len(removals[0]) if removals else 0,
            sum(map(len, removals)),
            len(inliers),
        ]
        stddev = (
            pytest.approx(float(statistics.stdev(inliers)))
            if len(inliers) > 1
            else None
        )
        assert stats == [
            *counts,
            pytest.approx(float(statistics.mean(inliers))),
            stddev,
            min(inliers),
            max(inliers),
        ]
        expected_removed.update(
            (program, amount, round_no)
            for round_no, outliers in enumerate(removals, 1)
            for amount in outliers
        )
    assert (
        Counter(
            rows(removed_df, "program_code", "incentive_amount", "removed_in_round")
        )
        == expected_removed
    )


@pytest.mark.parametrize("tail_amounts", [TAIL_AMOUNTS, 5])
def test_clipping_result_is_independent_of_tail_size(spark, tail_amounts):
    rng = random.Random(9)
    programs = {
        "skewed": [rng.lognormvariate(6, 0.7) for _ in range(1500)],
        "one band": [
            10**9 + rng.gauss(0, 1) * rng.choice([1, 1, 3]) for _ in range(500)
        ],
        "peeled one by one": [1, 2] * 8 + [4**power for power in range(3, 22)],
        "flat": [0.1] * 30,
        "flat but one": [0.1] * 30 + [0.2],
        "single": [5],
    }
    claims = [
        {"program_code": code, "incentive_amount": f"{x:.2f}"}
        for code in programs
        for x in programs[code]
    ]
    ledger_df = make_df(spark, "ledger", claims)
    bounds = compute_clipping_bounds(ledger_df, tail_amounts=tail_amounts)
    assert_clipped(
        ledger_df,
        clipped_baselines(ledger_df, bounds),
        get_clipped_rows(ledger_df, bounds),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir", "blank_dir"])
def test_clipping_job_writes_removed_rows(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    baselines_df = iterative_outlier_clipping(spark, data_dir, str(tmp_path))
    removed_df = spark.read.parquet(str(tmp_path / "clipped_transactions"))
    assert_clipped(Tables(spark, data_dir).ledger, baselines_df, removed_df)
