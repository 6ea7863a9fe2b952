"""Tests for the models: holdout performance, edge-case inputs and data leakage."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from crossfoot.jobs.learning import (
    late_settlement_model,
    partner_segments,
    sla_breach_model,
)
from crossfoot.models.anomalies import score_transactions
from crossfoot.models.segments import FEATURES
from crossfoot.plans.outliers import multivariate_anomalies
from crossfoot.plans.volume import daily_volume_forecast
from crossfoot.sources.tables import Tables
from tests.checking import assert_results_equal, rows, run_sql
from tests.made_up import generate_edge_case_tables, write_tables

SPLIT_TIME = datetime(2023, 10, 30, 18)
IS_LATE_SQL = "settlement_date::DATE - transaction_date::DATE > 5"
IS_BREACH_SQL = "resolution_hours > MAP {'P1': 4, 'P2': 24, 'P3': 72}[priority]"


def relative_squared_error(predictions: list[tuple], base_rates: dict) -> float:
    """Return the model's squared error relative to predicting each group's base rate. Key None is the overall rate."""
    labeled = [row for row in predictions if row[1] is not None]
    model_error = sum((probability - label) ** 2 for _, label, probability in labeled)
    return model_error / sum(
        (base_rates.get(group, base_rates.get(None)) - label) ** 2
        for group, label, _ in labeled
    )


def test_late_settlement_model_beats_program_baseline(spark, sample_dir, tmp_path):
    result = late_settlement_model(spark, sample_dir, str(tmp_path))
    predictions = rows(result, "program_code", "is_late", "late_probability")
    baseline_sql = f"""SELECT program_code, avg(({IS_LATE_SQL})::INT) FROM incentive_transactions
                 WHERE transaction_date < '{SPLIT_TIME}' AND settlement_date < '{SPLIT_TIME}'
                 GROUP BY ROLLUP (program_code) ORDER BY grouping(program_code)"""
    assert (
        relative_squared_error(
            predictions, dict(rows(run_sql(sample_dir, baseline_sql)))
        )
        < 0.98
    )
    assert len(PipelineModel.load(str(tmp_path / "late_settlement_model")).stages) == 2


def test_sla_breach_model_beats_priority_baseline(spark, sample_dir):
    predictions = rows(
        sla_breach_model(spark, sample_dir),
        "priority",
        "is_breach",
        "breach_probability",
    )
    baseline_sql = f"SELECT priority, avg(({IS_BREACH_SQL})::INT) FROM support_cases WHERE created_date < '{SPLIT_TIME}' GROUP BY ALL"
    assert (
        relative_squared_error(
            predictions, dict(rows(run_sql(sample_dir, baseline_sql)))
        )
        < 0.85
    )


RISK_MODELS = [
    (
        late_settlement_model,
        (
            "ledger",
            "transaction_date",
            {"settlement_date": "2020-01-01", "status": "ERROR"},
        ),
        f"""SELECT transaction_id, partner_id, program_code, transaction_date, {IS_LATE_SQL} AS is_late
            FROM incentive_transactions WHERE transaction_date >= '{SPLIT_TIME}'""",
    ),
    (
        sla_breach_model,
        ("cases", "created_date", {"resolution_hours": 999, "status": "Closed"}),
        f"""SELECT case_id, priority, assigned_team, created_date, {IS_BREACH_SQL} AS is_breach
            FROM support_cases WHERE created_date >= '{SPLIT_TIME}' AND priority IN ('P1', 'P2', 'P3')""",
    ),
]


@pytest.mark.parametrize(
    ("job", "change", "sql"), RISK_MODELS, ids=["settlements", "cases"]
)
def test_risk_models_score_all_edge_case_rows_without_label_leakage(
    spark, odd_dir, tmp_path, job, change, sql
):
    scored_df = job(spark, odd_dir)
    *_, label_column, probability_column = scored_df.columns
    assert_results_equal(scored_df.drop(probability_column), run_sql(odd_dir, sql))
    assert all(0 < value < 1 for (value,) in rows(scored_df, probability_column))

    (table, date_column, overrides), tables = change, generate_edge_case_tables(seed=1)
    for row in tables[table]:
        if (row.get(date_column) or datetime.min) >= SPLIT_TIME:
            row.update(overrides)
    assert_results_equal(
        job(spark, write_tables(tmp_path, **tables)).drop(label_column),
        scored_df.drop(label_column),
    )


def test_late_probability_is_one_half_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ledger=[{"transaction_date": SPLIT_TIME, "program_code": "NEW"}]
    )
    assert rows(late_settlement_model(spark, data_dir), "late_probability") == [
        (pytest.approx(0.5),)
    ]


def test_forecast_beats_recent_mean_baseline(spark, sample_dir):
    baseline_sql = """SELECT program_code, count(*) / 28 FROM incentive_transactions
               WHERE transaction_date::DATE BETWEEN '2023-12-20' AND '2024-01-16' GROUP BY ALL"""
    recent_means = dict(rows(run_sql(sample_dir, baseline_sql)))
    forecasts = rows(
        daily_volume_forecast(spark, sample_dir),
        "program_code",
        "record_count",
        "expected_count",
    )
    naive_error = sum(
        abs(count - recent_means.get(program, 0)) for program, count, _ in forecasts
    )
    assert (
        sum(abs(count - forecast) for _, count, forecast in forecasts)
        < 0.8 * naive_error
    )


def test_forecast_learns_seasonality_and_ignores_failed_loads_and_future_rows(
    spark, tmp_path
):
    def seasonal_volume(day: date) -> int:
        return (20 if day.weekday() > 4 else 40) * (
            3 if (day + timedelta(days=2)).day <= 2 else 1
        )

    training_days = [
        date(2024, 1, 16) - timedelta(days=offset)
        for offset in range(150)
        if offset not in (1, 9)
    ]
    ledger = [
        {"program_code": "A", "transaction_date": day}
        for day in training_days
        for _ in range(seasonal_volume(day))
    ]
    ledger += [
        {"program_code": code, "transaction_date": "2024-01-17"}
        for code in ("A", "NEW")
    ] * 500
    ledger += [
        {"program_code": "ENDED", "transaction_date": "2019-01-01"},
        {"program_code": "UNDATED"},
    ]
    forecasts = rows(
        daily_volume_forecast(spark, write_tables(tmp_path, ledger=ledger))
    )
    assert len(forecasts) == 28
    for program, day, count, forecast in forecasts:
        assert count == (500 if (program, day) == ("A", date(2024, 1, 17)) else 0)
        assert forecast == pytest.approx(
            {"A": seasonal_volume(day), "ENDED": 0}[program], rel=0.02
        )


def test_forecast_trains_on_full_history(spark, tmp_path):
    def forecast_sundays(name: str, ledger: list[dict]) -> list[float]:
        forecasts = rows(
            daily_volume_forecast(spark, write_tables(tmp_path / name, ledger=ledger))
        )
        return [forecast for _, day, _, forecast in forecasts if day.weekday() == 6]

    def make_transactions(days: list[date], sunday_count: int) -> list[dict]:
        transaction_dates = (
            day
            for day in days
            for _ in range(sunday_count if day.weekday() == 6 else 10)
        )
        return [
            {"program_code": "A", "transaction_date": day} for day in transaction_dates
        ]

    recent = make_transactions(
        [date(2024, 1, 16) - timedelta(days=offset) for offset in range(28)],
        sunday_count=10,
    )
    historical = make_transactions(
        [date(2021, 1, 1) + timedelta(days=offset) for offset in range(140)],
        sunday_count=2,
    )
    assert (
        forecast_sundays("recent", recent) == pytest.approx([10, 10])
        and max(forecast_sundays("all", recent + historical)) < 3
    )


@pytest.mark.parametrize("tables", ["odd_dir", "extreme_dir"])
def test_forecasts_and_anomaly_scores_are_finite_on_edge_cases(spark, request, tables):
    inputs = Tables(spark, request.getfixturevalue(tables))
    forecasts = rows(daily_volume_forecast(spark, inputs.data_dir), "expected_count")
    scores = rows(score_transactions(inputs.ledger, inputs.partners), "anomaly_score")
    assert forecasts and len(scores) == inputs.ledger.count()
    assert all(0 <= value < math.inf for (value,) in forecasts + scores)


def test_segments_are_compact_and_profiles_match_centroids(spark, sample_dir, tmp_path):
    result = np.array(
        rows(partner_segments(spark, sample_dir, str(tmp_path)), *FEATURES, "segment")
    )
    features = result[:, :-1]
    segments = result[:, -1].astype(int)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = (((features[:, None] - centroids) / features.std(axis=0)) ** 2).sum(
        axis=2
    )
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.99
    assert distances[np.arange(len(segments)), segments].sum() <= 0.6 * features.size

    profiles = spark.read.parquet(str(tmp_path / "segment_profiles")).orderBy("segment")
    assert np.allclose(
        rows(profiles, "partner_count", *FEATURES),
        np.column_stack([np.bincount(segments), centroids]),
    )


def test_segment_features_match_sql_on_edge_cases(spark, odd_dir):
    sql = f"""SELECT partner_id, ln(count(*)) AS log_count,
                     ln(1 + coalesce(avg(abs(incentive_amount)), 0)) AS log_amount,
                     count(*) FILTER (status = 'ERROR') / count(*) AS error_share,
                     count(*) FILTER ({IS_LATE_SQL}) / count(*) AS breach_share
              FROM incentive_transactions
              WHERE transaction_date >= '2022-01-30 18:00' AND partner_id IS NOT NULL GROUP BY ALL"""
    assert_results_equal(
        partner_segments(spark, odd_dir).drop("segment"), run_sql(odd_dir, sql)
    )


@pytest.mark.parametrize(
    ("partners", "segments"),
    [("", {}), ("ab", {"a": 0, "b": 0}), ("abb", {"a": 0, "b": 1})],
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, tmp_path, partners, segments
):
    transactions = [
        {"partner_id": partner, "transaction_date": SPLIT_TIME} for partner in partners
    ]
    data_dir = write_tables(tmp_path, ledger=transactions)
    assert (
        dict(rows(partner_segments(spark, data_dir), "partner_id", "segment"))
        == segments
    )


def test_transaction_matching_another_partners_profile_is_top_anomaly(spark, tmp_path):
    rng = random.Random(8)
    profiles = {"small": (100, 2, 12), "large": (1000, 9, 20)}

    def make_transaction(
        transaction_id: str, partner: str, amount: float, lag_days: float, hour: float
    ) -> dict:
        transaction_time = datetime(2024, 1, 1) + timedelta(hours=rng.gauss(hour, 0.7))
        return {
            "transaction_id": transaction_id,
            "partner_id": partner,
            "program_code": "A",
            "transaction_date": transaction_time,
            "settlement_date": transaction_time
            + timedelta(days=lag_days * rng.lognormvariate(0, 0.1)),
            "incentive_amount": f"{amount * rng.lognormvariate(0, 0.1):.2f}",
        }

    ledger = [
        make_transaction("usual", partner, *profile)
        for partner, profile in profiles.items()
        for _ in range(400)
    ]
    ledger += [
        make_transaction("mixed", "small", *profiles["large"]),
        make_transaction("plain outlier", "large", 10**6, 9, 20),
        {},
    ]
    ranked_df = multivariate_anomalies(
        spark, write_tables(tmp_path, ledger=ledger)
    ).orderBy("anomaly_rank")
    anomalies = rows(ranked_df, "transaction_id", "anomaly_rank")
    assert (
        anomalies[0] == ("mixed", 1)
        and len(anomalies) <= 4
        and "plain outlier" not in dict(anomalies)
    )


@pytest.mark.parametrize(
    "model", [multivariate_anomalies, daily_volume_forecast, sla_breach_model]
)
def test_models_return_no_rows_for_empty_or_blank_input(
    spark, empty_dir, blank_dir, model
):
    assert rows(model(spark, empty_dir)) == rows(model(spark, blank_dir)) == []
