"""Tests for the operators: hand-computed edge cases, report sort order and custom column names."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, lit, sequence

from crossfoot.catalog import discover_entrypoints
from crossfoot.operators import (
    case_flow,
    dashboard,
    eligibility,
    extract,
    loads,
    outliers,
    profiling,
    programs,
    quality,
    reconciliation,
    settlement,
    sla,
    volume,
)
from tests.checking import LARGE_INPUT_SETTINGS, rows, settings, sorted_rows
from tests.made_up import AS_OF, make_df, write_tables

TODAY = AS_OF.date()


def amounts(spark, *values: object):
    return make_df(
        spark,
        "ledger",
        [{"incentive_amount": v} for v in values],
        program_code="A",
        transaction_date=AS_OF,
    )


def make_ledger_with_lags(spark, *lag_days: int | None, **defaults: object):
    records = [
        {"settlement_date": None if lag is None else datetime(2024, 1, 10 + lag)}
        for lag in lag_days
    ]
    return make_df(
        spark, "ledger", records, transaction_date="2024-01-10 23:00", **defaults
    )


def test_breach_requires_pending_status_and_lag_above_threshold(spark):
    ledger = make_ledger_with_lags(spark, 5, 6, None, status="PENDING").union(
        make_ledger_with_lags(spark, 9, status="pending")
    )
    assert rows(settlement.settlement_lag_breaches(ledger, AS_OF), "days_gap") == [(6,)]
    assert rows(
        settlement.settlement_lag_breaches(ledger, AS_OF, threshold_days=4), "days_gap"
    ) == [(6,), (5,)]


def test_days_to_settle_uses_calendar_days_in_extract_and_elapsed_days_in_profile(
    spark,
):
    overnight = ("2024-01-01 23:00", "2024-01-02 01:00")
    ledger = make_df(
        spark,
        "ledger",
        [
            {"transaction_date": a, "settlement_date": b}
            for a, b in (overnight, overnight[::-1])
        ],
    )
    assert rows(extract.date_dimensions(ledger, AS_OF), "days_to_settle") == [
        (1,),
        (-1,),
    ]
    assert rows(settlement.add_days_to_settle(ledger), "days_to_settle") == [
        (0,),
        (-1,),
    ]


def test_add_days_to_settle_parses_string_dates(spark):
    df = spark.createDataFrame(
        [("2024-01-01", "2024-01-06 23:59:59.999")], "sent string, paid string"
    )
    assert rows(
        settlement.add_days_to_settle(df, "sent", "paid"), "sent", "days_to_settle"
    ) == [(datetime(2024, 1, 1), 5)]


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        ((1, 2, None), (3, 0.0, 1)),
        ((-1, -2), (2, 0.0, -1)),
        ((6,) + (0,) * 31, (32, 3.13, 0)),
        ((None,), (1, 0.0, None)),
    ],
)
def test_mean_lag_truncates_toward_zero_and_breach_rate_rounds_half_up(
    spark, days, expected
):
    report = settlement.settlement_lag_by_program(
        make_ledger_with_lags(spark, *days), AS_OF
    )
    assert rows(report, "total_transactions", "breach_pct", "avg_gap_days") == [
        expected
    ]


def test_load_delay_counts_minute_boundaries(spark):
    load = {
        "expected_load_time": "2024-01-30 10:00:59",
        "load_timestamp": "2024-01-30 10:01:01",
    }
    load_log = make_df(spark, "load_log", [load], source_system="INCENTIVES")
    assert rows(loads.load_delay_trace(load_log, AS_OF), "load_delay_minutes") == [(1,)]


def test_eligibility_expires_at_start_of_end_date(spark):
    transactions = [
        {"transaction_date": "2024-01-10 00:00"},
        {"transaction_date": "2024-01-10 09:00"},
    ]
    ledger = make_df(spark, "ledger", transactions, partner_id="P", status="PENDING")
    partners = make_df(
        spark,
        "partners",
        [{"partner_id": "P", "eligibility_end_date": "2024-01-10", "active_flag": 0}],
    )
    result = eligibility.eligibility_check(ledger, partners, AS_OF).orderBy(
        "transaction_date"
    )
    assert rows(result, "eligibility_status") == [("IN_SCOPE",), ("AFTER_ELIGIBILITY",)]


def test_group_outliers_use_unrounded_z_score_and_global_outliers_use_rounded(spark):
    ledger = amounts(spark, *[0] * 10, 11)
    assert rows(outliers.group_outliers(ledger, AS_OF), "z_score") == [(3.02,)]
    assert rows(outliers.group_outliers(ledger, AS_OF, threshold=3.016)) == []
    assert rows(outliers.global_outliers(ledger, threshold=3.016), "z_score") == [
        (3.02,)
    ]


@pytest.mark.parametrize("count", [1, 50])
def test_constant_amounts_have_no_outliers(spark, count):
    ledger = amounts(spark, *["0.10"] * count)
    for detector in (
        outliers.global_outliers,
        outliers.outlier_history,
        outliers.robust_outliers,
    ):
        assert detector(ledger).isEmpty()
    assert outliers.group_outliers(ledger, AS_OF).isEmpty()


def test_outlier_history_detects_one_cent_deviation_in_large_amounts(spark):
    baseline = [
        {
            "transaction_date": datetime(2024, 1, 1 + day),
            "incentive_amount": "1000000.00",
        }
        for day in range(20)
    ]
    outlier = {"transaction_date": AS_OF, "incentive_amount": "1000000.01"}
    flagged_df = outliers.outlier_history(
        make_df(spark, "ledger", [*baseline, outlier], program_code="A")
    )
    assert rows(flagged_df, "z_score") == [(pytest.approx(20 / 21**0.5, rel=1e-6),)]


def test_detects_drift_within_single_bucket(spark):
    def make_month(start: str, *cents: int) -> list[dict]:
        return [
            {"transaction_date": start, "incentive_amount": f"5000.0{cent}"}
            for cent in cents
        ]

    ledger = make_df(
        spark,
        "ledger",
        make_month("2023-12-01", 1, 2, 3, 9) + make_month("2024-01-01", 3, 4, 5, 6),
        program_code="A",
    )
    assert rows(outliers.amount_drift(ledger, AS_OF), "drift") == [(0.5,)]


def test_budget_stays_exhausted_after_same_day_refund(spark):
    bookings = [
        ("01 10:00", 150),
        ("01 10:00", -100),
        ("02 09:00", 60),
        ("02 11:00", -90),
        ("03 09:00", 500),
    ]
    ledger = [
        {"transaction_date": f"2024-01-{day_time}", "incentive_amount": amount}
        for day_time, amount in bookings
    ]
    budgets = make_df(spark, "programs", [{"program_code": "A", "budget_amount": 100}])
    report = programs.compute_budget_exhaustion(
        make_df(spark, "ledger", ledger, program_code="A"), budgets
    )
    assert rows(report, "exhausted_at", "bookings_after") == [
        (datetime(2024, 1, 2, 9), 2)
    ]


def test_tier_bounds_are_inclusive_and_null_lag_is_critical(spark):
    facts = extract.date_dimensions(
        make_ledger_with_lags(spark, -1, 3, 4, 7, 8, 14, 15, None), AS_OF
    )
    tiers = [
        tier for (tier,) in rows(extract.settlement_tiers(facts), "settlement_tier")
    ]
    assert (
        tiers[::2]
        == tiers[1::2]
        == ["On-Time", "Slight Delay", "Delayed", "Critical Delay"]
    )


def test_case_with_missing_limit_or_hours_is_within_sla(spark):
    cases = [
        ("P1", 4.0),
        ("P1", 5.0),
        ("P4", 999.0),
        ("P1", None),
        ("P1", float("nan")),
    ]
    classified_df = sla.classify_sla(
        spark.createDataFrame(cases, "priority string, resolution_hours double")
    )
    assert rows(classified_df.filter("sla_status != 'WITHIN_SLA'")) == [
        ("P1", 5.0, 4, "SLA_BREACH")
    ]
    assert rows(sla.sla_by_priority(classified_df)) == [
        ("P1", 4, 1, 25.0, 4.5),
        ("P4", 1, 0, 0.0, 999.0),
    ]
    assert rows(dashboard.breach_rate_panel(classified_df)) == [
        ("P1", 25.0),
        ("P2", None),
        ("P3", None),
    ]


def test_sla_rates_round_half_to_even(spark):
    cases = make_df(
        spark,
        "cases",
        [{"resolution_hours": 9}] + [{}] * 15,
        priority="P1",
        assigned_team="T",
    )
    assert rows(sla.sla_by_team(sla.classify_sla(cases)), "breach_pct") == [(6.2,)]


def test_max_resolution_hours_do_not_overflow(spark):
    cases = make_df(
        spark,
        "cases",
        [{"resolution_hours": 2**63 - 1}] * 2,
        assigned_team="T",
        created_date="2024-01-30",
    )
    assert rows(dashboard.team_resolution_hours(cases)) == [
        ("T", pytest.approx(2.0**63))
    ]
    assert max(
        rows(sla.compute_hourly_backlog(cases, AS_OF), "at_hour", "open_cases")
    ) == (AS_OF, 2)


def test_null_status_is_counted_in_quality_check_but_not_dashboard(spark):
    ledger = make_df(
        spark,
        "ledger",
        [{"status": status} for status in ("A", "A", "B", None)],
        transaction_date=AS_OF,
    )
    assert sorted_rows(quality.status_distribution(ledger, AS_OF)) == [
        (None, 1, 25.0),
        ("A", 2, 50.0),
        ("B", 1, 25.0),
    ]
    assert rows(dashboard.status_mix(ledger)) == [("A", 2, 66.7), ("B", 1, 33.3)]


@pytest.mark.parametrize(
    ("values", "frequencies"),
    [
        ((0, 5, 10), [1, 0, 1, 1]),
        (("0.10", "0.20", "0.30", "0.40", "0.50"), [1, 1, 1, 2]),
        ((7, 7), [0, 0, 2, 0]),
        (
            ("-9999999999999999.99", "-0.01", "0.00", "9999999999999999.99"),
            [1, 1, 1, 1],
        ),
    ],
)
def test_histogram_bins_are_half_open_except_last(spark, values, frequencies):
    assert [
        n
        for (n,) in rows(
            dashboard.amount_histogram(amounts(spark, *values), bins=4), "frequency"
        )
    ] == frequencies


def test_nan_is_treated_as_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (2.0,)], "x double")
    assert rows(profiling.null_profile(df)) == [("x", 2, 50.0)]
    assert rows(dashboard.amount_histogram(df, "x", bins=2)) == [
        (0, 1.0, 1.5, 1, 1.5),
        (1, 1.5, 2.0, 1, 1.5),
    ]
    assert rows(outliers.summarize_outliers(df, "x")) == [(1.5, 0.71, 0)]


def test_profiling_handles_special_column_names(spark):
    df = spark.createDataFrame([(" ", 1), (None, 1)], "`unit.price` string, `text` int")
    assert rows(profiling.null_profile(df)) == [("unit.price", 1, 50.0)]
    assert sorted_rows(profiling.profile_columns(df)) == [
        ("text", 2, 0, 1, 2, None, None, False),
        ("unit.price", 2, 1, 1, 1, 1, 1, False),
    ]
    with pytest.raises(ValueError, match="category column"):
        profiling.category_counts(df)


def test_volume_trend_includes_empty_days_only_with_fill_gaps(spark):
    ledger = make_df(
        spark,
        "ledger",
        [{"transaction_date": "2024-01-27"}] * 5
        + [{"transaction_date": "2024-01-29"}] * 3,
    )
    columns = ("record_count", "prev_day_count", "day_over_day_change")
    assert rows(volume.daily_volume_trend(ledger, AS_OF), *columns) == [
        (3, 5, -2),
        (5, None, None),
    ]
    filled = rows(volume.daily_volume_trend(ledger, AS_OF, fill_gaps=True), *columns)
    assert len(filled) == 15 and filled[:4] == [
        (0, 3, -3),
        (3, 0, 3),
        (0, 5, -5),
        (5, 0, 5),
    ]


def make_source_and_target(spark, source_rows: list[dict], target_rows: list[dict]):
    return make_df(spark, "lake", source_rows, load_date=TODAY), make_df(
        spark, "reporting", target_rows, report_date=TODAY
    )


def test_value_versus_null_is_a_break_only_when_null_safe(spark):
    dfs = make_source_and_target(
        spark,
        [{"transaction_id": "T", "incentive_amount": 10}],
        [{"transaction_id": "T"}],
    )
    assert rows(reconciliation.recon_breaks(*dfs, TODAY)) == []
    assert rows(
        reconciliation.recon_breaks(*dfs, TODAY, null_safe=True), "break_type"
    ) == [("AMOUNT_MISMATCH",)]


def test_null_programs_match_only_when_null_safe(spark):
    dfs = make_source_and_target(spark, [{}], [{}])
    assert (
        rows(reconciliation.recon_summary(*dfs, TODAY), "reconciliation_status")
        == [("MISSING_IN_TARGET",)] * 2
    )
    assert rows(
        reconciliation.recon_summary(*dfs, TODAY, null_safe=True),
        "reconciliation_status",
    ) == [("MATCHED",)]


def test_row_reported_on_different_date_is_a_variance_but_not_a_break(spark):
    transaction = {"transaction_id": "T", "program_code": "A"}
    dfs = make_source_and_target(
        spark, [transaction], [transaction | {"report_date": "2024-01-29"}]
    )
    assert rows(reconciliation.recon_summary(*dfs, TODAY), "reconciliation_status") == [
        ("MISSING_IN_TARGET",)
    ]
    assert (
        reconciliation.recon_breaks(*dfs, TODAY).isEmpty()
        and reconciliation.recon_phantoms(*dfs, TODAY).isEmpty()
    )


def test_matching_duplicates_do_not_cause_join_explosion(spark):
    transaction = {"transaction_id": "T", "incentive_amount": 1}
    copy_index = explode(sequence(lit(1), lit(1_000_000)))
    source, target = (
        df.withColumn("copy", copy_index).drop("copy")
        for df in make_source_and_target(spark, [transaction], [transaction])
    )
    assert rows(reconciliation.recon_breaks(source, target, TODAY)) == []


def test_reconciliation_supports_custom_column_mapping(spark):
    mapping = reconciliation.ColumnMapping(
        "invoice", "gross", "state", "sent", "posted", context=("shop",)
    )
    base_schema = "invoice int, shop string, gross decimal(9,2), state string"
    source = spark.createDataFrame(
        [(1, "x", Decimal(5), "ok", TODAY)], f"{base_schema}, sent date"
    )
    target_rows = [(1, "x", Decimal(4), "ok", TODAY), (2, "x", Decimal(1), "ok", TODAY)]
    args = (
        source,
        spark.createDataFrame(target_rows, f"{base_schema}, posted date"),
        TODAY,
    )
    assert rows(reconciliation.recon_summary(*args, by="shop", layout=mapping)) == [
        ("x", 1, 2, -1, 5, 5, 0, "VARIANCE")
    ]
    assert rows(
        reconciliation.recon_breaks(*args, layout=mapping),
        "invoice",
        "amount_difference",
    ) == [(1, 1)]
    assert rows(
        reconciliation.recon_phantoms(*args, layout=mapping), "invoice", "posted"
    ) == [(2, TODAY)]


def test_quality_checks_support_custom_column_names(spark):
    sales = [(1, "x", 0.0, TODAY)] * 10
    sales += [
        (2, "x", 11.0, TODAY),
        (3, None, None, TODAY),
        (4, None, 1.0, date(2020, 1, 1)),
    ]
    df = spark.createDataFrame(sales, "sale int, shop string, price double, sold date")
    date_kwargs = {"as_of": AS_OF, "date_column": "sold"}
    null_counts = quality.null_check(
        df, columns={"shop": "null_shop"}, table_name="sales", **date_kwargs
    )
    assert rows(null_counts) == [("NULL_CHECK", "sales", 12, 1)]
    assert rows(quality.duplicate_keys(df, ["sale"])) == [(1, 10)]
    assert rows(
        quality.orphan_records(df, df, key="shop", columns=["sale"], **date_kwargs)
    ) == [(3,)]
    assert rows(
        outliers.group_outliers(
            df, by="shop", column="price", id_columns=["sale"], **date_kwargs
        ),
        "sale",
    ) == [(2,)]
    assert rows(
        volume.daily_volume_trend(df, amount_column="price", **date_kwargs)
    ) == [(TODAY, 12, 11.0, None, None)]


def test_trace_cases_uses_latest_export(spark):
    def make_exports(**hours_by_case: list[int]) -> list[dict]:
        return [
            {"case_id": case, "resolution_hours": value}
            for case, values in hours_by_case.items()
            for value in values
        ]

    source_rows = make_exports(
        fine=[1, 9], lost=[9], stale=[1, 9], twice=[2], swapped=[9], opened=[9]
    ) + [{"resolution_hours": 1}]
    target_rows = make_exports(
        fine=[1, 9], stale=[1], twice=[2, 2], stray=[9], swapped=[9, 1]
    ) + [{"resolution_hours": 9}]
    target_rows.append(
        {"case_id": "opened", "resolution_hours": 0, "status": "In Progress"}
    )
    deliveries = [
        case | {"received_at": AS_OF.replace(minute=minute)}
        for minute, case in enumerate(target_rows)
    ]
    defaults = {"priority": "P1", "created_date": AS_OF.replace(hour=16)}
    dfs = make_df(spark, "cases", source_rows, **defaults), make_df(
        spark, "downstream", deliveries, **defaults
    )
    traced_df = case_flow.trace_cases(*dfs)
    assert rows(
        traced_df.filter("case_id = 'fine'"), "sent_rows", "held_rows", "delivery_hours"
    ) == [(2, 2, 2.0)]
    assert sorted_rows(
        traced_df,
        "case_id",
        "flow_status",
        "changed_columns",
        "breached",
        "breach_hidden",
    ) == [
        (None, "UNKEYED", None, False, False),
        (None, "UNKEYED", None, True, False),
        ("fine", "DELIVERED", None, True, False),
        ("lost", "NOT_DELIVERED", None, True, True),
        ("opened", "UPDATE_LOST", "resolution_hours,status", True, True),
        ("stale", "ALTERED", "resolution_hours", True, True),
        ("stray", "NOT_IN_SOURCE", None, True, False),
        ("swapped", "OVERTAKEN", "resolution_hours", True, True),
        ("twice", "REPEATED", None, False, False),
    ]


def test_excess_breaches_adjust_for_priority_mix(spark):
    cases = (
        [("urgent", "P1", True)] * 4
        + [("slow", "P3", True)] * 2
        + [("quick", "P3", False)] * 6
    )
    traced_df = spark.createDataFrame(
        cases, "assigned_team string, priority string, breached boolean"
    )
    excess_df = case_flow.compute_excess_breaches(
        traced_df.withColumn("case_type", lit("any"))
    )
    assert rows(excess_df, "assigned_team", "excess_breaches") == [
        ("slow", 1.5),
        ("urgent", 0.0),
        ("quick", -1.5),
    ]


def abs_descending_key(value: Decimal | None) -> tuple:
    return value is None, -abs(value or 0)


REPORT_SORT_KEYS = {
    "settlement_lag_breaches": lambda row: -row.days_gap,
    "settlement_lag_by_program": lambda row: -row.breach_pct,
    "load_delay_trace": lambda row: AS_OF - row.load_timestamp,
    "duplicate_keys": lambda row: -row.duplicate_count,
    "group_outliers": lambda row: -abs(float(row.incentive_amount) - row.avg_amount)
    / row.std_amount,
    "status_distribution": lambda row: -row.record_count,
    "daily_volume_trend": lambda row: TODAY - row.load_date,
    "recon_summary": lambda row: (
        row.reconciliation_status,
        abs_descending_key(row.amount_variance),
    ),
    "recon_breaks": lambda row: (
        row.break_type,
        abs_descending_key(
            row.source_amount if row.target_amount is None else row.amount_difference
        ),
    ),
    "category_counts": lambda row: (row.domain == "cases", -row.record_count),
    "sla_by_priority": lambda row: row.priority,
    "sla_by_team": lambda row: -row.breach_pct,
    "amount_histogram": lambda row: row.bin_index,
    "status_mix": lambda row: -row.record_count,
    "breach_rate_panel": lambda row: row.priority,
    "team_resolution_hours": lambda row: row.assigned_team,
}


@pytest.mark.parametrize("name", REPORT_SORT_KEYS)
def test_reports_are_sorted_across_partitions(spark, odd_dir, name):
    with settings(spark, LARGE_INPUT_SETTINGS):
        keys = [
            REPORT_SORT_KEYS[name](row)
            for row in discover_entrypoints()[name](spark, odd_dir).collect()
        ]
    assert len(set(keys)) > 1 and keys == sorted(keys)


@pytest.mark.parametrize(
    ("name", "flagged"),
    [
        ("group_outliers", "true"),
        ("outlier_history_backfill", "true"),
        ("stream_transaction_alerts", "alert = 'OUTLIER'"),
        ("iterative_outlier_clipping", "removed_count > 0"),
    ],
)
def test_z_score_of_exactly_three_is_not_an_outlier(spark, tmp_path, name, flagged):
    # With 17 equal amounts, one at +1 and one at -1, the sample standard deviation is 1/3, so |z| is exactly 3.
    amounts_by_program = {
        f"P{n}": [250 + n] * 17 + [249 + n, 251 + n] for n in range(20)
    } | {"OVER": [250] * 18 + [249, 251]}
    ledger = [
        {"program_code": program, "incentive_amount": amount, "transaction_date": AS_OF}
        for offset, (program, values) in enumerate(amounts_by_program.items())
        for amount in values[offset:] + values[:offset]
    ]
    result = discover_entrypoints()[name](spark, write_tables(tmp_path, ledger=ledger))
    assert set(rows(result.filter(flagged), "program_code")) == {("OVER",)}
