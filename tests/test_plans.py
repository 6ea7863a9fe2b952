"""Check physical plans for unscalable operators, predicate pushdown, and column and partition pruning."""

from __future__ import annotations

import re
from concurrent.futures import Future
from pathlib import Path

import pytest

from crossfoot.catalog import discover_entrypoints
from crossfoot.jobs.dated_store import update_dated_stores
from crossfoot.sources.tables import LEDGER, LEDGER_PARTITION_COLUMN, REPORTING, Tables
from tests.checking import (
    LARGE_INPUT_SETTINGS,
    assert_results_equal,
    settings,
    side_by_side,
)
from tests.made_up import write_tables

QUERIES = {
    name: query
    for name, query in discover_entrypoints().items()
    if query.__module__.startswith("crossfoot.plans")
}


def get_query_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture(scope="module")
def large_plans(spark, request, odd_dir) -> dict[str, Future]:
    """Build each query's physical plan with every input treated as large."""
    with (
        settings(spark, LARGE_INPUT_SETTINGS),
        side_by_side(
            request,
            lambda name: get_query_plan(QUERIES[name](spark, odd_dir)),
            test_a_plan_can_scale_out,
        ) as plans,
    ):
        return plans


@pytest.mark.parametrize("name", QUERIES)
def test_a_plan_can_scale_out(large_plans, name):
    """Plans have no Cartesian or nested loop joins, Python UDFs or limits, and broadcast only hot keys or Bloom filters."""
    plan = large_plans[name].result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|GlobalLimit", plan
    )
    assert all(
        re.search("_hot_key|_sieve_words", broadcast_input)
        for broadcast_input in re.findall(r"\) BroadcastExchange\n(.*)", plan)
    )


@pytest.mark.parametrize(
    ("name", "pushed", "columns", "shuffles"),
    [
        ("null_check", "GreaterThanOrEqual(transaction_date,2024-01-30T00:00)", 5, 1),
        ("eligibility_check", "EqualTo(status,PENDING)", 4, 0),
        ("recon_by_partner", "GreaterThanOrEqual(load_date,2024-01-01)", 3, 1),
        ("approx_missing_screen", "IsNotNull(transaction_id)", 1, 1),
        ("transaction_flow_trace", "IsNotNull(transaction_id)", 2, 1),
        ("recon_full_diff", "IsNotNull(transaction_id)", 6, 1),
        (
            "budget_utilization",
            "GreaterThanOrEqual(transaction_date,2022-01-30T18:00)",
            3,
            1,
        ),
        ("volume_drop_alerts", "IsNotNull(program_code)", 2, 2),
    ],
)
def test_predicate_pushdown_column_pruning_and_shuffle_count(
    spark, odd_dir, name, pushed, columns, shuffles
):
    plan = get_query_plan(QUERIES[name](spark, odd_dir))
    assert pushed in re.search("PushedFilters: .*", plan)[0]
    assert re.search("ReadSchema: (.*)", plan)[1].count(":") == columns
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


# Queries that only need recent ledger partitions.
DATE_FILTERED_QUERIES = """
    amount_drift approx_settlement_quantiles breach_hotspots budget_utilization daily_volume_trend date_dimensions
    eligibility_check enrich_dimensions group_outliers incentive_kpi_cube late_settlement_causes load_outage_impact
    monthly_metrics null_check orphan_records partner_scorecard settlement_lag_breaches settlement_lag_by_program
    settlement_tiers status_distribution top_partners_by_month transaction_load_wait
    bi_extract roll_extract_forward root_cause_investigation recon_summary recon_by_partner
""".split()


def spoil(table_path: Path, partition_date: str) -> None:
    """Corrupt the Parquet files in a date partition so that reading them fails."""
    for file in table_path.glob(f"*={partition_date}/*.parquet"):
        file.write_text("not Parquet")


@pytest.fixture(scope="module")
def dated(spark, tmp_path_factory) -> tuple[str, Path]:
    """Write a small dataset and a date-partitioned copy whose oldest ledger and reporting partitions are corrupt."""
    base_dir = tmp_path_factory.mktemp("dated")
    dates = ("2019-01-01", "2023-12-15", "2024-01-29", "2024-01-30")
    claim = {
        "transaction_id": "T",
        "partner_id": "P",
        "program_code": "A",
        "incentive_amount": 1,
        "status": "PENDING",
    }
    unpartitioned_dir = write_tables(
        base_dir / "flat",
        ledger=[
            claim | {"transaction_date": day, "settlement_date": "2024-03-01"}
            for day in dates
        ],
        lake=[claim | {"load_date": day} for day in dates],
        reporting=[claim | {"report_date": day} for day in dates],
        load_log=[
            {
                "source_system": "INCENTIVES",
                "status": "FAILED",
                "load_timestamp": "2024-01-01",
            }
        ],
    )
    update_dated_stores(spark, unpartitioned_dir, str(base_dir / "stores"))
    for table in (LEDGER, REPORTING):
        spoil(base_dir / "stores" / f"{table}.parquet", dates[0])
    return unpartitioned_dir, base_dir / "stores"


@pytest.fixture(scope="module")
def on_both_layouts(spark, request, dated) -> dict[str, Future]:
    unpartitioned_dir, partitioned_dir = dated

    def run_query(name: str) -> list:
        return [
            discover_entrypoints()[name](spark, data_dir).toArrow()
            for data_dir in (
                f"{partitioned_dir};{unpartitioned_dir}",
                unpartitioned_dir,
            )
        ]

    with side_by_side(
        request, run_query, test_a_date_limited_query_never_opens_an_older_partition
    ) as futures:
        return futures


@pytest.mark.parametrize("name", DATE_FILTERED_QUERIES)
def test_a_date_limited_query_never_opens_an_older_partition(on_both_layouts, name):
    assert_results_equal(*on_both_layouts[name].result())


def test_date_predicates_become_partition_filters(spark, dated):
    unpartitioned_dir, partitioned_dir = dated
    assert (
        Tables(spark, str(partitioned_dir)).ledger.dtypes
        == Tables(spark, unpartitioned_dir).ledger.dtypes
    )
    for name, partition_col in {
        "status_distribution": LEDGER_PARTITION_COLUMN,
        "recon_summary": "load_date",
    }.items():
        assert (
            partition_col
            in re.search(
                "PartitionFilters: .*",
                get_query_plan(QUERIES[name](spark, str(partitioned_dir))),
            )[0]
        )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        QUERIES["status_mix"](spark, str(partitioned_dir)).collect()
