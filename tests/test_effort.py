"""Check how many rows the jobs read and shuffle when no input is small enough to broadcast."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id

from crossfoot.catalog import get_reference_sql, discover_entrypoints
from crossfoot.jobs.dated_store import load_stores
from crossfoot.jobs.drills import dated_store_load
from crossfoot.jobs.extract import roll_extract_forward
from crossfoot.jobs.repair import repair_day
from crossfoot.primitives.joins import skew_safe_join
from crossfoot.primitives.sieve import prefilter_by_keys
from crossfoot.session import default_settings
from crossfoot.sources.files import Location
from crossfoot.sources.scratch import materialize, scratch_scope
from crossfoot.sources.tables import LAKE, LEDGER, LEDGER_PARTITION_COLUMN, Tables
from crossfoot.sources.versioned import VersionedTable, month_partition
from tests.checking import (
    LARGE_INPUT_SETTINGS,
    assert_results_equal,
    rows,
    run_sql,
    settings,
)
from tests.made_up import AS_OF, append_table_files, make_df, write_tables

HISTORY_ROWS = 40_000


def claims(
    date_column: str, count: int = HISTORY_ROWS, **overrides: object
) -> list[dict]:
    """Generate claims with the first 400 on the `AS_OF` date and the rest at 20-day intervals before it."""
    days = [
        AS_OF.date() - timedelta(days=0 if i < 400 else 20 + 20 * (i % 30))
        for i in range(count)
    ]
    common_fields = {
        "partner_id": "P",
        "program_code": "A",
        "status": "SETTLED",
        "incentive_amount": 1,
        **overrides,
    }
    return [
        {"transaction_id": i, date_column: day, **common_fields}
        for i, day in enumerate(days)
    ]


@pytest.fixture
def effort(spark, tmp_path) -> Callable[[Callable], tuple[object, Counter]]:
    """Run an action with a dedicated Spark event log, counting `tasks` and rows `read`, `shuffled` and `fetched`."""

    def measure(action: Callable) -> tuple[object, Counter]:
        sc = spark.sparkContext._jsc.sc()
        log_dir = tmp_path / "events"
        log_dir.mkdir()
        conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener_class = getattr(
            spark._jvm, "org.apache.spark.scheduler.EventLoggingListener"
        )
        listener = listener_class(
            "effort",
            sc.applicationAttemptId(),
            spark._jvm.java.net.URI(log_dir.as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            with settings(spark, LARGE_INPUT_SETTINGS):
                result = action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        counts = Counter()
        for line in (log_dir / "effort").read_text().splitlines():
            if metrics := json.loads(line).get("Task Metrics"):
                counts["tasks"] += 1
                counts["read"] += metrics["Input Metrics"]["Records Read"]
                counts["shuffled"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                counts["fetched"] += metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
        return result, counts

    return measure


LATE_CLAIMS = claims(
    "transaction_date", 200, status="PENDING", settlement_date="2024-03-01"
)
INCREMENTAL_QUERY_INPUTS = {
    "recon_breaks": {
        "lake": claims("load_date", 400),
        "reporting": claims("report_date")[10:],
    },
    "recon_phantoms": {
        "lake": claims("load_date")[10:],
        "reporting": claims("report_date", 400),
    },
    "late_settlement_causes": {"ledger": LATE_CLAIMS, "lake": claims("load_date")[10:]},
}


@pytest.mark.parametrize("name", INCREMENTAL_QUERY_INPUTS)
def test_incremental_query_scans_history_once_and_shuffles_under_ten_percent(
    spark, tmp_path, effort, name
):
    data_dir = write_tables(tmp_path / "in", **INCREMENTAL_QUERY_INPUTS[name])
    query = discover_entrypoints()[name]
    stores = Tables(spark, str(tmp_path / "stores"))
    Tables(spark, data_dir).lake.write.partitionBy("load_date").parquet(
        stores.path(LAKE)
    )
    result, counts = effort(
        lambda: query(spark, f"{stores.data_dir};{data_dir}").toArrow()
    )
    assert_results_equal(result, run_sql(data_dir, get_reference_sql(query)))
    assert (
        result.num_rows >= 10
        and HISTORY_ROWS < counts["read"] < 1.2 * HISTORY_ROWS
        and counts["shuffled"] < HISTORY_ROWS / 10
    )


def test_repair_shuffles_only_affected_months(spark, tmp_path, effort):
    table, log = (
        VersionedTable(spark, str(tmp_path / name)) for name in ("copy", "log")
    )
    table.commit(
        make_df(spark, "reporting", claims("report_date")).coalesce(1),
        month_partition("report_date"),
    )
    lake_df = make_df(spark, "lake", claims("load_date", 300, status="REVERSED"))
    _, counts = effort(lambda: repair_day(table, log, lake_df, AS_OF.date()))
    assert table.read().count() == HISTORY_ROWS - 100
    assert counts["read"] < 1.4 * HISTORY_ROWS and counts["shuffled"] < HISTORY_ROWS / 4


@pytest.mark.parametrize(
    ("name", "tables", "scans"),
    [
        ("support_report", {"ledger": claims("transaction_date")}, 3),
        (
            "support_report",
            {"cases": [{"case_id": i, "priority": "P1"} for i in range(HISTORY_ROWS)]},
            1,
        ),
        (
            "bi_extract",
            {
                "ledger": claims("transaction_date"),
                "partners": [{"partner_id": "P", "active_flag": 1}],
            },
            2,
        ),
        (
            "root_cause_investigation",
            {"ledger": claims("transaction_date") + LATE_CLAIMS},
            2,
        ),
    ],
)
def test_report_scans_table_expected_number_of_times(
    spark, tmp_path, effort, name, tables, scans
):
    data_dir = write_tables(tmp_path / "in", **tables)
    _, counts = effort(lambda: discover_entrypoints()[name](spark, data_dir))
    assert counts["read"] // HISTORY_ROWS == scans


def test_sorting_duplicate_keys_does_not_recompute_aggregation(spark, tmp_path, effort):
    ledger = claims("transaction_date")
    data_dir = write_tables(tmp_path / "in", ledger=[*ledger, ledger[0], {}, {}, {}])
    result, counts = effort(
        lambda: discover_entrypoints()["duplicate_keys"](spark, data_dir).toArrow()
    )
    assert rows(result, "transaction_id", "duplicate_count") == [(None, 3), ("0", 2)]
    assert counts["fetched"] < 1.1 * HISTORY_ROWS


def test_refresh_rereads_only_partitions_of_changed_months(spark, tmp_path, effort):
    def append_to_ledger(records: list[dict]) -> None:
        df = make_df(spark, "ledger", records).withColumn(
            LEDGER_PARTITION_COLUMN, col("transaction_date").cast("date")
        )
        df.coalesce(1).write.mode("append").partitionBy(
            LEDGER_PARTITION_COLUMN
        ).parquet(f"{tmp_path}/{LEDGER}.parquet")

    job_dirs = f"{tmp_path};{write_tables(tmp_path / 'in')}", str(tmp_path / "out")
    append_to_ledger(claims("transaction_date"))
    roll_extract_forward(spark, *job_dirs)
    append_to_ledger(claims("transaction_date", 1))
    _, counts = effort(lambda: roll_extract_forward(spark, *job_dirs))
    assert HISTORY_ROWS < counts["read"] < 1.2 * HISTORY_ROWS


def test_second_load_does_not_rescan_verified_store_or_unchanged_days(
    spark, tmp_path, effort
):
    lake = claims("load_date")
    append_table_files(tmp_path / "in", lake=lake[400:])
    data_dir = append_table_files(tmp_path / "in", lake=lake[:400])
    result, counts = effort(lambda: dated_store_load(spark, data_dir).toArrow())
    assert_results_equal(result, run_sql(data_dir, get_reference_sql(dated_store_load)))
    # Five scans: input control totals for each load, the first load's write and verification, and the final store read.
    assert counts["read"] < 5.1 * HISTORY_ROWS


def test_store_listing_uses_fewer_tasks_than_date_partitions(spark, tmp_path, effort):
    daily_records = [
        {"load_date": AS_OF.date() - timedelta(days=offset)} for offset in range(60)
    ]
    inputs = {LAKE: make_df(spark, "lake", daily_records).coalesce(1)}
    stores = Tables(spark, str(tmp_path / "stores"))
    with default_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        _, counts = effort(lambda: load_stores(inputs, stores))
    assert counts["tasks"] < len(daily_records)


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    history_df = spark.range(300_000).union(spark.sql("SELECT NULL"))
    keys_df = history_df.filter("id % 100 = 0 OR id IS NULL").select(
        col("id").cast("int")
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        candidates = set(rows(prefilter_by_keys(history_df, keys_df, "id")))
    assert set(rows(keys_df)) <= candidates and len(candidates) < 6_000


def test_skew_safe_join_distributes_hot_key_from_single_partition(spark):
    skewed_df = spark.range(30_000, numPartitions=1).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    with settings(spark, LARGE_INPUT_SETTINGS | {"spark.sql.shuffle.partitions": "32"}):
        joined_df = skew_safe_join(
            skewed_df, spark.range(30_000).toDF("key"), "key", "inner"
        )
        partition_sizes = [
            size
            for (size,) in rows(
                joined_df.groupBy(spark_partition_id()).count(), "count"
            )
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3_000


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_df = materialize(outer_df)
        assert inner_df.count() == 3
    assert (
        outer_df.count() == 3 and not Location(spark, inner_df.inputFiles()[0]).exists()
    )
