"""Streaming tests covering late data, restarts, and crashes between the sink write and the checkpoint commit."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, xxhash64

from crossfoot.catalog import get_reference_sql
from crossfoot.policy import BOOKING_KEY
from crossfoot.sources.files import Location
from crossfoot.sources.tables import LAKE, LEDGER, Tables
from crossfoot.sources.versioned import VersionedTable
from crossfoot.streaming.duplicate_filter import stream_duplicate_filter
from crossfoot.streaming.feed_silence import read_feed_silences, stream_feed_silence
from crossfoot.streaming.feeds import read_folder_stream, replay_table
from crossfoot.streaming.lake_upsert import stream_lake_upsert, unkeyed_deliveries_table
from crossfoot.streaming.quality_monitor import (
    hourly_quality_table,
    start_quality_monitor,
    stream_quality_monitor,
)
from crossfoot.streaming.reconciliation import stream_reconciliation
from crossfoot.streaming.runner import start_stream
from crossfoot.streaming.sinks import AppendTable, UpsertTable
from crossfoot.streaming.sla_monitor import stream_sla_monitor
from crossfoot.streaming.transaction_alerts import stream_transaction_alerts
from tests.checking import (
    LARGE_INPUT_SETTINGS,
    assert_results_equal,
    rows,
    run_sql,
    settings,
    sorted_rows,
    stopping,
)
from tests.made_up import AS_OF, append_table_files, make_df, write_tables


def crash_and_restart_stream(
    spark, data_dir: str, output_dir: str, stream, sink: tuple[type, str]
):
    """Fail after the sink writes the second batch but before Spark commits it, then restart the stream."""
    should_fail = iter([False, True])
    with stopping(
        *sink, when=lambda *_, **__: next(should_fail), afterwards=True
    ), pytest.raises(StreamingQueryException):
        stream(spark, data_dir, output_dir)
    return stream(spark, data_dir, output_dir)


@pytest.mark.parametrize(
    ("stream", "sink"),
    [
        (stream_quality_monitor, (UpsertTable, "upsert")),
        (stream_reconciliation, (UpsertTable, "upsert")),
        (stream_lake_upsert, (UpsertTable, "upsert")),
        (stream_sla_monitor, (UpsertTable, "upsert")),
        (stream_transaction_alerts, (AppendTable, "append")),
        (stream_feed_silence, (VersionedTable, "commit")),
    ],
)
def test_batch_replay_is_idempotent(spark, odd_dir, tmp_path, stream, sink):
    result = crash_and_restart_stream(spark, odd_dir, str(tmp_path), stream, sink)
    assert_results_equal(result, run_sql(odd_dir, get_reference_sql(stream)))
    assert not spark.streams.active


def test_duplicate_filter_emits_each_booking_once_and_unchanged_after_crash(
    spark, odd_dir, tmp_path
):
    deduped_df = crash_and_restart_stream(
        spark, odd_dir, str(tmp_path), stream_duplicate_filter, (AppendTable, "append")
    )
    ledger = Tables(spark, odd_dir).ledger
    assert_results_equal(
        deduped_df.select(*BOOKING_KEY), ledger.select(*BOOKING_KEY).distinct()
    )
    assert set(rows(deduped_df)) <= set(rows(ledger))


def test_duplicate_filter_drops_late_duplicate_and_keeps_late_first_occurrence(
    spark, tmp_path
):
    def append_and_run(*claims: dict) -> list[tuple]:
        data_dir = append_table_files(tmp_path / "in", ledger=list(claims))
        return sorted_rows(
            stream_duplicate_filter(spark, data_dir, str(tmp_path / "out")),
            "transaction_id",
            "status",
        )

    old_claim = {"transaction_id": "old", "transaction_date": "2001-01-01"}
    new_claim = {"transaction_id": "new", "transaction_date": AS_OF}
    assert append_and_run() == []
    assert append_and_run(old_claim | {"status": "PENDING"}, new_claim) == [
        ("new", None),
        ("old", "PENDING"),
    ]
    older_claim = {"transaction_id": "older", "transaction_date": "1999-01-01"}
    deduped_rows = append_and_run(old_claim | {"status": "SETTLED"}, older_claim, {})
    assert deduped_rows == [
        (None, None),
        ("new", None),
        ("old", "PENDING"),
        ("older", None),
    ]


def test_reconciliation_break_opens_clears_and_reopens(spark, tmp_path):
    def append_and_run(**tables: list[dict]) -> list[tuple]:
        return rows(
            stream_reconciliation(
                spark,
                append_table_files(tmp_path / "in", **tables),
                str(tmp_path / "out"),
            )
        )

    claims = [{"transaction_id": "T", "incentive_amount": 5}]
    assert append_and_run(lake=claims) == [("T", 1, 0, 5, 0, "NOT_IN_TARGET")]
    assert append_and_run(reporting=claims) == []
    assert append_and_run(reporting=claims) == [("T", 1, 2, 5, 10, "COUNT_MISMATCH")]


def test_out_of_order_version_is_counted_without_overwriting_latest(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for version in (
        {"load_date": "2024-01-09"},
        {"load_date": "2024-01-02", "incentive_amount": 7},
    ):
        data_dir = append_table_files(
            tmp_path / "in", lake=[version | {"transaction_id": "T"}, version]
        )
        current_df = stream_lake_upsert(spark, data_dir, output_dir)
    ((*_, amount, _, load_date, first_load_date, count),) = rows(current_df)
    assert (amount, load_date.day, first_load_date.day, count) == (None, 9, 2, 2)
    assert sorted_rows(
        unkeyed_deliveries_table(spark, output_dir).read(), "incentive_amount"
    ) == [(None,), (7,)]


def test_late_log_entries_shorten_then_retract_feed_silence(spark, tmp_path):
    def append_and_run(*load_times: str, as_of: datetime = AS_OF) -> list[tuple]:
        entries = [
            {
                "source_system": "F",
                "status": "SUCCESS",
                "load_timestamp": f"2024-01-{ts}",
            }
            for ts in load_times
        ]
        silences = stream_feed_silence(
            spark,
            append_table_files(tmp_path / "in", load_log=entries),
            str(tmp_path / "out"),
            as_of,
        )
        return sorted_rows(silences, "silent_until", "silent_hours")

    assert append_and_run("26 18:00", "31 00:00") == [(None, 96.0)]
    assert append_and_run("29 06:00") == [(datetime(2024, 1, 29, 6), 60.0)]
    assert append_and_run("28 06:00") == []

    # The future-dated load counts once as_of passes its timestamp, with or without another micro-batch.
    later_as_of = datetime(2024, 2, 2)
    assert sorted_rows(
        read_feed_silences(spark, str(tmp_path / "out"), later_as_of), "silent_hours"
    ) == [(42.0,), (48.0,)]
    assert append_and_run(as_of=later_as_of) == [
        (None, 48.0),
        (datetime(2024, 1, 31), 42.0),
    ]


def test_outlier_baseline_stays_fixed_across_restarts(spark, tmp_path):
    def append_and_run(*amounts: int) -> list[tuple]:
        claims = [
            {"program_code": "A", "transaction_date": AS_OF, "incentive_amount": amount}
            for amount in amounts
        ]
        alerts = stream_transaction_alerts(
            spark,
            append_table_files(tmp_path / "in", ledger=claims),
            str(tmp_path / "out"),
        )
        return rows(alerts.filter("alert = 'OUTLIER'"), "incentive_amount")

    assert append_and_run(9, 10, 11) == []
    assert append_and_run(50, 50, 12) == [(50,), (50,)]


def test_running_monitor_picks_up_new_files(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    tables = Tables(
        spark, append_table_files(tmp_path / "in", ledger=[{"transaction_date": AS_OF}])
    )
    query = start_quality_monitor(
        read_folder_stream(spark, tables.path(LEDGER), LEDGER),
        output_dir,
        "100 milliseconds",
    )
    try:
        for expected_count in (1, 2):
            query.processAllAvailable()
            assert rows(
                hourly_quality_table(spark, output_dir).read(), "total_records"
            ) == [(expected_count,)]
            append_table_files(tmp_path / "in", ledger=[{"transaction_date": AS_OF}])
    finally:
        query.stop()


def collect_batch_sizes(spark, data_dir: str, work_dir) -> list[int]:
    sizes = []
    stream_df = replay_table(Tables(spark, data_dir), LEDGER, str(work_dir))
    start_stream(
        stream_df, lambda batch_df, _: sizes.append(batch_df.count()), str(work_dir)
    ).awaitTermination()
    return sizes


def test_single_file_is_replayed_once_in_multiple_batches(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in put", ledger=[{}] * 12)
    assert [
        collect_batch_sizes(spark, data_dir, tmp_path / "work") for _ in range(2)
    ] == [[4, 4, 4], []]


@pytest.mark.parametrize(("files", "batches"), [(1, 1), (3, 3), (4, 4), (6, 3)])
def test_directory_and_new_files_are_streamed_without_copying(
    spark, tmp_path, files, batches
):
    for _ in range(files):
        data_dir = append_table_files(tmp_path / "in put", ledger=[{}] * (12 // files))
    assert (
        collect_batch_sizes(spark, data_dir, tmp_path / "work")
        == [12 // batches] * batches
    )
    assert collect_batch_sizes(
        spark,
        append_table_files(tmp_path / "in put", ledger=[{}] * 5),
        tmp_path / "work",
    ) == [5]
    assert not list((tmp_path / "work").rglob("*.parquet"))


@pytest.mark.parametrize("days", [1, 3])
def test_replay_preserves_date_partition_values(spark, tmp_path, days):
    lake = make_df(
        spark,
        "lake",
        [
            {"transaction_id": day, "load_date": f"2024-01-1{day}"}
            for day in range(days)
        ],
    )
    lake.write.partitionBy("load_date").parquet(Tables(spark, str(tmp_path)).path(LAKE))
    assert_results_equal(
        stream_lake_upsert(spark, str(tmp_path)).select(*lake.columns), lake
    )


def test_readers_see_one_current_row_per_key_after_each_upsert(spark, tmp_path):
    table, expected = UpsertTable(spark, str(tmp_path), ["k"]), {}
    batches = list(
        enumerate(
            [
                {"a": 1, None: 1},
                {"a": 0, "b": 2, "never held": 0},
                {None: 3},
                {"a": 4, "b": 0},
            ]
        )
    )
    for batch_id, changes in [*batches, batches[-1]]:
        table.upsert(
            spark.createDataFrame(list(changes.items()), "k string, v int"),
            batch_id,
            col("v") == 0,
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        for reader in (table, VersionedTable(spark, str(tmp_path))):
            assert Counter(rows(reader.read(), "k", "v")) == Counter(expected.items())


def test_large_table_upsert_merges_eagerly_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def make_batch(start: int, end: int, marker: int):
        return spark.range(start, end).select(
            "id", xxhash64("id").alias("bulk"), lit(marker).alias("mark")
        )

    table = UpsertTable(spark, str(tmp_path), ["id"])
    with settings(spark, LARGE_INPUT_SETTINGS):
        table.upsert(make_batch(0, 500_000, 0), 0)
        table.upsert(make_batch(500_000, 500_100, 1), 1)
        assert Location(spark, str(tmp_path)).size() > 5_000_000
        unaffected_folders = VersionedTable(spark, str(tmp_path)).folders([1])
        table.upsert(make_batch(-10, 40, 2), 2)
    reopened = VersionedTable(spark, str(tmp_path))
    assert sorted_rows(reopened.read().groupBy("mark").count()) == [
        (0, 499_960),
        (1, 100),
        (2, 50),
    ]
    assert reopened.folders([1]) == unaffected_folders
