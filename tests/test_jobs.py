"""Test job outputs on disk after a single run, a rerun, and a crash at a critical point."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import upper

from crossfoot.catalog import get_reference_sql, discover_entrypoints
from crossfoot.jobs import (
    daily_run,
    dated_store,
    drills,
    extract,
    quality,
    reconciliation,
    repair,
    root_cause,
    rule_suite,
    support,
    version_history,
)
from crossfoot.operators.extract import bi_extract
from crossfoot.sources.audit_log import read_audit_log
from crossfoot.sources.files import Location
from crossfoot.sources.tables import Tables
from crossfoot.sources.versioned import VersionedTable
from tests.checking import (
    LARGE_INPUT_SETTINGS,
    SimulatedCrash,
    assert_results_equal,
    rows,
    run_sql,
    settings,
    sorted_rows,
    stopping,
)
from tests.made_up import AS_OF, make_df, write_tables


def expected(data_dir: str, name: str):
    return run_sql(data_dir, get_reference_sql(discover_entrypoints()[name]))


def files(directory: Path | str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_daily_run_resumed_after_two_crashes_matches_uninterrupted_run(
    spark, odd_dir, tmp_path
):
    def run_jobs() -> list[str]:
        return daily_run.run_daily_jobs(spark, odd_dir, str(tmp_path), AS_OF)

    def match_completion_marker(job: str):
        return lambda marker, text: marker.path.endswith(job) and text.startswith(
            "finished"
        )

    # Crash each job after it writes all its outputs, including the audit entry, but before it is marked as finished.
    for job in ("daily_quality_checks", "daily_reconciliation"):
        with stopping(
            Location, "write_text", when=match_completion_marker(job)
        ), pytest.raises(SimulatedCrash):
            run_jobs()
    first_job_files = files(tmp_path / "eligibility_check")
    assert run_jobs() == ["daily_reconciliation", "support_report", "bi_extract"]
    assert files(tmp_path / "eligibility_check") == first_job_files

    files_before = files(tmp_path)
    counts = dict(
        rows(daily_run.daily_run(spark, odd_dir, str(tmp_path)), "output", "row_count")
    )
    assert files(tmp_path) == files_before

    reports = {
        path.name: expected(odd_dir, path.name)
        for path in tmp_path.iterdir()
        if path.name in discover_entrypoints()
    }
    assert len(reports) == 24
    for name, report in reports.items():
        assert_results_equal(spark.read.parquet(str(tmp_path / name)), report)
    assert_results_equal(
        read_audit_log(spark, str(tmp_path / "recon_audit_log")).drop("run_date"),
        reports["recon_summary"],
    )
    assert counts.pop("recon_audit_log") == reports["recon_summary"].num_rows
    assert len(counts) == 15 and counts == {
        name: reports[name].num_rows for name in counts
    }


def test_interrupted_overwrite_invalidates_completion_marker(
    spark, empty_dir, tmp_path
):
    def run_jobs(as_of: datetime) -> list[str]:
        return daily_run.run_daily_jobs(
            spark,
            empty_dir,
            str(tmp_path),
            as_of,
            stop_after="root_cause_investigation",
        )

    assert run_jobs(AS_OF) and not run_jobs(AS_OF)
    with stopping(daily_run, "root_cause_investigation"), pytest.raises(SimulatedCrash):
        run_jobs(AS_OF + timedelta(days=1))
    assert run_jobs(AS_OF) == ["root_cause_investigation"]


def test_daily_run_reports_every_output_for_empty_tables(spark, empty_dir):
    counts = dict(
        rows(drills.daily_support_run(spark, empty_dir), "output", "row_count")
    )
    assert len(counts) == 16 and +Counter(counts) == {
        "null_check": 1,
        "support_report": 11,
    }


def test_pending_claim_reports_preserve_nulls_and_duplicates_without_broadcast(
    spark, odd_dir, tmp_path
):
    with settings(spark, LARGE_INPUT_SETTINGS):
        root_cause.root_cause_investigation(spark, odd_dir, str(tmp_path))
    for name in ("settlement_lag_breaches", "eligibility_check"):
        assert_results_equal(
            spark.read.parquet(str(tmp_path / name)), expected(odd_dir, name)
        )


def test_audit_log_retains_every_run_without_duplicating_retries(
    spark, odd_dir, tmp_path
):
    log_dir = tmp_path / "recon_audit_log"
    reconciliation.daily_reconciliation(spark, odd_dir, str(tmp_path))
    first_run_files = files(next(log_dir.glob("run_date=*")))
    for _ in range(2):
        reconciliation.daily_reconciliation(
            spark, odd_dir, str(tmp_path), run_id="evening"
        )
    assert first_run_files.items() < files(log_dir).items()
    assert (
        read_audit_log(spark, str(log_dir)).count()
        == 2 * expected(odd_dir, "recon_summary").num_rows
    )


def test_backfill_overwrites_only_its_date_range_including_empty_days(spark, tmp_path):
    def write_lake(name: str, *days: str) -> str:
        return write_tables(tmp_path / name, lake=[{"load_date": day} for day in days])

    def backfill(data_dir: str, *date_range: date) -> list[tuple]:
        history_df = reconciliation.backfill_audit_history(
            spark, data_dir, str(tmp_path / "out"), *date_range
        )
        return [
            (str(day), count)
            for day, count in sorted_rows(history_df, "run_date", "source_count")
        ]

    backfill(
        write_lake(
            "before",
            "2023-11-05",
            "2023-12-30",
            "2023-12-31",
            "2024-01-02",
            "2024-01-09",
        )
    )
    history_path = str(tmp_path / "out" / "recon_audit_history")
    november_dirs = VersionedTable(spark, history_path).folders([202311])
    rerun_args = (
        write_lake("after", "2024-01-02", "2024-01-02", "2024-01-20"),
        date(2023, 12, 31),
        date(2024, 1, 5),
    )
    with stopping(Location, "publish_text"), pytest.raises(SimulatedCrash):
        backfill(*rerun_args)
    assert VersionedTable(spark, history_path).read().count() == 5
    assert backfill(*rerun_args) == [
        ("2023-11-05", 1),
        ("2023-12-30", 1),
        ("2024-01-02", 2),
        ("2024-01-09", 1),
    ]
    assert VersionedTable(spark, history_path).folders([202311]) == november_dirs


def test_quality_history_backfill_is_idempotent(spark, odd_dir, tmp_path):
    for date_range in ((), (), (date(2024, 1, 16), date(2024, 1, 29))):
        history_df = quality.quality_history_backfill(
            spark, odd_dir, str(tmp_path), *date_range
        )
        assert_results_equal(history_df, expected(odd_dir, "quality_history_backfill"))


def test_union_of_clean_and_quarantined_rows_equals_latest_input(
    spark, odd_dir, blank_dir, tmp_path
):
    clean_dir = tmp_path / "validated_transactions" / "verdict=clean"
    quarantined_df = quality.transaction_quarantine(spark, odd_dir, str(tmp_path))
    assert_results_equal(
        spark.read.parquet(str(clean_dir)).union(quarantined_df).drop("reasons"),
        Tables(spark, odd_dir).ledger,
    )
    assert quality.transaction_quarantine(spark, blank_dir, str(tmp_path)).count() == 2
    assert spark.read.parquet(str(clean_dir)).isEmpty()


def test_union_of_deduplicated_and_dropped_rows_equals_input(spark, odd_dir, tmp_path):
    deduped_df = quality.transaction_dedup(spark, odd_dir, str(tmp_path)).drop(
        "row_count"
    )
    assert_results_equal(
        deduped_df.union(spark.read.parquet(str(tmp_path / "dropped_duplicates"))),
        Tables(spark, odd_dir).ledger,
    )


def test_ordered_extract_is_sorted_across_files_and_overwritten_on_rerun(
    spark, odd_dir, blank_dir, tmp_path
):
    with settings(spark, LARGE_INPUT_SETTINGS):
        returned_rows = rows(
            extract.bi_extract(spark, odd_dir, str(tmp_path), ordered=True),
            "transaction_date",
        )
    part_files = sorted((tmp_path / "bi_extract").glob("*.parquet"))
    timestamps = [
        ts
        for part_file in part_files
        for ts in pq.read_table(part_file)["transaction_date"].to_pylist()
    ]
    assert len(timestamps) == expected(
        odd_dir, "bi_extract"
    ).num_rows and timestamps == sorted(timestamps, reverse=True)
    assert len(part_files) > 1 and [ts for (ts,) in returned_rows] == timestamps
    assert extract.bi_extract(spark, blank_dir, str(tmp_path)).isEmpty()


def test_refresh_rewrites_only_changed_months(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    ledger = tables.ledger
    partners = tables.partners
    programs = tables.programs
    previous_as_of = datetime(2023, 12, 30, 18)

    def refresh(*inputs) -> set[int]:
        store = VersionedTable(spark, str(tmp_path))
        dirs_before = set(store.folders())
        changed_months = extract.refresh_extract(store, *inputs)
        assert set(store.folders()) - dirs_before == set(store.folders(changed_months))
        assert_results_equal(store.read(), bi_extract(*inputs))
        return changed_months

    assert (
        len(
            refresh(
                ledger.filter(f"transaction_date <= '{previous_as_of}'"),
                partners,
                programs,
                previous_as_of,
            )
        )
        == 25
    )
    with stopping(Location, "publish_text"), pytest.raises(SimulatedCrash):
        refresh(ledger, partners, programs, AS_OF)
    assert refresh(ledger, partners, programs, AS_OF) == {
        202112,
        202201,
        202312,
        202401,
        202402,
    }

    files_before = files(tmp_path)
    assert (
        refresh(ledger, partners, programs, AS_OF) == set()
        and files(tmp_path) == files_before
    )

    ledger = ledger.union(
        make_df(
            spark, "ledger", [{"transaction_date": "2023-06-15", "partner_id": "RARE"}]
        )
    )
    assert refresh(ledger, partners, programs, AS_OF) == {202306}
    for partner, months in {"WITHOUT_CLAIMS": set(), "RARE": {202306}}.items():
        partners = partners.union(
            make_df(
                spark,
                "partners",
                [{"partner_id": partner, "active_flag": 1, "region": "N"}],
            )
        )
        assert refresh(ledger, partners, programs, AS_OF) == months
    assert (
        len(
            refresh(
                ledger, partners.withColumn("region", upper("region")), programs, AS_OF
            )
        )
        == 26
    )


def test_refresh_detects_changes_with_null_keys_and_duplicates_without_broadcast(
    spark, tmp_path
):
    def refresh() -> set[int]:
        store = VersionedTable(spark, str(tmp_path / "store"))
        data_dir = write_tables(
            tmp_path / f"in{store.version}",
            ledger=ledger,
            partners=partners,
            programs=programs,
        )
        tables = Tables(spark, data_dir)
        with settings(spark, LARGE_INPUT_SETTINGS):
            changed_months = extract.refresh_extract(
                store, tables.ledger, tables.partners, tables.programs, AS_OF
            )
        assert_results_equal(store.read(), expected(data_dir, "bi_extract"))
        return changed_months

    join_keys = [
        (None, None),
        (None, "A"),
        ("P", None),
        ("P", "A"),
        ("P", "A"),
        ("", "A"),
    ]
    ledger = [
        {
            "transaction_date": "2023-05-02",
            "partner_id": partner,
            "program_code": program,
        }
        for partner, program in join_keys
    ]
    ledger += [
        {
            "transaction_date": "2023-06-02",
            "program_code": "B",
            "incentive_amount": 3,
            "status": "ERROR",
        },
        {},
    ]
    partners = [
        {"partner_id": partner, "active_flag": 1} for partner in ("P", "P", None)
    ]
    programs = [
        {"program_code": program, "budget_amount": 9} for program in ("A", "B", None)
    ]
    assert refresh() == {202305, 202306}
    ledger[0]["transaction_id"] = "T"
    assert refresh() == {202305}
    programs += programs[1:]
    assert refresh() == {202306}


def test_repair_retry_after_crash_does_not_lose_or_duplicate_rows(
    spark, odd_dir, tmp_path
):
    def run_repair():
        return repair.reporting_repair_merge(spark, odd_dir, str(tmp_path))

    def is_repair_commit(manifest: Location, text: str) -> bool:
        return repair.REPAIRED_TABLE in manifest.path and manifest.path.endswith(
            "2.json"
        )

    input_files = files(odd_dir)
    with stopping(Location, "publish_text", when=is_repair_commit), pytest.raises(
        SimulatedCrash
    ):
        run_repair()
    assert_results_equal(run_repair(), expected(odd_dir, "reporting_repair_merge"))
    output_files = files(tmp_path)
    repaired_df = run_repair()
    assert files(tmp_path) == output_files and files(odd_dir) == input_files

    tables = Tables(spark, odd_dir)
    displaced_df = VersionedTable(
        spark, str(tmp_path / repair.DISPLACED_ROWS_TABLE)
    ).read()
    assert set(rows(displaced_df, "action")) == {("REPLACED",), ("REMOVED",)}
    corrections_df = repair.build_corrections(tables.lake, AS_OF.date())
    assert_results_equal(
        repaired_df.union(displaced_df.select(*repaired_df.columns)),
        tables.reporting.union(corrections_df),
    )


def test_case_flow_counts_every_case_from_both_systems(spark, odd_dir, tmp_path):
    scorecard_df = support.case_flow_validation(spark, odd_dir, str(tmp_path))
    count_sql = """SELECT count(DISTINCT case_id) + count(*) - count(case_id)
             FROM (SELECT case_id FROM support_cases UNION ALL SELECT case_id FROM downstream_cases)"""
    assert rows(scorecard_df.agg(F.sum("case_count"))) == rows(
        run_sql(odd_dir, count_sql)
    )
    output_names = {path.name for path in tmp_path.iterdir()}
    assert output_names == {
        "case_flow_trace",
        "case_flow_scorecard",
        "case_breach_sources",
    }


def test_dated_store_rewrites_only_changed_partitions_and_recovers_from_crash(
    spark, tmp_path
):
    def load(*days: str | None) -> set[str]:
        lake_df = make_df(
            spark, "lake", [{"load_date": day} for day in days], status=" x"
        )
        files_before = files(tmp_path)
        assert_results_equal(
            dated_store.load_days(lake_df, str(tmp_path), "load_date"), lake_df
        )
        written_partitions = {
            path.parent for path, _ in files(tmp_path).items() - files_before.items()
        } - {tmp_path}
        return {
            partition.name.removeprefix("load_date=")
            for partition in written_partitions
        }

    assert len(load("2024-01-01", "2024-01-02", "2024-01-03", None)) == 4
    updated_days = ("2024-01-01", "2024-01-02", "2024-01-02", "2024-01-04", None)
    with stopping(dated_store, "replace_partitions", afterwards=True), pytest.raises(
        SimulatedCrash
    ):
        load(*updated_days)
    assert load(*updated_days) == {"2024-01-03"}
    assert load(*updated_days) == set()
    assert load(*updated_days, "2024-01-01") == {"2024-01-01"}


def test_cached_control_totals_handle_edge_case_dates_and_are_recomputed_after_crash(
    spark, tmp_path
):
    def load(*days: str | None) -> None:
        lake_df = make_df(spark, "lake", [{"load_date": day} for day in days])
        assert_results_equal(
            dated_store.load_days(lake_df, str(tmp_path), "load_date", verified_totals),
            lake_df,
        )

    verified_totals = {}
    edge_case_days = ("0001-01-01", "9999-12-31", "9999-12-31", None)
    load(*edge_case_days)
    load(*edge_case_days, None)
    with stopping(dated_store, "replace_partitions", afterwards=True), pytest.raises(
        SimulatedCrash
    ):
        load(*edge_case_days)
    load(*edge_case_days, None)
    files_before = files(tmp_path)
    load(*edge_case_days, None)
    assert files(tmp_path) == files_before
    load()


def test_load_raises_on_control_total_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dated_store, "replace_partitions", lambda *_: None)
    with pytest.raises(dated_store.ControlTotalError, match="2024-01-01"):
        dated_store.load_days(
            make_df(spark, "lake", [{"load_date": "2024-01-01"}]),
            str(tmp_path),
            "load_date",
        )


def test_version_history_reprocesses_day_and_rewrites_only_affected_months(
    spark, tmp_path
):
    def merge(*new_rows: tuple, first_day: date | None = None) -> list[tuple]:
        lake_records.extend(
            dict(zip(("transaction_id", "load_date", "incentive_amount"), row))
            for row in new_rows
        )
        version_history.merge_daily_versions(
            history, make_df(spark, "lake", lake_records), first_day
        )
        return sorted_rows(
            history.read().filter("transaction_id = 'a'"),
            "version_no",
            "incentive_amount",
            "valid_to",
        )

    history = VersionedTable(spark, str(tmp_path))
    lake_records = []
    initial_versions = merge(
        ("a", "2023-12-01", 5), ("b", "2023-11-01", 1), ("a", "2024-01-05", 3)
    )
    assert initial_versions == [(1, 5, date(2024, 1, 5)), (2, 3, None)]
    november_dirs = history.folders([202311])
    table_version = history.version
    assert merge() == initial_versions and history.version == table_version
    assert merge(("a", "2024-01-05", 5)) == [(1, 5, None)]
    backfilled_versions = merge(("a", "2023-12-09", 7), first_day=date(2023, 12, 9))
    assert backfilled_versions == [
        (1, 5, date(2023, 12, 9)),
        (2, 7, date(2024, 1, 5)),
        (3, 5, None),
    ]
    assert history.folders([202311]) == november_dirs


def test_rules_file_validates_custom_tables(spark, tmp_path):
    pq.write_table(
        pa.table({"sku": [1, 1, 2, None], "unit": ["kg", "", "kg", None]}),
        tmp_path / "stock.parquet",
    )
    pq.write_table(pa.table({"sku": [1, 1, 2, None]}), tmp_path / "range.parquet")
    rules = [
        {"column": "sku", "type": "unique"},
        {"column": "sku", "type": "references", "parent": "range"},
        {"column": "unit", "type": "not_null"},
        {"column": "unit", "type": "allowed", "values": ["kg"]},
    ]
    (tmp_path / "rules.json").write_text(
        json.dumps([rule | {"table": "stock"} for rule in rules])
    )
    scorecard_df = rule_suite.quality_rule_suite(
        spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "rules.json")
    )
    assert [count for *_, count in sorted_rows(scorecard_df)] == [1, 2, 2, 1]
    assert sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "failing_rows" / "stock"))
    ) == [
        (None, None, ["sku:references", "unit:not_null", "unit:allowed"]),
        (1, "", ["sku:unique", "unit:allowed"]),
        (1, "kg", ["sku:unique"]),
    ]
