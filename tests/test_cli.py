"""Tests for the command-line interface."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crossfoot import clock
from crossfoot.catalog import discover_entrypoints
from crossfoot.cli import main
from crossfoot.plans.settlement import eligibility_check
from crossfoot.sources.reports import EXPORT_FORMATS
from tests.checking import assert_results_equal
from tests.made_up import AS_OF, write_tables


def test_list_prints_every_entrypoint_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_entrypoints()) and all(
        line.endswith(".") for line in lines
    )


def test_catalog_doc_lists_every_entrypoint():
    document = (Path(__file__).parents[1] / "docs" / "catalog.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^- \*\*`(\w+)`", document, re.MULTILINE) == list(
        discover_entrypoints()
    )


def test_run_passes_as_of_run_id_and_output_dir_to_job(
    spark, odd_dir, tmp_path, capsys
):
    options = [
        "--data-dir",
        odd_dir,
        "--output-dir",
        str(tmp_path),
        "--as-of",
        "2024-01-29T06:00",
        "--run-id",
        "early",
    ]
    main(["run", "daily_reconciliation", *options])
    assert (
        tmp_path / "recon_audit_log" / "run_date=2024-01-29" / "run_id=early"
    ).is_dir()
    assert "NOT_IN_TARGET" in capsys.readouterr().out


@pytest.mark.parametrize("file_format", EXPORT_FORMATS)
def test_export_round_trips(spark, odd_dir, tmp_path, file_format):
    options = [
        "--data-dir",
        odd_dir,
        "--as-of",
        str(AS_OF),
        "--export-dir",
        str(tmp_path),
        "--format",
        file_format,
    ]
    main(["run", "eligibility_check", *options])
    report_df = eligibility_check(spark, odd_dir)
    reader = spark.read.schema(report_df.schema).options(
        **EXPORT_FORMATS[file_format], multiLine=file_format == "csv"
    )
    assert_results_equal(
        reader.load(str(tmp_path / f"eligibility_check.{file_format}"), file_format),
        report_df,
    )


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--output-dir", "out"], "does not take --output-dir"),
        (["--as-of", "2024-01-30T18:00+01:00"], "no zone"),
    ],
)
def test_rejects_unsupported_options(capsys, options, complaint):
    with pytest.raises(SystemExit):
        main(["run", "null_check", "--data-dir", "in", *options])
    assert complaint in capsys.readouterr().err


def test_rule_options_propagate_to_daily_jobs(spark, tmp_path):
    claim = {"transaction_id": "T", "program_code": "A", "status": "PENDING"}
    ledger_record = claim | {"transaction_date": AS_OF, "settlement_date": "2024-02-02"}
    ledger = [ledger_record | {"incentive_amount": amount} for amount in (1, 2)]
    lake = [claim | {"load_date": AS_OF.date()}]
    reporting = [{"transaction_id": "T"}]
    dir_options = [
        "--data-dir",
        write_tables(tmp_path, ledger=ledger, lake=lake, reporting=reporting),
        "--output-dir",
    ]
    rule_options = [
        "--threshold-days",
        "2",
        "--z-threshold",
        "0.5",
        "--null-safe",
        "--fill-gaps",
    ]
    main(["run", "daily_run", *dir_options, str(tmp_path / "out"), *rule_options])
    expected_counts = {
        "settlement_lag_breaches": 2,
        "group_outliers": 2,
        "global_outliers": 2,
        "recon_breaks": 1,
    }
    for report, count in (expected_counts | {"daily_volume_trend": 15}).items():
        assert pq.read_table(tmp_path / "out" / report).num_rows == count, report


def test_clock_uses_system_time_unless_frozen():
    clock.freeze_time(None)
    try:
        assert abs(clock.now() - datetime.now()) < timedelta(minutes=1)
    finally:
        clock.freeze_time(AS_OF)
    assert clock.now() == AS_OF
