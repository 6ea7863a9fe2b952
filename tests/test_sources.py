"""Tests for table reads, the checkpoint directory and the versioned table."""

from __future__ import annotations

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, lit

from crossfoot.plans.quality import null_check
from crossfoot.sources.history import DayRange
from crossfoot.sources.scratch import (
    is_broadcastable,
    get_checkpoint_dir,
    materialize_if_large,
)
from crossfoot.sources.tables import LEDGER, Tables
from crossfoot.sources.versioned import VersionedTable
from tests.checking import (
    LARGE_INPUT_SETTINGS,
    assert_results_equal,
    settings,
    sorted_rows,
)


def test_catalog_tables_are_read_with_their_declared_schema(spark, odd_dir):
    ledger = Tables(spark, odd_dir).ledger
    widened_df = ledger.withColumn(
        "incentive_amount", col("incentive_amount").cast("decimal(19,4)")
    )
    widened_df.select(
        lit(1).alias("extra"), *reversed(ledger.columns)
    ).createOrReplaceGlobalTempView(LEDGER)
    assert_results_equal(Tables(spark, "catalog:global_temp").ledger, ledger)
    assert_results_equal(
        null_check(spark, "catalog:global_temp"), null_check(spark, odd_dir)
    )


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(**conf: str) -> SimpleNamespace:
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_checkpoint_dir(
            make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session())


def test_result_is_materialized_to_checkpoint_dir_unless_known_to_be_small(spark):
    df = spark.range(10)
    assert materialize_if_large(df) is df
    with settings(spark, LARGE_INPUT_SETTINGS):
        materialized_df = materialize_if_large(df)
    assert materialized_df.inputFiles()
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert_results_equal(materialized_df, df)


def test_small_result_with_many_partitions_is_broadcastable_once_materialized(spark):
    sparse_df = spark.range(0, 100_000, numPartitions=100).filter("id % 500 = 0")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        materialized_df = materialize_if_large(sparse_df)
        assert is_broadcastable(materialized_df) and not is_broadcastable(sparse_df)
    assert_results_equal(materialized_df, sparse_df)


def test_versioned_table_replaces_partitions_with_snapshot_isolation(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    partition_expr = floor(col("id") / 10)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(spark.range(0, 30, 10), partition_expr)
    v1_df = table.read()
    v1_folders = table.folders([1, 2])
    table.commit(
        spark.range(11, 13), partition_expr, replacing=[2], notes={"why": "test"}
    )

    reopened = VersionedTable(spark, str(tmp_path))
    assert (reopened.version, reopened.partitions, reopened.notes) == (
        2,
        {0, 1},
        {"why": "test"},
    )
    assert sorted_rows(reopened.read()) == [(0,), (11,), (12,)]
    assert sorted_rows(v1_df) == [(0,), (10,), (20,)]
    assert reopened.superseded_folders() == v1_folders


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = VersionedTable(spark, str(tmp_path))
    second_writer = VersionedTable(spark, str(tmp_path))
    first_writer.commit(spark.range(1), lit(0))
    with pytest.raises(FileExistsError):
        second_writer.commit(spark.range(5), lit(0))
    assert VersionedTable(spark, str(tmp_path)).read().count() == 1


def test_day_range_rejects_datetime_start_and_reversed_bounds():
    with pytest.raises(TypeError, match="as a date"):
        DayRange(datetime(2024, 1, 2, 18))
    with pytest.raises(ValueError, match="after its end"):
        DayRange(date(2024, 1, 2), date(2024, 1, 1))
