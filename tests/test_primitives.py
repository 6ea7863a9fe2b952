"""Tests for the distributed primitives: correctness against brute-force results and behaviour under data skew."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, lpad, spark_partition_id, when

from crossfoot.primitives import graph, joins, ordered
from crossfoot.primitives.rows import (
    COPIES_PER_CHUNK,
    repeat_rows,
    have_same_rows,
    skew_safe_sort,
)
from tests.checking import LARGE_INPUT_SETTINGS, rows, settings, sorted_rows


@pytest.fixture(scope="module")
def values() -> list[tuple]:
    rng = random.Random(3)
    scales = [3, 1000, 10**15]
    return [
        (rng.choice(["a", "a", "b", None]), rng.randrange(-2, rng.choice(scales)))
        for _ in range(600)
    ]


def generate_timestamps(seed: int, count: int) -> list[datetime]:
    rng = random.Random(seed)
    start = datetime(2023, 3, 12)
    return [
        start + timedelta(minutes=5 * rng.randrange(400), microseconds=rng.randrange(2))
        for _ in range(count)
    ]


def max_partition_share(df) -> float:
    sizes = [
        size for (size,) in rows(df.groupBy(spark_partition_id()).count(), "count")
    ]
    return max(sizes) / sum(sizes)


def test_running_totals(spark, values):
    counts_df = (
        spark.createDataFrame(values, "g string, v long").groupBy("g", "v").count()
    )
    result = rows(
        ordered.running(counts_df, ["g"], "v", ordered.log_bucket("v"), ["count"]),
        "g",
        "v",
        "running_count",
    )
    assert len(result) == len(set(values))
    for group, value, total in result:
        assert total == sum(g == group and v <= value for g, v in values)


def test_ties_share_same_rank(spark, values):
    result = rows(
        ordered.rank_descending(
            spark.createDataFrame(values, "g string, v long"), ["g"], "v", "rank"
        )
    )
    assert Counter(result) == Counter(
        (g, v, 1 + sum(h == g and w > v for h, w in values)) for g, v in values
    )


def test_percentiles_and_medians_are_exact(spark, values):
    df = spark.createDataFrame(
        [*values, ("a", None), ("only nulls", None), ("one", 5)], "g string, v long"
    )
    groups = defaultdict(list, one=[5])
    for group, value in sorted(values, key=lambda pair: pair[1]):
        groups[group].append(value)
    percentiles = (1, 50, 95, 100)
    result = ordered.compute_order_statistics(
        df, ["g"], "v", {f"p{p}": ordered.percentile_position(p) for p in percentiles}
    )
    assert set(rows(result)) == {
        (g, *(v[-(-p * len(v) // 100) - 1] for p in percentiles))
        for g, v in groups.items()
    }
    assert dict(rows(ordered.compute_medians(df, ["g"], "v", "m"))) == {
        g: statistics.median(v) for g, v in groups.items()
    }


@pytest.mark.parametrize("strictly_later", [False, True])
def test_join_next_event_matches_across_empty_buckets(spark, strictly_later):
    lookups = [(group, ts) for group in "abc" for ts in generate_timestamps(1, 150)] + [
        ("a", None)
    ]
    events = list(
        {
            (group, ts)
            for seed, group in enumerate("ab")
            for ts in generate_timestamps(seed, 25)
        }
    )
    joined_df = ordered.join_next_event(
        spark.createDataFrame(lookups, "g string, t timestamp_ntz"),
        spark.createDataFrame(events, "g string, e timestamp_ntz"),
        "t",
        "e",
        ["g"],
        strictly_later=strictly_later,
    )

    def find_next_event(group: str, ts: datetime | None) -> datetime | None:
        candidates = (
            e
            for g, e in events
            if g == group and ts and (e > ts if strictly_later else e >= ts)
        )
        return min(candidates, default=None)

    assert Counter(rows(joined_df)) == Counter(
        (group, ts, find_next_event(group, ts)) for group, ts in lookups
    )


def test_interval_totals_handle_overlapping_empty_and_open_ended_intervals(spark):
    times = generate_timestamps(4, 500)
    intervals = list(
        {tuple(sorted(pair)) for pair in zip(generate_timestamps(5, 30), times)}
    ) + [(times[0], None), (times[1],) * 2]
    totals = ordered.compute_interval_totals(
        spark.createDataFrame(intervals, "s timestamp_ntz, e timestamp_ntz"),
        ("s", "e"),
        spark.createDataFrame([(ts,) for ts in [*times, None]], "t timestamp_ntz"),
        "t",
        {"n": F.count("*")},
    )
    assert set(rows(totals)) == {
        (s, e, sum(s <= ts < (e or datetime.max) for ts in times)) for s, e in intervals
    }


def test_connected_components_converge_quickly_on_long_chain(spark, monkeypatch):
    nodes = random.Random(6).sample(range(1000), 1000)
    edge_list = [
        *zip(nodes, nodes[1:]),
        *((2000, leaf) for leaf in range(1990, 2010)),
        (5000, 5000),
    ]
    iterations = []
    original_small_star = graph._small_star
    monkeypatch.setattr(
        graph,
        "_small_star",
        lambda edges: iterations.append(1) or original_small_star(edges),
    )
    roots = dict(
        rows(
            graph.find_connected_components(
                spark.createDataFrame(edge_list, "a int, b int")
            )
        )
    )
    assert roots == dict.fromkeys(range(1, 1000), 0) | dict.fromkeys(
        range(1991, 2010), 1990
    )
    assert len(iterations) <= 12


def test_groups_with_shared_members_merge_into_one_cluster(spark):
    memberships = [
        ("d", 1),
        ("c", 1),
        ("c", 2),
        ("b", 2),
        ("d", 3),
        ("e", 3),
        ("x", 4),
        ("x", 4),
        ("y", 5),
        ("z", 5),
    ]
    clusters = graph.cluster_members(
        spark.createDataFrame(memberships, "id string, g int"), "id", ["g"]
    )
    assert sorted_rows(clusters) == [
        *((member, "b", 4) for member in "bcde"),
        ("y", "y", 2),
        ("z", "y", 2),
    ]


@pytest.mark.parametrize(
    "hot_key", [7, 450, None], ids=["matched", "unmatched", "null"]
)
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_safe_join_spreads_duplicate_hot_key_rows_across_partitions(
    spark, how, hot_key
):
    join_key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 500)
    facts = spark.range(0, 30_000, numPartitions=16).select(
        join_key.cast("int").alias("k")
    )
    lookup_df = spark.range(600).select((col("id") % 400).alias("k"), "id")
    with settings(spark, LARGE_INPUT_SETTINGS | {"spark.sql.shuffle.partitions": "16"}):
        joined_rows = rows(
            joins.skew_safe_join(facts, lookup_df, "k", how).withColumn(
                "task", spark_partition_id()
            )
        )
    assert Counter(row[:-1] for row in joined_rows) == Counter(
        rows(facts.join(lookup_df, "k", how))
    )
    hot_rows_per_partition = Counter(
        row[-1] for row in joined_rows if row[0] == hot_key
    )
    assert (
        max(hot_rows_per_partition.values(), default=0)
        <= hot_rows_per_partition.total() / 3
    )


def test_table_estimated_below_threshold_stays_broadcast_at_runtime(spark, tmp_path):
    spark.range(20_000).select(lpad("id", 60, "0").alias("k")).write.parquet(
        str(tmp_path / "keys")
    )
    lookup_df = spark.read.parquet(str(tmp_path / "keys")).distinct()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "300k"}):
        result = joins.skew_safe_join(
            spark.range(50_000).select(lpad("id", 60, "0").alias("k")),
            lookup_df,
            "k",
            "left_semi",
        )
        result = result.groupBy().count()
        assert result.collect() == [(20_000,)]
    assert "SortMergeJoin" not in result._jdf.queryExecution().executedPlan().toString()


def test_partition_assignment_is_deterministic_across_task_retries(spark):
    """A retry may read rows in another order. If partitioning depended on it, executor loss would drop or duplicate rows."""
    facts = spark.range(0, 9000, numPartitions=9).select(
        "id", least("id", lit(5)).alias("k")
    )
    with settings(spark, LARGE_INPUT_SETTINGS):
        assignments = [
            set(
                rows(
                    joins.skew_safe_join(attempt, spark.range(9).toDF("k"), "k").select(
                        "id", spark_partition_id()
                    )
                )
            )
            for attempt in (
                facts.checkpoint(),
                facts.sortWithinPartitions(desc("id")).checkpoint(),
            )
        ]
    assert (
        assignments[0] == assignments[1]
        and len({partition_id for row_id, partition_id in assignments[0] if row_id > 5})
        > 1
    )


def test_skewed_null_keys_match_only_when_null_safe(spark):
    left = spark.createDataFrame([(1,), (2,)] + [(None,)] * 50_000, "k int")
    right = spark.createDataFrame([(1, "one"), (None, "none")], "k long, name string")
    for null_safe, expected_name in {False: None, True: "none"}.items():
        joined_df = joins.skew_safe_join(left, right, "k", null_safe=null_safe)
        assert Counter(rows(joined_df)) == {
            (None, expected_name): 50_000,
            (1, "one"): 1,
            (2, None): 1,
        }


def test_repeat_rows_spreads_copies_across_partitions(spark):
    counts = {
        "hot": 40 * COPIES_PER_CHUNK + 1,
        "chunk": COPIES_PER_CHUNK,
        "once": 1,
        "never": 0,
    }
    repeated_df = repeat_rows(
        spark.createDataFrame(list(counts.items()), "k string, n long"), col("n")
    )
    assert dict(rows(repeated_df.groupBy("k").count())) == {
        key: count for key, count in counts.items() if count
    }
    assert max_partition_share(repeated_df) < 1 / 3


def test_skew_safe_sort_spreads_equal_keys_across_partitions(spark, tmp_path):
    with settings(spark, LARGE_INPUT_SETTINGS):
        skew_safe_sort(
            spark.range(0, 9000, numPartitions=9).select(least("id", lit(5))),
            "least(id, 5)",
        ).write.parquet(str(tmp_path / "sorted"))
    rows_per_file = (
        spark.read.parquet(str(tmp_path / "sorted"))
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(size for (size,) in rows(rows_per_file, "count")) <= 4000


def test_have_same_rows_compares_duplicate_counts(spark):
    def make_int_df(*values: int | None):
        return spark.createDataFrame([(value,) for value in values], "v int")

    assert have_same_rows(make_int_df(1, None, 1), make_int_df(None, 1, 1))
    assert not have_same_rows(make_int_df(1, 1, 2), make_int_df(1, 2, 2))
