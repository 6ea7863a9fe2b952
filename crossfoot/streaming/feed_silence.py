"""Detect feeds that stop delivering, and so produce no late load to measure.

The stored table holds each feed's activity sessions: sequences of deliveries with no long gap between them.
Silences are the gaps between sessions. The job needs no other state, since a late log entry can only
extend a session, merge two sessions or start a new one, and merging an entry is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crossfoot.clock import now
from crossfoot.functions.columns import alias_columns, all_not_null
from crossfoot.functions.dates import interval_lit, hours_between, timestamp_ntz_lit
from crossfoot.functions.rules import has_status
from crossfoot.primitives.rows import union_all
from crossfoot.primitives.timeline import merge_spans, aggregate_spans_by_slot
from crossfoot.sources.files import join_path
from crossfoot.sources.scratch import new_scratch_path
from crossfoot.sources.tables import LOAD_LOG, Tables
from crossfoot.sources.versioned import VersionedTable
from crossfoot.streaming.feeds import replay_table
from crossfoot.streaming.runner import start_stream, get_work_dir

NAME = "feed_silences"

# Allow 1.5 days, since the least frequent feeds deliver once a day.
SILENCE_LIMIT = timedelta(hours=36)

_FEED_COLUMN = "source_system"
_SESSION_SCHEMA = (
    "source_system string, active_from timestamp_ntz, silent_from timestamp_ntz, silent_until timestamp_ntz, "
    "silent_hours double, is_silence boolean"
)


def _build_delivery_spans(
    load_log_df: DataFrame, as_of: datetime, max_gap: timedelta
) -> DataFrame:
    """Aggregate successful loads into short spans. Future-dated loads stay separate until `as_of` reaches them."""
    deliveries_df = load_log_df.filter(
        has_status("SUCCESS") & all_not_null(_FEED_COLUMN, "load_timestamp")
    )
    future_timestamp = when(
        col("load_timestamp") > timestamp_ntz_lit(as_of), col("load_timestamp")
    )
    spans_df = aggregate_spans_by_slot(
        deliveries_df.withColumn("apart", future_timestamp),
        [_FEED_COLUMN, "apart"],
        "load_timestamp",
        max_gap,
    )
    return spans_df.select(
        _FEED_COLUMN, *alias_columns(active_from="first_time", silent_from="last_time")
    )


def _merge_sessions(
    sessions_df: DataFrame, as_of: datetime, max_gap: timedelta
) -> DataFrame:
    """Merge sessions within `max_gap` of each other, and compute the gap after each one up to `as_of`."""
    has_started = col("active_from") <= timestamp_ntz_lit(as_of)
    spans_df = sessions_df.filter(has_started).select(
        _FEED_COLUMN, *alias_columns(first_time="active_from", last_time="silent_from")
    )
    gap_end = coalesce("silent_until", timestamp_ntz_lit(as_of))
    merged_df = (
        merge_spans(spans_df, [_FEED_COLUMN], max_gap)
        .groupBy(_FEED_COLUMN, *alias_columns(active_from="run_start"))
        .agg(F.max("last_time").alias("silent_from"))
        .withColumn(
            "silent_until",
            lead("active_from").over(
                Window.partitionBy(_FEED_COLUMN).orderBy("active_from")
            ),
        )
        .withColumn("silent_hours", hours_between("silent_from", gap_end))
        .withColumn("is_silence", gap_end - col("silent_from") > interval_lit(max_gap))
    )
    return union_all(
        merged_df,
        sessions_df.filter(~has_started).select(
            _FEED_COLUMN, "active_from", "silent_from"
        ),
    )


def read_feed_silences(
    spark: SparkSession,
    output_dir: str,
    as_of: datetime,
    max_gap: timedelta = SILENCE_LIMIT,
) -> DataFrame:
    """Read the stored silences. An ongoing silence has a null `silent_until`.

    No micro-batch runs while all feeds are silent, so gaps are recomputed if `as_of` differs from the last commit's.
    """
    table = VersionedTable(spark, join_path(output_dir, NAME))
    sessions_df = (
        table.read()
        if table.notes.get("as_of") == str(as_of)
        else _merge_sessions(table.read(), as_of, max_gap)
    )
    return sessions_df.filter("is_silence").select(
        _FEED_COLUMN, "silent_from", "silent_until", "silent_hours"
    )


def start_feed_silence(
    load_log_df: DataFrame,
    output_dir: str,
    clock: Callable[[], datetime],
    interval: str | None = None,
    max_gap: timedelta = SILENCE_LIMIT,
) -> StreamingQuery:
    """Start a query that updates the stored silences. Each micro-batch calls `clock`; live jobs pass `datetime.now`."""
    table = VersionedTable(load_log_df.sparkSession, join_path(output_dir, NAME))
    table.create_if_absent(StructType.fromDDL(_SESSION_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        as_of = clock()
        sessions_df = _merge_sessions(
            union_all(table.read(), _build_delivery_spans(batch_df, as_of, max_gap)),
            as_of,
            max_gap,
        )
        table.commit(
            sessions_df,
            lit(batch_id),
            replacing=table.partitions,
            notes={"as_of": str(as_of)},
        )

    return start_stream(
        load_log_df, process_batch, get_work_dir(output_dir, NAME), interval
    )


def stream_feed_silence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Monitor the load log for feeds with no deliveries for more than 36 hours."""
    as_of = as_of or now()
    output_dir = output_dir or new_scratch_path(spark, NAME)
    load_log_df = replay_table(
        Tables(spark, data_dir), LOAD_LOG, get_work_dir(output_dir, NAME)
    )
    start_feed_silence(load_log_df, output_dir, lambda: as_of).awaitTermination()
    return read_feed_silences(spark, output_dir, as_of)
