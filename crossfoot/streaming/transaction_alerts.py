"""Orphan, outlier and late-settlement alerts raised as transactions arrive, rather than in a daily batch."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from crossfoot.clock import now
from crossfoot.functions.columns import all_not_null
from crossfoot.functions.numbers import exceeds_threshold, z_score
from crossfoot.functions.rules import has_status, is_late_settlement
from crossfoot.operators.outliers import compute_amount_baseline
from crossfoot.policy import LOOKBACK_MONTHS, SETTLEMENT_THRESHOLD_DAYS, Z_THRESHOLD
from crossfoot.primitives.joins import skew_safe_join
from crossfoot.sources.files import Location, join_path
from crossfoot.sources.reports import write_report
from crossfoot.sources.scratch import new_scratch_path, materialize_if_large
from crossfoot.sources.tables import LEDGER, Tables
from crossfoot.streaming.feeds import replay_table
from crossfoot.streaming.runner import start_stream, get_work_dir
from crossfoot.streaming.sinks import AppendTable

NAME = "transaction_alerts"

_ALERT_SCHEMA = (
    "alert string, transaction_id string, partner_id string, program_code string, "
    "transaction_date timestamp_ntz, incentive_amount decimal(18,2)"
)


def transaction_alerts(
    transactions: DataFrame,
    partner_ids: DataFrame,
    baseline: DataFrame,
    z_threshold: float = Z_THRESHOLD,
    threshold_days: int = SETTLEMENT_THRESHOLD_DAYS,
) -> DataFrame:
    """Return one row per transaction and triggered alert.

    `partner_ids` must be distinct, and `baseline` is the output of `compute_amount_baseline`.
    """
    with_partner_df = skew_safe_join(
        transactions, partner_ids.withColumn("known", lit(True)), "partner_id"
    )
    enriched_df = skew_safe_join(
        with_partner_df, baseline, "program_code", keys_like=transactions
    )
    rules = {
        "ORPHAN": col("known").isNull(),
        "OUTLIER": exceeds_threshold(
            z_score("incentive_amount", "avg_amount", "std_amount"), z_threshold
        ),
        "LATE_SETTLEMENT": has_status("PENDING") & is_late_settlement(threshold_days),
    }
    alert_col = explode(
        array(*(when(rule, alert) for alert, rule in rules.items()))
    ).alias("alert")
    passthrough_cols = (
        "transaction_id",
        "partner_id",
        "program_code",
        "transaction_date",
        "incentive_amount",
    )
    return enriched_df.select(alert_col, *passthrough_cols).filter(
        all_not_null("alert")
    )


def alerts_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the sink table for transaction alerts."""
    return AppendTable(spark, join_path(output_dir, NAME), _ALERT_SCHEMA)


def start_transaction_alerts(
    transactions: DataFrame,
    partners: DataFrame,
    baseline: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each micro-batch's alerts. The joins run per batch so that hot keys can be salted."""
    table = alerts_table(transactions.sparkSession, output_dir)
    partner_ids = materialize_if_large(partners.select("partner_id").distinct())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(transaction_alerts(batch_df, partner_ids, baseline), batch_id)

    return start_stream(
        transactions, write_batch, get_work_dir(output_dir, NAME), trigger_interval
    )


def stream_transaction_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Raise orphan, outlier and late-settlement alerts on incoming ledger transactions.

    The outlier baseline is persisted on the first run, so a restart does not change what counts as an outlier.
    """
    as_of = as_of or now()
    output_dir = output_dir or new_scratch_path(spark, NAME)
    tables = Tables(spark, data_dir)
    work_dir = get_work_dir(output_dir, NAME)
    baseline_location = Location(spark, work_dir) / "baseline"
    if baseline_location.is_complete():
        baseline = spark.read.parquet(baseline_location.path)
    else:
        recent_df = tables.ledger_since(as_of, months=LOOKBACK_MONTHS)
        baseline = write_report(
            compute_amount_baseline(recent_df), work_dir, "baseline"
        )
    transactions = replay_table(tables, LEDGER, work_dir)
    start_transaction_alerts(
        transactions, tables.partners, baseline, output_dir
    ).awaitTermination()
    return alerts_table(spark, output_dir).read()
