"""Root-cause analysis of late settlements, from lag breaches back to upstream load delays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from crossfoot.clock import now
from crossfoot.functions.columns import alias_columns
from crossfoot.functions.rules import has_status
from crossfoot.operators.eligibility import eligibility_check
from crossfoot.operators.loads import load_delay_trace
from crossfoot.operators.settlement import (
    settlement_lag_breaches,
    settlement_lag_by_program,
)
from crossfoot.policy import LOOKBACK_MONTHS, DEFAULT_DAILY_CONFIG, DailyJobConfig
from crossfoot.primitives.rows import union_with_label
from crossfoot.sources.reports import write_reports
from crossfoot.sources.scratch import new_scratch_path, materialize_if_large
from crossfoot.sources.tables import Tables


def root_cause_investigation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
    rules: DailyJobConfig = DEFAULT_DAILY_CONFIG,
) -> DataFrame:
    """Find late settlements, compute breach rates by program, check eligibility and trace load delays.

    Writes the four reports and returns their counts and maximum gap or delay, computed from the written output.
    Two of the reports only need pending claims, so the ledger is filtered once and the result is reused.
    """
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    ledger = tables.ledger_since(as_of, months=LOOKBACK_MONTHS)
    pending = materialize_if_large(ledger.filter(has_status("PENDING")))
    reports = {
        "settlement_lag_breaches": settlement_lag_breaches(
            pending, as_of, threshold_days=rules.threshold_days
        ),
        "settlement_lag_by_program": settlement_lag_by_program(
            ledger, as_of, rules.threshold_days
        ),
        "eligibility_check": eligibility_check(pending, tables.partners, as_of),
        "load_delay_trace": load_delay_trace(tables.load_log, as_of),
    }
    breaches, program_lags, eligibility, delays = write_reports(
        reports, output_dir or new_scratch_path(spark, "root_cause")
    ).values()

    def build_summary_aggs(max_value: Column) -> list[Column]:
        return alias_columns(row_count=count("*"), worst=max_value.cast("long"))

    summaries = {
        "lag_breaches": breaches.agg(
            lit("ALL").alias("item"), *build_summary_aggs(F.max("days_gap"))
        ),
        "lag_by_program": program_lags.select(
            *alias_columns(
                item="program_code", row_count="breach_count", worst="max_gap_days"
            )
        ),
        "eligibility": eligibility.groupBy(
            *alias_columns(item="eligibility_status")
        ).agg(*build_summary_aggs(lit(None))),
        "load_delay": delays.groupBy(*alias_columns(item="source_system")).agg(
            *build_summary_aggs(F.max("load_delay_minutes"))
        ),
    }
    return union_with_label("report", summaries)
