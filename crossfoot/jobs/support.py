"""Production-support jobs: the report on transactions and cases, and case flow validation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from crossfoot.clock import now
from crossfoot.functions.columns import alias_columns
from crossfoot.functions.dates import timestamp_ntz_lit
from crossfoot.functions.numbers import round_to_even, rounded_ratio
from crossfoot.functions.tallies import pre_aggregate
from crossfoot.operators import dashboard, sla
from crossfoot.operators.case_flow import (
    compute_excess_breaches,
    build_flow_scorecard,
    trace_cases,
)
from crossfoot.operators.outliers import (
    global_outliers,
    group_moments_agg,
    compute_pooled_moments,
)
from crossfoot.operators.profiling import category_counts, null_profile
from crossfoot.operators.settlement import settlement_gap_summary
from crossfoot.plans.profiling import build_support_domains
from crossfoot.policy import DEFAULT_DAILY_CONFIG, DailyJobConfig
from crossfoot.primitives.rows import union_all, union_with_label
from crossfoot.sources.reports import write_report, write_reports
from crossfoot.sources.scratch import materialize, new_scratch_path
from crossfoot.sources.tables import Tables

# Maps summary columns to their metric names in the report, where the two differ.
_SUMMARY_METRIC_NAMES = {
    "total_records": "record_count",
    "total_cases": "record_count",
    "gap_breaches": "breach_count",
    "sla_breaches": "breach_count",
}


def support_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
    rules: DailyJobConfig = DEFAULT_DAILY_CONFIG,
) -> DataFrame:
    """Profile transactions and cases, write anomalies, SLA tables and dashboard data, and return summary metrics.

    Each table is pre-aggregated once for all its reports. Only the outliers and the histogram rescan the ledger.
    """
    as_of = as_of or now()
    output_dir = output_dir or new_scratch_path(spark, "support_report")
    ledger, cases = build_support_domains(Tables(spark, data_dir)).values()
    amount_moments = group_moments_agg("incentive_amount")
    claims = materialize(
        pre_aggregate(
            ledger, ("program_code", "status", "days_to_settle"), amounts=amount_moments
        )
    )
    cases = materialize(
        pre_aggregate(
            cases,
            (
                "case_type",
                "priority",
                "assigned_team",
                "resolution_hours",
                "sla_status",
            ),
        )
    )
    claims, moments = claims.drop("amounts"), materialize(
        compute_pooled_moments(claims.select("amounts.*"))
    )

    domains = {"transactions": claims, "cases": cases}
    reports = {
        "null_profile": union_with_label(
            "domain", {name: null_profile(df) for name, df in domains.items()}
        ),
        "category_counts": union_with_label(
            "domain", {name: category_counts(df) for name, df in domains.items()}
        ),
        "global_outliers": global_outliers(
            ledger, threshold=rules.z_threshold, moments=moments
        ),
        "sla_by_priority": sla.sla_by_priority(cases),
        "sla_by_team": sla.sla_by_team(cases),
        "amount_histogram": dashboard.amount_histogram(ledger, moments=moments),
        "status_mix": dashboard.status_mix(claims),
        "breach_rate_panel": dashboard.breach_rate_panel(cases),
        "team_resolution_hours": dashboard.team_resolution_hours(cases),
    }
    anomaly_count = write_reports(reports, output_dir)["global_outliers"].agg(
        count("*").alias("anomaly_count")
    )
    amount_stats = alias_columns(
        mean_amount=rounded_ratio("total", "n", 2, to_even=True),
        std_amount=round_to_even("table_std", 2),
    )
    gap_summary = settlement_gap_summary(claims, rules.threshold_days)
    metrics_by_domain = {
        "transactions": _unpivot_metrics(
            moments.select(*amount_stats), anomaly_count, gap_summary
        ),
        "cases": _unpivot_metrics(sla.sla_overview(cases)),
    }
    metrics_df = union_with_label("domain", metrics_by_domain).withColumn(
        "run_at", timestamp_ntz_lit(as_of)
    )
    return write_report(metrics_df, output_dir, "support_report")


def _unpivot_metrics(*summaries: DataFrame) -> DataFrame:
    """Unpivot single-row summaries into one (`metric`, `value`) row per column."""
    wide_dfs = (
        summary.select(
            *(
                col(name).cast("double").alias(_SUMMARY_METRIC_NAMES.get(name, name))
                for name in summary.columns
            )
        )
        for summary in summaries
    )
    return union_all(
        *(df.unpivot([], df.columns, "metric", "value") for df in wide_dfs)
    )


def case_flow_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate that cases reached the downstream system intact, and return a scorecard by team.

    Writes the per-case trace, the scorecard, and a breakdown of SLA breaches by team and case type.
    """
    output_dir = output_dir or new_scratch_path(spark, "case_flow")
    tables = Tables(spark, data_dir)
    trace_df = write_report(
        trace_cases(tables.cases, tables.downstream_cases),
        output_dir,
        "case_flow_trace",
    )
    reports = {
        "case_flow_scorecard": build_flow_scorecard(trace_df),
        "case_breach_sources": compute_excess_breaches(trace_df),
    }
    return write_reports(reports, output_dir)["case_flow_scorecard"]
