"""Impact analysis of proposed changes to the daily rule configuration before they go live."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from crossfoot.clock import now
from crossfoot.functions.columns import first_matching_label, alias_columns
from crossfoot.functions.numbers import null_to_zero
from crossfoot.operators.outliers import global_outliers, group_outliers
from crossfoot.operators.reconciliation import recon_breaks, recon_summary
from crossfoot.operators.settlement import settlement_lag_breaches
from crossfoot.operators.volume import daily_volume_trend
from crossfoot.policy import (
    LOOKBACK_MONTHS,
    PROPOSED_DAILY_CONFIG,
    DEFAULT_DAILY_CONFIG,
    DailyJobConfig,
)
from crossfoot.primitives.joins import add_totals
from crossfoot.primitives.rows import repeat_rows, union_with_label
from crossfoot.sources.reports import write_reports
from crossfoot.sources.scratch import materialize, new_scratch_path
from crossfoot.sources.tables import Tables


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
    rules: DailyJobConfig = PROPOSED_DAILY_CONFIG,
) -> DataFrame:
    """Run the daily reports under the current and proposed rules, and count the added and removed findings.

    The row-level diff is written to `<output>_changes`, labeled ADDED or REMOVED. A modified row appears as both.
    """
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    current = _compute_findings(tables, as_of, DEFAULT_DAILY_CONFIG)
    proposed = _compute_findings(tables, as_of, rules)
    finding_counts = {
        name: materialize(_count_findings_by_side(current[name], proposed[name]))
        for name in current
    }
    changes = {
        f"{name}_changes": _diff_findings(finding_counts[name], current[name].columns)
        for name in current
    }
    written = write_reports(
        changes, output_dir or new_scratch_path(spark, "rule_change")
    )

    def summarize_impact(name: str) -> DataFrame:
        total_aggs = alias_columns(
            standing_rows=null_to_zero(F.sum("_standing")),
            proposed_rows=null_to_zero(F.sum("_proposed")),
        )
        is_added = col("change") == "ADDED"
        change_aggs = alias_columns(
            added_rows=count_if(is_added), removed_rows=count_if(~is_added)
        )
        return add_totals(
            finding_counts[name].agg(*total_aggs),
            written[f"{name}_changes"].agg(*change_aggs),
        )

    return union_with_label(
        "output", {name: summarize_impact(name) for name in current}
    )


def _compute_findings(
    tables: Tables, as_of: datetime, rules: DailyJobConfig
) -> dict[str, DataFrame]:
    recent_df = tables.ledger_since(as_of, months=LOOKBACK_MONTHS)
    recon_args = (tables.lake, tables.reporting, as_of.date())
    return {
        "settlement_lag_breaches": settlement_lag_breaches(
            recent_df, as_of, threshold_days=rules.threshold_days
        ),
        "group_outliers": group_outliers(recent_df, as_of, threshold=rules.z_threshold),
        "global_outliers": global_outliers(tables.ledger, threshold=rules.z_threshold),
        "daily_volume_trend": daily_volume_trend(
            recent_df, as_of, fill_gaps=rules.fill_gaps
        ),
        "recon_summary": recon_summary(*recon_args, null_safe=rules.null_safe),
        "recon_breaks": recon_breaks(*recon_args, null_safe=rules.null_safe),
    }


def _count_findings_by_side(current: DataFrame, proposed: DataFrame) -> DataFrame:
    """Count each distinct finding on both sides. Double columns vary between runs, so they are not grouping keys."""
    double_cols = [name for name, dtype in current.dtypes if dtype == "double"]
    sides = {"_standing": current, "_proposed": proposed}
    count_aggs = [count_if(col("_side") == side).alias(side) for side in sides]
    grouped = union_with_label("_side", sides).groupBy(
        *current.drop(*double_cols).columns
    )
    return grouped.agg(*count_aggs, *(F.max(name).alias(name) for name in double_cols))


def _diff_findings(finding_counts: DataFrame, columns: list[str]) -> DataFrame:
    count_delta = col("_proposed") - col("_standing")
    change_type = first_matching_label({"ADDED": count_delta > 0}, "REMOVED").alias(
        "change"
    )
    return repeat_rows(finding_counts, F.abs(count_delta)).select(change_type, *columns)
