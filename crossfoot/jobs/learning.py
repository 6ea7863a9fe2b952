"""Jobs that fit on historical data and persist the results: models, segments, baselines and sketches."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from crossfoot.clock import now
from crossfoot.functions.dates import is_since
from crossfoot.models.risk import (
    LATE_SETTLEMENT,
    SLA_BREACH,
    RiskModelSpec,
    build_case_examples,
    build_settlement_examples,
)
from crossfoot.models.segments import (
    assign_segments,
    describe_segments,
    build_partner_features,
)
from crossfoot.operators.clipping import (
    clipped_baselines,
    get_clipped_rows,
    compute_clipping_bounds,
)
from crossfoot.operators.sketches import (
    estimate_active_partners,
    daily_partner_sketches,
)
from crossfoot.policy import DASHBOARD_YEARS, LOOKBACK_MONTHS
from crossfoot.sources.files import join_path
from crossfoot.sources.reports import write_report, write_reports
from crossfoot.sources.scratch import new_scratch_path
from crossfoot.sources.tables import Tables


def _train_and_score(
    spec: RiskModelSpec, train_df: DataFrame, scoring_df: DataFrame, model_path: str
) -> DataFrame:
    """Train and save a model, then score with the reloaded copy so the scores match what a later job would get."""
    spec.train(train_df).write().overwrite().save(model_path)
    return spec.score(PipelineModel.load(model_path), scoring_df)


def late_settlement_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Train on older settlements, save the model, and score the last three months' transactions for late settlement."""
    as_of = as_of or now()
    tables = Tables(spark, data_dir)
    recently_booked, recently_settled = (
        is_since(name, as_of, months=LOOKBACK_MONTHS)
        for name in ("transaction_date", "settlement_date")
    )
    train_df, scoring_df = (
        build_settlement_examples(claims, tables.partners, tables.programs)
        for claims in (
            tables.ledger.filter(~recently_booked & ~recently_settled),
            tables.ledger_since(as_of, months=LOOKBACK_MONTHS),
        )
    )
    model_path = join_path(
        output_dir or new_scratch_path(spark, "models"), "late_settlement_model"
    )
    scored = _train_and_score(LATE_SETTLEMENT, train_df, scoring_df, model_path)
    passthrough_cols = (
        "transaction_id",
        "partner_id",
        "program_code",
        "transaction_date",
    )
    return scored.select(*passthrough_cols, "is_late", "late_probability")


def sla_breach_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Train on older cases, save the model, and score the last three months' cases for SLA breach risk."""
    as_of = as_of or now()
    examples = build_case_examples(Tables(spark, data_dir).cases)
    is_recent = is_since("created_date", as_of, months=LOOKBACK_MONTHS)
    model_path = join_path(
        output_dir or new_scratch_path(spark, "models"), "sla_breach_model"
    )
    scored = _train_and_score(
        SLA_BREACH, examples.filter(~is_recent), examples.filter(is_recent), model_path
    )
    return scored.select(
        "case_id",
        "priority",
        "assigned_team",
        "created_date",
        "is_breach",
        "breach_probability",
    )


def partner_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Segment partners by volume, claim size, errors and lateness, and write each segment's size and feature means."""
    as_of = as_of or now()
    ledger = Tables(spark, data_dir).ledger_since(as_of, years=DASHBOARD_YEARS)
    segmented = assign_segments(build_partner_features(ledger, as_of))
    reports = {
        "partner_segments": segmented,
        "segment_profiles": describe_segments(segmented),
    }
    return write_reports(reports, output_dir or new_scratch_path(spark, "segments"))[
        "partner_segments"
    ]


def iterative_outlier_clipping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove outliers iteratively until convergence, then write the removed rows and each program's clipped baseline."""
    ledger = Tables(spark, data_dir).ledger
    bounds = compute_clipping_bounds(ledger)
    reports = {
        "clipped_baselines": clipped_baselines(ledger, bounds),
        "clipped_transactions": get_clipped_rows(ledger, bounds),
    }
    return write_reports(reports, output_dir or new_scratch_path(spark, "clipping"))[
        "clipped_baselines"
    ]


def approx_active_partners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write a distinct-count sketch per program and day, and use them to estimate active partners per week, month and year."""
    as_of = as_of or now()
    ledger = Tables(spark, data_dir).ledger_since(as_of, years=DASHBOARD_YEARS)
    sketches = daily_partner_sketches(ledger, as_of)
    written_sketches = write_report(
        sketches,
        output_dir or new_scratch_path(spark, "sketches"),
        "daily_partner_sketches",
    )
    return estimate_active_partners(written_sketches)
