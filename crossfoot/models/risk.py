"""Predict the probability that a new transaction settles late or that a new case breaches its SLA.

Both models are logistic regressions on categorical features known when the record is created. Training rows are
pre-aggregated into counts per feature combination, so the history is scanned once and the optimizer iterates over
a table whose size is independent of it. Feature hashing handles null and unseen categories.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, dayofweek, lit

from crossfoot.functions.columns import alias_columns, all_not_null
from crossfoot.functions.numbers import round_to_even
from crossfoot.functions.rules import breaches_sla, is_late_settlement, sla_limit_hours
from crossfoot.operators.partners import get_partner_attributes
from crossfoot.policy import SETTLEMENT_THRESHOLD_DAYS, SLA_LIMIT_HOURS
from crossfoot.primitives.joins import skew_safe_join
from crossfoot.primitives.rows import union_all
from crossfoot.sources.scratch import materialize, materialize_if_large

_NUM_HASHED_FEATURES = 2**14

# L2 regularization strength, in rows. Shrinks the coefficients of rare categories toward zero.
_REGULARIZATION_ROWS = 3.0


@dataclass(frozen=True)
class RiskModelSpec:
    """The label, feature and output columns of a risk model."""

    outcome: str
    predictors: Sequence[str]
    probability: str

    def train(self, examples: DataFrame) -> PipelineModel:
        """Fit the model on the examples with a non-null outcome."""
        label = col(self.outcome).cast("double").alias("label")
        training_df = (
            examples.filter(all_not_null(self.outcome))
            .groupBy(*self.predictors, label)
            .agg(count("*").alias("rows"))
        )
        # Add one example with null features per class so that fitting works on empty or single-class data.
        prior = examples.sparkSession.range(0, 2, numPartitions=1).select(
            *alias_columns(label="id", rows=lit(1))
        )
        training_df = materialize(union_all(training_df, prior))
        reg_param = _REGULARIZATION_ROWS / training_df.agg(F.sum("rows")).first()[0]
        feature_cols = list(self.predictors)
        stages = [
            FeatureHasher(
                inputCols=feature_cols,
                categoricalCols=feature_cols,
                numFeatures=_NUM_HASHED_FEATURES,
                outputCol="features",
            ),
            LogisticRegression(
                weightCol="rows", regParam=reg_param, standardization=False, tol=1e-3
            ),
        ]
        return Pipeline(stages=stages).fit(training_df)

    def score(self, model: PipelineModel, examples: DataFrame) -> DataFrame:
        """Add the predicted probability, rounded to six decimals because later digits depend on task completion order."""
        probability = round_to_even(vector_to_array(col("probability"))[1], 6)
        return model.transform(examples).select(
            *examples.columns, probability.alias(self.probability)
        )


LATE_SETTLEMENT = RiskModelSpec(
    outcome="is_late",
    predictors=(
        "program_code",
        "program_type",
        "partner_type",
        "partner_tier",
        "region",
        "weekday",
    ),
    probability="late_probability",
)

SLA_BREACH = RiskModelSpec(
    outcome="is_breach",
    predictors=(
        "priority",
        "assigned_team",
        "case_type",
        "weekday",
        "hour",
        "shift_priority",
    ),
    probability="breach_probability",
)


def build_settlement_examples(
    ledger: DataFrame,
    partners: DataFrame,
    programs: DataFrame,
    threshold_days: int = SETTLEMENT_THRESHOLD_DAYS,
) -> DataFrame:
    """Return one row per transaction, with the features and label for `LATE_SETTLEMENT`."""
    program_types = programs.groupBy("program_code").agg(
        F.min("program_type").alias("program_type")
    )
    attributes = materialize_if_large(
        get_partner_attributes(partners, "partner_type", "partner_tier", "region")
    )
    enriched_df = skew_safe_join(
        skew_safe_join(ledger, attributes, "partner_id"),
        program_types,
        "program_code",
        keys_like=ledger,
    )
    return enriched_df.withColumns(
        {
            "weekday": dayofweek("transaction_date"),
            "is_late": is_late_settlement(threshold_days),
        }
    )


def build_case_examples(
    cases: DataFrame, limits: Mapping[str, int] = SLA_LIMIT_HOURS
) -> DataFrame:
    """Return the cases that have a creation date and an SLA, with the features and label for `SLA_BREACH`."""
    weekday = dayofweek("created_date")
    hour = F.hour("created_date")
    # Crossed with priority because waiting for business hours uses up a larger share of a short SLA than a long one.
    in_business_hours = weekday.between(2, 6) & hour.between(8, 17)
    return cases.filter(
        all_not_null("created_date", sla_limit_hours(limits))
    ).withColumns(
        {
            "weekday": weekday,
            "hour": hour,
            "shift_priority": concat_ws("/", in_business_hours, "priority"),
            "is_breach": breaches_sla(limits),
        }
    )
