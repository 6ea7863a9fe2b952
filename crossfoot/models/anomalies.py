"""Multivariate anomaly detection for transactions.

Each transaction has three features: amount, settlement gap and booking time. Each feature is standardized
within its program, and the partner's baseline is subtracted. The anomaly score is the Mahalanobis distance
of the three residuals. For example, a mid-sized claim that is settled immediately and booked at night by a
partner that usually submits small daytime claims passes every single-column rule but scores high here.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    hour,
    inline,
    least,
    lit,
    minute,
    sqrt,
    struct,
    try_divide,
)

from crossfoot.functions.columns import all_of, alias_columns, all_not_null
from crossfoot.functions.dates import hours_between
from crossfoot.functions.numbers import (
    stable_stddev,
    null_to_zero,
    round_to_even,
    signed_log,
    z_score,
)
from crossfoot.operators.partners import get_partner_attributes
from crossfoot.policy import Z_THRESHOLD
from crossfoot.primitives.joins import equijoin, skew_safe_join
from crossfoot.primitives.ordered import rank_descending
from crossfoot.sources.scratch import materialize, materialize_if_large

ANOMALY_FEATURES = ("amount", "gap", "hour")

# The 99.9th percentile of the Mahalanobis distance for a three-dimensional normal distribution.
SCORE_THRESHOLD = 4.03

# Each partner's baseline is shrunk toward its peer group mean, which is weighted as this many transactions.
_PEER_WEIGHT = 10
_PEER_GROUP_COLUMNS = ("partner_tier", "partner_type")
_WORKDAY_MIDPOINT_HOUR = 13


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions, transformed to have roughly symmetric distributions."""
    hours_from_midpoint = F.abs(
        hour("transaction_date")
        + minute("transaction_date") / 60
        - _WORKDAY_MIDPOINT_HOUR
    )
    return {
        "amount": signed_log("incentive_amount"),
        "gap": signed_log(hours_between("transaction_date", "settlement_date") / 24),
        "hour": least(hours_from_midpoint, 24 - hours_from_midpoint),
    }


def _standardize_features(ledger: DataFrame) -> DataFrame:
    """Add each feature as a z-score within its program; null if the value is missing or the program has no variance."""
    features_df = ledger.withColumns(_feature_columns())
    program_stats = features_df.groupBy("program_code").agg(
        *(
            struct(*alias_columns(centre=avg(name), spread=stable_stddev(name))).alias(
                f"{name}_norm"
            )
            for name in ANOMALY_FEATURES
        )
    )
    z_scores = {
        name: z_score(name, col(f"{name}_norm.centre"), col(f"{name}_norm.spread"))
        for name in ANOMALY_FEATURES
    }
    joined_df = skew_safe_join(
        features_df, materialize(program_stats), "program_code", null_safe=True
    )
    return joined_df.select(*ledger.columns, *alias_columns(**z_scores))


def _compute_partner_baselines(
    standardized: DataFrame, partners: DataFrame
) -> DataFrame:
    """Return the sum and count of z-scores per partner and feature, including the peer group prior."""
    partner_stats = standardized.filter(all_not_null("partner_id")).groupBy(
        "partner_id"
    )
    partner_stats = partner_stats.agg(
        *(F.sum(c).alias(f"{c}_sum") for c in ANOMALY_FEATURES),
        *(count(c).alias(f"{c}_rows") for c in ANOMALY_FEATURES),
    )
    partner_stats = materialize(
        equijoin(
            partner_stats,
            get_partner_attributes(partners, *_PEER_GROUP_COLUMNS),
            "partner_id",
        )
    )
    # Weight partners equally so that the largest one does not dominate the peer group mean.
    peer_means = (
        avg(try_divide(f"{c}_sum", f"{c}_rows")).alias(f"{c}_peers")
        for c in ANOMALY_FEATURES
    )
    peer_stats = materialize_if_large(
        partner_stats.groupBy(*_PEER_GROUP_COLUMNS).agg(*peer_means)
    )
    return skew_safe_join(
        partner_stats, peer_stats, _PEER_GROUP_COLUMNS, null_safe=True
    ).select(
        "partner_id",
        *(
            (col(f"{c}_sum") + _PEER_WEIGHT * null_to_zero(f"{c}_peers")).alias(
                f"{c}_sum"
            )
            for c in ANOMALY_FEATURES
        ),
        *(
            (col(f"{c}_rows") + _PEER_WEIGHT).alias(f"{c}_rows")
            for c in ANOMALY_FEATURES
        ),
    )


def score_transactions(ledger: DataFrame, partners: DataFrame) -> DataFrame:
    """Add `anomaly_score`, a `<feature>_surprise` residual per feature, and the univariate outlier flag `odd_alone`."""
    standardized = _standardize_features(ledger)
    # Leave-one-out: exclude each transaction from its own baseline. Missing features get a residual of 0.
    residuals = {
        f"{c}_surprise": null_to_zero(
            col(c) - null_to_zero((col(f"{c}_sum") - col(c)) / (col(f"{c}_rows") - 1))
        )
        for c in ANOMALY_FEATURES
    }
    is_univariate_outlier = ~all_of(
        F.abs(null_to_zero(name)) <= Z_THRESHOLD for name in ANOMALY_FEATURES
    )
    residuals_df = skew_safe_join(
        standardized,
        materialize(_compute_partner_baselines(standardized, partners)),
        "partner_id",
        keys_like=ledger,
    )
    # `inline` blocks predicate pushdown through this projection, which would recompute each feature for every term.
    residuals_df = residuals_df.select(
        *ledger.columns,
        inline(
            array(struct(*alias_columns(**residuals, odd_alone=is_univariate_outlier)))
        ),
    )
    distance = _mahalanobis_distance(residuals_df, [col(name) for name in residuals])
    return residuals_df.withColumn("anomaly_score", round_to_even(distance, 4))


def _mahalanobis_distance(df: DataFrame, columns: list[Column]) -> Column:
    """Return the Mahalanobis distance from the origin, using the second-moment matrix of `columns` in `df`."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), moment in zip(
        pairs,
        df.agg(*(null_to_zero(avg(columns[i] * columns[j])) for i, j in pairs)).first(),
    ):
        moments[i, j] = moments[j, i] = moment
    precision = np.linalg.pinv(moments, hermitian=True)
    squared_distance = sum(
        float(precision[i, j]) * (1 if i == j else 2) * columns[i] * columns[j]
        for i, j in pairs
    )
    return sqrt(greatest(squared_distance, lit(0.0)))


def find_multivariate_anomalies(
    ledger: DataFrame, partners: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return all transactions that score above `threshold` but are not univariate outliers, with `anomaly_rank`."""
    scored = score_transactions(ledger, partners)
    anomalies = materialize(
        scored.filter((col("anomaly_score") > threshold) & ~col("odd_alone")).drop(
            "odd_alone"
        )
    )
    return rank_descending(anomalies, [], "anomaly_score", "anomaly_rank")
