"""Cluster partners by behaviour so that support teams can handle similar partners together."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit, ln, log1p

from crossfoot.functions.columns import alias_columns, all_not_null
from crossfoot.functions.dates import is_since
from crossfoot.functions.numbers import stable_stddev, mean, null_to_zero
from crossfoot.functions.rules import has_status, is_late_settlement
from crossfoot.policy import DASHBOARD_YEARS, SETTLEMENT_THRESHOLD_DAYS
from crossfoot.sources.scratch import materialize

FEATURES = ("log_count", "log_amount", "error_share", "breach_share")


def build_partner_features(
    ledger: DataFrame,
    as_of: datetime,
    years: int = DASHBOARD_YEARS,
    threshold_days: int = SETTLEMENT_THRESHOLD_DAYS,
) -> DataFrame:
    """Compute each partner's log-scaled volume and mean claim size, error rate and late settlement rate."""
    row_count = count("*")
    return (
        ledger.filter(
            is_since("transaction_date", as_of, years=years)
            & all_not_null("partner_id")
        )
        .groupBy("partner_id")
        .agg(
            *alias_columns(
                log_count=ln(row_count),
                log_amount=log1p(null_to_zero(mean(F.abs("incentive_amount")))),
                error_share=count_if(has_status("ERROR")) / row_count,
                breach_share=count_if(is_late_settlement(threshold_days)) / row_count,
            )
        )
    )


def assign_segments(
    features: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Add `segment` by running k-means on the features scaled to unit variance. Segment 0 has the lowest volume."""
    features = materialize(features)
    stddevs = features.agg(
        *(stable_stddev(name).alias(name) for name in FEATURES)
    ).first()
    scaled_cols = [col(name) / stddevs[name] for name in FEATURES if stddevs[name]]
    if not scaled_cols:
        return features.withColumn("segment", lit(0))

    vectors_df = features.withColumn("point", array_to_vector(array(*scaled_cols)))
    model = KMeans(
        k=num_segments, featuresCol="point", seed=seed, maxIter=200, tol=3e-3
    ).fit(vectors_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    return model.transform(vectors_df).select(
        *features.columns, lit(segment_ids)[col("prediction")].alias("segment")
    )


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the partner count and feature means for each segment."""
    means = (avg(name).alias(name) for name in FEATURES)
    return segmented.groupBy("segment").agg(count("*").alias("partner_count"), *means)
