"""K-means user segmentation, as an alternative to the single heavy-user threshold."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, greatest, lit, log, log1p, stddev_pop

from martforge.functions.events import is_finite
from martforge.operators.mart import user_profiles
from martforge.sources.scratch import materialize_with_metrics

NUM_SEGMENTS = 5
SEED = 1

_MAX_ATTEMPTS = 3
# A standard deviation this small is floating-point error in a constant feature.
_MIN_STDDEV = 1e-9


def segment_users(
    events: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = SEED
) -> DataFrame:
    """Return each user's profile with a k-means ``segment``, numbered from least to most active.

    Activity, category breadth and mean price are long-tailed, so they are log-transformed and standardized
    to mean 0 and variance 1. Fewer segments are returned if there are too few distinct profiles.
    """
    features = {
        "activity": log("user_events"),
        "breadth": log("unique_categories"),
        "price": log1p(greatest("avg_check", lit(0.0))),
    }
    profiles, metrics = materialize_with_metrics(
        user_profiles(events.filter(is_finite(col("price")))),
        "profiles",
        **{f"{name}_mean": avg(feature) for name, feature in features.items()},
        **{f"{name}_spread": stddev_pop(feature) for name, feature in features.items()},
    )
    if not metrics["rows"]:
        return profiles.withColumn("segment", lit(0))

    def standardize(name: str) -> Column:
        stddev = metrics[f"{name}_spread"]
        return (
            (features[name] - metrics[f"{name}_mean"]) / stddev
            if stddev > _MIN_STDDEV
            else lit(0.0)
        )

    features_df = profiles.withColumn(
        "features", array_to_vector(array(*map(standardize, features)))
    )
    model = _fit_kmeans(features_df, num_segments, seed)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = array(
        *(lit(sorted(centroids).index(centroid)) for centroid in centroids)
    )
    return model.transform(features_df).select(
        *profiles.columns, segment_ids[col("prediction")].alias("segment")
    )


def _fit_kmeans(features_df: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a poor initialization leaves a cluster empty."""
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(k=num_segments, seed=seed + attempt, maxIter=100, tol=0.01).fit(
            features_df
        )
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            break
    return model
