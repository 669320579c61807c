"""K-means clustering of stops by their time-of-day boarding profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    greatest,
    hour,
    lit,
    try_divide,
    when,
)

from tramfolio.sources.scratch import materialize

HOURS_PER_BUCKET = 4
_HOUR_BUCKETS = range(24 // HOURS_PER_BUCKET)


def build_boarding_profiles(
    stop_events: DataFrame, min_boardings: int = 50
) -> DataFrame:
    """Compute each stop's ``boardings`` and ``profile`` (share per four-hour bucket), clamping negative counts to 0."""
    boardings = greatest("passengers_on", lit(0))
    hour_bucket = floor(hour("scheduled") / HOURS_PER_BUCKET)
    shares = [
        try_divide(
            F.sum(when(hour_bucket == bucket, boardings).otherwise(0)), F.sum(boardings)
        )
        for bucket in _HOUR_BUCKETS
    ]
    profiles = stop_events.groupBy("stop_name").agg(
        F.sum(boardings).alias("boardings"), array(*shares).alias("profile")
    )
    return profiles.filter(col("boardings") >= max(min_boardings, 1))


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Cluster the profiles with k-means and add a zero-based ``cluster_id`` column."""
    profiles = materialize(profiles, "profiles")
    if num_clusters == 1 or profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def cluster_centres(clustered_profiles: DataFrame) -> DataFrame:
    """Return the stop count and centroid (mean profile) of each cluster."""
    centroid = array(*[avg(col("profile")[bucket]) for bucket in _HOUR_BUCKETS])
    return clustered_profiles.groupBy("cluster_id").agg(
        count("*").alias("stops"), centroid.alias("centre")
    )
