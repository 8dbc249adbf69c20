"""Cluster zones by their hourly pickup distribution using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tripmill.frames import aggregate
from tripmill.reports.zone_join import join_zone_lookup
from tripmill.runtime import materialize

_HOURS = range(24)


def build_daily_profiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's pickup count and a `profile` of 24 hourly shares.

    Trips without a known pickup zone or a pickup time are excluded.
    """
    keys = ["pickup_location_id AS location_id", "hour(pickup_time) AS hour"]
    hourly_counts = aggregate(trips, keys, pickups="count(*)").dropna()
    shares_sql = ", ".join(
        f"sum(IF(hour = {hour}, pickups, 0)) / sum(pickups)" for hour in _HOURS
    )
    return aggregate(
        join_zone_lookup(hourly_counts, zones, "location_id", "left_semi"),
        ["location_id"],
        trips="sum(pickups)",
        profile=f"array({shares_sql})",
    )


def cluster_zones(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0, max_attempts: int = 10
) -> DataFrame:
    """Add a zero-based `cluster_id`, capping `num_clusters` at the number of distinct profiles.

    If k-means leaves a cluster empty, it is retried with different initial centroids. Raises
    RuntimeError if this happens on all `max_attempts` attempts.
    """
    profiles = materialize(profiles)
    k = min(num_clusters, profiles.select("profile").distinct().count())
    if k < 2:
        return profiles.selectExpr("*", "0 AS cluster_id")
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(predictionCol="cluster_id", k=k, tol=1e-12, maxIter=300)
    for attempt in range(max_attempts):
        model = (
            kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(features_df)
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(features_df).drop("features")
    raise RuntimeError(f"k-means left a cluster empty in each of {max_attempts} starts")


def compute_centroids(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's zone count (`zones`) and unweighted mean profile (`centre`)."""
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    return aggregate(
        clustered_df, ["cluster_id"], zones="count(*)", centre=f"array({means_sql})"
    )


def with_centroid_distances(clustered_df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each zone's cluster and the squared distance from its profile to the centroid."""
    squared_diffs = (
        "zip_with(profile, centre, (share, mean) -> (share - mean) * (share - mean))"
    )
    return clustered_df.join(centroids, "cluster_id").selectExpr(
        "location_id",
        "trips",
        "cluster_id",
        f"aggregate({squared_diffs}, 0D, (total, square) -> total + square) AS squared_distance",
    )
