"""Cluster pickup locations by hourly demand profile, e.g. into commuter, office and nightlife areas."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, from_json, lit

from flagfall.sources.workspace import materialize
from flagfall.trips import PICKUP

HOURS = range(24)

Centroids = list[list[float]]


def build_hourly_profiles(valid_trips: DataFrame, min_rows: int = 24) -> DataFrame:
    """Return ``row_count`` and hourly pickup shares (``profile``) for locations with at least ``min_rows`` pickups."""
    hourly_counts_sql = ", ".join(f"sum(if(hour = {hour}, count, 0))" for hour in HOURS)
    return (
        valid_trips.groupBy("pulocationid", F.hour(PICKUP).alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(
            F.sum("count").alias("row_count"),
            expr(f"array({hourly_counts_sql}) AS counts"),
        )
        .filter(f"row_count >= {min_rows}")
        .selectExpr(
            "pulocationid",
            "row_count",
            "transform(counts, n -> n / row_count) AS profile",
        )
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each location's cluster, labelled by its lowest location ID, and squared distance to the centroid.

    Runs k-means initialised from the busiest locations, whose profiles are the least noisy. This also
    makes it deterministic. Spark ML's k-means doesn't accept initial centroids, so each iteration is
    implemented as one aggregation. An empty cluster is reseeded with the profile farthest from its centroid.
    """
    profiles = materialize(profiles)
    centroids = [
        row.profile
        for row in profiles.orderBy(desc("row_count"), "pulocationid").take(n_clusters)
    ]
    while True:
        assignments = _assign_nearest_centroid(profiles, centroids)
        cluster_stats = sorted(_summarise_clusters(assignments).collect())
        means = [cluster.mean for cluster in cluster_stats]
        if len(means) == len(centroids) and all(
            math.dist(*pair) < 1e-12 for pair in zip(means, centroids)
        ):
            break
        farthest = max(cluster.farthest for cluster in cluster_stats)
        reseeded = (
            [farthest.profile]
            if len(means) < n_clusters and farthest.squared_distance > 1e-24
            else []
        )
        centroids = means + reseeded
    cluster_ids = lit([cluster.lowest_id for cluster in cluster_stats]).cast(
        "array<long>"
    )
    return assignments.select(
        "pulocationid",
        "row_count",
        cluster_ids[col("cluster")].alias("cluster_id"),
        "squared_distance",
    )


def _assign_nearest_centroid(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    squared_distance_sql = "aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, x) -> sum + x)"
    return (
        profiles.withColumn(
            "centres", from_json(lit(json.dumps(centroids)), "array<array<double>>")
        )
        .selectExpr(
            "*", f"transform(centres, centre -> {squared_distance_sql}) AS distances"
        )
        .selectExpr(
            *profiles.columns,
            "array_min(distances) AS squared_distance",
            "array_position(distances, array_min(distances)) - 1 AS cluster",
        )
    )


def _summarise_clusters(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("cluster").agg(
        expr(f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)}) AS mean"),
        expr("min(pulocationid) AS lowest_id"),
        expr("max(struct(squared_distance, profile)) AS farthest"),
    )
