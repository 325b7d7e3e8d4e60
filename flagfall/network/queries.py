"""Graph queries over an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagfall.network.communities import detect_communities
from flagfall.network.fastest_paths import find_fastest_paths, route_legs
from flagfall.network.flow_rank import compute_flow_rank
from flagfall.sources import extract


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's PageRank, weighted by trip counts."""
    return compute_flow_rank(extract.clean_trips(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum travel time between each pair of zones over observed routes."""
    return find_fastest_paths(
        route_legs(extract.clean_trips(spark, data_dir), extract.zones(spark, data_dir))
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into service areas using community detection."""
    return detect_communities(
        extract.valid_trips(spark, data_dir), extract.zones(spark, data_dir)
    )
