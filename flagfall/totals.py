"""Trip count and revenue aggregations shared by most trip summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from flagfall.functions.amounts import sum_amount
from flagfall.trips import pickup_date


def trip_total_aggs() -> list[Column]:
    """Return aggregate expressions for ``trip_count`` and the unrounded ``total_revenue``."""
    return [
        expr("count(*) AS trip_count"),
        sum_amount("total_amount").alias("total_revenue"),
    ]


def rollup_total_aggs() -> list[Column]:
    """Return aggregate expressions that roll up `trip_total_aggs` results to a coarser grain."""
    return [
        expr("sum(trip_count) AS trip_count"),
        sum_amount("total_revenue").alias("total_revenue"),
    ]


def compute_daily_totals(trips_df: DataFrame) -> DataFrame:
    """Compute trip count and revenue by ``trip_date`` and pickup location."""
    return trips_df.groupBy(pickup_date().alias("trip_date"), "pulocationid").agg(
        *trip_total_aggs()
    )
