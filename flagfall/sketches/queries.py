"""Approximate and sampling queries over an extract. Sketches are stored in a new lake in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.rules import explode_errors
from flagfall.plans.lake import Lake
from flagfall.sketches import known_trips, samples, summaries
from flagfall.sources import extract
from flagfall.trips import QUALITY_RULES, valid_rows


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in every file."""
    return summaries.estimate_column_cardinality(extract.trips(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of the total amount by month and pickup borough."""
    return summaries.estimate_amount_quantiles(
        extract.valid_trips(spark, data_dir), extract.zones(spark, data_dir)
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of the valid rows."""
    return summaries.find_frequent_routes(extract.valid_trips(spark, data_dir))


def approx_route_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily route sketches and merge them to estimate distinct routes over longer periods."""
    daily_sketches_df = summaries.build_daily_route_sketches(
        extract.valid_trips(spark, data_dir)
    )
    return summaries.estimate_distinct_routes(
        Lake.new(spark).route_sketches.replace(daily_sketches_df)
    )


def approx_known_trip_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the known trips and check the resends against it."""
    bloom_filter_df = Lake.new(spark).known_trips.replace(
        known_trips.build_trip_bloom_filter(extract.valid_trips(spark, data_dir))
    )
    return known_trips.screen_delivery(
        valid_rows(extract.resends(spark, data_dir)), bloom_filter_df
    )


def sampled_revenue_estimate(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate revenue by pickup borough from a 10% random sample of the valid rows."""
    return samples.estimate_revenue(
        extract.valid_trips(spark, data_dir), extract.zones(spark, data_dir), seed=seed
    )


def quarantine_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Randomly sample up to 20 rejected rows per file and error code."""
    quarantine_df = explode_errors(
        QUALITY_RULES.rejected(extract.trips(spark, data_dir))
    )
    return samples.sample_quarantine(quarantine_df, seed=seed)
