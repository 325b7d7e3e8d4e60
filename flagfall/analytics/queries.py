"""Query entry points that run the analytics on an extract's clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagfall.analytics import demand, fleet, payments, revenue, routes
from flagfall.sources import extract
from flagfall.trips import get_clean_card_trips


def daily_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per pickup location, with rolling 7-day and month-to-date totals."""
    return revenue.compute_daily_zone_revenue(extract.clean_trips(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month, borough and zone, with subtotals."""
    return revenue.compute_revenue_rollup(
        extract.clean_trips(spark, data_dir), extract.zones(spark, data_dir)
    )


def monthly_zone_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by revenue within each month."""
    return revenue.compute_monthly_zone_ranking(
        extract.clean_trips(spark, data_dir), extract.zones(spark, data_dir)
    )


def revenue_by_zone_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by zone, using the zone names in effect on each trip's date."""
    return revenue.compute_revenue_by_zone_as_of(
        extract.clean_trips(spark, data_dir), extract.zone_lines(spark, data_dir)
    )


def revenue_by_price_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by trip price decile."""
    return revenue.compute_revenue_by_price_decile(extract.clean_trips(spark, data_dir))


def payment_mix_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by payment type, month and pickup borough."""
    return payments.compute_payment_mix_by_borough(
        extract.clean_trips(spark, data_dir), extract.zones(spark, data_dir)
    )


def tip_rate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of card tip rates per dropoff borough."""
    trips = get_clean_card_trips(extract.valid_trips(spark, data_dir))
    return payments.compute_tip_rate_distribution(trips, extract.zones(spark, data_dir))


def hour_of_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand by borough, weekday and hour."""
    return demand.compute_hour_of_week_demand(
        extract.clean_trips(spark, data_dir), extract.zones(spark, data_dir)
    )


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly pickup spikes per location, relative to the surrounding weeks."""
    return demand.detect_demand_spikes(extract.clean_trips(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and revenue for each origin-destination borough pair."""
    return routes.compute_borough_flows(
        extract.clean_trips(spark, data_dir), extract.zones(spark, data_dir)
    )


def top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count per pickup borough and month."""
    return routes.compute_top_routes_per_borough(
        extract.clean_trips(spark, data_dir), extract.zones(spark, data_dir)
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, 90th and 99th percentile trip duration per route."""
    return routes.compute_route_duration_percentiles(
        extract.clean_trips(spark, data_dir)
    )


def route_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trips whose price is a high outlier for their route."""
    return routes.detect_route_price_outliers(extract.clean_trips(spark, data_dir))


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals, departures and net flow by location and hour."""
    return fleet.compute_hourly_net_flow(extract.clean_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak number of concurrent trips per borough."""
    return fleet.compute_peak_concurrent_trips(
        extract.clean_trips(spark, data_dir), extract.zones(spark, data_dir)
    )


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise wait times from a vendor's dropoff to its next pickup at the same location."""
    return fleet.compute_wait_for_next_pickup(extract.clean_trips(spark, data_dir))
