"""Build the three published reports and their underlying tables from clean trips and the zone lookup.

Trips are aggregated by location id or by day before zone names are joined, so the joins process a few
hundred rows regardless of trip volume. Every sort has tie-breakers, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, desc_nulls_last

from flagfall.functions.amounts import sum_amount, round_amount, round_ratio
from flagfall.functions.wallclock import format_time_of_day
from flagfall.operators.ranking import ascending_nulls_last, first_per_group
from flagfall.totals import rollup_total_aggs, trip_total_aggs
from flagfall.trips import (
    PICKUP,
    SORT_KEY,
    TRIP_KEY,
    filter_card_fares,
    payment_label,
    pickup_date,
    tip_rate,
)
from flagfall.zones import (
    LOCATION_ID_COLUMNS,
    ZONE_NAME_COLUMNS,
    with_both_zones,
    with_zone,
)

# Tie-breakers for trips with the same date and total, sorted ascending with nulls last.
TOP_TRIP_TIEBREAKERS = tuple(name for name in SORT_KEY if name != "total_amount")


def zone_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, revenue and average ticket per pickup zone. Ids with the same zone and borough are combined."""
    return (
        with_zone(
            trips.groupBy("pulocationid").agg(*trip_total_aggs()), zones, "pickup"
        )
        .groupBy("zone", "borough")
        .agg(*rollup_total_aggs())
        .withColumns(
            {
                "total_revenue": round_amount("total_revenue"),
                "avg_ticket": round_amount("total_revenue", per="trip_count"),
            }
        )
    )


def revenue_by_pickup_zone(
    trips: DataFrame, zones: DataFrame, top: int = 10
) -> DataFrame:
    """Return the top pickup zones by revenue, in descending order."""
    return (
        zone_revenue(trips, zones)
        .orderBy(desc("total_revenue"), *ascending_nulls_last("zone", "borough"))
        .limit(top)
    )


def top_trip_per_day(trips: DataFrame) -> DataFrame:
    """Return the most expensive trip for each pickup date. Duplicates in the input don't affect the result."""
    trips_with_date = trips.select(pickup_date().alias("trip_date"), *TRIP_KEY)
    return first_per_group(
        trips_with_date,
        ["trip_date"],
        [desc("total_amount"), *ascending_nulls_last(*TOP_TRIP_TIEBREAKERS)],
    )


def top_trip_sort_order() -> list[Column]:
    """Return the sort order for ranking the daily top trips."""
    return [desc("total_amount"), asc("trip_date")]


def top_expensive_trips(trips: DataFrame, zones: DataFrame, top: int = 5) -> DataFrame:
    """Return the most expensive trips, at most one per day so that a single day's outliers can't dominate the report."""
    return (
        with_both_zones(top_trip_per_day(trips), zones)
        .orderBy(*top_trip_sort_order())
        .limit(top)
        .select(
            "trip_date",
            format_time_of_day(PICKUP).alias("pickup_time"),
            "pickup_zone",
            "dropoff_zone",
            F.round("trip_distance", 2).alias("trip_distance"),
            F.round("total_amount", 2).alias("total_amount"),
            payment_label().alias("payment_type"),
        )
    )


def borough_tips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the average tip and tip rate of card fares by dropoff borough.

    The rate is the mean of the per-trip rates. Trips with a null tip are included in the trip count but
    excluded from both averages.
    """
    by_location = (
        filter_card_fares(trips)
        .withColumn("rate", tip_rate())
        .groupBy("dolocationid")
        .agg(
            count("*").alias("trips"),
            sum_amount("tip_amount").alias("tip_sum"),
            count("tip_amount").alias("tips"),
            F.sum("rate").alias("rate_sum"),
        )
    )
    by_borough = (
        with_zone(by_location, zones, "dropoff")
        .groupBy("borough")
        .agg(
            F.sum("trips").alias("trip_count"),
            sum_amount("tip_sum").alias("tip_sum"),
            F.sum("tips").alias("tips"),
            F.sum("rate_sum").alias("rate_sum"),
        )
    )
    return by_borough.select(
        "borough",
        "trip_count",
        round_amount("tip_sum", per="tips").alias("avg_tip_amount"),
        round_ratio("100 * try_divide(rate_sum, tips)").alias("avg_tip_rate_pct"),
    )


def avg_tip_by_dropoff_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return `borough_tips` sorted by average tip rate in descending order."""
    sort_order = [desc_nulls_last("avg_tip_rate_pct"), *ascending_nulls_last("borough")]
    return borough_tips(trips, zones).coalesce(1).sortWithinPartitions(*sort_order)


def enrich_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the denormalized table for analysts: each trip with its zones, date, time and payment label."""
    return with_both_zones(trips, zones).select(
        *trips.columns,
        *(
            f"{prefix}_{name}"
            for prefix in LOCATION_ID_COLUMNS
            for name in ZONE_NAME_COLUMNS
        ),
        pickup_date().alias("trip_date"),
        format_time_of_day(PICKUP).alias("pickup_time"),
        payment_label().alias("payment_label"),
    )
