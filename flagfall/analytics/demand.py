"""Pickup demand by time and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_element_at

from flagfall.functions.wallclock import hour_start
from flagfall.totals import rollup_total_aggs, trip_total_aggs
from flagfall.trips import PICKUP
from flagfall.zones import with_zone

HOURS_PER_WEEK = 7 * 24


def _hour_of_week_sql(timestamp_col: str) -> str:
    return f"weekday({timestamp_col}) * 24 + hour({timestamp_col})"


def compute_hour_of_week_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return demand per pickup borough for every weekday and hour, zero-filling hours without trips.

    Gap filling uses a per-borough map of hourly totals, which has at most 168 entries.
    """
    by_location = trips.groupBy(
        "pulocationid", expr(f"{_hour_of_week_sql(PICKUP)} AS hour")
    ).agg(*trip_total_aggs())
    return (
        with_zone(by_location, zones, "pickup")
        .groupBy("borough", "hour")
        .agg(*rollup_total_aggs())
        .groupBy("borough")
        .agg(
            expr("sum(trip_count) AS week_trips"),
            expr(
                "map_from_entries(collect_list((hour, (trip_count, total_revenue)))) AS cells"
            ),
        )
        .selectExpr("*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS hour")
        .withColumn("cell", try_element_at("cells", "hour"))
        .selectExpr(
            "borough",
            "CAST(hour DIV 24 + 1 AS INT) AS iso_weekday",
            "hour % 24 AS pickup_hour",
            "nvl(cell.trip_count, 0) AS trip_count",
            "cell.total_revenue / cell.trip_count AS avg_ticket",
            "nvl(cell.trip_count, 0) / week_trips AS week_share",
        )
    )


def detect_demand_spikes(
    trips: DataFrame, min_trips: int = 4, spike_factor: float = 3, window_weeks: int = 2
) -> DataFrame:
    """Return the hours in which a location's pickup count exceeds ``spike_factor`` times its baseline.

    The baseline is the mean of the same hour of week over ``window_weeks`` weeks on each side. Empty hours count as 0.
    """
    baseline_window = (
        Window.partitionBy("pulocationid", expr(_hour_of_week_sql("hour_start")))
        .orderBy(expr("unix_date(CAST(hour_start AS DATE))"))
        .rangeBetween(-7 * window_weeks, 7 * window_weeks)
    )
    return (
        trips.groupBy("pulocationid", hour_start(PICKUP).alias("hour_start"))
        .agg(*trip_total_aggs())
        .withColumn(
            "usual_count",
            (F.sum("trip_count").over(baseline_window) - col("trip_count"))
            / (2 * window_weeks),
        )
        .filter(
            f"trip_count >= {min_trips} AND trip_count > {spike_factor} * usual_count"
        )
        .selectExpr(
            "pulocationid",
            "hour_start",
            "trip_count",
            "usual_count",
            "trip_count - usual_count AS extra_trips",
            "total_revenue",
        )
    )
