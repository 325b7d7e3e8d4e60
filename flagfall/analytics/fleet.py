"""Fleet metrics: net flow by location, peak concurrency and wait times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from flagfall.functions.wallclock import (
    MICROSECONDS_PER_SECOND,
    calendar_date,
    hour_start,
    epoch_micros_sql,
    from_epoch_micros,
)
from flagfall.operators.running import with_running_total
from flagfall.trips import DROPOFF, PICKUP
from flagfall.zones import with_zone


def explode_trip_events(trips: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot each trip into pickup and dropoff events with ``locationid``, ``time`` and ``is_pickup``."""
    stack_sql = f"stack(2, pulocationid, {PICKUP}, true, dolocationid, {DROPOFF}, false) AS (locationid, time, is_pickup)"
    return trips.selectExpr(*passthrough_cols, stack_sql)


def compute_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Return arrivals minus departures per location and hour, with a running total that resets at midnight."""
    day_to_date_window = Window.partitionBy(
        "locationid", calendar_date("hour_start")
    ).orderBy("hour_start")
    return (
        explode_trip_events(trips)
        .groupBy("locationid", hour_start("time").alias("hour_start"))
        .agg(*_event_count_columns("departures", "arrivals"))
        .withColumn("net_flow", expr("arrivals - departures"))
        .withColumn("day_balance", F.sum("net_flow").over(day_to_date_window))
    )


def compute_peak_concurrent_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return peak concurrent trips per pickup borough and date, and when the peak was first reached.

    Concurrency is measured at each pickup as a running sum of pickups minus dropoffs, so each trip
    produces two rows regardless of its duration.
    """
    event_counts = _count_events_by_timestamp(
        explode_trip_events(with_zone(trips, zones, "pickup"), "borough"), "borough"
    )
    deltas = event_counts.selectExpr(
        "borough", "moment", "pickups", "pickups - dropoffs AS change"
    )
    return (
        with_running_total(deltas, ["borough"], "moment", "change")
        .filter("pickups > 0")
        .withColumn("time", from_epoch_micros("moment"))
        .groupBy(calendar_date("time").alias("trip_date"), "borough")
        .agg(
            expr("sum(pickups) AS trip_count"),
            expr("max(struct(so_far, -moment, time)) AS peak"),
        )
        .selectExpr(
            "borough",
            "trip_date",
            "trip_count",
            "peak.so_far AS peak_trips",
            "peak.time AS peak_time",
        )
    )


def compute_wait_for_next_pickup(
    trips: DataFrame, max_wait_seconds: int = 3600
) -> DataFrame:
    """Return how often and how soon a dropoff is followed by the same vendor's pickup at each location.

    This is a forward as-of join that avoids generating dropoff-pickup pairs: the next pickup is the
    running minimum of pickup times in reverse chronological order.
    """
    event_counts = _count_events_by_timestamp(
        explode_trip_events(trips, "vendorid"), "locationid", "vendorid"
    ).selectExpr(
        "locationid",
        "vendorid",
        "-moment AS backwards",
        "dropoffs",
        "if(pickups > 0 AND vendorid IS NOT NULL, moment, NULL) AS pickup",
    )
    return (
        with_running_total(
            event_counts, ["locationid", "vendorid"], "backwards", "pickup", F.min
        )
        .filter("dropoffs > 0")
        .withColumn("wait", expr(f"(so_far + backwards) / {MICROSECONDS_PER_SECOND}"))
        .withColumn("followed", expr(f"if(wait <= {max_wait_seconds}, dropoffs, 0)"))
        .groupBy(col("locationid").alias("dolocationid"))
        .agg(
            expr("sum(dropoffs) AS dropoffs"),
            expr("sum(followed) AS followed"),
            expr("try_divide(sum(wait * followed), sum(followed)) AS avg_wait_seconds"),
            expr("max(if(followed > 0, wait, NULL)) AS max_wait_seconds"),
        )
    )


def _count_events_by_timestamp(events: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` per group and timestamp (``moment``, in epoch microseconds)."""
    return events.groupBy(
        *group_cols, expr(epoch_micros_sql("time")).alias("moment")
    ).agg(*_event_count_columns())


def _event_count_columns(
    pickups_alias: str = "pickups", dropoffs_alias: str = "dropoffs"
) -> list[Column]:
    return [
        expr(f"count_if(is_pickup) AS {pickups_alias}"),
        expr(f"count_if(NOT is_pickup) AS {dropoffs_alias}"),
    ]
