"""Trip volumes, durations and prices by origin-destination pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, sort_array

from flagfall.functions.amounts import exceeds_sql
from flagfall.functions.wallclock import format_month, month_start, seconds_between
from flagfall.operators.ranking import (
    POSITION_COLUMN,
    ascending_nulls_last,
    top_n_per_group,
)
from flagfall.operators.running import get_values_at_ranks
from flagfall.sources.workspace import materialize
from flagfall.totals import rollup_total_aggs, trip_total_aggs
from flagfall.trips import DROPOFF, PICKUP, ROUTE_COLUMNS, TRIP_KEY
from flagfall.zones import with_both_zones, with_zone


def compute_borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip count, revenue and mean duration per borough pair, plus the reverse direction's trip count."""
    duration_seconds = seconds_between(PICKUP, DROPOFF).cast("double")
    by_route = trips.groupBy(*ROUTE_COLUMNS).agg(
        *trip_total_aggs(), F.sum(duration_seconds).alias("seconds")
    )
    undirected_pair_window = Window.partitionBy(
        sort_array(array("pickup_borough", "dropoff_borough"))
    )
    return (
        with_both_zones(by_route, zones)
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(*rollup_total_aggs(), F.sum("seconds").alias("seconds"))
        .withColumn("both_ways", F.sum("trip_count").over(undirected_pair_window))
        .selectExpr(
            "pickup_borough",
            "dropoff_borough",
            "trip_count",
            "total_revenue",
            "seconds / trip_count / 60 AS avg_minutes",
            "trip_count / sum(trip_count) OVER (PARTITION BY pickup_borough) AS origin_share",
            "if(pickup_borough <=> dropoff_borough, trip_count, both_ways - trip_count) AS return_trips",
        )
    )


def compute_top_routes_per_borough(
    trips: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` routes by trip count per pickup borough and month."""
    by_route = trips.groupBy(month_start(PICKUP).alias("month"), *ROUTE_COLUMNS).agg(
        *trip_total_aggs()
    )
    top_routes = top_n_per_group(
        with_zone(by_route, zones, "pickup"),
        ["month", "borough"],
        [desc("trip_count"), *ascending_nulls_last(*ROUTE_COLUMNS)],
        top_n,
    )
    return with_zone(top_routes, zones, "dropoff", "dropoff_").select(
        format_month("month").alias("pickup_month"),
        "borough",
        POSITION_COLUMN,
        *ROUTE_COLUMNS,
        col("zone").alias("pickup_zone"),
        "dropoff_zone",
        "trip_count",
        "total_revenue",
    )


def compute_route_duration_percentiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return exact trip duration percentiles per route, linearly interpolated between adjacent ranks.

    Spark's ``percentile`` would hold all of a route's distinct durations in one task's memory.
    """
    rank_exprs, percentile_exprs = {}, []
    for pct in percentiles:
        scaled_index = f"({pct} * (group_size - 1))"
        rank_exprs |= {
            f"below_{pct}": f"{scaled_index} DIV 100 + 1",
            f"above_{pct}": f"({scaled_index} + 99) DIV 100 + 1",
        }
        interpolated = f"below_{pct} + (above_{pct} - below_{pct}) * CAST({scaled_index} % 100 AS INT) * 0.01"
        percentile_exprs.append(f"CAST({interpolated} AS DOUBLE) AS p{pct}_seconds")
    durations = trips.select(
        *ROUTE_COLUMNS, seconds_between(PICKUP, DROPOFF).alias("seconds")
    )
    return get_values_at_ranks(
        durations, ROUTE_COLUMNS, "seconds", rank_exprs
    ).selectExpr(*ROUTE_COLUMNS, "group_size AS trip_count", *percentile_exprs)


def detect_route_price_outliers(
    trips: DataFrame, iqr_multiplier: int = 3, min_trips: int = 8
) -> DataFrame:
    """Return trips whose total amount exceeds ``Q3 + iqr_multiplier * IQR`` for their route.

    Trips are materialized to avoid recomputation. Quartiles are materialized before the join so that
    Spark can broadcast them if they are small, or otherwise split a skewed route across several tasks.
    """
    trips = materialize(trips.select(*TRIP_KEY))
    rank_exprs = {
        "q1_amount": "(group_size + 3) DIV 4",
        "q3_amount": "(3 * group_size + 3) DIV 4",
    }
    quartiles = materialize(
        get_values_at_ranks(trips, ROUTE_COLUMNS, "total_amount", rank_exprs).filter(
            f"group_size >= {min_trips}"
        )
    )
    upper_bound = f"{{q3_amount}} + {iqr_multiplier} * ({{q3_amount}} - {{q1_amount}})"
    return (
        trips.join(quartiles, list(ROUTE_COLUMNS))
        .filter(
            exceeds_sql("{total_amount}", upper_bound, ["total_amount", *rank_exprs])
        )
        .selectExpr(*TRIP_KEY, "group_size AS route_trips", *rank_exprs)
    )
