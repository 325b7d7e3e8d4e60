"""All-pairs shortest travel times between zones, including pairs with no direct trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil

from flagfall.functions.wallclock import seconds_between
from flagfall.operators.running import get_values_at_ranks
from flagfall.sources.workspace import IterationCheckpointer, materialize
from flagfall.trips import DROPOFF, PICKUP, ROUTE_COLUMNS
from flagfall.zones import LOCATION_ID_COLUMNS, prepare_zone_lookup


def route_legs(trips: DataFrame, zones: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return routes between two known zones with at least ``min_trips`` trips, and their median time in whole seconds."""
    durations = trips.filter("pulocationid != dolocationid").select(
        *ROUTE_COLUMNS,
        ceil(seconds_between(PICKUP, DROPOFF)).cast("long").alias("duration"),
    )
    medians = get_values_at_ranks(
        durations, ROUTE_COLUMNS, "duration", {"seconds": "(group_size + 1) DIV 2"}
    )
    edges = medians.filter(f"group_size >= {min_trips}")
    for endpoint, join_key in LOCATION_ID_COLUMNS.items():
        edges = edges.join(prepare_zone_lookup(zones, endpoint), join_key, "semi")
    return edges.selectExpr(
        "pulocationid AS from_id", "dolocationid AS to_id", "seconds"
    )


def find_fastest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum travel time for each reachable pair, and the fewest hops that achieve it.

    Uses path doubling: a shortest path of more than n hops starts with a shortest path of exactly n, so each
    iteration extends only those by every known path, doubling the hop count covered. Edges connect only
    known zones, so the work scales with the size of the zone lookup rather than the number of trips.
    """
    edges = materialize(edges)
    # Pack time and hop count into one integer, so that min() compares by time and breaks ties by hops.
    radix = 2 * edges.count() + 2
    paths = edges.selectExpr("from_id", "to_id", f"seconds * {radix} + 1 AS cost")
    n_partitions = edges.sparkSession.sparkContext.defaultParallelism
    max_hops = 1
    checkpointer = IterationCheckpointer()
    while not (frontier := paths.filter(f"cost % {radix} = {max_hops}")).isEmpty():
        # The join fans out by up to the number of zones, so repartition even a small input.
        extended = (
            frontier.repartition(n_partitions, "from_id")
            .selectExpr("from_id", "to_id AS via", "cost AS head")
            .join(paths.selectExpr("from_id AS via", "to_id", "cost AS tail"), "via")
            .filter("from_id != to_id")
            .selectExpr("from_id", "to_id", "head + tail AS cost")
        )
        paths = checkpointer.store(
            paths.union(extended)
            .groupBy("from_id", "to_id")
            .agg(F.min("cost").alias("cost"))
        )
        max_hops *= 2
    return paths.join(edges, ["from_id", "to_id"], "left").selectExpr(
        "from_id",
        "to_id",
        f"cost DIV {radix} AS best_seconds",
        f"CAST(cost % {radix} AS INT) AS leg_count",
        "seconds AS direct_seconds",
    )
