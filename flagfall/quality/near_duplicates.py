"""Detect resubmitted trips whose timestamps differ by seconds, which exact deduplication misses.

Trips with the same `BLOCKING_KEY` are treated as (pickup time, dropoff time) points, linked when they
are within the tolerance on both axes. Pairwise comparison would be quadratic in a dense cluster, so
points are binned into grid cells as wide as the tolerance: all trips in a cell are linked, a sorted
sweep finds links between adjacent cells, and the groups are the connected components of the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from flagfall.functions.wallclock import (
    MICROSECONDS_PER_SECOND,
    epoch_micros_sql,
    time_bucket,
)
from flagfall.operators.components import connected_components
from flagfall.operators.dedup import find_duplicate_candidates
from flagfall.sources.workspace import materialize
from flagfall.trips import DROPOFF, PICKUP, ROUTE_COLUMNS, TRIP_KEY

BLOCKING_KEY = ("total_amount", "trip_distance", *ROUTE_COLUMNS, "vendorid")

# (pickup, dropoff) cell offsets. Links are symmetric, so four offsets cover all eight neighbours.
_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))
_CELLS_PER_BUCKET = 240


def find_near_duplicate_groups(
    valid_df: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Return each distinct trip that has a near duplicate, with the size and leader of its transitively linked group.

    The leader is the group's first trip, ordered by pickup time, dropoff time and payment type.
    """
    points = materialize(
        _find_candidates(valid_df.select(*TRIP_KEY), tolerance_seconds)
    )
    components = connected_components(_find_linked_cells(points, tolerance_seconds))
    members = materialize(
        points.withColumn("node", _cell_id("x", "y"))
        .join(components, "node", "left")
        .selectExpr(*TRIP_KEY, "coalesce(component, node) AS component")
    )
    leader_sort_key = (
        f"struct({PICKUP}, {DROPOFF}, payment_type IS NULL AS unpaid, payment_type)"
    )
    groups = members.groupBy("component").agg(
        expr("count(*) AS group_size"), expr(f"min({leader_sort_key}) AS leader")
    )
    return members.join(
        materialize(groups.filter("group_size > 1")), "component"
    ).selectExpr(
        *TRIP_KEY,
        "group_size",
        f"leader.{PICKUP} AS leader_pickup",
        f"leader.{DROPOFF} AS leader_dropoff",
        f"{leader_sort_key} = leader AS is_leader",
    )


def _cell_id(x: str, y: str) -> Column:
    """Build a cell id from the grid coordinates and the row's blocking key."""
    return expr(f"CAST(struct({x}, {y}, {', '.join(BLOCKING_KEY)}) AS STRING)")


def _find_candidates(trip_keys: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Return the distinct trips that may have a near duplicate, with their cell coordinates ``x`` and ``y``.

    Most trips have a unique blocking key within their time bucket and are filtered out here. Trips at
    a bucket boundary are always kept, since a near duplicate could fall in the adjacent bucket.
    """
    cell_index = pmod("x", lit(_CELLS_PER_BUCKET))
    candidates = find_duplicate_candidates(
        trip_keys.withColumn("x", time_bucket(PICKUP, tolerance_seconds)),
        [col("x") - cell_index, *BLOCKING_KEY],
        regardless=cell_index.isin(0, _CELLS_PER_BUCKET - 1),
    )
    return candidates.distinct().withColumn(
        "y", time_bucket(DROPOFF, tolerance_seconds)
    )


def _find_linked_cells(points: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Return the pairs of adjacent cells connected by at least one pair of linked trips.

    Let ``u`` and ``v`` be a trip's offsets within its cell, signed by the direction to the next cell.
    A trip links to one in the next cell if and only if neither of that trip's offsets exceeds its
    own, so a running minimum of the next cell's ``v``, ordered by ``u``, is sufficient.
    Only the min and max dropoff offset per pickup offset matter, which keeps the window small for dense cells.
    """
    offset_bounds = points.groupBy(
        "x",
        "y",
        *BLOCKING_KEY,
        _offset_in_cell(PICKUP, tolerance_seconds).alias("x_offset"),
    ).agg(
        F.min(_offset_in_cell(DROPOFF, tolerance_seconds)).alias("low"),
        F.max(_offset_in_cell(DROPOFF, tolerance_seconds)).alias("high"),
    )
    neighbours_sql = ", ".join(
        f"({dx}, {dy}, {is_ahead})"
        for dx, dy in _NEIGHBOUR_OFFSETS
        for is_ahead in (False, True)
    )
    exploded_df = offset_bounds.selectExpr(
        "*", f"inline(array({neighbours_sql})) AS (dx, dy, ahead)"
    ).selectExpr(
        *BLOCKING_KEY,
        "if(ahead, x - dx, x) AS x",
        "if(ahead, y - dy, y) AS y",
        "dx",
        "dy",
        "dx * x_offset AS u",
        "if(ahead, least(dy * low, dy * high), NULL) AS v_ahead",
        "if(ahead, NULL, greatest(dy * low, dy * high)) AS v_behind",
    )
    sweep_window = Window.partitionBy("x", "y", "dx", "dy", *BLOCKING_KEY).orderBy("u")
    return (
        exploded_df.withColumn("least_v_ahead", F.min("v_ahead").over(sweep_window))
        .filter("least_v_ahead <= v_behind")
        .select(_cell_id("x", "y"), _cell_id("x + dx", "y + dy"))
    )


def _offset_in_cell(time_column: str, tolerance_seconds: int) -> Column:
    return expr(
        f"pmod({epoch_micros_sql(time_column)}, {tolerance_seconds * MICROSECONDS_PER_SECOND})"
    )
