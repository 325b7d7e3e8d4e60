"""PageRank of locations: the stationary distribution of a random walk weighted by trip counts.

Each power iteration step is one join with the transition table and one sum. Teleportation would need an edge between
every pair of locations, so it goes through a virtual node (the null location) that links uniformly to all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from flagfall.operators.joins import join_null_safe
from flagfall.sources.workspace import IterationCheckpointer, materialize
from flagfall.trips import ROUTE_COLUMNS

# Power iteration steps to run as one query before checkpointing and testing for convergence.
STEPS_PER_PASS = 8


def compute_flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each location's outgoing and incoming trip counts and its PageRank as ``flow_rank``.

    The walk follows an outgoing trip with probability ``damping``. Otherwise, and always at a dangling node, it
    teleports to a random location. Converges when no rank's relative change over a pass exceeds ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("The walk only settles if follow is at least 0 and below 1")
    route_cols = [col(name).cast("long") for name in ROUTE_COLUMNS]
    routes = materialize(
        trips.groupBy(*route_cols)
        .count()
        .toDF("locationid", "target", "trips")
        .dropna()
    )
    locations = materialize(
        routes.selectExpr(
            "stack(2, locationid, trips, 0L, target, 0L, trips) AS (locationid, leaving, entering)"
        )
        .groupBy("locationid")
        .agg(F.sum("leaving").alias("trips_out"), F.sum("entering").alias("trips_in"))
    )
    transitions = materialize(_build_transitions(routes, locations, damping))

    ranks = locations.selectExpr("locationid", "1D AS share")
    checkpointer = IterationCheckpointer()
    while True:
        previous_ranks = ranks
        for _ in range(STEPS_PER_PASS):
            contribs = join_null_safe(ranks, transitions, ["locationid"])
            ranks = contribs.groupBy(col("target").alias("locationid")).agg(
                expr("sum(share * chance) AS share")
            )
        ranks = checkpointer.store(ranks)
        comparison = ranks.join(
            previous_ranks.toDF("locationid", "before"), "locationid"
        )
        total, max_change = comparison.selectExpr(
            "nvl(sum(share), 1)", "nvl(max(abs(before / share - 1)), 0)"
        ).first()
        if max_change <= tolerance:
            normalised_ranks = ranks.select(
                "locationid", (col("share") / total).alias("flow_rank")
            )
            return locations.join(normalised_ranks, "locationid")


def _build_transitions(
    routes: DataFrame, locations: DataFrame, damping: float
) -> DataFrame:
    """Build the transition probabilities (``chance``). A 0.5 self-loop on the virtual node prevents oscillation."""
    teleport_prob = 0.5 / max(1, locations.count())
    trip_edges = routes.join(locations, "locationid").selectExpr(
        "locationid", "target", f"{damping}D * trips / trips_out"
    )
    to_virtual = locations.selectExpr(
        "locationid", "NULL", f"if(trips_out > 0, 1 - {damping}D, 1)"
    )
    from_virtual = locations.selectExpr("NULL", "locationid", f"{teleport_prob}D")
    self_loop = routes.sparkSession.sql("SELECT NULL, NULL, 0.5D")
    return (
        trip_edges.union(to_virtual)
        .union(from_virtual)
        .union(self_loop)
        .toDF("locationid", "target", "chance")
    )
