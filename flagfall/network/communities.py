"""Community detection to find service areas: groups of locations within which most trips stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from flagfall.sources.workspace import IterationCheckpointer, materialize
from flagfall.trips import ROUTE_COLUMNS

# Gains in modularity below this are rounding error.
_EPSILON = 1e-12


def detect_communities(
    valid_trips: DataFrame, zones: DataFrame, min_gain: float = 9e-5
) -> DataFrame:
    """Return each location's community, labelled by its lowest location ID, and the overall modularity.

    Communities are initialised from boroughs, so modularity never falls below that baseline. Each iteration
    moves every location with a positive gain to its best community. Simultaneous moves can cancel out, so an
    iteration that doesn't improve modularity enough is retried with the top half of its moves, down to the
    single best move, which always improves it. Stops when no move gains more than ``min_gain``.
    """
    edges = materialize(
        valid_trips.filter("pulocationid != dolocationid")
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .selectExpr(
            "stack(2, pulocationid, dolocationid, dolocationid, pulocationid) AS (locationid, other)",
            "count",
        )
    )
    total_degree = edges.agg(F.sum("count")).first()[0] or 1
    borough_assignments = (
        edges.groupBy("locationid")
        .agg(F.sum("count").alias("trip_ends"))
        .join(zones, "locationid", "left")
        .selectExpr(
            "locationid",
            "trip_ends",
            "nvl(concat('borough ', borough), 'no borough') AS community",
        )
    )
    checkpointer = IterationCheckpointer()
    assignments, stats = _evaluate_moves(
        borough_assignments, edges, total_degree, checkpointer
    )
    n_moves = stats.movers
    while stats.best_gain > max(min_gain, _EPSILON):
        candidate, candidate_stats = _evaluate_moves(
            _apply_best_moves(assignments, n_moves), edges, total_degree, checkpointer
        )
        if (
            n_moves == 1
            or candidate_stats.modularity > stats.modularity + stats.best_gain / 2
        ):
            assignments = candidate
            stats = candidate_stats
            n_moves = candidate_stats.movers
        else:
            checkpointer.retract()
            n_moves //= 2

    communities = assignments.groupBy("community").agg(
        F.min("locationid").alias("community_id"), count("*").alias("community_size")
    )
    return assignments.join(communities, "community").select(
        "locationid",
        "trip_ends",
        "community_id",
        "community_size",
        lit(stats.modularity).alias("modularity"),
    )


def _evaluate_moves(
    assignments: DataFrame,
    edges: DataFrame,
    total_degree: int,
    checkpointer: IterationCheckpointer,
) -> tuple[DataFrame, Row]:
    """Return the assignments with each location's best move and modularity gain, plus summary statistics.

    All quantities are normalised by the total weighted degree. ``pull`` is the edge weight between a
    location and a community, and ``fit`` is that weight minus the weight expected from their degrees
    alone. A move changes the modularity by twice the difference in ``fit``.
    """
    community_weights = (
        edges.join(
            assignments.selectExpr("locationid AS other", "community AS target"),
            "other",
        )
        .select("locationid", "target", "count")
        .union(assignments.selectExpr("locationid", "community", "0L"))
        .groupBy("locationid", "target")
        .agg(expr(f"sum(count) / {total_degree} AS pull"))
    )
    volumes = assignments.groupBy(col("community").alias("target")).agg(
        expr(f"sum(trip_ends) / {total_degree} AS size")
    )
    degree_sql = f"(trip_ends / {total_degree})"
    scored_moves = checkpointer.store(
        community_weights.join(assignments, "locationid")
        .join(volumes, "target")
        .withColumn(
            "fit",
            expr(
                f"pull - {degree_sql} * (size - if(target = community, {degree_sql}, 0))"
            ),
        )
        .groupBy("locationid", "trip_ends", "community")
        .agg(
            expr("max(struct(fit, target)) AS best"),
            expr("max(if(target = community, fit, NULL)) AS own_fit"),
        )
        .selectExpr(
            "locationid",
            "trip_ends",
            "community",
            "best.target",
            "2 * (best.fit - own_fit) AS gain",
            f"own_fit - {degree_sql} * {degree_sql} AS modularity",
        )
    )
    summary = scored_moves.selectExpr(
        "nvl(sum(modularity), 0) AS modularity",
        "nvl(max(gain), 0) AS best_gain",
        f"count_if(gain > {_EPSILON}) AS movers",
    )
    return scored_moves, summary.first()


def _apply_best_moves(scored_moves: DataFrame, n_moves: int) -> DataFrame:
    top_moves = (
        scored_moves.orderBy(desc("gain"), "locationid")
        .limit(n_moves)
        .selectExpr("locationid", "target AS moved_to")
    )
    return scored_moves.join(top_moves, "locationid", "left").selectExpr(
        "locationid", "trip_ends", "nvl(moved_to, community) AS community"
    )
