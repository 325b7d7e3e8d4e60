"""Tests for near-duplicate grouping against a brute-force pairwise comparison, and on a cluster too dense for one."""

import random
from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql.functions import explode, expr, lit, sequence

from flagfall.quality.near_duplicates import find_near_duplicate_groups
from flagfall.trips import DROPOFF, PICKUP
from tests.builders import make_raw_df, trip, collect_sorted


def test_groups_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(7)
    midnight = datetime(2026, 1, 5)
    offsets = {
        (rng.randrange(-900, 900, 5), rng.randrange(2000, 3000, 5)) for _ in range(300)
    }
    group_by_point = {point: {point} for point in offsets}
    for a, b in combinations(offsets, 2):
        if abs(a[0] - b[0]) <= 60 and abs(a[1] - b[1]) <= 60:
            merged_group = group_by_point[a] | group_by_point[b]
            group_by_point |= dict.fromkeys(merged_group, merged_group)

    def to_timestamps(point):
        return tuple(midnight + timedelta(seconds=offset) for offset in point)

    trips = [
        trip(to_timestamps(point)[0], point[1] - point[0], vendorid=None)
        for point in offsets
    ]
    groups_df = find_near_duplicate_groups(make_raw_df(spark, trips + trips[:50]))
    assert collect_sorted(
        groups_df,
        PICKUP,
        DROPOFF,
        "group_size",
        "leader_pickup",
        "leader_dropoff",
        "is_leader",
    ) == sorted(
        (
            *to_timestamps(point),
            len(group),
            *to_timestamps(min(group)),
            point == min(group),
        )
        for point, group in group_by_point.items()
        if len(group) > 1
    )


def test_finds_isolated_pair_across_midnight(spark):
    groups_df = find_near_duplicate_groups(
        make_raw_df(spark, [trip("2026-01-04 23:59"), trip("2026-01-05 00:00"), trip()])
    )
    assert collect_sorted(groups_df, "group_size", "is_leader") == [
        (2, False),
        (2, True),
    ]


def test_dense_cluster_of_100k_near_duplicates_forms_one_group(spark):
    dense_df = (
        make_raw_df(spark, [trip()])
        .withColumn("n", explode(sequence(lit(1), lit(100_000))))
        .withColumn(PICKUP, expr(f"{PICKUP} + n % 300 * INTERVAL 1 SECOND"))
        .withColumn(DROPOFF, expr(f"{DROPOFF} + n DIV 300 * INTERVAL 1 SECOND"))
    )
    groups_df = find_near_duplicate_groups(dense_df)
    assert collect_sorted(
        groups_df, "count(*)", "min(group_size)", "count_if(is_leader)"
    ) == [(100_000, 100_000, 1)]
