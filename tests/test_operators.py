import operator
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id
from pyspark.sql.types import StructType

from flagfall.operators import bloom, dedup, joins, running
from flagfall.operators.components import connected_components
from flagfall.operators.intervals import merge_intervals
from flagfall.operators.rules import ValidationRules, is_first_error, explode_errors
from flagfall.operators.schema import conform_to_schema
from flagfall.sources.workspace import create_small_df
from tests.builders import INFINITY, NAN, collect_sorted

RULES = ValidationRules(
    {"MISSING": "x IS NULL", "NEGATIVE": "x < 0", "ODD": "x % 2 != 0"}
)


def test_rules_tag_all_errors_in_order_and_null_fails_only_null_check(spark):
    df = create_small_df(spark, [(2,), (-3,), (None,)], "x INT")
    assert collect_sorted(RULES.tag(df)) == [
        (-3, ["NEGATIVE", "ODD"]),
        (2, []),
        (None, ["MISSING"]),
    ]
    assert collect_sorted(RULES.valid(df)) == [(2,)]
    errors_df = explode_errors(RULES.rejected(df))
    assert collect_sorted(errors_df, "x", "error_type") == [
        (-3, "NEGATIVE"),
        (-3, "ODD"),
        (None, "MISSING"),
    ]
    assert collect_sorted(errors_df.filter(is_first_error()), "x") == [(-3,), (None,)]


def test_rules_can_be_added_and_removed():
    assert RULES.plus({"HUGE": "x > 99"}).without("ODD").codes == [
        "MISSING",
        "NEGATIVE",
        "HUGE",
    ]
    with pytest.raises(ValueError):
        RULES.plus({"A,B": "true"})


def test_deduplicate_keeps_same_row_regardless_of_input_order(spark):
    rows = [
        (None, "b", 1, "x"),
        (None, "a", 9, "z"),
        (None, "a", 9, "y"),
        (None, None, 0, "w"),
        (1, "c", 5, "v"),
    ]
    for input_rows in (rows, rows[::-1]):
        df = create_small_df(
            spark, input_rows, "Key INT, file STRING, fare INT, flag STRING"
        )
        deduped_df = dedup.deduplicate(
            df.selectExpr("*", "map(flag, fare) AS notes"),
            ["key", "absent"],
            prefer=["file"],
        )
        assert collect_sorted(deduped_df) == [
            (1, "c", 5, "v", {"v": 5}),
            (None, "a", 9, "y", {"y": 9}),
        ]


def test_deduplicate_raises_when_all_key_columns_are_missing(spark):
    with pytest.raises(ValueError, match="None of the key columns"):
        dedup.deduplicate(spark.range(3), ["absent"])


def test_duplicate_candidates_match_on_signed_zeros_nans_and_nulls(spark):
    values = [0.0, -0.0, NAN, -NAN, None, None, 1.0, 2.0]
    df = create_small_df(spark, list(enumerate(values)), "n INT, x DOUBLE")
    candidates_df = dedup.find_duplicate_candidates(df, ["x"], regardless=col("x") == 2)
    assert [n for (n,) in collect_sorted(candidates_df, "n")] == [0, 1, 2, 3, 4, 5, 7]


@pytest.mark.parametrize("max_values", [1, 100])
def test_filter_by_lookup_gives_same_result_above_and_below_collect_threshold(
    spark, max_values
):
    df = create_small_df(spark, [(1,), (1,), (2,), (3,), (None,)], "x INT")
    lookup_df = create_small_df(spark, [(1,), (3,), (3,), (None,)], "x INT")
    assert collect_sorted(joins.filter_by_lookup(df, lookup_df, "x", max_values)) == [
        (1,),
        (1,),
        (3,),
        (None,),
    ]


@pytest.mark.parametrize("rows_per_slice", [30, 1000])
@pytest.mark.parametrize(("combine", "plainly"), [(F.sum, operator.add), (F.min, min)])
def test_running_totals_match_with_and_without_slicing(
    spark, combine, plainly, rows_per_slice
):
    rng = random.Random(2)
    sort_keys = [-INFINITY, *map(float, range(150)), INFINITY, NAN]
    groups = [
        [
            (key, n, sort_key, rng.randrange(-n - 1, 99))
            for n, sort_key in enumerate(sort_keys)
        ]
        for key in ("a", None)
    ]
    df = create_small_df(
        spark, groups[0] + groups[1], "key STRING, n INT, place DOUBLE, value BIGINT"
    )
    totals_df = running.with_running_total(
        df, ["key"], "place", "value", combine, rows_per_slice
    )
    expected = []
    for group in groups:
        cumulative = list(accumulate((value for *_, value in group), plainly))
        expected += [(key, n, cumulative[n], cumulative[-1]) for key, n, *_ in group]
    assert collect_sorted(totals_df, "key", "n", "so_far", "overall") == expected


def test_running_total_distributes_skewed_group_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(60_000).selectExpr(
        "1 AS key", "if(id < 50000, id, id * id * id) AS place", "1L AS value"
    )
    totals_df = running.with_running_total(
        df, ["key"], "place", "value", rows_per_slice=1000
    )
    partition_counts_df = (
        totals_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("so_far").alias("rows"))
    )
    assert collect_sorted(partition_counts_df, "sum(rows)", "max(rows) < 20000") == [
        (60_000, True)
    ]


def test_order_statistics_match_python_sort(spark):
    rng, groups = random.Random(3), defaultdict(list)
    for _ in range(900):
        groups[rng.choice([1, 1, 1, 2, None])].append(
            rng.choice([5.0, 1e-300, INFINITY, rng.lognormvariate(2, 1)])
        )
    groups[3] = [7.0]
    df = create_small_df(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key INT, x DOUBLE",
    )
    rank_exprs = {
        "least": "1",
        "median": "(group_size + 1) DIV 2",
        "upper": "(2 * group_size + 2) DIV 3",
    }
    stats_by_key = {
        key: stats
        for key, *stats in running.get_values_at_ranks(
            df, ["key"], "x", rank_exprs
        ).collect()
    }
    for key, values in groups.items():
        n, sorted_values = len(values), sorted(values)
        assert stats_by_key[key] == [
            n,
            sorted_values[0],
            sorted_values[(n - 1) // 2],
            sorted_values[(2 * n - 1) // 3],
        ]


def test_connected_components_labels_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(20, 50)),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
        (9, 9),
    ]
    labels = dict(
        connected_components(
            create_small_df(spark, edges, "a BIGINT, b BIGINT")
        ).collect()
    )
    assert labels == dict.fromkeys(chain, 100) | dict.fromkeys(
        range(20, 51), 20
    ) | dict.fromkeys([1, 2, 3], 1)


def test_intervals_merge_when_nested_or_exactly_max_gap_apart(spark):
    def to_timestamp(offset_seconds):
        return datetime(2026, 1, 1) + timedelta(seconds=offset_seconds)

    rows = [
        (1, to_timestamp(start), to_timestamp(end))
        for start, end in [(0, 100), (5, 6), (110, 111), (122, 130)]
    ]
    df = create_small_df(
        spark, rows, "key INT, start TIMESTAMP_NTZ, stop TIMESTAMP_NTZ"
    )
    merged_df = merge_intervals(df, ["key"], "start", "stop", 10, [count("*")])
    assert collect_sorted(merged_df) == [
        (1, to_timestamp(0), to_timestamp(111), 3),
        (1, to_timestamp(122), to_timestamp(130), 1),
    ]


def test_bloom_filter_has_no_false_negatives_and_distinguishes_null_positions(spark):
    keys_df = spark.range(20_000).selectExpr("id AS a", "CAST(NULL AS BIGINT) AS b")
    bloom_filter = bloom.build_bloom_filter(keys_df, ["a", "b"])

    def count_hits(df):
        return (
            bloom.probe_bloom_filter(df, bloom_filter, ["a", "b"], "hit")
            .filter("hit")
            .count()
        )

    assert count_hits(keys_df) == 20_000
    assert count_hits(keys_df.selectExpr("b AS a", "a AS b")) < 100


def test_conform_to_schema_matches_by_name_and_keeps_extra_columns(spark):
    df = create_small_df(
        spark,
        [("kept", 2.5, 1), ("kept", 3.0, 2)],
        "note STRING, Seats DOUBLE, CODE INT",
    )
    conformed_df = conform_to_schema(
        df, StructType.fromDDL("code BIGINT, seats BIGINT, fee DOUBLE")
    )
    assert conformed_df.dtypes == [
        ("code", "bigint"),
        ("seats", "bigint"),
        ("fee", "double"),
        ("note", "string"),
    ]
    assert collect_sorted(conformed_df) == [
        (1, None, None, "kept"),
        (2, 3, None, "kept"),
    ]
