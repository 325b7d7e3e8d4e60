"""Tests for physical plan properties that determine how the jobs scale but are not visible in their results."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from flagfall.analytics import queries as analytics
from flagfall.catalog import QUERIES
from flagfall.plans import bronze, reports, silver
from flagfall.sources import extract
from flagfall.sources.files import Location
from flagfall.streaming.seen import SeenKeyStore
from flagfall.trips import PICKUP, TRIP_KEY, get_trip_schema, deduplicate_trips
from tests.builders import FEBRUARY, FIRST_RUN, write_landing_trips, make_raw_df, trip

# The JVM interprets methods above this size instead of JIT-compiling them, which is several times slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def session_with(spark):
    def create_session(config_key, value):
        session = spark.newSession()
        session.conf.set(config_key, value)
        return session

    return create_session


def parse_operator_names(plan):
    """Return the operator names in a formatted plan, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def parse_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_bronze_and_quarantine_plans_have_no_shuffle(landing, inbox, plan_of):
    write_landing_trips(inbox, [trip(), trip(file=FEBRUARY)])
    bronze_df = bronze.to_bronze_trips(
        landing.read_trips(["2026-01", "2026-02"]), FIRST_RUN
    )
    assert "Exchange" not in plan_of(bronze_df) + plan_of(
        silver.build_quarantine_rows(bronze_df, FIRST_RUN)
    )
    assert "regexp_extract" not in plan_of(bronze_df)


def test_silver_drops_duplicates_before_shuffle_and_hashes_after(
    spark, sample, plan_of
):
    deduped_df = deduplicate_trips(
        bronze.to_bronze_trips(extract.valid_trips(spark, sample), FIRST_RUN)
    )
    plan = plan_of(silver.to_silver(deduped_df, FIRST_RUN))
    operators = parse_operator_names(plan)
    assert operators.count("Exchange") == 2 and operators.index(
        "WindowGroupLimit"
    ) < operators.index("Exchange")
    assert plan.rindex("Exchange") < plan.index("sha2")


@pytest.mark.parametrize(
    ("report", "columns", "reduction"),
    [
        (
            reports.revenue_by_pickup_zone,
            {"pulocationid", "total_amount"},
            "HashAggregate",
        ),
        (reports.top_expensive_trips, set(TRIP_KEY), "WindowGroupLimit"),
        (
            reports.borough_tips,
            {"dolocationid", "payment_type", "fare_amount", "tip_amount"},
            "HashAggregate",
        ),
    ],
)
def test_reports_prune_columns_and_reduce_before_shuffle_and_join(
    spark, sample, plan_of, report, columns, reduction
):
    plan = plan_of(report(extract.trips(spark, sample), extract.zones(spark, sample)))
    assert parse_scanned_columns(plan)[0] == columns
    operators = parse_operator_names(plan)
    assert (
        operators.index(reduction)
        < operators.index("Exchange")
        < operators.index("BroadcastHashJoin")
    )


def test_lookup_above_size_threshold_is_not_broadcast(session_with, sample, plan_of):
    spark = session_with("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "Broadcast" not in plan_of(QUERIES["enrich_trips_with_zones"](spark, sample))


def test_null_checks_are_pushed_down_to_file_scan(spark, sample, plan_of):
    [pushed_filters] = re.findall(
        r"PushedFilters: .*", plan_of(extract.clean_trips(spark, sample))
    )
    assert pushed_filters.count("IsNotNull") == 6


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ == analytics.__name__],
)
def test_analytics_queries_avoid_cartesian_joins_nested_loops_and_python_udfs(
    spark, sample, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", plan_of(QUERIES[name](spark, sample))
    )


@pytest.mark.parametrize(
    "name",
    [
        "tag_quality_errors",
        "record_hash",
        "plausibility_warnings",
        "trip_anomaly_scores",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(session_with, sample, plan_of, name):
    spark = session_with("spark.sql.adaptive.enabled", False)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(QUERIES[name](spark, sample), "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_pickup_date_filter_prunes_partitions(spark, lake, plan_of):
    silver.write_by_pickup_date(
        lake, make_raw_df(spark, [trip("2026-01-05"), trip("2026-01-06")])
    )
    filtered_df = lake.silver_by_date.read().where(
        col("pickup_date") == date(2026, 1, 5)
    )
    assert re.search(
        r"PartitionFilters: .*pickup_date#\d+ = 2026-01-05", plan_of(filtered_df)
    )


def test_streaming_deduplication_reads_only_batch_date_partitions(spark, tmp_path):
    key_store = SeenKeyStore(Location(spark, str(tmp_path)), get_trip_schema(PICKUP))
    key_store.add(make_raw_df(spark, [trip("2026-01-05")]).select(PICKUP), 0)
    batch_dates = key_store.add(
        make_raw_df(spark, [trip("2026-01-06")]).select(PICKUP), 1
    )
    assert [
        "_date=2026-01-06" in file for file in key_store.read(batch_dates).inputFiles()
    ] == [True]
