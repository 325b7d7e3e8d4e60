"""Tests for how many rows the lake jobs sort, shuffle and hash, which is not visible in their results."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flagfall.catalog import QUERIES
from flagfall.operators import dedup
from flagfall.operators.sieve import BloomFilter
from flagfall.plans import compaction, full_run, gate, resends, silver, upkeep
from flagfall.quality.integrity import check_lake_integrity
from flagfall.sources import workspace
from flagfall.sources.table import Table
from flagfall.sources.workspace import materialize, create_small_df
from flagfall.sources.writing import (
    MAX_OPEN_FILES,
    OPEN_FILES_SETTING,
    write_partitioned,
)
from flagfall.trips import FILE_MONTH, PICKUP, SOURCE_FILE
from tests.builders import (
    FEBRUARY,
    FIRST_RUN,
    MARCH,
    NAN,
    SECOND_RUN,
    make_bronze_df,
    list_data_files,
    write_landing_trips,
    write_landing_lookup,
    trip,
    collect_sorted,
)


def test_update_shuffles_and_hashes_trips_once_for_both_silver_tables(
    landing, inbox, lake, partitioned_writes
):
    write_landing_trips(
        inbox, [trip(), trip(file=FEBRUARY), trip("2026-02-05", file=FEBRUARY)]
    )
    write_landing_lookup(inbox, "1,North,Harbor,outer")
    upkeep.update_lake(landing, lake, FIRST_RUN)
    by_date_plan, by_month_plan = (
        write.plan for write in partitioned_writes if "silver/trips" in write.path
    )
    assert "hashpartitioning" in by_date_plan and "sha2" in by_date_plan
    assert "hashpartitioning" not in by_month_plan and "sha2" not in by_month_plan
    silver_df = lake.silver_valid.read()
    assert silver_df.count() == 2 and collect_sorted(silver_df) == collect_sorted(
        lake.silver_by_date.read(), *silver_df.columns
    )


def test_write_handles_more_partitions_than_max_open_files_and_restores_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    num_partitions = MAX_OPEN_FILES + 3
    df = session.range(0, 3 * num_partitions, numPartitions=1).selectExpr(
        "id", f"int(id % {num_partitions}) AS part"
    )
    write_partitioned(df, str(tmp_path / "many"), ["part"], "append")
    assert collect_sorted(
        session.read.parquet(str(tmp_path / "many"))
    ) == collect_sorted(df)
    assert session.conf.get(OPEN_FILES_SETTING, None) is None

    session.conf.set(OPEN_FILES_SETTING, 2)
    write_partitioned(df.limit(3), str(tmp_path / "few"), ["part"], "append")
    assert session.conf.get(OPEN_FILES_SETTING) == "2"


def test_bloom_filter_matches_keys_using_group_by_equality(spark):
    keys = [None, None, NAN, -NAN, 0.0, -0.0, 1.0, 2.0]
    df = create_small_df(spark, list(enumerate(keys)), "n INT, key DOUBLE")
    for bloom_filter in (
        BloomFilter.of_repeats(df, ["key"]),
        BloomFilter.of_keys(df.filter("n IN (0, 2, 4)"), ["key"]),
    ):
        assert [
            sorted(row.n for row in split_df.collect())
            for split_df in bloom_filter.split(df)
        ] == [[0, 1, 2, 3, 4, 5], [6, 7]]


def test_upsert_rewrites_partition_without_shuffling_unchanged_trips(
    spark, lake, monkeypatch
):
    silver.write_valid(
        lake, make_bronze_df(spark, [trip(vendorid=n) for n in range(50)]), FIRST_RUN
    )
    original_clustered = silver.clustered
    shuffled_counts = []
    monkeypatch.setattr(
        silver,
        "clustered",
        lambda df: shuffled_counts.append(df.count()) or original_clustered(df),
    )
    updates_df = make_bronze_df(
        spark, [trip(vendorid=1, tip_amount=3.0), trip(vendorid=2), trip(vendorid=None)]
    )
    action_counts_df = (
        resends.upsert_silver(lake, updates_df, SECOND_RUN)
        .groupBy(resends.MERGE_ACTION)
        .count()
    )
    assert collect_sorted(action_counts_df) == [
        ("INSERTED", 1),
        ("UNCHANGED", 49),
        ("UPDATED", 1),
    ]
    assert shuffled_counts == [2]


def test_silver_record_hash_compresses_below_its_hex_length(spark, lake):
    silver.write_valid(
        lake, make_bronze_df(spark, [trip(vendorid=n) for n in range(1000)]), FIRST_RUN
    )
    [file] = list_data_files(lake.silver_valid.path)
    metadata = pq.read_metadata(file)
    hash_column = metadata.row_group(0).column(
        metadata.schema.names.index(silver.RECORD_HASH)
    )
    assert hash_column.total_compressed_size < 40 * metadata.num_rows


@pytest.mark.parametrize(
    "name",
    [
        "silver_file_audit",
        "gold_layer",
        "quarantine_replay",
        "surviving_rows",
        "silver_layer",
    ],
)
def test_deduplication_sorts_only_duplicate_trips(spark, awkward, monkeypatch, name):
    original_first_per_group = dedup.first_per_group
    group_sizes = set()

    def spy_first_per_group(df, key, order):
        group_sizes.update(
            row["count"] for row in df.groupBy(*key).count().select("count").collect()
        )
        return original_first_per_group(df, key, order)

    monkeypatch.setattr(dedup, "first_per_group", spy_first_per_group)
    QUERIES[name](spark, awkward)
    assert min(group_sizes) > 1


def test_distinct_count_groups_only_duplicate_rows(spark, lake, monkeypatch):
    duplicates = [trip(vendorid=None, trip_distance=NAN)] * 3
    bronze_df = lake.bronze_trips.replace(
        make_bronze_df(spark, [*duplicates, *(trip(vendorid=n) for n in range(20))])
    )
    original_group_by = type(bronze_df).groupBy
    grouped_row_counts = []

    def spy_group_by(df, *columns):
        if len(columns) == len(bronze_df.columns):
            grouped_row_counts.append(df.count())
        return original_group_by(df, *columns)

    monkeypatch.setattr(type(bronze_df), "groupBy", spy_group_by)
    totals_df = compaction.with_control_totals(
        create_small_df(spark, [("2026-01",)], f"{FILE_MONTH} STRING"),
        lake.bronze_trips,
    )
    assert collect_sorted(
        totals_df, "row_count", "distinct_rows", "total_amount_sum"
    ) == [(23, 21, 23 * 12.0)]
    assert grouped_row_counts == [3]


def get_shuffle_keys(df):
    return " ".join(
        re.findall(
            r"hashpartitioning\(.*", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def test_recompute_detects_changed_month_with_same_row_count_without_shuffling_trips(
    spark, lake, monkeypatch
):
    march_trips = [trip(vendorid=1, file=MARCH), trip(vendorid=2, file=MARCH)]
    silver.write_valid(
        lake,
        make_bronze_df(spark, [*march_trips, trip(vendorid=1, file=FEBRUARY)]),
        FIRST_RUN,
    )
    lake.bronze_trips.replace(
        make_bronze_df(spark, [*march_trips, trip(vendorid=2, file=FEBRUARY)])
    )
    affected_dates = resends.get_affected_dates(lake, [FEBRUARY])
    clean_df = materialize(resends.get_clean_trips_for_dates(lake, affected_dates))
    original_partitions_of = Table.partitions_of
    shuffle_keys = []

    def spy_partitions_of(table, df):
        shuffle_keys.append(get_shuffle_keys(df))
        return original_partitions_of(table, df)

    monkeypatch.setattr(Table, "partitions_of", spy_partitions_of)
    assert resends.recompute_silver(
        lake, clean_df, affected_dates, [FEBRUARY], SECOND_RUN
    ) == ["2026-02", "2026-03"]
    assert collect_sorted(lake.silver_valid.read(), "vendorid", SOURCE_FILE) == [
        (1, MARCH),
        (2, FEBRUARY),
    ]
    assert shuffle_keys and PICKUP not in " ".join(shuffle_keys)


@pytest.fixture
def shared_folder(tmp_path, monkeypatch) -> Path:
    monkeypatch.setattr(
        workspace, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    return tmp_path / "shared"


def read_scratch_columns(shared_folder):
    return {
        name
        for file in shared_folder.glob("flagfall-step-*/*.parquet")
        for name in pq.read_schema(file).names
    }


def test_month_recompute_does_not_materialize_trips_to_scratch(
    spark, awkward, shared_folder
):
    QUERIES["silver_month_recompute"](spark, awkward)
    columns = read_scratch_columns(shared_folder)
    assert columns and PICKUP not in columns


def test_resend_does_not_materialize_affected_trips_to_scratch(
    landing, inbox, lake, shared_folder
):
    write_landing_trips(
        inbox,
        [
            trip(vendorid=1, file=FEBRUARY),
            trip(vendorid=1, file=MARCH),
            trip(vendorid=2, file=MARCH),
        ],
    )
    write_landing_lookup(inbox, "1,North,Harbor,outer")
    full_run.run_all(landing, lake, ["2026-02", "2026-03"], FIRST_RUN)
    write_landing_trips(inbox, [trip(vendorid=2, file=FEBRUARY)])
    resends.apply_resend(landing, lake, ["2026-02"], SECOND_RUN)
    assert collect_sorted(lake.silver_valid.read(), "vendorid", SOURCE_FILE) == [
        (1, MARCH),
        (2, FEBRUARY),
    ]
    columns = read_scratch_columns(shared_folder)
    assert columns and PICKUP not in columns


def test_integrity_check_detects_null_swapped_between_columns_without_shuffling_trip_columns(
    spark, lake
):
    before_df = make_bronze_df(
        spark,
        [trip(fare_amount=None, tip_amount=2.0), trip(vendorid=2, tip_amount=0.0)],
    )
    after_df = make_bronze_df(
        spark,
        [trip(fare_amount=2.0, tip_amount=None), trip(vendorid=2, tip_amount=-0.0)],
    )
    silver.write_valid(lake, before_df, FIRST_RUN)
    lake.bronze_trips.replace(after_df)
    report_df = check_lake_integrity(lake)
    assert collect_sorted(
        report_df.filter("table_name = 'silver_valid'"), "missing_rows", "surplus_rows"
    ) == [(1, 1)]
    assert PICKUP not in get_shuffle_keys(report_df)


def test_quality_gate_sorts_only_duplicates_in_published_files(
    spark, lake, monkeypatch
):
    original_first_per_group = dedup.first_per_group
    sorted_rows = []

    def spy_first_per_group(df, key, order):
        sorted_rows.extend(collect_sorted(df, "vendorid", SOURCE_FILE))
        return original_first_per_group(df, key, order)

    monkeypatch.setattr(dedup, "first_per_group", spy_first_per_group)
    held_trips = [trip(vendorid=2), trip(seconds=0)]
    published_trips = [trip(vendorid=n, file=MARCH) for n in (1, 1, 2, 3)]
    decisions_df = gate.publish_with_gate(
        lake, make_bronze_df(spark, [*held_trips, *published_trips]), FIRST_RUN
    )
    assert collect_sorted(decisions_df, "status", "published_trips") == [
        ("HELD", 0),
        ("PUBLISHED", 3),
    ]
    assert sorted_rows == [(1, MARCH), (1, MARCH)]
