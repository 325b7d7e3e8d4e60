"""Tests for the rewrite scope and idempotency of jobs that update tables in place."""

from datetime import date

import pytest

from flagfall.plans import (
    compaction,
    full_run,
    gate,
    gold,
    replay,
    resends,
    silver,
    zone_history,
)
from flagfall.plans.lake import Lake
from flagfall.plans.run import Run
from flagfall.sources.files import Location
from flagfall.sources.table import Table
from flagfall.sources.workspace import create_small_df
from flagfall.trips import FILE_MONTH, SOURCE_FILE, monthly_file
from flagfall.zones import LINE_SCHEMA
from tests.builders import (
    APRIL,
    FEBRUARY,
    FIRST_RUN,
    JANUARY,
    LOOKUP_HEADER,
    MARCH,
    SECOND_RUN,
    make_bronze_df,
    list_data_files,
    write_landing_trips,
    write_landing_lookup,
    trip,
    collect_sorted,
)

MAY_FILE = monthly_file("2026-05")


def make_trip(vendor_id, file, **overrides):
    """Build a trip on the default date, using the vendor ID to distinguish it from other trips."""
    return trip(vendorid=vendor_id, file=file, **overrides)


def test_recompute_moves_trips_between_months_and_rewrites_only_affected_partitions(
    spark, lake
):
    unchanged_trips = [
        make_trip(1, JANUARY),
        make_trip(2, MARCH),
        make_trip(3, APRIL),
        make_trip(4, MAY_FILE),
    ]
    silver.write_valid(
        lake,
        make_bronze_df(
            spark, [*unchanged_trips, make_trip(2, FEBRUARY), make_trip(9, FEBRUARY)]
        ),
        FIRST_RUN,
    )
    unaffected_files = {
        month: list_data_files(lake.silver_valid.partition(month).path)
        for month in ("2026-01", "2026-05")
    }

    lake.bronze_trips.replace(
        make_bronze_df(
            spark, [*unchanged_trips, make_trip(1, FEBRUARY), make_trip(3, FEBRUARY)]
        )
    )
    affected_dates = resends.get_affected_dates(lake, [FEBRUARY])
    clean_df = resends.get_clean_trips_for_dates(lake, affected_dates)
    assert resends.recompute_silver(
        lake, clean_df, affected_dates, [FEBRUARY], SECOND_RUN
    ) == ["2026-02", "2026-03", "2026-04"]
    trip_sources = collect_sorted(lake.silver_valid.read(), "vendorid", SOURCE_FILE)
    assert trip_sources == [(1, JANUARY), (2, MARCH), (3, FEBRUARY), (4, MAY_FILE)]
    assert {
        month: list_data_files(lake.silver_valid.partition(month).path)
        for month in unaffected_files
    } == unaffected_files


def test_upsert_deletes_no_rows_and_is_idempotent(spark, lake):
    existing_trips = [
        make_trip(1, JANUARY),
        make_trip(2, FEBRUARY),
        make_trip(3, FEBRUARY),
    ]
    silver.write_valid(lake, make_bronze_df(spark, existing_trips), FIRST_RUN)
    changes = [
        make_trip(1, MARCH, tip_amount=None),
        make_trip(2, MARCH),
        make_trip(4, MARCH),
        make_trip(4, APRIL),
        make_trip(5, MAY_FILE, seconds=0),
    ]
    changes_df = make_bronze_df(spark, changes)

    merged_df = resends.upsert_silver(lake, changes_df, SECOND_RUN)
    assert collect_sorted(
        merged_df, "vendorid", FILE_MONTH, "tip_amount", resends.MERGE_ACTION
    ) == [
        (1, "2026-03", None, "UPDATED"),
        (2, "2026-02", 2.0, "UNCHANGED"),
        (3, "2026-02", 2.0, "UNCHANGED"),
        (4, "2026-03", 2.0, "INSERTED"),
    ]
    files_before = list_data_files(lake.silver_valid.path)
    resends.upsert_silver(lake, changes_df, SECOND_RUN)
    assert list_data_files(lake.silver_valid.path) == files_before

    next_merged_df = resends.upsert_silver(
        lake,
        make_bronze_df(spark, [make_trip(6, MARCH)]),
        Run.resume("20260403T000000Z"),
    )
    assert collect_sorted(
        next_merged_df.filter(f"{resends.MERGE_ACTION} != 'UNCHANGED'"), "vendorid"
    ) == [(6,)]


def test_refresh_quarantine_removes_stale_error_codes(spark, lake):
    old_trips = [
        make_trip(1, JANUARY, seconds=0),
        make_trip(2, FEBRUARY, trip_distance=-1.0),
    ]
    silver.write_quarantine(lake, make_bronze_df(spark, old_trips), FIRST_RUN)
    new_trips = [old_trips[0], make_trip(2, FEBRUARY, total_amount=None)]
    lake.bronze_trips.replace(make_bronze_df(spark, new_trips))
    counts_before_df = resends.count_quarantine_errors(lake, "rows_before")
    resends.refresh_quarantine(lake, [FEBRUARY], SECOND_RUN)
    counts_df = counts_before_df.join(
        resends.count_quarantine_errors(lake, "rows_after"), "error_type"
    )
    assert collect_sorted(counts_df.filter("rows_before + rows_after > 0")) == [
        ("INVALID_TRIP_DURATION", 1, 1),
        ("NEGATIVE_TRIP_DISTANCE", 1, 0),
        ("NULL_TOTAL_AMOUNT", 0, 1),
    ]


def test_replay_is_idempotent_when_interrupted_after_silver_write(
    spark, lake, monkeypatch
):
    negative_distance_trips = [
        make_trip(n, file, trip_distance=-2.0)
        for n, file in [(1, JANUARY), (2, FEBRUARY), (2, MARCH)]
    ]
    bronze_df = make_bronze_df(
        spark,
        [
            make_trip(1, APRIL),
            *negative_distance_trips,
            make_trip(3, MARCH, trip_distance=-2.0, seconds=0),
        ],
    )
    silver.write_valid(lake, bronze_df, FIRST_RUN)
    silver.write_quarantine(lake, bronze_df, FIRST_RUN)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "rewrite_partitions", raise_interrupted)
        replay.replay_quarantine(lake, SECOND_RUN)
    replay.replay_quarantine(lake, SECOND_RUN)
    assert collect_sorted(lake.silver_valid.read(), "vendorid", SOURCE_FILE) == [
        (1, APRIL),
        (2, FEBRUARY),
    ]
    quarantined_rows = collect_sorted(
        lake.silver_quarantine.read(), "vendorid", "trip_distance", "_dq_errors"
    )
    assert quarantined_rows == [(3, 2.0, ["INVALID_TRIP_DURATION"])]

    files_before = list_data_files(lake.root.path)
    assert collect_sorted(replay.replay_quarantine(lake, SECOND_RUN)) == [
        (MARCH, 1, 0, 0, 1, 0)
    ]
    assert list_data_files(lake.root.path) == files_before


def test_apply_resend_matches_full_rebuild_and_skips_unaffected_dates(
    spark, landing, inbox, lake, tmp_path
):
    months = ["2026-01", "2026-02"]
    write_landing_lookup(inbox, "1,North,Harbor,outer")
    write_landing_trips(
        inbox,
        [
            trip("2026-01-05"),
            trip("2026-01-09"),
            trip("2026-02-02", file=FEBRUARY),
            trip(None, file=FEBRUARY),
        ],
    )
    full_run.run_all(landing, lake, months, FIRST_RUN)
    resends.build_daily_revenue(lake, lake.silver_valid.read())
    unaffected_files = list_data_files(lake.daily_revenue.partition("2026-01-05").path)

    write_landing_trips(
        inbox,
        [
            trip("2026-01-09", file=FEBRUARY),
            trip("2026-01-09 12:00", file=FEBRUARY, total_amount=30.0),
        ],
    )
    resends.apply_resend(landing, lake, ["2026-02"], SECOND_RUN)
    rebuilt_lake = Lake.at(spark, str(tmp_path / "rebuilt"))
    full_run.run_all(landing, rebuilt_lake, months, SECOND_RUN)

    def collect_results(source_lake):
        metrics_df = source_lake.quality_audit.read().filter(
            f"quality_run_id = '{SECOND_RUN.id}'"
        )
        return collect_sorted(
            gold.union_reports(gold.read_reports(source_lake))
        ), collect_sorted(metrics_df)

    assert collect_results(lake) == collect_results(rebuilt_lake)
    daily_revenue = collect_sorted(
        lake.daily_revenue.read(), "trip_date", "total_revenue"
    )
    assert daily_revenue == [(date(2026, 1, 5), 12.0), (date(2026, 1, 9), 42.0)]
    assert (
        list_data_files(lake.daily_revenue.partition("2026-01-05").path)
        == unaffected_files
    )


def test_gate_publishes_file_at_threshold_and_excludes_held_file_from_deduplication(
    spark, lake
):
    held_trips = [
        *(make_trip(n, JANUARY) for n in range(18)),
        make_trip(99, JANUARY, seconds=0),
    ]
    at_threshold_trips = [
        *(make_trip(n, FEBRUARY) for n in range(19)),
        make_trip(99, FEBRUARY, seconds=0),
    ]
    decisions_df = gate.publish_with_gate(
        lake, make_bronze_df(spark, held_trips + at_threshold_trips), FIRST_RUN
    )
    assert collect_sorted(decisions_df, "status", "published_trips") == [
        ("HELD", 0),
        ("PUBLISHED", 19),
    ]
    assert collect_sorted(lake.gate_decisions.read(), SOURCE_FILE, "status") == [
        (JANUARY, "HELD"),
        (FEBRUARY, "PUBLISHED"),
    ]


def test_merge_editions_is_order_independent_and_idempotent(spark, lake):
    snapshots_by_day = {
        1: ["7,North,Harbor,outer"],
        2: ["7,North,Harbor,outer"],
        3: [],
        4: ["7,North,Harbor,outer"],
    }
    for days in ([4, 1], [3, 2], [1]):
        lines = [
            (date(2026, 1, d), n, text)
            for d in days
            for n, text in enumerate([LOOKUP_HEADER, *snapshots_by_day[d]], 1)
        ]
        history_df = zone_history.merge_editions(
            lake, create_small_df(spark, lines, LINE_SCHEMA)
        )
    validity_periods = collect_sorted(
        history_df, "valid_from", "valid_to", "is_current"
    )
    assert validity_periods == [
        (date(2026, 1, 1), date(2026, 1, 3), False),
        (date(2026, 1, 4), None, True),
    ]


def test_compaction_reaches_target_file_size_and_preserves_rows_and_source_files(
    spark, tmp_path
):
    source, target = (
        Table(Location(spark, str(tmp_path / name)), {"part": "int"})
        for name in ("old", "new")
    )
    columns = [
        "xxhash64(id DIV 2) AS noise",
        "1D AS total_amount",
        "if(id < 3000, NULL, 1) AS part",
    ]
    source.replace(spark.range(40_000, numPartitions=40).selectExpr(*columns))
    source_files = list_data_files(source.path)
    target_file_bytes = 60_000

    report_df = compaction.with_control_totals(
        compaction.compact(source, target, target_file_bytes), target
    )
    large, small = report_df.orderBy("row_count", ascending=False).collect()
    assert (large.part, large.row_count, large.distinct_rows, large.files_before) == (
        1,
        37_000,
        18_500,
        37,
    )
    assert (
        target_file_bytes / 2
        <= large.bytes_after / large.files_after
        <= target_file_bytes * 1.5
    )
    assert (
        small.part,
        small.total_amount_sum,
        small.files_before,
        small.files_after,
    ) == (None, 3000, 3, 1)
    assert list_data_files(source.path) == source_files
    with pytest.raises(FileExistsError):
        compaction.compact(source, target)
