"""Tests for incremental lake updates: what they read and rewrite, and how they interact with the quality gate."""

import re
from datetime import date

import pytest

from flagfall.plans import bronze, full_run, gate, gold, resends, silver, upkeep
from flagfall.plans.date_index import merge_date_ranges
from flagfall.plans.run import Run
from flagfall.quality.integrity import check_lake_integrity
from flagfall.trips import PICKUP, SOURCE_FILE, monthly_file
from flagfall.zones import InvalidLookupError
from tests.builders import (
    FEBRUARY,
    FIRST_RUN,
    JANUARY,
    SECOND_RUN,
    list_data_files,
    write_landing_trips,
    write_landing_lookup,
    trip,
    collect_sorted,
)

JUNE = monthly_file("2026-06")
JULY = monthly_file("2026-07")


def test_merge_date_ranges_merges_consecutive_dates_and_respects_limit():
    days = [date(2026, 1, day) for day in (1, 2, 3, 5, 20, 21)]
    assert merge_date_ranges(days) == [
        (days[0], days[2]),
        (days[3], days[3]),
        (days[4], days[5]),
    ]
    assert merge_date_ranges(days, most=2) == [(days[0], days[3]), (days[4], days[5])]
    assert merge_date_ranges([]) == []


def test_incremental_update_reads_and_rewrites_only_affected_partitions(
    landing, inbox, lake, capsys
):
    months = [f"2026-{month:02}" for month in range(1, 13)]
    baseline_trips = [
        trip(f"{month}-10", seconds, monthly_file(month))
        for month in months
        for seconds in (600, 0)
    ]
    write_landing_trips(
        inbox,
        [*baseline_trips, trip("2026-06-30", file=JUNE), trip("2026-06-30", file=JULY)],
    )
    write_landing_lookup(inbox, "1,North,Harbor,outer")
    assert len(upkeep.update_lake(landing, lake, FIRST_RUN)) == 13
    files_before = list_data_files(lake.root.path)
    assert (
        upkeep.update_lake(landing, lake, SECOND_RUN),
        list_data_files(lake.root.path),
    ) == ([], files_before)

    write_landing_trips(inbox, [trip("2026-06-11", file=JUNE, total_amount=30.0)])
    assert upkeep.update_lake(landing, lake, SECOND_RUN) == [JUNE]
    changed_dirs = {
        file.parent.name
        for file in files_before ^ list_data_files(lake.root.path)
        if "state" not in file.parts
    }
    assert {name.partition("=")[2] for name in changed_dirs if "=" in name} == {
        *("2026-06", "2026-07"),
        *("2026-06-10", "2026-06-11", "2026-06-30"),
    }
    assert collect_sorted(
        check_lake_integrity(lake), "bool_and(consistent)", "sum(stored_rows)"
    ) == [(True, 13 + 11 + 13)]
    source_attributions = [
        collect_sorted(table.read(), PICKUP, SOURCE_FILE)
        for table in (lake.silver_by_date, lake.silver_valid)
    ]
    assert source_attributions[0] == source_attributions[1]
    assert collect_sorted(lake.revenue_by_pickup_zone.read(), "total_revenue") == [
        (12 * 12 + 30,)
    ]

    clean_trips_df = resends.get_clean_trips_for_dates(lake, [date(2026, 6, 30)])
    assert {
        re.search(r"=(\d+-\d+)/", file)[1] for file in clean_trips_df.inputFiles()
    } == {"2026-07"}
    clean_trips_df.explain("formatted")
    assert re.search(
        rf"PushedFilters: .*GreaterThanOrEqual\({PICKUP},2026-06-30",
        capsys.readouterr().out,
    )


def test_quality_gate_applies_to_resends_until_file_is_corrected(landing, inbox, lake):
    def resend_and_collect_metrics(month, run_id):
        metrics_df = resends.apply_resend(
            landing, lake, [month], Run.resume(run_id)
        ).filter("error_type IS NULL")
        return {
            name.partition("_")[0]: value
            for name, value in collect_sorted(metrics_df, "metric_name", "metric_value")
        }

    write_landing_trips(
        inbox,
        [
            trip(vendorid=1),
            trip(vendorid=2),
            trip(seconds=0),
            trip(vendorid=3, file=FEBRUARY),
        ],
    )
    write_landing_lookup(inbox, "1,North,Harbor,outer")
    full_run.run_all(landing, lake, landing.months(), FIRST_RUN)
    gate.publish_with_gate(lake, lake.bronze_trips.read(), FIRST_RUN)

    assert resend_and_collect_metrics("2026-02", SECOND_RUN.id) == dict(
        TOTAL=4, INVALID=1, VALID=1, HELD=2, DUPLICATES=0
    )
    assert collect_sorted(lake.silver_valid.read(), "vendorid") == [(3,)]
    write_landing_trips(inbox, [trip(vendorid=1), trip(vendorid=3)])
    assert resend_and_collect_metrics("2026-01", "20260403T000000Z") == dict(
        TOTAL=3, INVALID=0, VALID=2, DUPLICATES=1
    )
    assert collect_sorted(lake.silver_valid.read(), "vendorid", SOURCE_FILE) == [
        (1, JANUARY),
        (3, JANUARY),
    ]


def test_invalid_lookup_changes_no_tables_and_valid_lookup_rewrites_no_trips(
    landing, inbox, lake
):
    write_landing_trips(inbox, [trip()])
    write_landing_lookup(inbox, "1,North,Harbor,outer")
    full_run.run_all(landing, lake, landing.months(), FIRST_RUN)
    lake_files = list_data_files(lake.root.path)
    silver_files = list_data_files(lake.silver_valid.path)

    write_landing_lookup(inbox, "1,North,Harbor,outer", "1,North,Quay,outer")
    with pytest.raises(InvalidLookupError):
        upkeep.apply_lookup_update(landing, lake, SECOND_RUN)
    assert list_data_files(lake.root.path) == lake_files
    write_landing_lookup(inbox, "1,North,Quay,outer")
    upkeep.apply_lookup_update(landing, lake, SECOND_RUN)
    assert collect_sorted(
        gold.read_reports(lake)["revenue_by_pickup_zone"], "zone"
    ) == [("Quay",)]
    assert list_data_files(lake.silver_valid.path) == silver_files


def test_integrity_check_detects_duplicate_stale_and_missing_rows(landing, inbox, lake):
    write_landing_trips(inbox, [trip(), trip("2026-02-02", file=FEBRUARY)])
    bronze_df = bronze.load_trips(landing, lake, landing.months(), FIRST_RUN)
    resends.build_daily_revenue(lake, silver.write_valid(lake, bronze_df, FIRST_RUN))
    lake.silver_valid.append(resends.read_rows_for_files(lake.silver_valid, [JANUARY]))
    write_landing_trips(inbox, [trip("2026-02-02", file=FEBRUARY, seconds=0)])
    bronze.load_trips(landing, lake, ["2026-02"], SECOND_RUN)
    assert collect_sorted(check_lake_integrity(lake)) == [
        ("daily_revenue", "2026-01-05", 1, 1, 0, 0, True),
        ("daily_revenue", "2026-02-02", 1, 0, 0, 1, False),
        ("silver_quarantine", "INVALID_TRIP_DURATION", 0, 1, 1, 0, False),
        ("silver_valid", JANUARY, 2, 1, 0, 1, False),
        ("silver_valid", FEBRUARY, 1, 0, 0, 1, False),
    ]
