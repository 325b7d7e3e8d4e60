"""Tests for the bronze, silver and gold jobs on landing files: initial runs, reruns and interrupted runs."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flagfall.plans import bronze, full_run, gold, silver
from flagfall.plans.lake import Lake
from flagfall.plans.run import Run
from flagfall.sources.files import Location
from flagfall.sources.landing import LandingZone
from flagfall.trips import FILE_MONTH, PICKUP, QUALITY_RULES, SOURCE_FILE, monthly_file
from tests import worked_example as example
from tests.builders import (
    FEBRUARY,
    TRIP_ARROW_SCHEMA,
    FIRST_RUN,
    JANUARY,
    MARCH,
    NAN,
    SECOND_RUN,
    list_data_files,
    write_landing_trips,
    write_landing_lookup,
    trip,
    collect_sorted,
)


def collect_control_totals(lake):
    return {
        name: (row_count, total)
        for name, row_count, total in full_run.compute_control_totals(lake).collect()
    }


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    example.write_example_landing_files(str(base_dir / "landing"))
    lake = Lake.at(
        spark, str(base_dir / "lake"), top_expensive_trips=str(base_dir / "elsewhere")
    )
    full_run.run_all(
        LandingZone.at(spark, str(base_dir / "landing")),
        lake,
        example.MONTHS,
        FIRST_RUN,
    )
    return lake


@pytest.mark.parametrize("name", example.EXPECTED_REPORTS)
def test_report_is_single_file_with_expected_rows_in_order(built, name):
    [file] = list_data_files(built.table(name).path)
    assert [
        tuple(row.values()) for row in pq.read_table(file).to_pylist()
    ] == example.EXPECTED_REPORTS[name]


def test_control_totals_match_expected(built):
    assert collect_control_totals(built) == example.EXPECTED_CONTROL_TOTALS


def test_ingestion_audit_records_row_count_per_file(built):
    assert collect_sorted(built.ingestion_audit.read().drop("audited_at_utc")) == [
        (
            "green_taxi_trips",
            monthly_file("2024-01"),
            "2024-01",
            5,
            "bronze",
            FIRST_RUN.id,
        ),
        (
            "green_taxi_trips",
            monthly_file("2024-02"),
            "2024-02",
            5,
            "bronze",
            FIRST_RUN.id,
        ),
        (
            "green_taxi_trips",
            monthly_file("2024-03"),
            "2024-03",
            3,
            "bronze",
            FIRST_RUN.id,
        ),
        ("taxi_zone_lookup", "taxi_zone_lookup.csv", None, 5, "bronze", FIRST_RUN.id),
    ]


def test_quality_audit_counts_row_with_multiple_errors_once(built):
    metrics = dict(
        collect_sorted(
            built.quality_audit.read(), "nvl(error_type, metric_name)", "metric_value"
        )
    )
    error_counts = {
        code: 1 if code.startswith("NULL") else 2 for code in QUALITY_RULES.codes
    }
    assert metrics == error_counts | dict(
        TOTAL_RECORDS=13, VALID_RECORDS=7, INVALID_RECORDS=3, DUPLICATES_REMOVED=3
    )


def test_file_audit_reconciles_row_counts_per_file(built):
    assert collect_sorted(built.file_audit.read().drop("audited_at_utc")) == [
        (monthly_file("2024-01"), 5, 0, 4, 1, 0, FIRST_RUN.id),
        (monthly_file("2024-02"), 5, 0, 3, 2, 0, FIRST_RUN.id),
        (monthly_file("2024-03"), 3, 3, 0, 0, 0, FIRST_RUN.id),
    ]


def test_silver_files_are_sorted_by_pickup_time(built):
    pickups = [
        pq.ParquetFile(file).read()[PICKUP].to_pylist()
        for file in list_data_files(built.silver_valid.path)
    ]
    assert len(pickups) == 2 and all(times == sorted(times) for times in pickups)


def test_load_casts_to_table_schema_or_fails_before_writing(landing, inbox, lake):
    def override_field_type(name, data_type):
        return TRIP_ARROW_SCHEMA.set(
            TRIP_ARROW_SCHEMA.get_field_index(name), pa.field(name, data_type)
        )

    write_landing_trips(inbox, [trip()])
    write_landing_trips(
        inbox, [trip(file=FEBRUARY)], override_field_type("payment_type", pa.int32())
    )
    write_landing_trips(
        inbox,
        [trip(file=MARCH, passenger_count=1.5)],
        override_field_type("passenger_count", pa.float64()),
    )
    write_landing_lookup(inbox, "1,North,Harbor,outer")
    for month in ("2026-01", "2026-02"):
        bronze.load_trips(landing, lake, [month], FIRST_RUN)
    files_before = list_data_files(lake.root.path)
    with pytest.raises(ValueError, match="passenger_count is double, not bigint"):
        bronze.build_bronze(landing, lake, ["2026-03"], SECOND_RUN)
    assert list_data_files(lake.root.path) == files_before
    assert collect_sorted(lake.bronze_trips.read(), "payment_type") == [(1,), (1,)]


def test_lineage_columns_follow_source_columns(built):
    bronze_columns = [
        *example.TRIP_SCHEMA.names,
        SOURCE_FILE,
        "_dataset",
        "_ingestion_run_id",
        "_ingested_at_utc",
    ]
    quality_columns = [
        "_record_hash",
        "_dq_errors",
        "_quality_run_id",
        "_processed_at_utc",
    ]
    assert built.bronze_trips.read().columns == [*bronze_columns, FILE_MONTH]
    assert built.silver_valid.read().columns == [
        *bronze_columns,
        *quality_columns,
        FILE_MONTH,
    ]
    assert built.silver_quarantine.read().columns == [
        *bronze_columns,
        *quality_columns,
        "error_type",
        FILE_MONTH,
    ]


def test_resuming_after_failure_at_each_stage_matches_uninterrupted_run(
    landing, inbox, lake, monkeypatch
):
    example.write_example_landing_files(inbox)
    original_write_text = Location.write_text
    failed_markers = set()

    def fail_once_per_marker(marker, text=""):
        if marker.path not in failed_markers:
            failed_markers.add(marker.path)
            raise InterruptedError
        original_write_text(marker, text)

    monkeypatch.setattr(Location, "write_text", fail_once_per_marker)
    for _ in full_run.STAGES:
        with pytest.raises(InterruptedError):
            full_run.run_all(landing, lake, example.MONTHS, Run.resume(FIRST_RUN.id))
    full_run.run_all(landing, lake, example.MONTHS, Run.resume(FIRST_RUN.id))
    assert len(failed_markers) == len(full_run.STEPS)
    assert collect_control_totals(lake) == example.EXPECTED_CONTROL_TOTALS


def test_resumed_run_skips_completed_steps_and_new_run_only_adds_audit_rows(
    landing, inbox, lake
):
    example.write_example_landing_files(inbox)
    full_run.run_all(
        landing, lake, example.MONTHS, FIRST_RUN, stop_after="silver_valid"
    )
    assert not lake.silver_quarantine.exists()
    files_before = list_data_files(lake.root.path)
    full_run.run_all(landing, lake, example.MONTHS, FIRST_RUN)
    assert files_before < list_data_files(lake.root.path)

    full_run.run_all(landing, lake, example.MONTHS, SECOND_RUN)
    assert collect_control_totals(lake) == example.EXPECTED_CONTROL_TOTALS | {
        "ingestion_audit": (8, 36),
        "quality_audit": (26, 76),
    }


@pytest.mark.parametrize("job", [bronze.build_bronze, full_run.run_all])
def test_missing_input_fails_before_writing(landing, inbox, lake, job):
    write_landing_trips(inbox, [trip()])
    with pytest.raises(FileNotFoundError, match="taxi_zone_lookup"):
        job(landing, lake, ["2026-01"], FIRST_RUN)
    write_landing_lookup(inbox, "1,North,Harbor,outer")
    with pytest.raises(FileNotFoundError, match=FEBRUARY):
        job(landing, lake, ["2026-01", "2026-02"], FIRST_RUN)
    assert not lake.root.exists()


def test_month_reload_overwrites_only_its_partition_even_with_empty_file(
    landing, inbox, lake
):
    write_landing_trips(inbox, [trip(), trip(file=FEBRUARY)])
    bronze.load_months(landing, lake, ["2026-01", "2026-02"], FIRST_RUN)
    january_files = list_data_files(lake.bronze_trips.partition("2026-01").path)

    pq.write_table(TRIP_ARROW_SCHEMA.empty_table(), Path(inbox, FEBRUARY))
    bronze.load_months(landing, lake, ["2026-02"], SECOND_RUN)
    assert collect_sorted(
        lake.bronze_trips.read(), SOURCE_FILE, "_ingestion_run_id"
    ) == [(JANUARY, FIRST_RUN.id)]
    assert list_data_files(lake.bronze_trips.partition("2026-01").path) == january_files


def test_incremental_load_ingests_each_monthly_file_once(landing, inbox, lake):
    write_landing_trips(inbox, [trip(), trip(file="upload.parquet")])
    assert bronze.load_new_files(landing, lake, FIRST_RUN) == {
        JANUARY: "LOADED",
        "upload.parquet": "IGNORED",
    }
    files_before = list_data_files(lake.root.path)
    assert bronze.load_new_files(landing, lake, SECOND_RUN)[JANUARY] == "SKIPPED"
    assert list_data_files(lake.root.path) == files_before

    write_landing_trips(inbox, [trip(file=FEBRUARY)] * 2)
    assert bronze.load_new_files(landing, lake, SECOND_RUN)[FEBRUARY] == "LOADED"
    assert collect_sorted(bronze.build_month_inventory(lake, ["congestion_fee"])) == [
        ("2026-01", FIRST_RUN.id, 1, 12.0, 0, 1, 1),
        ("2026-02", SECOND_RUN.id, 2, 24.0, 0, 1, 2),
    ]
    assert collect_sorted(bronze.build_file_inventory(lake, [SECOND_RUN])) == [
        (FEBRUARY, 2, 1)
    ]


def test_new_column_propagates_to_silver_and_record_hash(landing, inbox, lake):
    write_landing_trips(inbox, [trip(total_amount=0.0)])
    bronze.load_months(landing, lake, ["2026-01"], FIRST_RUN)
    february_trips = [
        trip(file=FEBRUARY, total_amount=total, fee=fee)
        for total, fee in [(0.0, None), (0.0, 1.0), (9.0, 2.0)]
    ]
    write_landing_trips(
        inbox, february_trips, TRIP_ARROW_SCHEMA.append(pa.field("fee", pa.float64()))
    )
    bronze.load_months(landing, lake, ["2026-02"], SECOND_RUN)

    silver.build_silver(lake, SECOND_RUN)
    assert collect_sorted(lake.silver_valid.read(), "fee") == [(2.0,)]
    hash_counts_df = lake.silver_quarantine.read().groupBy("_record_hash").count()
    assert collect_sorted(hash_counts_df, "count") == [(1,), (2,)]


def test_all_rejected_gives_empty_reports_and_all_valid_gives_empty_quarantine(
    landing, inbox, lake
):
    write_landing_trips(inbox, [trip(total_amount=NAN)])
    write_landing_lookup(inbox, "1,North,Harbor,outer")
    full_run.run_all(
        landing,
        lake,
        ["2026-01"],
        FIRST_RUN,
        rules=QUALITY_RULES.plus({"NAN": "isnan(total_amount)"}),
    )
    assert collect_sorted(lake.silver_quarantine.read(), "error_type") == [("NAN",)]
    assert collect_sorted(gold.union_reports(gold.read_reports(lake))) == []

    silver.build_silver(lake, SECOND_RUN)
    assert (
        lake.silver_valid.read().count(),
        lake.silver_quarantine.read().count(),
    ) == (1, 0)


def test_duplicate_lookup_id_fails_before_publishing_reports(landing, inbox, lake):
    write_landing_trips(inbox, [trip()])
    write_landing_lookup(inbox, "1,North,Harbor,outer", "1,North,Harbour,outer")
    with pytest.raises(ValueError, match=r"repeats ids, among them \[1\]"):
        full_run.run_all(landing, lake, ["2026-01"], FIRST_RUN)
    assert not lake.revenue_by_pickup_zone.exists()


def test_run_id_is_utc_start_second_and_sorts_after_previous_run():
    run = Run.start()
    assert datetime.fromisoformat(run.id) == run.processed_at.astimezone(UTC).replace(
        microsecond=0
    )
    assert Run.start(after=run).id > run.id
    with pytest.raises(ValueError):
        Run.resume("../elsewhere")


def test_unknown_table_name_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="silver_trips"):
        Lake.at(spark, str(tmp_path), silver_trips=str(tmp_path))
