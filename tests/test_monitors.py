"""Tests for the file, column, reject and lookup monitors on small synthetic datasets with hand-computed results."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from flagfall.quality import deliveries, lookup, profile, rejects, repeats, revenue
from flagfall.sources.workspace import create_small_df
from tests.builders import (
    APRIL,
    FEBRUARY,
    INFINITY,
    JANUARY,
    LOOKUP_HEADER,
    NAN,
    make_raw_df,
    trip,
    collect_sorted,
    make_zones_df,
)


@pytest.fixture
def overlapping_files():
    """Return trips duplicated within and across files: February overlaps January, and an upload overlaps February."""
    january_trips = [
        trip(vendorid=None),
        trip(vendorid=None, tip_amount=1.0),
        trip(vendorid=2),
    ]
    february_trips = [
        *[trip(vendorid=None, file=FEBRUARY)] * 2,
        trip(vendorid=3, file=FEBRUARY),
    ]
    return [*january_trips, *february_trips, trip(vendorid=3, file="upload")]


def test_reconciliation_attributes_trip_to_first_file_by_name_and_counts_duplicate_rejects(
    spark, overlapping_files
):
    raw_df = make_raw_df(spark, [*overlapping_files, *[trip(total_amount=0.0)] * 2])
    assert collect_sorted(deliveries.reconcile_files(raw_df)) == [
        (JANUARY, "2026-01", 5, 2, 2, 0, 1),
        (FEBRUARY, "2026-02", 3, 0, 1, 2, 0),
        ("upload", None, 1, 0, 0, 1, 0),
    ]


def test_file_with_no_new_trips_has_full_overlap(spark, overlapping_files):
    assert collect_sorted(
        deliveries.compute_file_overlap(make_raw_df(spark, overlapping_files))
    ) == [
        (FEBRUARY, JANUARY, 1, 2, pytest.approx(2 / 3)),
        ("upload", FEBRUARY, 1, 1, 1.0),
    ]


def test_resend_diff_compares_only_matching_files_and_distinguishes_empty_string_from_null(
    spark,
):
    old_trips = [
        trip(),
        trip(),
        trip(store_and_fwd_flag=None),
        trip(vendorid=None),
        trip(file=FEBRUARY),
    ]
    new_trips = [
        trip(),
        trip(store_and_fwd_flag=""),
        trip(vendorid=None),
        trip(file=APRIL),
    ]
    diff_df = deliveries.diff_resends(
        make_raw_df(spark, old_trips),
        make_raw_df(spark, new_trips).withColumn("congestion_fee", lit(1)),
    )
    assert collect_sorted(
        diff_df, "store_and_fwd_flag", "old_copies", "new_copies", "change_type"
    ) == [
        ("", 0, 1, "ADDED"),
        ("N", 2, 1, "RECOUNTED"),
        (None, 1, 0, "REMOVED"),
    ]


def test_resend_impact_keeps_revenue_of_removed_trip_present_in_another_file(spark):
    old_trips = [
        trip(),
        trip(file=FEBRUARY),
        trip(vendorid=2),
        trip(pulocationid=2, total_amount=20.0),
    ]
    new_trips = [trip(pulocationid=2, total_amount=15.0)] * 2
    zones_df = make_zones_df(
        spark, [(1, "North", "Harbor", None), (2, "East", "Market", None)]
    )
    assert collect_sorted(
        revenue.compute_resend_impact(
            make_raw_df(spark, old_trips), make_raw_df(spark, new_trips), zones_df
        )
    ) == [
        ("Harbor", "North", 2, 1, 24.0, 12.0, 1, 2),
        ("Market", "East", 1, 1, 20.0, 15.0, 2, 1),
    ]


def test_out_of_month_trips_handles_month_and_year_boundaries(spark):
    pickups = [
        "2025-12-31 23:59:59",
        "2026-01-01 00:00",
        "2026-01-31 23:59:59",
        "2026-02-01 00:00",
        None,
    ]
    timing_df = deliveries.out_of_month_trips(make_raw_df(spark, map(trip, pickups)))
    assert collect_sorted(
        timing_df, "pickup_month", "months_late", "timing", "row_count", "file_share"
    ) == [
        ("2025-12", 1, "LATE", 1, 0.2),
        ("2026-01", 0, "IN_MONTH", 2, 0.4),
        ("2026-02", -1, "EARLY", 1, 0.2),
        (None, None, "UNKNOWN", 1, 0.2),
    ]


def test_schema_check_treats_only_integral_doubles_in_bigint_range_as_castable(spark):
    values = [1.0, -(2.0**63), None, 1.5, NAN, INFINITY, 2.0**63]
    column_overrides = {
        "passenger_count": col("extra"),
        "payment_type": lit(1),
        "ehail_fee": lit(NAN),
    }
    raw_df = (
        make_raw_df(spark, [trip(extra=value) for value in values])
        .withColumns(column_overrides)
        .drop("vendorid")
    )
    assert collect_sorted(
        deliveries.check_schema(raw_df).filter("status != 'OK'").drop("source_file")
    ) == [
        ("ehail_fee", "EXTRA", 7, 0, 0),
        ("passenger_count", "TYPE_DIFFERS", 7, 1, 4),
        ("payment_type", "TYPE_DIFFERS", 7, 0, 0),
        ("vendorid", "MISSING", 7, 7, 0),
    ]


def test_profile_normalizes_signed_zero_counts_empty_strings_and_measures_code_points(
    spark,
):
    values = [(0.0, ""), (-0.0, "n"), (3.0, "N"), (5.0, "😀😀"), (None, None)]
    raw_df = make_raw_df(
        spark,
        [
            trip(extra=extra, store_and_fwd_flag=flag, tolls_amount=None)
            for extra, flag in values
        ],
    )
    stats_by_column = {
        name: stats
        for name, *stats in collect_sorted(
            profile.profile_columns(raw_df).drop("min_time", "max_time")
        )
    }
    assert stats_by_column["extra"] == [5, 1, 3, 2, 0.0, 5.0, 2.0, None]
    assert stats_by_column["store_and_fwd_flag"] == [5, 1, 4, 1, None, None, None, 2]
    assert stats_by_column["tolls_amount"] == [5, 5, 0, 0, None, None, None, None]


def test_drift_requires_previous_calendar_month_and_puts_nan_in_last_bin(spark):
    trips = [
        trip(total_amount=4.99, trip_distance=20.0),
        trip(total_amount=5.0, trip_distance=NAN, file=FEBRUARY),
        trip(file=APRIL),
        trip(file="upload"),
    ]
    assert collect_sorted(profile.compute_monthly_drift(make_raw_df(spark, trips))) == [
        ("total_amount", "2026-01", 1, None),
        ("total_amount", "2026-02", 1, pytest.approx(2 * math.log(1.5 / 0.5) / 11.5)),
        ("total_amount", "2026-04", 1, None),
        ("trip_distance", "2026-01", 1, None),
        ("trip_distance", "2026-02", 1, 0.0),
        ("trip_distance", "2026-04", 1, None),
    ]


def test_vendor_daily_quality_breaks_ties_by_rule_order_and_keeps_null_groups(spark):
    trips = [
        trip(trip_distance=None, total_amount=0.0),
        trip(),
        trip(None),
        trip(vendorid=None),
    ]
    assert collect_sorted(rejects.vendor_daily_quality(make_raw_df(spark, trips))) == [
        (1, date(2026, 1, 5), 2, 1, 2, 0.5, "NULL_TRIP_DISTANCE", 1),
        (1, None, 1, 1, 2, 1.0, "NULL_PICKUP_DATETIME", 1),
        (None, date(2026, 1, 5), 1, 0, 0, 0.0, None, 0),
    ]


def test_rejects_are_grouped_by_error_combination_and_held_revenue_excludes_negative_totals(
    spark,
):
    trips = [
        *[trip(trip_distance=None)] * 3,
        trip(trip_distance=None, total_amount=-12.0),
        trip(),
    ]
    combinations_df = rejects.error_combinations(make_raw_df(spark, trips))
    assert collect_sorted(
        combinations_df, "row_count", "held_revenue", "vendor_share"
    ) == [(1, 0.0, 0.25), (3, 36.0, 0.75)]


def test_reject_rate_alarm_fires_only_above_three_stddevs_and_deduplicates_runs(spark):
    # Both codes have historical rates of 0, 1/8 and 2/8, so the threshold is 1/8 + 3 * 1/8. Run "d" read no rows.
    codes = ["NULL_TOTAL_AMOUNT", "NULL_TRIP_DISTANCE"]
    metrics = [
        (run_id, "TOTAL_RECORDS", None, total)
        for run_id, total in zip("abccd", [8, 8, 8, 8, 0])
    ]
    metrics += [
        (run_id, "ERROR_RECORDS_BY_TYPE", code, n)
        for run_id, n in zip("bcc", [1, 2, 2])
        for code in codes
    ]
    schema = "dataset STRING, quality_run_id STRING, metric_name STRING, error_type STRING, metric_value BIGINT"
    history_df = create_small_df(
        spark, [("green_taxi_trips", *metric) for metric in metrics], schema
    )
    trips = [
        *[trip(total_amount=None, trip_distance=None)] * 4,
        trip(trip_distance=None),
        *[trip()] * 3,
    ]

    stats_by_code = {
        code: stats
        for code, *stats in collect_sorted(
            rejects.reject_rate_alarms(make_raw_df(spark, trips), history_df)
        )
    }
    assert stats_by_code.pop("NULL_TOTAL_AMOUNT") == [0.5, 3, 0.125, 0.125, False]
    assert stats_by_code.pop("NULL_TRIP_DISTANCE") == [0.625, 3, 0.125, 0.125, True]
    assert list(stats_by_code.values()) == [[0.0, 3, 0.0, 0.0, False]] * 7


def test_duplicate_key_versions_ignore_source_file_and_treat_null_tip_as_distinct(
    spark,
):
    exact_duplicates = [trip(tip_amount=None), trip(tip_amount=None, file=FEBRUARY)]
    conflicting_duplicates = [
        trip(vendorid=None, tip_amount=tip) for tip in (None, 1.0, 3.0, 3.0)
    ]
    duplicates_df = repeats.find_duplicate_keys(
        make_raw_df(
            spark, [*exact_duplicates, *conflicting_duplicates, trip(vendorid=2)]
        )
    )
    assert collect_sorted(
        duplicates_df,
        "vendorid",
        "copies",
        "versions",
        "file_count",
        "last_file",
        "min_tip",
        "max_tip",
    ) == [
        (1, 2, 1, 2, FEBRUARY, None, None),
        (None, 4, 3, 1, JANUARY, 1.0, 3.0),
    ]


def test_lookup_validation_compares_duplicate_id_to_first_occurrence_and_counts_round_trip_once(
    spark,
):
    lines = [
        LOOKUP_HEADER,
        '1,North,"Pier, East",',
        "1,North,Pier,",
        "  ",
        '+1,"North","Pier, East"',
        "1.0,a,b,c",
    ]
    numbered_lines = [
        (date(2026, 1, 1), line_no, text) for line_no, text in enumerate(lines, 1)
    ]
    lines_df = create_small_df(
        spark, numbered_lines, "edition_date DATE, line_no BIGINT, line_text STRING"
    )
    raw_df = make_raw_df(
        spark,
        [
            trip(dolocationid=1),
            trip(pulocationid=None, dolocationid=1),
            trip(pulocationid=3),
        ],
    )
    assert collect_sorted(
        lookup.validate_lookup_lines(lines_df, raw_df).drop("edition_date")
    ) == [
        (3, "CLASHING_ID", 1, 2),
        (5, "FIELD_COUNT", 1, 2),
        (5, "REPEATED_ID", 1, 2),
        (6, "BAD_ID", None, 0),
    ]


def test_pickup_and_dropoff_are_matched_independently_even_with_null_zone_names(spark):
    zones_df = make_zones_df(spark, [(1, None, None, None)])
    raw_df = make_raw_df(
        spark, [trip(), trip(None, file=FEBRUARY), trip(dolocationid=None)]
    )
    pickup = datetime(2026, 1, 5, 8)
    assert collect_sorted(lookup.find_unmatched_locations(raw_df, zones_df)) == [
        ("dropoff", 1, "NEVER_USED", 0, 0, None, None),
        ("dropoff", 2, "NOT_IN_LOOKUP", 2, 2, pickup, pickup),
    ]
