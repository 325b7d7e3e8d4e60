"""Entry points that run the data quality monitors on an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flagfall.operators.joins import union_by_name
from flagfall.quality import (
    deliveries,
    lookup,
    near_duplicates,
    plausibility,
    profile,
    rejects,
    repeats,
    revenue,
)
from flagfall.sources import extract


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each file's row count into invalid, valid and duplicate rows."""
    return deliveries.reconcile_files(extract.trips(spark, data_dir))


def file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips duplicated between pairs of files."""
    return deliveries.compute_file_overlap(extract.valid_trips(spark, data_dir))


def revenue_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's raw revenue, less rejected rows, duplicates and reversed charges."""
    return revenue.build_revenue_waterfall(extract.trips(spark, data_dir))


def resend_report_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each zone's revenue and rank would change if the resends were accepted."""
    old_df = extract.trips(spark, data_dir)
    new_df = extract.resends(spark, data_dir)
    return revenue.compute_resend_impact(old_df, new_df, extract.zones(spark, data_dir))


def resend_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the resent files add or remove."""
    return deliveries.diff_resends(
        extract.trips(spark, data_dir), extract.resends(spark, data_dir)
    )


def out_of_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rows by pickup month."""
    return deliveries.out_of_month_trips(extract.trips(spark, data_dir))


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every file in the three trip tables against the expected schema."""
    readers = {
        "trips": extract.trips,
        "trip_resends": extract.resends,
        "trip_archive": extract.archive,
    }
    return union_by_name(
        deliveries.check_schema(read(spark, data_dir)).select(
            lit(name).alias("table_name"), "*"
        )
        for name, read in readers.items()
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every trip column."""
    return profile.profile_columns(extract.trips(spark, data_dir))


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the amount and distance distributions."""
    return profile.compute_monthly_drift(extract.valid_trips(spark, data_dir))


def vendor_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by vendor and day."""
    return rejects.vendor_daily_quality(extract.trips(spark, data_dir))


def error_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by vendor and combination of failed rules."""
    return rejects.error_combinations(extract.trips(spark, data_dir))


def reject_rate_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each error code's reject rate with its historical baseline."""
    return rejects.reject_rate_alarms(
        extract.trips(spark, data_dir), extract.quality_log(spark, data_dir)
    )


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than three hours in each vendor's pickups."""
    return rejects.find_vendor_reporting_gaps(extract.trips(spark, data_dir))


def plausibility_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid rows with implausible speeds, excessive durations or inconsistent amounts."""
    return plausibility.plausibility_warnings(extract.valid_trips(spark, data_dir))


def duplicate_key_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip keys and report whether their rows conflict."""
    return repeats.find_duplicate_keys(extract.valid_trips(spark, data_dir))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match negative totals to the charges they reverse."""
    return repeats.match_reversals(extract.trips(spark, data_dir))


def near_duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trips that were resubmitted with timestamps up to a minute apart."""
    return near_duplicates.find_near_duplicate_groups(
        extract.valid_trips(spark, data_dir)
    )


def zone_lookup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid lines in every lookup edition, with the number of affected trips."""
    return lookup.validate_lookup_lines(
        extract.zone_lines(spark, data_dir), extract.trips(spark, data_dir)
    )


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location ids missing from the lookup and zones that no trip references."""
    return lookup.find_unmatched_locations(
        extract.trips(spark, data_dir), extract.zones(spark, data_dir)
    )
