"""Individual steps of the layer jobs, run on an extract without writing any output.

They expose intermediate results, for tracing an unexpected value back to the step that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from flagfall.operators.rules import ERRORS_COLUMN, explode_errors
from flagfall.plans import audit, reports
from flagfall.plans.bronze import to_bronze_trips
from flagfall.plans.run import Run
from flagfall.sources import extract
from flagfall.trips import (
    QUALITY_RULES,
    TRIP_KEY,
    filter_card_fares,
    get_clean_card_trips,
    get_clean_trip_keys,
    tip_rate,
    deduplicate_trips,
)
from flagfall.zones import ZONE_NAME_COLUMNS, with_zone


def rows_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows in bronze format, including the lineage columns."""
    return to_bronze_trips(extract.trips(spark, data_dir), Run.start())


def file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion audit rows that a full load would produce."""
    run = Run.start()
    return audit.count_rows_by_file(
        to_bronze_trips(extract.trips(spark, data_dir), run), run
    )


def rows_without_pickup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows rejected for a null pickup time."""
    return _rows_failing_rule(spark, data_dir, "NULL_PICKUP_DATETIME")


def rows_without_dropoff_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows rejected for a null dropoff time."""
    return _rows_failing_rule(spark, data_dir, "NULL_DROPOFF_DATETIME")


def rows_with_invalid_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows rejected for a dropoff at or before the pickup time."""
    return _rows_failing_rule(spark, data_dir, "INVALID_TRIP_DURATION")


def rows_without_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows rejected for a null trip distance."""
    return _rows_failing_rule(spark, data_dir, "NULL_TRIP_DISTANCE")


def rows_with_negative_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows rejected for a negative trip distance."""
    return _rows_failing_rule(spark, data_dir, "NEGATIVE_TRIP_DISTANCE")


def rows_without_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows rejected for a null total amount."""
    return _rows_failing_rule(spark, data_dir, "NULL_TOTAL_AMOUNT")


def rows_with_invalid_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows rejected for a zero or negative total amount."""
    return _rows_failing_rule(spark, data_dir, "INVALID_TOTAL_AMOUNT")


def rows_without_pickup_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows rejected for a null pickup location id."""
    return _rows_failing_rule(spark, data_dir, "NULL_PICKUP_LOCATION_ID")


def rows_without_dropoff_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows rejected for a null dropoff location id."""
    return _rows_failing_rule(spark, data_dir, "NULL_DROPOFF_LOCATION_ID")


def accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that pass every rule, before deduplication."""
    return extract.valid_trips(spark, data_dir)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected row once, with comma-separated error codes."""
    return QUALITY_RULES.rejected(extract.trips(spark, data_dir)).withColumn(
        ERRORS_COLUMN, array_join(ERRORS_COLUMN, ",")
    )


def rejected_rows_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected row once per failed rule."""
    return _build_quarantine(extract.trips(spark, data_dir)).drop(ERRORS_COLUMN)


def surviving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid rows deduplicated to one row per trip."""
    return deduplicate_trips(extract.valid_trips(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, valid, invalid and duplicate row counts."""
    raw_df = extract.trips(spark, data_dir)
    return audit.count_rows_by_outcome(
        raw_df, get_clean_trip_keys(raw_df), _build_quarantine(raw_df)
    )


def error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count for each error code that occurs."""
    return audit.count_errors_by_type(_build_quarantine(extract.trips(spark, data_dir)))


def trips_with_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips enriched with the pickup zone names that the revenue report groups by."""
    return _trips_with_zone_names(spark, data_dir, "pickup")


def trips_with_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips enriched with the dropoff zone names that the tip report groups by."""
    return _trips_with_zone_names(spark, data_dir, "dropoff")


def card_fares_with_tip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tip report's input trips, with the tip as a fraction of the fare."""
    return filter_card_fares(
        get_clean_card_trips(extract.valid_trips(spark, data_dir))
    ).withColumn("tip_rate", tip_rate())


def zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue report before the top-ten limit is applied."""
    return reports.zone_revenue(
        extract.clean_trips(spark, data_dir), extract.zones(spark, data_dir)
    )


def _rows_failing_rule(spark: SparkSession, data_dir: str, code: str) -> DataFrame:
    return QUALITY_RULES.raising(extract.trips(spark, data_dir), code)


def _build_quarantine(raw_df: DataFrame) -> DataFrame:
    return explode_errors(QUALITY_RULES.rejected(raw_df))


def _trips_with_zone_names(spark: SparkSession, data_dir: str, end: str) -> DataFrame:
    enriched_df = with_zone(
        extract.clean_trips(spark, data_dir),
        extract.zones(spark, data_dir),
        end,
        f"{end}_",
    )
    return enriched_df.select(
        *TRIP_KEY, *(f"{end}_{name}" for name in ZONE_NAME_COLUMNS)
    )
