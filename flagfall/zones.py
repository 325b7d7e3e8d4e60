"""The zone lookup, which maps pickup and dropoff location ids to zone names."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_csv

from flagfall.functions.parsing import (
    CSV_DIALECT,
    count_csv_fields,
    parse_csv_fields,
    parse_bigint,
)
from flagfall.operators.ranking import (
    POSITION_COLUMN,
    ascending_nulls_last,
    first_per_group,
    with_position,
)

DATASET = "taxi_zone_lookup"
LOOKUP_FILE = "taxi_zone_lookup.csv"

ZONE_NAME_COLUMNS = ("borough", "zone", "service_zone")
ZONE_COLUMNS = ("locationid", *ZONE_NAME_COLUMNS)
ZONE_SCHEMA = "locationid BIGINT, borough STRING, zone STRING, service_zone STRING"

# Schema of raw lookup editions: one row per CSV line, with the edition's effective date.
LINE_SCHEMA = "edition_date DATE, line_no BIGINT, line_text STRING"

# The location id column (the join key) for each end of a trip.
LOCATION_ID_COLUMNS = {"pickup": "pulocationid", "dropoff": "dolocationid"}


class InvalidLookupError(ValueError):
    """Raised when the zone lookup is invalid and would produce incorrect reports."""


def prepare_zone_lookup(zones: DataFrame, trip_end: str, prefix: str = "") -> DataFrame:
    """Rename ``locationid`` to the pickup or dropoff join key and prefix the zone name columns."""
    return zones.selectExpr(
        f"locationid AS {LOCATION_ID_COLUMNS[trip_end]}",
        *(f"{name} AS {prefix}{name}" for name in ZONE_NAME_COLUMNS),
    )


def with_zone(
    df: DataFrame, zones: DataFrame, trip_end: str, prefix: str = ""
) -> DataFrame:
    """Add the borough, zone and service zone of the pickup or dropoff. Unmatched ids get nulls.

    Where possible, aggregate by location id first, so that high-volume locations do not skew
    the join.
    """
    return df.join(
        prepare_zone_lookup(zones, trip_end, prefix),
        LOCATION_ID_COLUMNS[trip_end],
        "left",
    )


def with_both_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and dropoff zone columns: ``pickup_borough``, ``dropoff_zone`` and so on."""
    return with_zone(
        with_zone(df, zones, "pickup", "pickup_"), zones, "dropoff", "dropoff_"
    )


def require_unique_ids(zones: DataFrame) -> DataFrame:
    """Return the lookup, or raise if it has duplicate ids, which would double-count trips in a join."""
    duplicates = (
        zones.groupBy("locationid")
        .count()
        .filter("locationid IS NOT NULL AND count > 1")
        .take(10)
    )
    if duplicates:
        raise InvalidLookupError(
            f"The zone lookup repeats ids, among them {sorted(row.locationid for row in duplicates)}"
        )
    return zones


def with_numeric_id(df: DataFrame) -> DataFrame:
    """Parse ``locationid`` as a BIGINT. Non-integer values become null."""
    return df.withColumn("locationid", parse_bigint("locationid"))


def to_edition_lines(zones: DataFrame, effective_date: date) -> DataFrame:
    """Serialize a lookup to raw CSV lines (see `LINE_SCHEMA`), numbered from 2 because line 1 is the header."""
    return with_position(zones, ["locationid"]).select(
        lit(effective_date).alias("edition_date"),
        (col(POSITION_COLUMN).cast("long") + 1).alias("line_no"),
        to_csv(struct(*ZONE_COLUMNS), CSV_DIALECT).alias("line_text"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lookup CSV lines (see `LINE_SCHEMA`) into columns.

    Headers and blank lines are dropped. Malformed lines are kept, with their ``field_count``.
    """
    return with_numeric_id(
        lines.filter("line_no > 1 AND trim(line_text) != ''")
        .withColumns(
            {
                "fields": parse_csv_fields("line_text", ZONE_COLUMNS),
                "field_count": count_csv_fields("line_text"),
            }
        )
        .select("edition_date", "line_no", "field_count", "fields.*")
    )


def parse_edition_zones(lines: DataFrame) -> DataFrame:
    """Return one zone record per edition and location id, keeping the first line for duplicate ids."""
    lines_with_id = parse_lines(lines).filter("locationid IS NOT NULL")
    deduplicated = first_per_group(
        lines_with_id, ["locationid", "edition_date"], ascending_nulls_last("line_no")
    )
    return deduplicated.select("edition_date", *ZONE_COLUMNS)
