"""Zone lookup validation and referential integrity checks against the trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    first,
    lit,
    row_number,
    struct,
)

from flagfall.operators.rules import ERRORS_COLUMN, ValidationRules
from flagfall.trips import PICKUP, ROUTE_COLUMNS, SOURCE_FILE
from flagfall.zones import (
    LOCATION_ID_COLUMNS,
    ZONE_COLUMNS,
    ZONE_NAME_COLUMNS,
    parse_lines,
)

LOOKUP_LINE_RULES = ValidationRules(
    {
        "FIELD_COUNT": f"field_count != {len(ZONE_COLUMNS)}",
        "BAD_ID": "locationid IS NULL",
        "REPEATED_ID": "is_repeat AND names = first_names",
        "CLASHING_ID": "is_repeat AND names != first_names",
    }
)


def validate_lookup_lines(lines: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return one row per invalid lookup line and error, with the number of trip rows that reference its id."""
    id_window = Window.partitionBy("edition_date", "locationid").orderBy("line_no")
    flagged_df = (
        parse_lines(lines)
        .withColumn("names", struct(*ZONE_NAME_COLUMNS))
        .withColumns(
            {
                "first_names": first("names").over(id_window),
                "is_repeat": col("locationid").isNotNull()
                & (row_number().over(id_window) > 1),
            }
        )
    )
    rows_per_id = (
        raw_df.groupBy(*ROUTE_COLUMNS)
        .count()
        .select(
            explode(array_distinct(array(*ROUTE_COLUMNS))).alias("locationid"), "count"
        )
        .groupBy("locationid")
        .agg(F.sum("count").alias("trip_rows"))
    )
    return (
        LOOKUP_LINE_RULES.rejected(flagged_df)
        .join(rows_per_id, "locationid", "left")
        .selectExpr(
            "edition_date",
            "line_no",
            f"explode({ERRORS_COLUMN}) AS problem",
            "locationid",
            "nvl(trip_rows, 0) AS trip_rows",
        )
    )


def find_unmatched_locations(raw_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Find ids missing from the lookup and zones that no trip references, separately for pickup and dropoff."""
    trip_locations = (
        raw_df.selectExpr(
            SOURCE_FILE,
            PICKUP,
            *(f"{column} AS {end}" for end, column in LOCATION_ID_COLUMNS.items()),
        )
        .unpivot([SOURCE_FILE, PICKUP], None, "trip_end", "locationid")
        .filter("locationid IS NOT NULL")
        .groupBy("trip_end", "locationid")
        .agg(
            count("*").alias("row_count"),
            count_distinct(SOURCE_FILE).alias("file_count"),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )
    lookup_locations = zones.selectExpr("locationid", "true AS listed").withColumn(
        "trip_end", explode(lit(list(LOCATION_ID_COLUMNS)))
    )
    return (
        trip_locations.join(lookup_locations, ["trip_end", "locationid"], "full")
        .filter("listed IS NULL OR row_count IS NULL")
        .selectExpr(
            "trip_end",
            "locationid",
            "if(listed, 'NEVER_USED', 'NOT_IN_LOOKUP') AS finding",
            "nvl(row_count, 0) AS row_count",
            "nvl(file_count, 0) AS file_count",
            "first_pickup",
            "last_pickup",
        )
    )
