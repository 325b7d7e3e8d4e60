"""Plausibility checks for trips that pass the quality rules but would still distort a report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flagfall.functions.amounts import exceeds_sql
from flagfall.functions.wallclock import seconds_between
from flagfall.operators.rules import ValidationRules
from flagfall.trips import (
    DROPOFF,
    PICKUP,
    SOURCE_FILE,
    TOTAL_AMOUNT_COMPONENTS,
    TRIP_KEY,
)

MAX_MPH = 80
MAX_HOURS = 6
TOTAL_TOLERANCE = "0.005"

_AMOUNT_COLUMNS = ("total_amount", *TOTAL_AMOUNT_COMPONENTS)
_TOTAL_RESIDUAL_SQL = " - ".join(f"nvl({{{amount}}}, 0)" for amount in _AMOUNT_COLUMNS)

# These rules require a `seconds` column containing the trip duration.
WARNING_RULES = ValidationRules(
    {
        "TOO_FAST": exceeds_sql(
            "3600 * {trip_distance}",
            f"{MAX_MPH} * {{seconds}}",
            ["trip_distance", "seconds"],
        ),
        "TOO_LONG": f"seconds > {MAX_HOURS * 3600}",
        "BAD_FARE": "fare_amount IS NULL OR fare_amount <= 0",
        "NEGATIVE_TIP": "tip_amount < 0",
        "TOTAL_MISMATCH": exceeds_sql(
            f"abs({_TOTAL_RESIDUAL_SQL})", TOTAL_TOLERANCE, _AMOUNT_COLUMNS
        ),
    }
)


def plausibility_warnings(valid_df: DataFrame) -> DataFrame:
    """Return rows that trigger a warning, with all their warning codes. A value exactly at a threshold passes."""
    return (
        valid_df.withColumn("seconds", seconds_between(PICKUP, DROPOFF))
        .filter(~WARNING_RULES.passes())
        .select(
            col(SOURCE_FILE).alias("source_file"),
            *TRIP_KEY,
            WARNING_RULES.error_text().alias("warnings"),
        )
    )
