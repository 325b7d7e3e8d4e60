"""Trip schema, data quality rules and deduplication key.

Rows pass through three stages. *Raw* rows are as delivered. *Valid* rows pass every rule but may
contain duplicates. *Clean* trips are valid rows deduplicated by trip key, as stored in silver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, try_divide
from pyspark.sql.types import StructType

from flagfall.functions.wallclock import calendar_date
from flagfall.operators.dedup import deduplicate_sparse
from flagfall.operators.rules import ValidationRules

DATASET = "green_taxi_trips"

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"
ROUTE_COLUMNS = ("pulocationid", "dolocationid")

SOURCE_FILE = "_source_file"
FILE_MONTH = "_source_year_month"

TRIP_SCHEMA = (
    StructType()
    .add("vendorid", "long")
    .add(PICKUP, "timestamp_ntz")
    .add(DROPOFF, "timestamp_ntz")
    .add("pulocationid", "long")
    .add("dolocationid", "long")
    .add("trip_distance", "double")
    .add("fare_amount", "double")
    .add("tip_amount", "double")
    .add("total_amount", "double")
    .add("payment_type", "long")
    .add("passenger_count", "long")
    .add("ratecodeid", "long")
    .add("store_and_fwd_flag", "string")
    .add("extra", "double")
    .add("tolls_amount", "double")
    .add("surcharge_amount", "double")
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

# The amounts that should add up to the total.
TOTAL_AMOUNT_COMPONENTS = (
    "fare_amount",
    "tip_amount",
    "extra",
    "tolls_amount",
    "surcharge_amount",
)

# Union of the columns across all schema versions of the trip files.
MERGED_TRIP_SCHEMA = (
    StructType(list(TRIP_SCHEMA))
    .add("congestion_fee", "double")
    .add("ehail_fee", "double")
)

# Trips have no ID, so these columns form the natural key.
TRIP_KEY = (
    "vendorid",
    PICKUP,
    DROPOFF,
    *ROUTE_COLUMNS,
    "trip_distance",
    "total_amount",
    "payment_type",
)

# The trip key reordered for sorts and joins. Spark sorts fastest with a high-cardinality leading column.
SORT_KEY = (PICKUP, *(name for name in TRIP_KEY if name != PICKUP))

# Deduplication keeps the first row per trip in ascending order of these columns.
DEDUP_ORDER = (SOURCE_FILE, "fare_amount", "tip_amount")

# Error codes in reporting order, each mapped to its rejection condition.
QUALITY_RULES = ValidationRules(
    {
        "NULL_PICKUP_DATETIME": f"{PICKUP} IS NULL",
        "NULL_DROPOFF_DATETIME": f"{DROPOFF} IS NULL",
        "INVALID_TRIP_DURATION": f"{PICKUP} >= {DROPOFF}",
        "NULL_TRIP_DISTANCE": "trip_distance IS NULL",
        "NEGATIVE_TRIP_DISTANCE": "trip_distance < 0",
        "NULL_TOTAL_AMOUNT": "total_amount IS NULL",
        "INVALID_TOTAL_AMOUNT": "total_amount <= 0",
        "NULL_PICKUP_LOCATION_ID": "pulocationid IS NULL",
        "NULL_DROPOFF_LOCATION_ID": "dolocationid IS NULL",
    }
)

# Payment type codes reported by meters, mapped to their published labels.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
UNKNOWN_PAYMENT = "Unknown"
CARD_PAYMENT_TYPE = 1

# The rate code of a standard metered ride.
STANDARD_RATE = 1

# Monthly file name template, and the regex that extracts the month from a file name.
MONTHLY_FILE = "green_tripdata_{month}.parquet"
MONTHLY_FILE_PATTERN = r"green_tripdata_([0-9]{4}-[0-9]{2})\.parquet"


def get_trip_schema(*columns: str) -> StructType:
    """Return the subset of `TRIP_SCHEMA` for the given columns."""
    return StructType([TRIP_SCHEMA[name] for name in columns])


def monthly_file(month: str) -> str:
    """Return the file name for a ``YYYY-MM`` month."""
    name = MONTHLY_FILE.format(month=month)
    if parse_file_month(name) is None:
        raise ValueError(f"A month is written YYYY-MM, not {month!r}")
    return name


def parse_file_month(name: str) -> str | None:
    """Return the month if ``name`` fully matches the monthly file pattern, else None."""
    match = re.fullmatch(MONTHLY_FILE_PATTERN, name)
    return match[1] if match else None


def month_in_name(name: str) -> str | None:
    """Return a file's partition month if the monthly file pattern occurs anywhere in ``name``, else None."""
    match = re.search(MONTHLY_FILE_PATTERN, name)
    return match[1] if match else None


def file_month(name: str = SOURCE_FILE) -> Column:
    """Extract the month from a column of file names; the column equivalent of `month_in_name`."""
    return expr(f"nullif(regexp_extract({name}, r'{MONTHLY_FILE_PATTERN}'), '')")


def pickup_date() -> Column:
    """Return the wall-clock pickup date, which is the trip's reporting date."""
    return calendar_date(PICKUP)


def payment_label() -> Column:
    """Map ``payment_type`` to its label, using `UNKNOWN_PAYMENT` for null or unrecognized codes."""
    cases = " ".join(
        f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_LABELS.items()
    )
    return expr(f"CASE payment_type {cases} ELSE '{UNKNOWN_PAYMENT}' END")


def tip_rate() -> Column:
    """Return the tip as a fraction of the fare, or null if the fare is zero."""
    return try_divide("tip_amount", "fare_amount")


def valid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the rows that pass every quality rule, including duplicates."""
    return QUALITY_RULES.valid(raw_df)


def deduplicate_trips(df: DataFrame) -> DataFrame:
    """Deduplicate by trip key, keeping one complete row per trip."""
    return deduplicate_sparse(df, SORT_KEY, DEDUP_ORDER)


def get_clean_trip_keys(
    raw_df: DataFrame, rules: ValidationRules = QUALITY_RULES
) -> DataFrame:
    """Return the distinct keys of valid trips. Keys alone need no tie-breaking, which avoids a sort."""
    return rules.valid(raw_df).select(*TRIP_KEY).distinct()


def get_clean_card_trips(valid_df: DataFrame) -> DataFrame:
    """Return the deduplicated trips paid by card, with fare and tip.

    The payment type is part of the trip key, so other trips can be filtered out before the shuffle.
    """
    return deduplicate_trips(
        valid_df.filter(f"payment_type = {CARD_PAYMENT_TYPE}").select(
            *TRIP_KEY, *DEDUP_ORDER
        )
    )


def filter_card_fares(trips_df: DataFrame) -> DataFrame:
    """Filter to card trips with a positive fare for tip rate calculations. Meters only record card tips."""
    return trips_df.filter(f"payment_type = {CARD_PAYMENT_TYPE} AND fare_amount > 0")
