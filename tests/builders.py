"""Builders for small synthetic trip and zone datasets and landing files."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from flagfall.plans.bronze import to_bronze_trips
from flagfall.plans.run import Run
from flagfall.trips import DROPOFF, PICKUP, SOURCE_FILE, TRIP_SCHEMA, monthly_file
from flagfall.zones import LOOKUP_FILE, ZONE_NAME_COLUMNS

JANUARY, FEBRUARY, MARCH, APRIL = (
    monthly_file(f"2026-0{month}") for month in (1, 2, 3, 4)
)
NAN, INFINITY = float("nan"), float("inf")
FIRST_RUN = Run.resume("20260401T000000Z")
SECOND_RUN = Run.resume("20260402T000000Z")

LOOKUP_HEADER = "LocationID,Borough,Zone,service_zone"
TRIP_ARROW_SCHEMA = to_arrow_schema(TRIP_SCHEMA)
ZONE_ARROW_SCHEMA = pa.schema(
    {"locationid": pa.int64()} | dict.fromkeys(ZONE_NAME_COLUMNS, pa.string())
)


def trip(
    pickup: str | datetime | None = "2026-01-05 08:00",
    seconds: float = 600,
    file: str = JANUARY,
    **columns,
) -> dict:
    """Build a trip record from valid defaults and the given column overrides."""
    pickup_time = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        SOURCE_FILE: file,
        "vendorid": 1,
        PICKUP: pickup_time,
        DROPOFF: pickup_time and pickup_time + timedelta(seconds=seconds),
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_distance": 2.0,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "payment_type": 1,
        "passenger_count": 1,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "extra": 0.0,
        "tolls_amount": 0.0,
        "surcharge_amount": 0.0,
        **columns,
    }


def make_raw_df(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    schema = StructType([StructField(SOURCE_FILE, StringType()), *TRIP_SCHEMA])
    return spark.createDataFrame(
        pa.Table.from_pylist(list(trips), to_arrow_schema(schema)), schema
    )


def make_bronze_df(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return to_bronze_trips(make_raw_df(spark, trips), FIRST_RUN)


def make_zones_df(spark: SparkSession, zones: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(zones, ZONE_ARROW_SCHEMA))


def make_arrow_table(rows: Iterable[tuple], layout: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(layout.names, row)) for row in rows], layout)


def write_landing_trips(
    directory: str, trips: Iterable[dict], layout: pa.Schema = TRIP_ARROW_SCHEMA
) -> None:
    """Write trips to one Parquet file per `SOURCE_FILE` value, overwriting files of the same name."""
    trips = list(trips)
    for name in {row[SOURCE_FILE] for row in trips}:
        file = Path(directory, name)
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(
                [row for row in trips if row[SOURCE_FILE] == name], layout
            ),
            file,
        )


def write_landing_lookup(
    directory: str, *lines: str, header: str = LOOKUP_HEADER
) -> None:
    """Write the zone lookup CSV with the given header and data lines."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    Path(directory, LOOKUP_FILE).write_text(
        "\n".join([header, *lines]) + "\n", encoding="utf-8"
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    rows = (
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    )
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def list_data_files(directory: str) -> set[Path]:
    return {
        file
        for file in Path(directory).rglob("*.parquet")
        if "_rewrites" not in file.parts
    }
