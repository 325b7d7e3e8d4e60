"""Readers for an extract: a folder of ``<table>.parquet`` files that consolidates many deliveries.

Its trip tables record each row's file in a ``source_file`` column. The readers rename that column
to match the lake, so every job accepts either an extract or a bronze table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from flagfall.operators.schema import convert_timestamps_to_ntz
from flagfall.trips import SOURCE_FILE, TRIP_SCHEMA, get_clean_trip_keys, valid_rows
from flagfall.zones import LINE_SCHEMA, ZONE_SCHEMA

_EXTRACT_TRIP_SCHEMA = StructType(
    [StructField("source_file", StringType()), *TRIP_SCHEMA]
)


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the current deliveries, with all their columns."""
    return convert_timestamps_to_ntz(_read_table(spark, data_dir, "trips"))


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the declared columns of the `trips` that pass validation, including duplicates."""
    return valid_rows(_read_table(spark, data_dir, "trips", _EXTRACT_TRIP_SCHEMA))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated key columns of `valid_trips`."""
    return get_clean_trip_keys(
        _read_table(spark, data_dir, "trips", _EXTRACT_TRIP_SCHEMA)
    )


def resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of a later delivery, containing both replacement files and new files."""
    return convert_timestamps_to_ntz(_read_table(spark, data_dir, "trip_resends"))


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of earlier months, which use an older schema."""
    return convert_timestamps_to_ntz(_read_table(spark, data_dir, "trip_archive"))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current zone lookup."""
    return _read_table(spark, data_dir, "zone_lookup", ZONE_SCHEMA)


def zone_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV lines of dated zone lookup snapshots."""
    return _read_table(spark, data_dir, "zone_csv_lines", LINE_SCHEMA)


def ingestion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingestion audit log of earlier runs."""
    return _read_table(spark, data_dir, "ingestion_log")


def quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality audit log of earlier runs."""
    return _read_table(spark, data_dir, "quality_log")


def _read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir}/{table_name}.parquet").withColumnRenamed(
        "source_file", SOURCE_FILE
    )
