"""Data lake table definitions: storage locations and partition columns."""

from __future__ import annotations

from dataclasses import dataclass, field, fields

from pyspark.sql import SparkSession

from flagfall.operators.rules import ERROR_TYPE
from flagfall.sources.files import Location
from flagfall.sources.table import Table
from flagfall.sources.workspace import create_temp_dir
from flagfall.trips import FILE_MONTH

# Hex-encoded record hashes dominate silver file size. Snappy can't compress them, while Zstandard halves them.
_HASHED_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def _table_field(
    relative_path: str,
    partitions: dict[str, str] | None = None,
    options: dict[str, str] | None = None,
):
    return field(
        metadata={
            "folder": relative_path,
            "partitions": partitions or {},
            "options": options or {},
        }
    )


@dataclass(frozen=True)
class Lake:
    root: Location

    bronze_trips: Table = _table_field("bronze/trips", {FILE_MONTH: "string"})
    bronze_zones: Table = _table_field("bronze/zones")
    zone_editions: Table = _table_field(
        "bronze/zone_editions", {"edition_date": "date"}
    )

    silver_valid: Table = _table_field(
        "silver/trips", {FILE_MONTH: "string"}, _HASHED_TABLE_OPTIONS
    )
    silver_quarantine: Table = _table_field(
        "silver/quarantine",
        {ERROR_TYPE: "string", FILE_MONTH: "string"},
        _HASHED_TABLE_OPTIONS,
    )
    silver_by_date: Table = _table_field(
        "silver/trips_by_date", {"pickup_date": "date"}, _HASHED_TABLE_OPTIONS
    )
    zone_history: Table = _table_field("silver/zone_history")
    known_trips: Table = _table_field("silver/known_trips")

    revenue_by_pickup_zone: Table = _table_field("gold/revenue_by_pickup_zone")
    top_expensive_trips: Table = _table_field("gold/top_expensive_trips")
    avg_tip_by_dropoff_borough: Table = _table_field("gold/avg_tip_by_dropoff_borough")
    daily_revenue: Table = _table_field("gold/daily_revenue", {"trip_date": "date"})
    route_sketches: Table = _table_field("gold/route_sketches")

    ingestion_audit: Table = _table_field("audit/ingestion")
    quality_audit: Table = _table_field("audit/quality")
    file_audit: Table = _table_field("audit/files")
    gate_decisions: Table = _table_field("audit/gate")

    bronze_dates: Table = _table_field("state/bronze_dates", {FILE_MONTH: "string"})
    silver_dates: Table = _table_field("state/silver_dates", {FILE_MONTH: "string"})

    @classmethod
    def at(cls, spark: SparkSession, root: str, **path_overrides: str) -> Lake:
        """Return the lake at ``root``. Pass ``table_name=path`` to override a table's location."""
        root_path = Location(spark, root)
        table_specs = {
            table.name: table.metadata for table in fields(cls) if table.metadata
        }
        if unknown_tables := sorted(set(path_overrides) - set(table_specs)):
            raise ValueError(
                f"No tables named {unknown_tables}; the lake has {list(table_specs)}"
            )
        locations = {
            name: root_path / spec["folder"] for name, spec in table_specs.items()
        }
        locations |= {
            name: Location(spark, path) for name, path in path_overrides.items()
        }
        tables = {
            name: Table(locations[name], spec["partitions"], spec["options"])
            for name, spec in table_specs.items()
        }
        return cls(root_path, **tables)

    @classmethod
    def new(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake in the cluster's shared directory. It lasts until the application ends."""
        return cls.at(spark, create_temp_dir(spark, "lake").path)

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def table(self, name: str) -> Table:
        return getattr(self, name)
