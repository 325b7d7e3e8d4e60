"""Ingest raw records from the landing zone into bronze, unchanged apart from added lineage metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from flagfall import trips, zones
from flagfall.concurrency import run_concurrently
from flagfall.functions.amounts import sum_amount
from flagfall.operators.joins import union_by_name
from flagfall.operators.schema import align_to_stored_schema
from flagfall.plans import audit
from flagfall.plans.lake import Lake
from flagfall.plans.run import Run
from flagfall.sources.landing import LandingZone
from flagfall.trips import FILE_MONTH, SOURCE_FILE, file_month, parse_file_month

LOADED = "LOADED"
SKIPPED = "SKIPPED"
IGNORED = "IGNORED"


def with_lineage(df: DataFrame, dataset: str, run: Run) -> DataFrame:
    """Append lineage columns for the source file, dataset and ingestion run."""
    return df.selectExpr(f"* EXCEPT ({SOURCE_FILE})", SOURCE_FILE).withColumns(
        {"_dataset": lit(dataset), **run.stamp("_ingestion_run_id", "_ingested_at_utc")}
    )


def to_bronze_trips(raw_df: DataFrame, run: Run) -> DataFrame:
    """Convert raw trips to the bronze schema. The partition month comes from the file name, not the pickup time."""
    return with_lineage(raw_df, trips.DATASET, run).withColumn(FILE_MONTH, file_month())


def load_trips(
    landing: LandingZone,
    lake: Lake,
    months: Sequence[str],
    run: Run,
    schema: StructType | None = None,
) -> DataFrame:
    """Overwrite the bronze partitions for ``months`` from the landing files and return the stored rows.

    Requires no shuffle and leaves other partitions untouched. Pass ``schema`` if column types differ
    between files. Types that would make bronze unreadable are rejected before any write.
    """
    return _write_trips(
        lake, _prepare_bronze_trips(landing, lake, months, run, schema), months
    )


def _prepare_bronze_trips(
    landing: LandingZone,
    lake: Lake,
    months: Sequence[str],
    run: Run,
    schema: StructType | None,
) -> DataFrame:
    trips_df = to_bronze_trips(landing.read_trips(months, schema), run)
    retained_months = set(lake.bronze_trips.stored_partitions()) - set(months)
    return (
        align_to_stored_schema(
            trips_df, lake.bronze_trips.stored_schema(retained_months)
        )
        if retained_months
        else trips_df
    )


def _write_trips(lake: Lake, trips_df: DataFrame, months: Sequence[str]) -> DataFrame:
    lake.bronze_trips.replace_partitions(trips_df, months)
    return lake.bronze_trips.read_partitions(months, trips_df.schema)


def load_zones(landing: LandingZone, lake: Lake, run: Run) -> DataFrame:
    """Overwrite the bronze zones table from the landing lookup file and return the stored rows."""
    return write_zones(lake, landing.read_zones(), run)


def write_zones(lake: Lake, zones_df: DataFrame, run: Run) -> DataFrame:
    """Like `load_zones`, but for a zone lookup that has already been read and validated."""
    return lake.bronze_zones.replace(with_lineage(zones_df, zones.DATASET, run))


def load_months(
    landing: LandingZone,
    lake: Lake,
    months: Sequence[str],
    run: Run,
    schema: StructType | None = None,
) -> DataFrame:
    """Load or reload trips for ``months``, then record and return the audit rows. Zones are not modified."""
    return audit.record_ingestion(
        lake,
        audit.count_rows_by_file(load_trips(landing, lake, months, run, schema), run),
        run,
    )


def audit_bronze(lake: Lake, months: Sequence[str], run: Run) -> DataFrame:
    """Record the current bronze row counts for ``months`` and the zones, and return the audit rows."""
    lineage_schema = f"_dataset STRING, {SOURCE_FILE} STRING"
    trips_df = lake.bronze_trips.read_partitions(months, lineage_schema)
    bronze_df = trips_df.drop(FILE_MONTH).unionByName(
        lake.bronze_zones.read(lineage_schema)
    )
    return audit.record_ingestion(lake, audit.count_rows_by_file(bronze_df, run), run)


def build_bronze(
    landing: LandingZone,
    lake: Lake,
    months: Sequence[str],
    run: Run,
    schema: StructType | None = None,
) -> DataFrame:
    """Run the bronze job: load ``months`` and the zone lookup under one run id, and return the audit rows.

    A missing or invalid input fails the job before anything is written.
    """
    landing.require(months)
    trips_df, zones_df = run_concurrently(
        lake.spark,
        lambda: _prepare_bronze_trips(landing, lake, months, run, schema),
        landing.read_zones,
    )
    run_concurrently(
        lake.spark,
        lambda: _write_trips(lake, trips_df, months),
        lambda: write_zones(lake, zones_df, run),
    )
    return audit_bronze(lake, months, run)


def load_new_files(
    landing: LandingZone, lake: Lake, run: Run, schema: StructType | None = None
) -> dict[str, str]:
    """Incrementally load monthly files not yet in the ingestion audit, so scheduled runs avoid reprocessing.

    Returns each file's status: `LOADED`, `SKIPPED` (already ingested) or `IGNORED` (not a monthly file).
    A file is audited only after its rows are written, so an interrupted load is retried on the next run.
    """
    statuses = {
        name: LOADED if parse_file_month(name) else IGNORED
        for name in landing.deliveries()
    }
    monthly_files = [name for name, status in statuses.items() if status == LOADED]
    audit_df = lake.ingestion_audit.read(audit.INGESTION_SCHEMA)
    ingested_df = audit_df.filter(
        (col("dataset") == trips.DATASET) & col(SOURCE_FILE).isin(monthly_files)
    )
    statuses |= {
        row[SOURCE_FILE]: SKIPPED
        for row in ingested_df.select(SOURCE_FILE).distinct().collect()
    }
    if pending_months := [
        parse_file_month(name) for name, status in statuses.items() if status == LOADED
    ]:
        load_months(landing, lake, pending_months, run, schema)
    return statuses


def build_file_inventory(lake: Lake, runs: Sequence[Run]) -> DataFrame:
    """Count the bronze rows and audit rows from the given runs, per source file."""
    run_ids = [run.id for run in runs]
    bronze_df = lake.bronze_trips.read(
        f"{SOURCE_FILE} STRING, _ingestion_run_id STRING"
    )
    audit_df = lake.ingestion_audit.read(
        f"{SOURCE_FILE} STRING, ingestion_run_id STRING"
    )
    return (
        union_by_name(
            [
                bronze_df.filter(col("_ingestion_run_id").isin(run_ids)),
                audit_df.filter(col("ingestion_run_id").isin(run_ids)),
            ]
        )
        .groupBy(col(SOURCE_FILE).alias("source_file"))
        .agg(
            count("_ingestion_run_id").alias("bronze_rows"),
            count("ingestion_run_id").alias("new_audit_rows"),
        )
    )


def build_month_inventory(
    lake: Lake, optional_columns: Sequence[str] = ()
) -> DataFrame:
    """Summarize each bronze month with its ingestion run, control totals and audit history.

    Each optional column adds a non-null count, which shows the month in which a new column first
    appeared in the source.
    """
    bronze_df = lake.bronze_trips.read()
    non_null_counts = [
        count(name if name in bronze_df.columns else lit(None)).alias(f"{name}_rows")
        for name in optional_columns
    ]
    bronze_totals_df = bronze_df.groupBy(
        col(FILE_MONTH).alias("source_year_month"), "_ingestion_run_id"
    ).agg(
        count("*").alias("row_count"),
        sum_amount("total_amount").alias("total_amount_sum"),
        *non_null_counts,
    )
    audit_totals_df = (
        lake.ingestion_audit.read(audit.INGESTION_SCHEMA)
        .groupBy("source_year_month")
        .agg(
            count("*").alias("audit_rows"),
            F.sum("records_read").alias("audited_records"),
        )
    )
    return bronze_totals_df.join(audit_totals_df, "source_year_month", "left").fillna(
        0, ["audit_rows", "audited_records"]
    )
