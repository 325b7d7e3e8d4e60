"""Streaming ingestion jobs with exactly-once writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from flagfall.concurrency import run_concurrently
from flagfall.functions.amounts import sum_amount
from flagfall.functions.wallclock import format_month, month_start
from flagfall.operators.joins import union_by_name
from flagfall.operators.rules import ERROR_TYPE, ValidationRules, explode_errors
from flagfall.plans import audit
from flagfall.plans.bronze import to_bronze_trips
from flagfall.plans.run import Run
from flagfall.sources.files import Location
from flagfall.sources.table import Table
from flagfall.streaming.job import (
    BATCH_ID_COLUMN,
    BATCH_PARTITIONING,
    StreamJob,
    append_batch,
    with_batch_id,
)
from flagfall.trips import FILE_MONTH, PICKUP, QUALITY_RULES, SOURCE_FILE, file_month


class BronzeIngest(StreamJob):
    """Appends every raw row to a bronze table with lineage columns, and audits each batch by source file."""

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        self.bronze = Table(
            folder / "trips", {FILE_MONTH: "string"} | BATCH_PARTITIONING
        )
        self.audit = Table(folder / "audit", BATCH_PARTITIONING)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        run = Run.start()
        append_batch(self.bronze, to_bronze_trips(batch_df, run), batch_id)
        batch_dirs = (
            self.bronze.partition(month) / f"{BATCH_ID_COLUMN}={batch_id}"
            for month in self.bronze.stored_partitions()
        )
        written_df = self.bronze.read_folders(
            batch_dirs, f"_dataset STRING, {SOURCE_FILE} STRING"
        )
        append_batch(self.audit, audit.count_rows_by_file(written_df, run), batch_id)

    def summary(self) -> DataFrame:
        """Return the bronze row count, total amount and audited row count for each source file."""
        bronze_totals_df = (
            self.bronze.read(
                f"{SOURCE_FILE} STRING, total_amount DOUBLE, {FILE_MONTH} STRING"
            )
            .groupBy(SOURCE_FILE, col(FILE_MONTH).alias("source_year_month"))
            .agg(
                count("*").alias("bronze_rows"),
                sum_amount("total_amount").alias("total_amount_sum"),
            )
        )
        audit_counts_df = (
            self.audit.read(audit.INGESTION_SCHEMA)
            .groupBy(SOURCE_FILE)
            .agg(F.sum("records_read").alias("audited_rows"))
        )
        return bronze_totals_df.join(
            audit_counts_df, SOURCE_FILE, "left"
        ).withColumnRenamed(SOURCE_FILE, "source_file")


class TripValidator(StreamJob):
    """Appends valid rows to one table and rejected rows to a quarantine table, with one row per error."""

    def __init__(
        self, folder: Location, rules: ValidationRules = QUALITY_RULES
    ) -> None:
        super().__init__(folder, rules)
        self.valid = Table(folder / "valid", BATCH_PARTITIONING)
        self.quarantine = Table(
            folder / "quarantine", {ERROR_TYPE: "string"} | BATCH_PARTITIONING
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: append_batch(self.valid, self.rules.valid(batch_df), batch_id),
            lambda: append_batch(
                self.quarantine, explode_errors(self.rules.rejected(batch_df)), batch_id
            ),
        )

    def summary(self) -> DataFrame:
        """Return the row count and latest pickup per source file and ``destination`` (``VALID`` or an error code)."""
        schema = f"{SOURCE_FILE} STRING, {PICKUP} TIMESTAMP_NTZ"
        return (
            union_by_name(
                [
                    self.valid.read(schema),
                    self.quarantine.read(f"{schema}, {ERROR_TYPE} STRING"),
                ]
            )
            .groupBy(
                expr(f"{SOURCE_FILE} AS source_file"),
                expr(f"nvl({ERROR_TYPE}, 'VALID') AS destination"),
            )
            .agg(count("*").alias("row_count"), F.max(PICKUP).alias("last_pickup"))
        )


class LateTripRouter(StreamJob):
    """Routes late-arriving rows and rows with a null pickup time to a side table.

    Files must arrive in name order. A file's cutoff is the latest trusted pickup of all earlier
    files minus a grace period. A pickup is trusted only if it falls in its file's month, so a bad
    clock can't advance the cutoff prematurely. Results do not depend on batch boundaries.
    """

    _PROGRESS = f"{SOURCE_FILE} STRING, latest_trusted TIMESTAMP_NTZ, cutoff TIMESTAMP_NTZ, {BATCH_ID_COLUMN} BIGINT"

    def __init__(self, folder: Location, grace_hours: int = 72) -> None:
        super().__init__(folder)
        self.grace_hours = grace_hours
        self.on_time = Table(folder / "on_time", BATCH_PARTITIONING)
        self.diverted = Table(
            folder / "diverted", {"reason": "string"} | BATCH_PARTITIONING
        )
        self.progress = Table(folder / "progress", BATCH_PARTITIONING)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        append_batch(self.progress, self._progress(batch_df, batch_id), batch_id)
        cutoffs_df = self.progress.read_partitions([batch_id], self._PROGRESS).select(
            SOURCE_FILE, "cutoff"
        )
        classified_df = batch_df.join(cutoffs_df, SOURCE_FILE).select(
            *batch_df.columns,
            expr(
                f"CASE WHEN {PICKUP} IS NULL THEN 'UNDATED' WHEN {PICKUP} < cutoff THEN 'LATE' END AS reason"
            ),
        )
        run_concurrently(
            self.spark,
            lambda: append_batch(
                self.on_time,
                classified_df.filter("reason IS NULL").drop("reason"),
                batch_id,
            ),
            lambda: append_batch(
                self.diverted, classified_df.filter("reason IS NOT NULL"), batch_id
            ),
        )

    def summary(self) -> DataFrame:
        """Return the cutoff and the on-time, late and undated row counts for each source file."""
        cutoffs_df = (
            self.progress.read(self._PROGRESS)
            .groupBy(SOURCE_FILE)
            .agg(F.max("cutoff").alias("cutoff"))
        )
        counts_df = (
            union_by_name(
                table.read(f"{SOURCE_FILE} STRING, reason STRING")
                for table in (self.on_time, self.diverted)
            )
            .groupBy(SOURCE_FILE)
            .agg(
                expr("count_if(reason IS NULL) AS on_time_rows"),
                expr("count_if(reason = 'LATE') AS late_rows"),
                expr("count_if(reason = 'UNDATED') AS undated_rows"),
            )
        )
        return cutoffs_df.join(counts_df, SOURCE_FILE).withColumnRenamed(
            SOURCE_FILE, "source_file"
        )

    def _progress(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Compute the latest trusted pickup and the cutoff for each source file in the batch."""
        latest_pickups_df = (
            batch_df.groupBy(SOURCE_FILE, month_start(PICKUP).alias("month"))
            .agg(F.max(PICKUP).alias("latest"))
            .select(
                SOURCE_FILE,
                when(format_month("month") == file_month(), col("latest")).alias(
                    "latest_trusted"
                ),
            )
        )
        previous_progress_df = self.progress.read(self._PROGRESS).filter(
            col(BATCH_ID_COLUMN) < batch_id
        )
        preceding_files_window = Window.orderBy(SOURCE_FILE).rowsBetween(
            Window.unboundedPreceding, -1
        )
        grace_period = expr(f"INTERVAL {self.grace_hours} HOURS")
        return (
            union_by_name(
                [previous_progress_df, with_batch_id(latest_pickups_df, batch_id)]
            )
            .groupBy(SOURCE_FILE)
            .agg(
                F.max("latest_trusted").alias("latest_trusted"),
                F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN),
            )
            .withColumn(
                "cutoff",
                F.max("latest_trusted").over(preceding_files_window) - grace_period,
            )
            .filter(col(BATCH_ID_COLUMN) == batch_id)
        )
