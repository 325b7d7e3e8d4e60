"""Bronze to silver: deduplicated valid trips, a quarantine table for rejected rows, and the quality audit.

Validation runs before deduplication, so all duplicates of an invalid row are quarantined and an
invalid row is never kept in place of a valid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count

from flagfall.concurrency import run_concurrently
from flagfall.functions.amounts import sum_amount
from flagfall.functions.content import content_hash
from flagfall.operators.rules import ERRORS_COLUMN, ValidationRules, explode_errors
from flagfall.plans import audit
from flagfall.plans.holds import GateState
from flagfall.plans.lake import Lake
from flagfall.plans.run import Run
from flagfall.trips import (
    FILE_MONTH,
    PICKUP,
    QUALITY_RULES,
    SOURCE_FILE,
    pickup_date,
    deduplicate_trips,
)

RECORD_HASH = "_record_hash"


def with_record_hash(df: DataFrame) -> DataFrame:
    """Add a hash of all source columns, used to trace a row across layers and files."""
    return df.withColumn(RECORD_HASH, content_hash(df))


def with_quality_run(df: DataFrame, run: Run) -> DataFrame:
    """Add the id and timestamp of the validation run."""
    return df.withColumns(run.stamp("_quality_run_id", "_processed_at_utc"))


def rebalance_by_pickup_date(trips: DataFrame) -> DataFrame:
    """Add ``pickup_date`` and rebalance by it. Spark splits skewed dates across tasks."""
    return trips.withColumn("pickup_date", pickup_date()).hint(
        "rebalance", "pickup_date"
    )


def clustered(trips: DataFrame) -> DataFrame:
    """Cluster trips for silver: few files per month, each covering a few dates and sorted by pickup time."""
    rebalanced_df = trips.withColumn("_date", pickup_date()).hint(
        "rebalance", FILE_MONTH, "_date"
    )
    return rebalanced_df.drop("_date").sortWithinPartitions(FILE_MONTH, PICKUP)


def with_silver_metadata(clean_df: DataFrame, run: Run) -> DataFrame:
    """Add the silver metadata columns to clean bronze rows."""
    return with_quality_run(
        with_record_hash(clean_df).withColumn(
            ERRORS_COLUMN, array().cast("array<string>")
        ),
        run,
    )


def to_silver(clean_df: DataFrame, run: Run) -> DataFrame:
    """Cluster clean bronze rows and add the silver metadata columns.

    The hash is added last, so it is neither shuffled nor computed for dropped duplicates.
    """
    return with_silver_metadata(clustered(clean_df), run)


def build_quarantine_rows(
    bronze: DataFrame, run: Run, rules: ValidationRules = QUALITY_RULES
) -> DataFrame:
    """Return each rejected row once per failed rule, so each error type can be read independently."""
    return explode_errors(
        with_quality_run(rules.rejected(with_record_hash(bronze)), run)
    )


def write_valid(
    lake: Lake,
    bronze: DataFrame,
    run: Run,
    rules: ValidationRules = QUALITY_RULES,
    gate_state: GateState = GateState(),
) -> DataFrame:
    """Rebuild the valid table, deduplicated across all files not held by a quality gate, and read it back."""
    stored_df = lake.silver_valid.replace(
        to_silver(
            deduplicate_trips(rules.valid(bronze).filter(~gate_state.is_held())), run
        )
    )
    gate_state.store(lake)
    return stored_df


def write_quarantine(
    lake: Lake, bronze: DataFrame, run: Run, rules: ValidationRules = QUALITY_RULES
) -> DataFrame:
    """Rebuild the quarantine table and read it back. Partitions for error codes that no longer occur are cleared."""
    return lake.silver_quarantine.replace(build_quarantine_rows(bronze, run, rules))


def audit_silver(lake: Lake, run: Run) -> DataFrame:
    """Record row counts for the bronze, valid and quarantine tables, per file and in total. Returns the totals."""
    raw_df, clean_df = (
        table.read(f"{SOURCE_FILE} STRING")
        for table in (lake.bronze_trips, lake.silver_valid)
    )
    quarantine_df = lake.silver_quarantine.read(
        f"{SOURCE_FILE} STRING, {ERRORS_COLUMN} ARRAY<STRING>, error_type STRING"
    )
    file_outcomes = audit.record_files(
        lake,
        audit.count_outcomes_by_file(
            raw_df, clean_df, quarantine_df, GateState.of(lake).is_held()
        ),
        run,
    )
    return audit.record_quality(
        lake,
        audit.with_error_counts(
            audit.sum_file_outcomes(file_outcomes), quarantine_df, run
        ),
        run,
    )


def build_silver(
    lake: Lake, run: Run, rules: ValidationRules = QUALITY_RULES
) -> DataFrame:
    """Run a full refresh of the valid and quarantine tables from bronze. Returns the quality audit rows."""
    bronze = lake.bronze_trips.read()
    run_concurrently(
        lake.spark,
        lambda: write_valid(lake, bronze, run, rules),
        lambda: write_quarantine(lake, bronze, run, rules),
    )
    return audit_silver(lake, run)


def write_by_pickup_date(lake: Lake, clean_df: DataFrame) -> DataFrame:
    """Write clean trips partitioned by pickup date, so date filters benefit from partition pruning.

    Returns the control totals of each stored partition.
    """
    stored_df = lake.silver_by_date.replace(rebalance_by_pickup_date(clean_df))
    return stored_df.groupBy("pickup_date").agg(
        count("*").alias("trip_count"),
        sum_amount("total_amount").alias("total_revenue"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )
