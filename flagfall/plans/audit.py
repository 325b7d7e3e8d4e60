"""Audit tables that track per-file ingestion counts and validation outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lead, lit, max_by, when

from flagfall import trips
from flagfall.operators.joins import union_by_name
from flagfall.operators.ranking import with_position
from flagfall.operators.rules import ERROR_TYPE, is_first_error
from flagfall.plans.lake import Lake
from flagfall.plans.run import Run
from flagfall.sources.table import Table
from flagfall.trips import SOURCE_FILE, file_month

INGESTION_SCHEMA = (
    "dataset STRING, _source_file STRING, source_year_month STRING, records_read BIGINT, layer STRING,"
    " ingestion_run_id STRING, audited_at_utc TIMESTAMP"
)

# Keys that uniquely identify an audit row within a run. They also define the display order.
INGESTION_KEY = ("dataset", SOURCE_FILE)
QUALITY_KEY = ("metric_name", ERROR_TYPE)

# Quality audit metric names.
TOTAL_METRIC = "TOTAL_RECORDS"
VALID_METRIC = "VALID_RECORDS"
INVALID_METRIC = "INVALID_RECORDS"
DUPLICATES_METRIC = "DUPLICATES_REMOVED"
HELD = "HELD_RECORDS"
ERRORS_BY_TYPE_METRIC = "ERROR_RECORDS_BY_TYPE"

# Maps each count column in the file audit to the metric that reports its total.
_METRIC_BY_COLUMN = {
    "records_read": TOTAL_METRIC,
    "invalid_records": INVALID_METRIC,
    "valid_records": VALID_METRIC,
    "duplicates_removed": DUPLICATES_METRIC,
    "held_records": HELD,
}


def count_rows_by_file(bronze_df: DataFrame, run: Run) -> DataFrame:
    """Count bronze rows by source file, returning one ingestion audit row per non-empty file."""
    return (
        bronze_df.groupBy(col("_dataset").alias("dataset"), SOURCE_FILE)
        .agg(file_month().alias("source_year_month"), count("*").alias("records_read"))
        .withColumns(
            {"layer": lit("bronze"), **run.stamp("ingestion_run_id", "audited_at_utc")}
        )
    )


def count_rows_by_outcome(
    raw_df: DataFrame, clean_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Return the total, valid, invalid and duplicate row counts. The last three sum to the total.

    Counts are queried from the tables because write-time counters would overcount when tasks are
    retried after an executor is lost. For stored tables this mostly reads Parquet footers.
    """
    dfs_by_metric = {
        TOTAL_METRIC: raw_df,
        VALID_METRIC: clean_df,
        INVALID_METRIC: quarantine_df.filter(is_first_error()),
    }
    return (
        union_by_name(
            df.selectExpr(f"true AS {name}") for name, df in dfs_by_metric.items()
        )
        .selectExpr(*(f"count({name}) AS {name}" for name in dfs_by_metric))
        .withColumn(
            DUPLICATES_METRIC,
            expr(f"{TOTAL_METRIC} - {INVALID_METRIC} - {VALID_METRIC}"),
        )
        .unpivot([], None, "metric_name", "metric_value")
    )


def count_outcomes_by_file(
    raw_df: DataFrame, clean_df: DataFrame, quarantine_df: DataFrame, is_held: Column
) -> DataFrame:
    """Count each file's rows by outcome: invalid, loaded to silver, duplicate, or valid but held by a quality gate."""
    dfs_by_metric = {
        "records_read": raw_df,
        "invalid_records": quarantine_df.filter(is_first_error()),
        "valid_records": clean_df,
    }
    remaining_count = expr("records_read - invalid_records - valid_records")
    return (
        union_by_name(
            df.groupBy(SOURCE_FILE).agg(count("*").alias(name))
            for name, df in dfs_by_metric.items()
        )
        .groupBy(SOURCE_FILE)
        .agg(*(expr(f"nvl(sum({name}), 0) AS {name}") for name in dfs_by_metric))
        .withColumn("duplicates_removed", when(is_held, 0).otherwise(remaining_count))
        .withColumn("held_records", when(is_held, remaining_count).otherwise(0))
    )


def sum_file_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Roll up `count_outcomes_by_file` output to the `count_rows_by_outcome` metrics, plus the held count if nonzero."""
    totals_df = outcomes_df.selectExpr(
        *(
            f"nvl(sum({column}), 0) AS {metric}"
            for column, metric in _METRIC_BY_COLUMN.items()
        )
    )
    return totals_df.unpivot([], None, "metric_name", "metric_value").filter(
        f"metric_name != '{HELD}' OR metric_value > 0"
    )


def count_errors_by_type(quarantine_df: DataFrame) -> DataFrame:
    """Count quarantined rows for each error code present."""
    return quarantine_df.groupBy(
        lit(ERRORS_BY_TYPE_METRIC).alias("metric_name"), ERROR_TYPE
    ).agg(count("*").alias("metric_value"))


def build_quality_metrics(
    raw_df: DataFrame, clean_df: DataFrame, quarantine_df: DataFrame, run: Run
) -> DataFrame:
    """Build the quality audit rows for a run that produced ``clean_df`` and ``quarantine_df`` from ``raw_df``."""
    return with_error_counts(
        count_rows_by_outcome(raw_df, clean_df, quarantine_df), quarantine_df, run
    )


def with_error_counts(
    totals_df: DataFrame, quarantine_df: DataFrame, run: Run
) -> DataFrame:
    """Combine a run's totals and its counts per error code into quality audit rows."""
    return (
        totals_df.unionByName(
            count_errors_by_type(quarantine_df), allowMissingColumns=True
        )
        .selectExpr(
            f"'{trips.DATASET}' AS dataset",
            "'silver' AS layer",
            *QUALITY_KEY,
            "metric_value",
        )
        .withColumns(run.stamp("quality_run_id", "audited_at_utc"))
    )


def record_ingestion(lake: Lake, counts_df: DataFrame, run: Run) -> DataFrame:
    """Idempotently append `count_rows_by_file` output to the audit table and return the run's stored rows, numbered."""
    return _append_audit_entries(
        lake.ingestion_audit, counts_df, "ingestion_run_id", run, INGESTION_KEY
    )


def record_quality(lake: Lake, metrics_df: DataFrame, run: Run) -> DataFrame:
    """Idempotently append `build_quality_metrics` output to the audit table and return the run's stored rows, numbered."""
    return _append_audit_entries(
        lake.quality_audit, metrics_df, "quality_run_id", run, QUALITY_KEY
    )


def record_files(lake: Lake, outcomes_df: DataFrame, run: Run) -> DataFrame:
    """Idempotently append `count_outcomes_by_file` output to the audit table and return the run's stored rows, numbered."""
    entries_df = outcomes_df.withColumns(run.stamp("quality_run_id", "audited_at_utc"))
    return _append_audit_entries(
        lake.file_audit, entries_df, "quality_run_id", run, [SOURCE_FILE]
    )


def _append_audit_entries(
    audit_table: Table,
    entries_df: DataFrame,
    run_id_col: str,
    run: Run,
    key: Sequence[str],
) -> DataFrame:
    audit_table.append_once(entries_df, [run_id_col, *key])
    return with_position(
        audit_table.read(entries_df.schema).filter(col(run_id_col) == run.id), key
    )


def build_file_registry(ingestion_audit_df: DataFrame) -> DataFrame:
    """Summarize every ingested file with its load history and the change in row count since its previous load.

    Audit tables written before appends were idempotent contain some runs twice; the higher count is used.
    """
    latest_first_window = Window.partitionBy(*INGESTION_KEY).orderBy(
        desc("ingestion_run_id")
    )
    loads_df = (
        ingestion_audit_df.groupBy(*INGESTION_KEY, "ingestion_run_id")
        .agg(F.max("records_read").alias("records"))
        .withColumn(
            "change", col("records") - lead("records").over(latest_first_window)
        )
    )
    return (
        loads_df.groupBy(*INGESTION_KEY)
        .agg(
            count("*").alias("load_count"),
            F.min("ingestion_run_id").alias("first_run_id"),
            F.max("ingestion_run_id").alias("last_run_id"),
            max_by("records", "ingestion_run_id").alias("last_records"),
            max_by("change", "ingestion_run_id").alias("records_change"),
        )
        .withColumnRenamed(SOURCE_FILE, "source_file")
    )
