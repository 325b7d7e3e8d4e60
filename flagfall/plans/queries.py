"""Batch jobs that run on an extract. Each job that writes tables uses a new lake in the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from flagfall.concurrency import run_concurrently
from flagfall.operators.dedup import count_rows_per_key
from flagfall.operators.rules import ERROR_TYPE, ERRORS_COLUMN, explode_errors
from flagfall.plans import (
    audit,
    gate,
    gold,
    replay,
    reports,
    resends,
    silver,
    zone_history,
)
from flagfall.plans.bronze import to_bronze_trips
from flagfall.plans.lake import Lake
from flagfall.plans.run import Run
from flagfall.quality import integrity
from flagfall.sources import extract
from flagfall.sources.workspace import materialize
from flagfall.trips import (
    FILE_MONTH,
    PICKUP,
    QUALITY_RULES,
    SOURCE_FILE,
    DEDUP_ORDER,
    TRIP_COLUMNS,
    TRIP_KEY,
    get_clean_card_trips,
    get_clean_trip_keys,
    deduplicate_trips,
)

_QUALITY_RUN_COLUMNS = ("_quality_run_id", "_processed_at_utc")


def tag_quality_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each row with all the validation rules it fails."""
    return extract.trips(spark, data_dir).select(
        col(SOURCE_FILE).alias("source_file"),
        *TRIP_KEY,
        QUALITY_RULES.error_text().alias(ERRORS_COLUMN),
        QUALITY_RULES.error_count().alias("error_count"),
        QUALITY_RULES.passes().alias("is_valid"),
    )


def record_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's content hash, along with columns for locating the source row."""
    hashed_df = silver.with_record_hash(extract.trips(spark, data_dir))
    return hashed_df.selectExpr(
        f"{SOURCE_FILE} AS source_file", PICKUP, "pulocationid", silver.RECORD_HASH
    )


def dedup_with_absent_key_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive's valid trips on the trip key columns present in its schema."""
    valid_df = QUALITY_RULES.valid(extract.archive(spark, data_dir))
    return count_rows_per_key(valid_df, TRIP_KEY, DEDUP_ORDER).withColumnRenamed(
        SOURCE_FILE, "source_file"
    )


def silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips into bronze, run the silver job and return the silver valid table."""
    lake, run, _ = _create_lake_with_bronze(spark, data_dir)
    silver.build_silver(lake, run)
    return lake.silver_valid.read().select(
        *TRIP_COLUMNS,
        SOURCE_FILE,
        silver.RECORD_HASH,
        *_QUALITY_RUN_COLUMNS,
        FILE_MONTH,
    )


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table and return it with each row's error codes as a comma-separated string."""
    run = Run.start()
    quarantine_df = silver.write_quarantine(
        Lake.new(spark), to_bronze_trips(extract.trips(spark, data_dir), run), run
    )
    return quarantine_df.select(
        *TRIP_COLUMNS,
        SOURCE_FILE,
        array_join(ERRORS_COLUMN, ",").alias(ERRORS_COLUMN),
        *_QUALITY_RUN_COLUMNS,
        ERROR_TYPE,
    )


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the trips' quality metrics to the extract's audit history and return this run's rows."""
    lake = Lake.new(spark)
    run = Run.start()
    raw_df = extract.trips(spark, data_dir)
    lake.quality_audit.append(extract.quality_log(spark, data_dir))
    metrics = audit.build_quality_metrics(
        raw_df,
        get_clean_trip_keys(raw_df),
        explode_errors(QUALITY_RULES.rejected(raw_df)),
        run,
    )
    return audit.record_quality(lake, metrics, run)


def processed_file_register(
    spark: SparkSession, data_dir: str, run_id: str = "20260406T040000Z"
) -> DataFrame:
    """Append the source files to the extract's ingestion history under ``run_id`` and return all files loaded so far."""
    lake, run = Lake.new(spark), Run.resume(run_id)
    lake.ingestion_audit.append(extract.ingestion_log(spark, data_dir))
    lake.ingestion_audit.append(
        audit.count_rows_by_file(
            to_bronze_trips(extract.trips(spark, data_dir), run), run
        )
    )
    return audit.build_file_registry(lake.ingestion_audit.read(audit.INGESTION_SCHEMA))


def revenue_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top ten pickup zones by revenue."""
    trips = extract.clean_trips(spark, data_dir)
    return gold.publish_report(
        Lake.new(spark), "revenue_by_pickup_zone", trips, extract.zones(spark, data_dir)
    )


def top_expensive_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five most expensive trips, at most one per day. Skips deduplication, which can't affect the result."""
    trips = extract.valid_trips(spark, data_dir)
    return gold.publish_report(
        Lake.new(spark), "top_expensive_trips", trips, extract.zones(spark, data_dir)
    )


def avg_tip_by_dropoff_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the average card tip and tip rate of each dropoff borough."""
    trips = get_clean_card_trips(extract.valid_trips(spark, data_dir))
    return gold.publish_report(
        Lake.new(spark),
        "avg_tip_by_dropoff_borough",
        trips,
        extract.zones(spark, data_dir),
    )


def top_trip_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most expensive trip for each pickup date."""
    return reports.top_trip_per_day(extract.valid_trips(spark, data_dir))


def enrich_trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean trip with its zones, date, time and payment label."""
    return reports.enrich_trips(
        extract.clean_trips(spark, data_dir), extract.zones(spark, data_dir)
    )


def gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and the zone lookup, run the gold job and return the union of its reports."""
    lake, run = Lake.new(spark), Run.start()
    run_concurrently(
        spark,
        lambda: silver.write_valid(
            lake, to_bronze_trips(extract.trips(spark, data_dir), run), run
        ),
        lambda: lake.bronze_zones.replace(extract.zones(spark, data_dir)),
    )
    return gold.union_reports(gold.build_gold(lake))


def silver_by_pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean trips partitioned by pickup date and return each partition's totals."""
    return silver.write_by_pickup_date(
        Lake.new(spark), deduplicate_trips(extract.valid_trips(spark, data_dir))
    )


def publish_with_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the files with at most 5% invalid rows and return the gate decision for each file."""
    run = Run.start()
    return gate.publish_with_gate(
        Lake.new(spark), to_bronze_trips(extract.trips(spark, data_dir), run), run
    )


def silver_month_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, replace the resent files in bronze, and return silver after an incremental recompute."""
    lake, run, bronze_df = _create_lake_with_bronze(spark, data_dir)
    silver.write_valid(lake, bronze_df, run)
    files = _load_resends_into_bronze(lake, data_dir, run)
    dates = resends.get_affected_dates(lake, files)
    resends.recompute_silver(
        lake, resends.get_clean_trips_for_dates(lake, dates), dates, files, run
    )
    return lake.silver_valid.read().select(
        *TRIP_KEY, *resends.UPDATABLE_COLUMNS, SOURCE_FILE, FILE_MONTH
    )


def silver_upsert_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, upsert the resends into it, and return every trip with its merge action."""
    lake, run = Lake.new(spark), Run.start()
    silver.write_valid(lake, to_bronze_trips(extract.trips(spark, data_dir), run), run)
    merged_df = resends.upsert_silver(
        lake, to_bronze_trips(extract.resends(spark, data_dir), run), run
    )
    return merged_df.selectExpr(
        *TRIP_KEY,
        *resends.UPDATABLE_COLUMNS,
        f"{SOURCE_FILE} AS source_file",
        f"{resends.MERGE_ACTION} AS merge_action",
    )


def quarantine_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine, refresh it after the resends, and return before and after row counts per error code."""
    lake, run, bronze_df = _create_lake_with_bronze(spark, data_dir)
    silver.write_quarantine(lake, bronze_df, run)
    counts_before = resends.count_quarantine_errors(lake, "rows_before")
    resends.refresh_quarantine(
        lake, _load_resends_into_bronze(lake, data_dir, run), run
    )
    return counts_before.join(
        resends.count_quarantine_errors(lake, "rows_after"), ERROR_TYPE
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and the quarantine, repair negative distances, and return the replay summary per file."""
    lake, run = Lake.new(spark), Run.start()
    bronze_df = to_bronze_trips(extract.trips(spark, data_dir), run)
    run_concurrently(
        spark,
        lambda: silver.write_valid(lake, bronze_df, run),
        lambda: silver.write_quarantine(lake, bronze_df, run),
    )
    return replay.replay_quarantine(lake, run)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily revenue table, refresh the dates affected by the resends, and return it."""
    lake, run, bronze_df = _create_lake_with_bronze(spark, data_dir)
    initial_df = resends.build_daily_revenue(lake, get_clean_trip_keys(bronze_df))
    previous_counts = materialize(
        initial_df.selectExpr(
            "trip_date", "pulocationid", "trip_count AS previous_trip_count"
        )
    )
    dates = resends.get_affected_dates(
        lake, resends.get_source_files(extract.resends(spark, data_dir))
    )
    dates |= resends.get_affected_dates(
        lake, _load_resends_into_bronze(lake, data_dir, run)
    )
    resends.refresh_daily_revenue(
        lake, resends.get_clean_trips_for_dates(lake, dates), dates
    )
    refreshed_df = lake.daily_revenue.read(initial_df.schema).join(
        previous_counts, ["trip_date", "pulocationid"], "left"
    )
    return refreshed_df.fillna(0, ["previous_trip_count"])


def silver_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job before and after the resends, and return the audit counts per run and source file."""
    lake, first_run, _ = _create_lake_with_bronze(spark, data_dir)
    silver.build_silver(lake, first_run)
    second_run = Run.start(after=first_run)
    _load_resends_into_bronze(lake, data_dir, second_run)
    silver.build_silver(lake, second_run)
    return lake.file_audit.read().selectExpr(
        f"if(quality_run_id = '{first_run.id}', 1, 2) AS run_no",
        f"{SOURCE_FILE} AS source_file",
        *(
            "records_read",
            "invalid_records",
            "valid_records",
            "duplicates_removed",
            "quality_run_id",
        ),
    )


def lake_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake, load the resends into bronze only, and report which downstream data is out of sync with bronze."""
    lake, run, bronze_df = _create_lake_with_bronze(spark, data_dir)
    run_concurrently(
        spark,
        lambda: resends.build_daily_revenue(
            lake, silver.write_valid(lake, bronze_df, run)
        ),
        lambda: silver.write_quarantine(lake, bronze_df, run),
    )
    _load_resends_into_bronze(lake, data_dir, run)
    return integrity.check_lake_integrity(lake)


def zone_lookup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all editions of the zone lookup into a versioned history table."""
    return zone_history.merge_editions(
        Lake.new(spark), extract.zone_lines(spark, data_dir)
    )


def _create_lake_with_bronze(
    spark: SparkSession, data_dir: str
) -> tuple[Lake, Run, DataFrame]:
    lake, run = Lake.new(spark), Run.start()
    return (
        lake,
        run,
        lake.bronze_trips.replace(to_bronze_trips(extract.trips(spark, data_dir), run)),
    )


def _load_resends_into_bronze(lake: Lake, data_dir: str, run: Run) -> list[str]:
    """Load the resent files into bronze and return their names."""
    incoming_df = to_bronze_trips(extract.resends(lake.spark, data_dir), run)
    files = resends.get_source_files(incoming_df)
    resends.replace_in_bronze(lake, incoming_df, files)
    return files
