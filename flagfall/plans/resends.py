"""Incrementally update tables after source files are resent.

The pickup time is part of the trip key, so all duplicates of a trip share a pickup date regardless of
source file. Recomputing the dates affected by a resend is therefore equivalent to a full rebuild, and only
the months containing those dates are read. Only file names, dates and partition values are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import StructType

from flagfall.concurrency import run_concurrently
from flagfall.functions.content import FINGERPRINT_COLUMNS, fingerprint
from flagfall.operators.joins import isin_null_safe, join_null_safe, union_by_name
from flagfall.operators.rules import ERROR_TYPE, ValidationRules
from flagfall.operators.schema import align_to_stored_schema
from flagfall.operators.sieve import BloomFilter
from flagfall.plans import gate, gold, silver
from flagfall.plans.bronze import load_months
from flagfall.plans.date_index import DateIndex
from flagfall.plans.holds import GateState
from flagfall.plans.lake import Lake
from flagfall.plans.run import Run
from flagfall.sources.landing import LandingZone
from flagfall.sources.table import Table
from flagfall.sources.workspace import materialize, create_small_df
from flagfall.totals import compute_daily_totals
from flagfall.trips import (
    FILE_MONTH,
    PICKUP,
    QUALITY_RULES,
    SORT_KEY,
    SOURCE_FILE,
    month_in_name,
    monthly_file,
    pickup_date,
    deduplicate_trips,
)

MERGE_ACTION = "_merge_action"
INSERTED = "INSERTED"
UPDATED = "UPDATED"
UNCHANGED = "UNCHANGED"

# Columns that a resend may update on an existing trip. A change to a key column makes it a different trip.
UPDATABLE_COLUMNS = ("fare_amount", "tip_amount")


def apply_resend(
    landing: LandingZone,
    lake: Lake,
    months: Sequence[str],
    run: Run,
    schema: StructType | None = None,
    rules: ValidationRules = QUALITY_RULES,
) -> DataFrame:
    """Load or reload the given months, update the downstream tables and return the quality audit rows.

    ``daily_revenue`` and ``silver_by_date`` are refreshed if they exist, and created on the initial silver load.
    If the quality gate is enabled, the files are re-evaluated. Safe to retry after an interruption: silver is
    written after the date-partitioned tables, because until then it records which dates the old files covered.
    """
    files = [monthly_file(month) for month in months]
    load_months(landing, lake, months, run, schema)
    gate.reevaluate_gate(
        lake, read_rows_for_files(lake.bronze_trips, files), files, run, rules
    )
    dates = get_affected_dates(lake, files, rules)
    is_initial_load = not lake.silver_valid.exists()

    def refresh_clean_trips() -> DataFrame:
        clean_df = get_clean_trips_for_dates(lake, dates, rules)
        if is_initial_load or lake.silver_by_date.exists():
            return refresh_by_date(lake, clean_df, dates, run)
        return clean_df

    refreshed_df, _ = run_concurrently(
        lake.spark,
        refresh_clean_trips,
        lambda: refresh_quarantine(lake, files, run, rules),
    )
    if is_initial_load or lake.daily_revenue.exists():
        refresh_daily_revenue(lake, refreshed_df, dates)
    recompute_silver(lake, refreshed_df, dates, files, run)
    return run_concurrently(
        lake.spark,
        lambda: silver.audit_silver(lake, run),
        lambda: gold.build_gold(lake),
    )[0]


def get_source_files(df: DataFrame) -> list[str]:
    """Return the distinct source file names, sorted."""
    return sorted(row[0] for row in df.select(SOURCE_FILE).distinct().collect())


def read_rows_for_files(table: Table, files: Collection[str]) -> DataFrame:
    """Read the given source files' rows from a table partitioned by file month, pruning all other months."""
    df = table.read_partitions(map(month_in_name, files), table.stored_schema())
    return df.filter(isin_null_safe(SOURCE_FILE, files))


def replace_in_bronze(
    lake: Lake, incoming_df: DataFrame, files: Collection[str]
) -> None:
    """Write the incoming rows to bronze, replacing any existing rows from the given source files."""
    table = lake.bronze_trips
    months = set(map(month_in_name, files))
    table.finish_rewrite()
    retained_df = table.read_whole_rows(months, incoming_df.schema).filter(
        ~isin_null_safe(SOURCE_FILE, files)
    )
    table.rewrite_partitions(union_by_name([retained_df, incoming_df]), months)


def get_affected_dates(
    lake: Lake, files: Collection[str], rules: ValidationRules = QUALITY_RULES
) -> set[date]:
    """Return the pickup dates on which the given files have valid rows in bronze or silver."""
    lake.silver_valid.finish_rewrite()
    tables = [
        table for table in (lake.bronze_trips, lake.silver_valid) if table.exists()
    ]
    return _collect_pickup_dates(
        *(rules.valid(read_rows_for_files(table, files)) for table in tables)
    )


def get_clean_trips_for_dates(
    lake: Lake, dates: Collection[date], rules: ValidationRules = QUALITY_RULES
) -> DataFrame:
    """Return the valid, deduplicated bronze rows for the given pickup dates, excluding files held by the gate."""
    bronze_df = DateIndex(lake.bronze_trips, lake.bronze_dates).read(
        dates, lake.bronze_trips.stored_schema()
    )
    return deduplicate_trips(
        rules.valid(bronze_df).filter(~GateState.of(lake).is_held())
    )


def refresh_by_date(
    lake: Lake, clean_df: DataFrame, dates: Collection[date], run: Run
) -> DataFrame:
    """Overwrite the given date partitions of ``silver_by_date`` with the output of `get_clean_trips_for_dates`.

    Reads back and returns the written trips, with silver's columns and sorted by pickup time within each date.
    """
    sorted_df = (
        silver.rebalance_by_pickup_date(clean_df)
        .drop("pickup_date")
        .sortWithinPartitions(PICKUP)
    )
    silver_df = silver.with_silver_metadata(sorted_df, run).withColumn(
        "pickup_date", pickup_date()
    )
    lake.silver_by_date.replace_partitions(silver_df, dates)
    return lake.silver_by_date.read_partitions(dates, silver_df.schema).drop(
        "pickup_date"
    )


def recompute_silver(
    lake: Lake,
    clean_df: DataFrame,
    dates: Collection[date],
    files: Collection[str],
    run: Run,
) -> list[str | None]:
    """Replace silver's trips on the affected dates with ``clean_df``, the output of `get_clean_trips_for_dates`.

    Besides the files' own months, a month is rewritten only if it gains a trip removed from a resent file,
    or loses one to a resent file in deduplication. Trips on other dates keep their run metadata and hashes,
    even if a column has since been added to bronze. Those trips and the output of `refresh_by_date` are already
    clustered by date, so both are copied without a shuffle or a sort. Returns the rewritten months.

    ``clean_df`` need not be materialized: it is read once for the keys of other months, and once for the months to rewrite.
    """
    table = lake.silver_valid
    months = set(map(month_in_name, files))
    compare_columns = [*SORT_KEY, SOURCE_FILE, FILE_MONTH]
    existing_df = DateIndex(table, lake.silver_dates).read(
        dates, clean_df.select(*compare_columns).schema
    )
    old_fingerprints, new_fingerprints = (
        df.filter(~isin_null_safe(FILE_MONTH, months)).select(
            FILE_MONTH, *fingerprint(compare_columns), lit(sign).alias("sign")
        )
        for df, sign in ((existing_df, -1), (clean_df, 1))
    )
    # A trip whose source file and month are unchanged appears on both sides, so its fingerprint cancels out in the XOR.
    changed_expr = " OR ".join(
        [
            "sum(sign) != 0",
            *(f"bit_xor({column}) != 0" for column in FINGERPRINT_COLUMNS),
        ]
    )
    month_diff_df = (
        old_fingerprints.union(new_fingerprints)
        .groupBy(FILE_MONTH)
        .agg(expr(changed_expr).alias("differs"))
    )
    months.update(table.partitions_of(month_diff_df.filter("differs")))

    recomputed_df = clean_df.filter(isin_null_safe(FILE_MONTH, months))
    if silver.RECORD_HASH not in clean_df.columns:
        recomputed_df = silver.to_silver(recomputed_df, run)
    dates_df = create_small_df(lake.spark, [(day,) for day in dates], "_affected DATE")
    retained_df = table.read_whole_rows(months, recomputed_df.schema).join(
        dates_df, pickup_date() == col("_affected"), "anti"
    )
    table.rewrite_partitions(union_by_name([retained_df, recomputed_df]), months)
    return sorted(months, key=str)


def upsert_silver(
    lake: Lake, incoming_df: DataFrame, run: Run, rules: ValidationRules = QUALITY_RULES
) -> DataFrame:
    """Upsert incoming bronze rows into silver by trip key, with no deletes. Files held by the gate are excluded.

    New trips are inserted, and trips with a changed fare or tip are replaced. Only months with inserts or
    updates are rewritten. Reads back and returns silver, with this run's action for each trip in ``_merge_action``.
    """
    table = lake.silver_valid
    table.finish_rewrite()
    schema = table.stored_schema()
    valid_df = rules.valid(align_to_stored_schema(incoming_df, schema)).filter(
        ~GateState.of(lake).is_held()
    )
    updatable_struct = f"struct({', '.join(UPDATABLE_COLUMNS)})"
    existing_df = DateIndex(table, lake.silver_dates).read(
        _collect_pickup_dates(valid_df), schema
    )
    existing_df, _ = BloomFilter.of_keys(valid_df, SORT_KEY).split(existing_df)
    existing_df = existing_df.selectExpr(
        *SORT_KEY, f"{updatable_struct} AS _stated", f"{FILE_MONTH} AS _stored_month"
    )
    changes_df = materialize(
        join_null_safe(deduplicate_trips(valid_df), existing_df, SORT_KEY, "left")
        .filter(f"NOT _stated <=> {updatable_struct}")
        .withColumn(
            MERGE_ACTION, expr(f"if(_stated IS NULL, '{INSERTED}', '{UPDATED}')")
        )
        .drop("_stated")
    )
    updated_keys = changes_df.filter(f"{MERGE_ACTION} = '{UPDATED}'").selectExpr(
        *SORT_KEY, f"_stored_month AS {FILE_MONTH}"
    )

    months = table.partitions_of(
        changes_df.select(FILE_MONTH).union(updated_keys.select(FILE_MONTH))
    )
    candidates_df, unchanged_df = BloomFilter.of_keys(updated_keys, SORT_KEY).split(
        table.read_whole_rows(months, schema)
    )
    false_positives_df = join_null_safe(
        candidates_df, updated_keys.drop(FILE_MONTH), SORT_KEY, "anti"
    )
    # Trips ruled out by the Bloom filter are already clustered by date, so they are copied without a shuffle.
    merged_df = union_by_name(
        [
            unchanged_df,
            silver.clustered(
                union_by_name(
                    [
                        false_positives_df,
                        silver.with_silver_metadata(
                            changes_df.drop("_stored_month"), run
                        ),
                    ]
                )
            ),
        ]
    )
    table.rewrite_partitions(merged_df, months)

    silver_df = table.read(union_by_name([table.read(schema), merged_df]).schema)
    action = when(col("_quality_run_id") == run.id, col(MERGE_ACTION))
    return silver_df.withColumn(MERGE_ACTION, coalesce(action, lit(UNCHANGED)))


def refresh_quarantine(
    lake: Lake, files: Collection[str], run: Run, rules: ValidationRules = QUALITY_RULES
) -> None:
    """Rebuild the given files' quarantine rows from their current versions in bronze. Other months aren't rewritten."""
    table = lake.silver_quarantine
    table.finish_rewrite()
    rejected_df = silver.build_quarantine_rows(
        read_rows_for_files(lake.bronze_trips, files), run, rules
    )
    affected_partitions = set(
        product({*rules.codes, *table.stored_partitions()}, map(month_in_name, files))
    )
    retained_df = table.read_whole_rows(affected_partitions, rejected_df.schema).filter(
        ~isin_null_safe(SOURCE_FILE, files)
    )
    table.rewrite_partitions(
        union_by_name([retained_df, rejected_df]), affected_partitions
    )


def count_quarantine_errors(
    lake: Lake, count_column: str, rules: ValidationRules = QUALITY_RULES
) -> DataFrame:
    """Return a snapshot of the quarantine row count per ``error_type``, with the counts in ``count_column``."""
    quarantine_df = lake.silver_quarantine.read(f"{ERROR_TYPE} STRING")
    counts = quarantine_df.selectExpr(
        *(f"count_if({ERROR_TYPE} = '{code}') AS {code}" for code in rules.codes)
    )
    return materialize(counts.unpivot([], None, ERROR_TYPE, count_column))


def build_daily_revenue(lake: Lake, clean_df: DataFrame) -> DataFrame:
    """Write trip counts and revenue per pickup date and location, partitioned by date, and read the table back."""
    return lake.daily_revenue.replace(_aggregate_daily_revenue(clean_df))


def refresh_daily_revenue(
    lake: Lake, clean_df: DataFrame, dates: Collection[date]
) -> None:
    """Recompute the given date partitions of ``daily_revenue`` from the output of `get_clean_trips_for_dates`."""
    lake.daily_revenue.replace_partitions(_aggregate_daily_revenue(clean_df), dates)


def _aggregate_daily_revenue(clean_df: DataFrame) -> DataFrame:
    """Compute daily totals, repartitioned to write one file per date.

    Without an explicit partition count, Spark would write all of these small files in a single task.
    """
    return compute_daily_totals(clean_df).repartition(
        clean_df.sparkSession.sparkContext.defaultParallelism, "trip_date"
    )


def _collect_pickup_dates(*trip_dfs: DataFrame) -> set[date]:
    dates_df = union_by_name(df.select(pickup_date().alias("date")) for df in trip_dfs)
    return {row.date for row in dates_df.distinct().collect()}
