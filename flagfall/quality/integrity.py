"""Reconcile a lake's derived tables against bronze, without relying on audit records or modifying any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from flagfall.functions.amounts import round_amount
from flagfall.functions.content import fingerprint
from flagfall.operators.joins import union_by_name
from flagfall.operators.rules import ERROR_TYPE, ValidationRules, explode_errors
from flagfall.plans.holds import GateState
from flagfall.plans.lake import Lake
from flagfall.sources.workspace import materialize
from flagfall.totals import compute_daily_totals
from flagfall.trips import (
    QUALITY_RULES,
    SORT_KEY,
    SOURCE_FILE,
    DEDUP_ORDER,
    TRIP_COLUMNS,
    deduplicate_trips,
)


def check_lake_integrity(
    lake: Lake, rules: ValidationRules = QUALITY_RULES
) -> DataFrame:
    """Compare valid trips by file, rejected rows by error code and revenue by date against a rebuild from bronze.

    Identical rows match one to one. ``missing_rows`` are expected but not stored, and ``surplus_rows`` the reverse.
    Files held by a quality gate are expected to be absent. Changes from a replay or upsert appear as differences.
    """
    bronze = lake.bronze_trips.read()
    bronze_columns = {name.lower() for name in bronze.columns}
    trip_columns, key_columns = (
        [name for name in names if name in bronze_columns]
        for names in (TRIP_COLUMNS, SORT_KEY)
    )
    published_df = rules.valid(bronze).filter(~GateState.of(lake).is_held())
    clean_df = materialize(
        deduplicate_trips(published_df.select(*key_columns, *DEDUP_ORDER))
    )
    rejected_df = explode_errors(rules.rejected(bronze)).select(
        *trip_columns, SOURCE_FILE, ERROR_TYPE
    )
    revenue_columns = [
        "pulocationid",
        "trip_count",
        round_amount("total_revenue").alias("total_revenue"),
    ]
    return union_by_name(
        [
            _diff_table(lake, "silver_valid", clean_df, SOURCE_FILE, clean_df.columns),
            _diff_table(
                lake, "silver_quarantine", rejected_df, ERROR_TYPE, rejected_df.columns
            ),
            _diff_table(
                lake,
                "daily_revenue",
                compute_daily_totals(clean_df),
                "trip_date",
                revenue_columns,
            ),
        ]
    )


def _diff_table(
    lake: Lake,
    table_name: str,
    expected_df: DataFrame,
    group_column: str,
    compare_columns: Sequence[Column | str],
) -> DataFrame:
    """Count a stored table's missing and surplus rows for each value of ``group_column``.

    Both sides share one aggregation, so heavily duplicated rows are combined map-side. Only fingerprints are shuffled.
    """
    combined_df = union_by_name(
        df.select(
            col(group_column).cast("string").alias("table_part"),
            *compare_columns,
            lit(is_stored).alias("is_stored"),
        )
        for df, is_stored in (
            (lake.table(table_name).read(expected_df.schema), True),
            (expected_df, False),
        )
    )
    return (
        combined_df.groupBy(
            "table_part",
            *fingerprint(combined_df.drop("table_part", "is_stored").columns),
        )
        .agg(
            expr("count_if(is_stored) AS stored"),
            expr("count_if(NOT is_stored) AS expected"),
        )
        .groupBy(lit(table_name).alias("table_name"), "table_part")
        .agg(
            expr("sum(stored) AS stored_rows"),
            expr("sum(expected) AS expected_rows"),
            expr("sum(greatest(expected - stored, 0)) AS missing_rows"),
            expr("sum(greatest(stored - expected, 0)) AS surplus_rows"),
        )
        .withColumn("consistent", expr("missing_rows = 0 AND surplus_rows = 0"))
    )
