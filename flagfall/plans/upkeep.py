"""Scheduled jobs that incrementally propagate landing zone changes through the lake."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from flagfall.functions.amounts import sum_amount
from flagfall.operators.joins import union_by_name
from flagfall.operators.ranking import POSITION_COLUMN
from flagfall.operators.rules import ValidationRules
from flagfall.plans import audit, bronze, gold, resends
from flagfall.plans.lake import Lake
from flagfall.plans.run import Run
from flagfall.sources.landing import LandingZone
from flagfall.trips import MERGED_TRIP_SCHEMA, QUALITY_RULES, parse_file_month
from flagfall.zones import LOOKUP_FILE, require_unique_ids

_LOADED_VERSIONS_FILE = "state/loaded_versions.json"

# Tables maintained by an update, mapped to the column summed for their control totals.
_CONTROL_COLUMNS = {
    "bronze_trips": "total_amount",
    "silver_valid": "total_amount",
    "silver_quarantine": "total_amount",
    "silver_by_date": "total_amount",
    "daily_revenue": "total_revenue",
    "revenue_by_pickup_zone": "total_revenue",
    "top_expensive_trips": "total_amount",
    "avg_tip_by_dropoff_borough": "avg_tip_rate_pct",
}


def update_lake(
    landing: LandingZone,
    lake: Lake,
    run: Run,
    schema: StructType | None = MERGED_TRIP_SCHEMA,
    rules: ValidationRules = QUALITY_RULES,
) -> list[str]:
    """Load the monthly and lookup files added or replaced since the last update. Returns their names.

    Only the affected month and date partitions are rewritten; if no file changed, this is a no-op. File
    versions are checkpointed last, so an interrupted update is retried on the next run. Deleting a file from
    the landing zone does not remove its data from the lake.
    """
    state_file = lake.root / _LOADED_VERSIONS_FILE
    loaded_versions = (
        json.loads(state_file.read_text() or "{}") if state_file.exists() else {}
    )
    landing_versions = landing.versions()
    changed_files = [
        name
        for name, version in landing_versions.items()
        if loaded_versions.get(name) != version
    ]
    if LOOKUP_FILE in changed_files:
        _load_lookup(landing, lake, run)
    if months := [
        parse_file_month(name) for name in changed_files if name != LOOKUP_FILE
    ]:
        resends.apply_resend(landing, lake, months, run, schema, rules)
    elif changed_files and lake.silver_valid.exists():
        gold.build_gold(lake)
    if changed_files:
        state_file.write_text(json.dumps(loaded_versions | landing_versions, indent=2))
    return changed_files


def apply_lookup_update(
    landing: LandingZone, lake: Lake, run: Run
) -> dict[str, DataFrame]:
    """Load and audit the landed lookup, then rebuild the reports from the stored trips. Returns them by name.

    Raises `InvalidLookupError` before any write if the lookup has a missing column or a duplicate id.
    """
    _load_lookup(landing, lake, run)
    return gold.build_gold(lake)


def compute_partition_totals(lake: Lake) -> DataFrame:
    """Compute the row count and control total for each partition of the maintained tables and each report row."""

    def read_control_amounts(table_name: str, control_column: str) -> DataFrame:
        table = lake.table(table_name)
        schema = ", ".join(
            [
                f"{control_column} DOUBLE",
                *(
                    f"{name} {data_type}"
                    for name, data_type in table.partitions.items()
                ),
            ]
        )
        df = table.read(schema) if table.partitions else table.read_in_order(schema)
        partition_value = col(
            table.partition_column if table.partitions else POSITION_COLUMN
        ).cast("string")
        return df.select(lit(table_name), partition_value, control_column).toDF(
            "table_name", "table_part", "amount"
        )

    amounts = union_by_name(
        read_control_amounts(name, column) for name, column in _CONTROL_COLUMNS.items()
    )
    aggregates = count("*").alias("row_count"), sum_amount("amount").alias(
        "control_total"
    )
    return amounts.groupBy("table_name", "table_part").agg(*aggregates)


def _load_lookup(landing: LandingZone, lake: Lake, run: Run) -> None:
    stored_df = bronze.write_zones(lake, require_unique_ids(landing.read_zones()), run)
    audit.record_ingestion(lake, audit.count_rows_by_file(stored_df, run), run)
