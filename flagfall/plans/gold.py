"""Silver to gold: publish each report as a single small, sorted Parquet file."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flagfall.concurrency import run_concurrently
from flagfall.operators.joins import union_by_name
from flagfall.operators.ranking import POSITION_COLUMN
from flagfall.plans import reports
from flagfall.plans.lake import Lake
from flagfall.zones import require_unique_ids

REPORTS = {
    "revenue_by_pickup_zone": reports.revenue_by_pickup_zone,
    "top_expensive_trips": reports.top_expensive_trips,
    "avg_tip_by_dropoff_borough": reports.avg_tip_by_dropoff_borough,
}


def publish_report(
    lake: Lake, name: str, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Overwrite a report table and read it back with each row's position."""
    return lake.table(name).publish(REPORTS[name](trips, zones))


def build_gold(lake: Lake) -> dict[str, DataFrame]:
    """Publish all gold reports from silver trips and bronze zones, and return them keyed by name.

    Each report scans only the few columns it needs, which is cheaper than caching silver.
    """
    trips, zones = run_concurrently(
        lake.spark,
        lake.silver_valid.read,
        lambda: require_unique_ids(lake.bronze_zones.read()),
    )
    report_dfs = run_concurrently(
        lake.spark,
        *(partial(publish_report, lake, name, trips, zones) for name in REPORTS),
    )
    return dict(zip(REPORTS, report_dfs))


def read_reports(lake: Lake) -> dict[str, DataFrame]:
    """Read the published reports with each row's position, keyed by report name."""
    return dict(
        zip(
            REPORTS,
            run_concurrently(
                lake.spark, *(lake.table(name).read_in_order for name in REPORTS)
            ),
        )
    )


def union_reports(report_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports into one DataFrame keyed by ``report`` and position. Missing columns are filled with nulls."""
    return union_by_name(
        df.select(
            lit(name).alias("report"),
            POSITION_COLUMN,
            *df.drop(POSITION_COLUMN).columns,
        )
        for name, df in report_dfs.items()
    )
