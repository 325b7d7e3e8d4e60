"""Run the pipeline from landing to gold in one application, resumable after an interruption at any point."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from flagfall.concurrency import run_concurrently
from flagfall.functions.amounts import sum_amount
from flagfall.operators.joins import union_by_name
from flagfall.operators.rules import ValidationRules
from flagfall.plans import bronze, gold, silver
from flagfall.plans.lake import Lake
from flagfall.plans.run import Run
from flagfall.sources.landing import LandingZone
from flagfall.trips import QUALITY_RULES

log = logging.getLogger(__name__)

# Steps within a stage depend only on the output of earlier stages, so they run concurrently.
STAGES = (
    ("bronze_trips", "bronze_zones"),
    ("ingestion_audit", "silver_valid", "silver_quarantine"),
    ("quality_audit", "gold"),
)
STEPS = tuple(name for stage in STAGES for name in stage)

# Maps each table written by a full run to the column summed for its control total.
CONTROL_COLUMNS = {
    "bronze_trips": "total_amount DOUBLE",
    "bronze_zones": None,
    "ingestion_audit": "records_read BIGINT",
    "silver_valid": "total_amount DOUBLE",
    "silver_quarantine": "total_amount DOUBLE",
    "quality_audit": "metric_value BIGINT",
    "revenue_by_pickup_zone": "total_revenue DOUBLE",
    "top_expensive_trips": "total_amount DOUBLE",
    "avg_tip_by_dropoff_borough": "trip_count BIGINT",
}


def run_all(
    landing: LandingZone,
    lake: Lake,
    months: Sequence[str],
    run: Run,
    schema: StructType | None = None,
    rules: ValidationRules = QUALITY_RULES,
    stop_after: str | None = None,
) -> None:
    """Run the bronze, silver and gold jobs in order, each reading the previous layer's output.

    Each step writes a completion marker under ``runs/<run id>`` once its write finishes. Rerunning with
    the same run id skips completed steps and restarts the rest, so no step reads a partially written
    table. Retries are idempotent because tables are overwritten and audits record each run only once.
    Set ``stop_after`` to one of `STEPS` to inspect intermediate results before resuming.
    """
    if stop_after not in (None, *STEPS):
        raise ValueError(f"No step named {stop_after!r}; the steps are {STEPS}")
    selected_steps = STEPS[: STEPS.index(stop_after) + 1] if stop_after else STEPS
    actions = {
        "bronze_trips": lambda: bronze.load_trips(
            landing.require(months), lake, months, run, schema
        ),
        "bronze_zones": lambda: bronze.load_zones(landing.require(months), lake, run),
        "ingestion_audit": lambda: bronze.audit_bronze(lake, months, run),
        "silver_valid": lambda: silver.write_valid(
            lake, lake.bronze_trips.read(), run, rules
        ),
        "silver_quarantine": lambda: silver.write_quarantine(
            lake, lake.bronze_trips.read(), run, rules
        ),
        "quality_audit": lambda: silver.audit_silver(lake, run),
        "gold": lambda: gold.build_gold(lake),
    }

    def run_step(name: str) -> None:
        marker = lake.root / "runs" / run.id / name
        if marker.exists():
            log.info("Run %s: %s is already done", run.id, name)
            return
        log.info("Run %s: %s", run.id, name)
        actions[name]()
        marker.write_text()

    for stage in STAGES:
        run_concurrently(
            lake.spark,
            *(partial(run_step, name) for name in stage if name in selected_steps),
        )


def compute_control_totals(lake: Lake) -> DataFrame:
    """Return the row count and control total of each table written by a full run, for reconciling lakes or runs."""

    def compute_table_totals(name: str, column_ddl: str | None) -> DataFrame:
        df = lake.table(name).read(column_ddl)
        control_total = sum_amount(
            f"CAST({df.columns[0] if column_ddl else 'NULL'} AS DOUBLE)"
        )
        return df.agg(lit(name), count("*"), control_total).toDF(
            "table_name", "row_count", "control_total"
        )

    return union_by_name(
        compute_table_totals(name, column_ddl)
        for name, column_ddl in CONTROL_COLUMNS.items()
        if lake.table(name).exists()
    )
