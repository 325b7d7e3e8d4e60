"""File-level quality gate: a file with too many invalid rows is held entirely, since its other rows are suspect too."""

from __future__ import annotations

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from flagfall.operators.rules import ValidationRules
from flagfall.plans import silver
from flagfall.plans.holds import GateState
from flagfall.plans.lake import Lake
from flagfall.plans.run import Run
from flagfall.trips import QUALITY_RULES, SOURCE_FILE

PUBLISHED, HELD = "PUBLISHED", "HELD"
MAX_INVALID_RATIO = Decimal("0.05")


def gate_decisions(
    bronze_df: DataFrame,
    max_invalid_share: Decimal = MAX_INVALID_RATIO,
    rules: ValidationRules = QUALITY_RULES,
) -> DataFrame:
    """Return each file's invalid row ratio and gate status. A file exactly at the threshold is published."""
    counts = bronze_df.groupBy(SOURCE_FILE).agg(
        count("*").alias("row_count"), count_if(~rules.passes()).alias("invalid_rows")
    )
    return counts.selectExpr(
        "*",
        "invalid_rows / row_count AS invalid_share",
        f"if(invalid_rows <= {max_invalid_share:f} * row_count, '{PUBLISHED}', '{HELD}') AS status",
    )


def publish_with_gate(
    lake: Lake,
    bronze_df: DataFrame,
    run: Run,
    max_invalid_share: Decimal = MAX_INVALID_RATIO,
    rules: ValidationRules = QUALITY_RULES,
) -> DataFrame:
    """Record a gate decision for each file, then rebuild the silver valid table from the files that pass.

    Held files are excluded before deduplication, so their rows never supersede a published trip. The gate stays
    enabled for resends until silver is rebuilt without it. Returns the decisions along with each file's
    trip count in silver.
    """
    decisions = _record_gate_decisions(lake, bronze_df, run, max_invalid_share, rules)
    silver_df = silver.write_valid(
        lake,
        bronze_df,
        run,
        rules,
        GateState(max_invalid_share, _get_held_files(decisions)),
    )
    published_counts = silver_df.groupBy(SOURCE_FILE).agg(
        count("*").alias("published_trips")
    )
    return (
        decisions.drop("run_id", "decided_at_utc")
        .join(published_counts, SOURCE_FILE, "left")
        .fillna(0, ["published_trips"])
        .withColumnRenamed(SOURCE_FILE, "source_file")
    )


def reevaluate_gate(
    lake: Lake,
    bronze_df: DataFrame,
    files: Collection[str],
    run: Run,
    rules: ValidationRules = QUALITY_RULES,
) -> None:
    """If the gate is enabled, hold or release the given files based on their new versions in ``bronze_df``."""
    state = GateState.of(lake)
    if state.max_invalid_share is not None:
        held_files = _get_held_files(
            _record_gate_decisions(lake, bronze_df, run, state.max_invalid_share, rules)
        )
        GateState(
            state.max_invalid_share, state.files.difference(files) | held_files
        ).store(lake)


def _record_gate_decisions(
    lake: Lake,
    bronze_df: DataFrame,
    run: Run,
    max_invalid_share: Decimal,
    rules: ValidationRules,
) -> DataFrame:
    decisions = gate_decisions(bronze_df, max_invalid_share, rules).withColumns(
        run.stamp("run_id", "decided_at_utc")
    )
    lake.gate_decisions.append_once(decisions, ["run_id", SOURCE_FILE])
    return lake.gate_decisions.read(decisions.schema).filter(col("run_id") == run.id)


def _get_held_files(decisions: DataFrame) -> frozenset[str]:
    return frozenset(
        row[SOURCE_FILE] for row in decisions.filter(f"status = '{HELD}'").collect()
    )
