"""Repair and revalidate quarantined rows, releasing those that now pass to silver."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from flagfall.operators.joins import join_null_safe, union_by_name
from flagfall.operators.rules import (
    ERROR_TYPE,
    ERRORS_COLUMN,
    ValidationRules,
    is_first_error,
)
from flagfall.plans import silver
from flagfall.plans.lake import Lake
from flagfall.plans.run import Run
from flagfall.sources.workspace import materialize
from flagfall.trips import QUALITY_RULES, SORT_KEY, SOURCE_FILE, deduplicate_trips

# Some meters report a distance with the wrong sign.
ABS_DISTANCE_REPAIR = {"trip_distance": "abs(trip_distance)"}


def replay_quarantine(
    lake: Lake,
    run: Run,
    repairs: Mapping[str, str] = ABS_DISTANCE_REPAIR,
    rules: ValidationRules = QUALITY_RULES,
) -> DataFrame:
    """Apply ``repairs``, a mapping of column name to SQL expression, to the quarantine table.

    Rows that now pass validation are appended to silver unless the trip already exists. The rest stay
    quarantined under their remaining errors. Silver is written first, so an interrupted replay can be
    rerun to completion without creating duplicates. Returns a summary of outcomes per source file.
    """
    quarantine = lake.silver_quarantine
    quarantine.finish_rewrite()
    quarantine_df = quarantine.read()
    is_repairable = F.expr(
        " OR ".join(f"NOT {column} <=> ({expr})" for column, expr in repairs.items())
    )
    rejected_df = (
        quarantine_df.filter(is_first_error())
        .withColumns(
            {
                "_repaired": is_repairable,
                **{column: F.expr(expr) for column, expr in repairs.items()},
            }
        )
        .drop(ERROR_TYPE, ERRORS_COLUMN)
    )
    repaired_df = materialize(rejected_df.filter("_repaired").drop("_repaired"))
    new_trips = materialize(
        _exclude_existing_trips(lake.silver_valid.read(), rules.valid(repaired_df))
    )
    summary_df = materialize(_build_replay_summary(rejected_df, new_trips, rules))

    lake.silver_valid.append(silver.to_silver(new_trips, run))
    still_rejected_df = silver.build_quarantine_rows(repaired_df, run, rules)
    partition_values_df = union_by_name(
        [quarantine_df.filter(is_repairable), still_rejected_df]
    ).select(*quarantine.partitions)
    affected_partitions = set(map(tuple, partition_values_df.distinct().collect()))
    unchanged_df = quarantine.read_whole_rows(
        affected_partitions, quarantine_df.schema
    ).filter(~is_repairable)
    quarantine.rewrite_partitions(
        union_by_name([unchanged_df, still_rejected_df]), affected_partitions
    )
    return summary_df


def _exclude_existing_trips(silver_df: DataFrame, released_df: DataFrame) -> DataFrame:
    """Return deduplicated released trips not yet in silver. Semi-joining on the few released keys first avoids shuffling silver."""
    existing_keys = join_null_safe(
        silver_df.select(*SORT_KEY), released_df.select(*SORT_KEY), SORT_KEY, "semi"
    )
    return join_null_safe(
        deduplicate_trips(released_df), existing_keys, SORT_KEY, "anti"
    )


def _build_replay_summary(
    rejected_df: DataFrame, new_trips: DataFrame, rules: ValidationRules
) -> DataFrame:
    is_released = col("_repaired") & rules.passes()
    outcome_counts = rejected_df.groupBy(SOURCE_FILE).agg(
        count("*").alias("rejected_rows"),
        count_if("_repaired").alias("repaired_rows"),
        count_if(is_released).alias("released_rows"),
        count_if(~is_released).alias("still_rejected"),
    )
    new_trip_counts = new_trips.groupBy(SOURCE_FILE).agg(count("*").alias("new_trips"))
    return (
        outcome_counts.join(new_trip_counts, SOURCE_FILE, "left")
        .fillna(0)
        .withColumnRenamed(SOURCE_FILE, "source_file")
    )
