"""SCD Type 2 history of the zone lookup, preserving names that later editions replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, max_by, row_number

from flagfall.plans.lake import Lake
from flagfall.zones import ZONE_COLUMNS, ZONE_NAME_COLUMNS, parse_edition_zones


def build_zone_history(lines: DataFrame) -> DataFrame:
    """Build one row per location id and range of consecutive editions in which its names are unchanged.

    ``valid_to`` is the date of the edition that changes or drops the id, and null for the current version.
    Uses gaps and islands: within a range, the edition number minus the row number over identical zones is constant.
    """
    edition_window = Window.orderBy("edition_date")
    editions = (
        lines.select("edition_date")
        .distinct()
        .withColumns(
            {
                "number": row_number().over(edition_window),
                "next_date": lead("edition_date").over(edition_window),
            }
        )
    )
    zone_window = Window.partitionBy(*ZONE_COLUMNS).orderBy("number")
    return (
        parse_edition_zones(lines)
        .join(editions, "edition_date")
        .withColumn("unbroken_run", col("number") - row_number().over(zone_window))
        .groupBy(*ZONE_COLUMNS, "unbroken_run")
        .agg(
            F.min("edition_date").alias("valid_from"),
            max_by("next_date", "number").alias("valid_to"),
        )
        .selectExpr(
            "locationid",
            "valid_from",
            "valid_to",
            *ZONE_NAME_COLUMNS,
            "valid_to IS NULL AS is_current",
        )
    )


def merge_editions(lake: Lake, lines: DataFrame) -> DataFrame:
    """Write the raw lines of one or more editions to the lake, then rebuild the history and read it back.

    Editions are stored unmodified and the history is derived from all of them, so they may arrive
    out of order and the merge is idempotent.
    """
    lake.zone_editions.replace_partitions(lines)
    return lake.zone_history.replace(
        build_zone_history(lake.zone_editions.read(lines.schema))
    )
