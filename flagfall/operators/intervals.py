"""Merge time intervals that overlap or are separated by a small gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_seconds: int,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Merge each group's intervals that are at most ``max_gap_seconds`` apart, aggregating with ``agg_exprs``.

    Each group is sorted in a single task, so pre-aggregate events to one interval per time slot.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = expr(f"{start_col} - _reached > INTERVAL {max_gap_seconds} SECONDS")
    return (
        df.withColumn("_reached", prev_max_end)
        .withColumn("_chain", count_if(exceeds_gap).over(window))
        .groupBy(*keys, "_chain")
        .agg(
            F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *agg_exprs
        )
        .drop("_chain")
    )
