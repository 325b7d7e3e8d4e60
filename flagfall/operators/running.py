"""Running totals and exact order statistics that avoid sorting a large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, expr, first

from flagfall.sources.workspace import materialize

ROWS_PER_BUCKET = 250_000
MAX_BUCKETS = 20_000
_SAMPLES_PER_BUCKET = 20


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    agg_func: Callable[[str], Column] = F.sum,
    rows_per_slice: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add each group's running aggregate through the current row (``so_far``) and its full aggregate (``overall``).

    Rows must be unique by ``keys`` and ``order_col``, which must be numeric and non-null. ``agg_func`` is
    sum, min or max. If a group is too large for one task, rows are range-partitioned on ``order_col`` into
    equal-sized buckets. Each task sorts one bucket, preceded by an offset row that aggregates the earlier buckets.
    """
    df = materialize(df)
    boundaries = _estimate_bucket_boundaries(df, keys, order_col, rows_per_slice)
    if not boundaries:
        return _with_window_totals(
            df, keys, order_col, value_col, agg_func, Window.currentRow
        )

    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=order_col,
        outputCol="_slice",
        handleInvalid="keep",
    )
    bucketed_df = bucketizer.transform(df).withColumn(
        "_slice", col("_slice").cast("int")
    )
    subtotals_df = bucketed_df.groupBy(*keys, "_slice").agg(
        agg_func(value_col).alias(value_col)
    )
    offsets_df = _with_window_totals(
        subtotals_df, keys, "_slice", value_col, agg_func, last_row=-1
    )
    bucket_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(asc_nulls_first(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_df.unionByName(
            offsets_df.withColumn(value_col, col("so_far")), allowMissingColumns=True
        )
        .repartitionById(len(boundaries) + 1, "_slice")
        .withColumns(
            {
                "so_far": agg_func(value_col).over(bucket_window),
                "overall": first("overall").over(bucket_window),
            }
        )
        .filter(col(order_col).isNotNull())
        .drop("_slice")
    )


def compute_rank_ranges(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ascending rank range of each distinct numeric value in each group.

    ``first_place`` and ``last_place`` range from 1 to ``group_size``. Equal values are counted
    before the shuffle, so only distinct values are sorted.
    """
    value_counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    return with_running_total(value_counts_df, keys, value_col, "copies").selectExpr(
        *keys,
        value_col,
        "so_far - copies + 1 AS first_place",
        "so_far AS last_place",
        "overall AS group_size",
    )


def get_values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Return one row per group with its ``group_size`` and the exact value at each named rank.

    Each rank is 1-based and given as a SQL expression over ``group_size``, such as ``(group_size + 1) DIV 2``.
    """
    agg_exprs = [
        expr(
            f"max(if({rank} BETWEEN first_place AND last_place, {value_col}, NULL)) AS {name}"
        )
        for name, rank in ranks.items()
    ]
    return (
        compute_rank_ranges(df, keys, value_col)
        .groupBy(*keys, "group_size")
        .agg(*agg_exprs)
    )


def _with_window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    agg_func: Callable[[str], Column],
    last_row: int,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_col)
    frame_ends = {"so_far": last_row, "overall": Window.unboundedFollowing}
    frames = {
        name: window.rowsBetween(Window.unboundedPreceding, end)
        for name, end in frame_ends.items()
    }
    return df.withColumns(
        {name: agg_func(value_col).over(frame) for name, frame in frames.items()}
    )


def _estimate_bucket_boundaries(
    df: DataFrame, keys: Sequence[str], order_col: str, rows_per_slice: int
) -> list[float]:
    """Estimate ``order_col`` bucket boundaries from a bounded sample. Return an empty list if every group is small."""
    max_group_size, total_rows = (
        df.groupBy(*keys).count().selectExpr("nvl(max(count), 0)", "sum(count)").first()
    )
    if max_group_size <= rows_per_slice:
        return []
    sample_size = _SAMPLES_PER_BUCKET * min(
        total_rows // rows_per_slice + 1, MAX_BUCKETS
    )
    sampled_rows = (
        df.select(col(order_col).cast("double"))
        .sample(min(sample_size / total_rows, 1.0), seed=0)
        .collect()
    )
    sorted_values = sorted(value for (value,) in sampled_rows if math.isfinite(value))
    return sorted(set(sorted_values[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]))
