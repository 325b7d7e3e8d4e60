"""Helpers for combining DataFrames: unions by name, null-safe joins and lookup filters.

Only `BloomFilter`, whose size is bounded, forces a broadcast. Elsewhere Spark broadcasts a side when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

MAX_ISIN_VALUES = 5000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping keys while allowing Spark's skew join optimization.

    Spark splits skewed partitions only if both sides come directly from a shuffle, and a plain join
    would reuse the aggregate's partitioning. A null-safe join forces the aggregate to be reshuffled.
    """
    return join_null_safe(df, summary_df, keys, how)


def isin_null_safe(column: Column | str, values: Collection) -> Column:
    """Like ``isin``, but ``values`` may include null and the result is never null."""
    column = col(column) if isinstance(column, str) else column
    # Pass dates as strings: date literals go through Java's Julian calendar, which rejects some dates from faulty clocks.
    literals = [
        value.isoformat() if isinstance(value, date) else value
        for value in values
        if value is not None
    ]
    is_match = column.isNotNull() & column.isin(literals)
    return is_match | column.isNull() if None in values else is_match


def filter_by_lookup(
    df: DataFrame, lookup_df: DataFrame, column: str, max_values: int = MAX_ISIN_VALUES
) -> DataFrame:
    """Return the rows whose ``column`` value appears in the same column of ``lookup_df``.

    Uses an ``isin`` filter, which enables file skipping, for up to ``max_values`` values and a semi join otherwise.
    """
    lookup_keys_df = lookup_df.select(column).distinct()
    values = [row[0] for row in lookup_keys_df.take(max_values + 1)]
    if len(values) <= max_values:
        return df.filter(isin_null_safe(column, values))
    return join_null_safe(df, lookup_keys_df, [column], "semi")
