"""Top-N selection per group and row numbering for small results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from flagfall.functions.content import quoted

POSITION_COLUMN = "position"


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the given columns."""
    return [asc_nulls_last(quoted(name)) for name in columns]


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = POSITION_COLUMN,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Filtering directly on the row number lets Spark apply the group limit before the shuffle, so a
    skewed group shuffles at most ``n`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, keys, order, 1, "_place").drop("_place")


def with_position(summary_df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based ``position``. Sorts in a single task, so use only on small results (a row per file, metric or day)."""
    return summary_df.withColumn(
        POSITION_COLUMN, F.row_number().over(Window.orderBy(*order))
    )
