"""Column profiling and month-over-month distribution drift."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, first, lit
from pyspark.sql.types import DataType, NumericType, StringType, TimestampNTZType

from flagfall.functions.content import get_business_columns, quoted
from flagfall.functions.wallclock import month_number_sql
from flagfall.operators.joins import union_by_name
from flagfall.trips import SOURCE_FILE, file_month

# Histogram bin width for each measure monitored for drift.
DRIFT_BIN_WIDTHS = {"total_amount": 5, "trip_distance": 1}


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Compute the exact null count, distinct count, range and top value frequency of each source column.

    Values are pre-aggregated before the shuffle, so skewed values add no cost. Columns of the same
    type are unpivoted and counted together, and each column is read once.
    """
    columns = get_business_columns(raw_df)
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[raw_df.schema[name].dataType].append(name)
    # Seed every column with a zero count so it appears in the profile even if the table is empty.
    zero_counts = raw_df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "CAST(id AS INT) AS place", "0L AS copies"
    )
    value_counts = union_by_name(
        [
            zero_counts,
            *(
                _count_values(raw_df, columns, names, data_type)
                for data_type, names in columns_by_type.items()
            ),
        ]
    )
    return (
        value_counts.groupBy("place")
        .agg(
            lit(columns)[col("place")].alias("column_name"),
            expr("sum(copies) AS row_count"),
            expr("sum(if(filled, 0, copies)) AS null_count"),
            expr("count_if(filled) AS distinct_count"),
            expr("max(if(filled, copies, 0)) AS top_value_rows"),
            expr("min(number) AS min_value"),
            expr("max(number) AS max_value"),
            expr(
                "try_divide(sum(number * copies), sum(if(filled, copies, 0))) AS mean_value"
            ),
            expr("min(time) AS min_time"),
            expr("max(time) AS max_time"),
            expr("max(length) AS max_length"),
        )
        .drop("place")
    )


def _count_values(
    raw_df: DataFrame,
    all_columns: Sequence[str],
    columns: Sequence[str],
    data_type: DataType,
) -> DataFrame:
    """Compute value counts for columns of one data type, keyed by each column's index in ``all_columns``."""
    columns_by_index = {str(all_columns.index(name)): name for name in columns}
    return (
        raw_df.selectExpr(
            *(
                f"{quoted(name)} AS `{index}`"
                for index, name in columns_by_index.items()
            )
        )
        .unpivot([], None, "place", "value")
        .groupBy("place", "value")
        .agg(count("*").alias("copies"))
        .selectExpr(
            "CAST(place AS INT) AS place",
            "copies",
            "value IS NOT NULL AS filled",
            f"CAST({'value' if isinstance(data_type, NumericType) else 'NULL'} AS DOUBLE) AS number",
            f"CAST({'value' if isinstance(data_type, TimestampNTZType) else 'NULL'} AS TIMESTAMP_NTZ) AS time",
            f"length({'value' if isinstance(data_type, StringType) else 'NULL'}) AS length",
        )
    )


def compute_monthly_drift(
    valid_df: DataFrame,
    bin_widths: Mapping[str, float] = DRIFT_BIN_WIDTHS,
    num_bins: int = 21,
) -> DataFrame:
    """Compute each measure's population stability index (PSI) between a file month and the previous month.

    Measures must be non-negative. The last bin is open-ended, and 0.5 is added to every bin count
    (additive smoothing) so that the logarithm is defined for empty bins.
    """
    binned_df = valid_df.selectExpr(
        SOURCE_FILE,
        *(
            f"floor(least({name} / {width}, {num_bins - 1})) AS {name}"
            for name, width in bin_widths.items()
        ),
    )
    histograms = (
        binned_df.groupBy(*binned_df.columns)
        .count()
        .withColumn("source_year_month", file_month())
        .unpivot(["source_year_month", "count"], list(bin_widths), "measure", "bin")
        .groupBy("measure", "source_year_month")
        .agg(
            F.sum("count").alias("row_count"),
            array(
                *(expr(f"sum(if(bin = {b}, count, 0))") for b in range(num_bins))
            ).alias("counts"),
        )
        .withColumn(
            "shares",
            expr(f"transform(counts, n -> (n + 0.5D) / (row_count + {num_bins / 2}D))"),
        )
    )
    month_window = Window.partitionBy("measure").orderBy(
        expr(month_number_sql("source_year_month"))
    )
    return (
        histograms.withColumn(
            "previous", first("shares").over(month_window.rangeBetween(-1, -1))
        )
        .filter("source_year_month IS NOT NULL")
        .selectExpr(
            "measure",
            "source_year_month",
            "row_count",
            "aggregate(zip_with(shares, previous, (p, q) -> (p - q) * ln(p / q)), 0D, (sum, x) -> sum + x)"
            " AS stability_index",
        )
    )
