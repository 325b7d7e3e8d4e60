"""Distinct counts, quantiles and frequent routes, from summaries whose size is independent of trip volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nanvl,
    percentile_approx,
    struct,
    xxhash64,
)

from flagfall.functions.content import get_business_columns, quoted
from flagfall.functions.wallclock import format_month, month_start
from flagfall.trips import PICKUP, ROUTE_COLUMNS, SOURCE_FILE, pickup_date
from flagfall.zones import with_zone

# A HyperLogLog sketch of 2^14 buckets has a standard error of 0.8%.
HLL_LOG_BUCKETS = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000


def estimate_column_cardinality(raw_df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count per file and business column."""

    def build_column_stats(name: str) -> Column:
        hash_sql = f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        approx_distinct = expr(
            f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {HLL_LOG_BUCKETS}))"
        )
        return struct(lit(name), count(quoted(name)), approx_distinct)

    return (
        raw_df.groupBy(col(SOURCE_FILE).alias("source_file"))
        .agg(
            array(*map(build_column_stats, get_business_columns(raw_df))).alias(
                "columns"
            )
        )
        .selectExpr(
            "source_file",
            "inline(columns) AS (column_name, filled_rows, approx_distinct)",
        )
    )


def estimate_amount_quantiles(
    valid_df: DataFrame,
    zones_df: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of ``total_amount`` by month and pickup borough. Each is an observed value.

    The sketch can't order NaN, so NaN is replaced with infinity and restored at the ranks it occupies.
    """
    sortable_amount = nanvl("total_amount", lit(float("inf")))
    return (
        with_zone(valid_df, zones_df, "pickup")
        .groupBy(month_start(PICKUP).alias("month"), "borough")
        .agg(
            count("*").alias("row_count"),
            percentile_approx(
                sortable_amount, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
            ).alias("amounts"),
            expr("count_if(NOT isnan(total_amount)) AS numbers"),
            expr("bool_or(total_amount = double('Infinity')) AS has_infinity"),
        )
        .withColumns(
            {"pickup_month": format_month("month"), "percents": lit(list(percentiles))}
        )
        .selectExpr("*", "inline(arrays_zip(percents, amounts)) AS (pct, amount)")
        .selectExpr(
            "pickup_month",
            "borough",
            "pct",
            "row_count",
            "if(amount = double('Infinity') AND (NOT has_infinity OR pct * row_count > 100 * numbers),"
            " double('NaN'), amount) AS approx_amount",
        )
    )


def find_frequent_routes(valid_df: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Return the routes that account for at least ``1 / one_in_n`` of all rows.

    Each task needs one counter per route, which takes no more space than a frequent-items sketch,
    so exact counts cost no more than an estimate.
    """
    route_counts_df = valid_df.groupBy(*ROUTE_COLUMNS).agg(
        count("*").alias("approx_rows")
    )
    total_rows = route_counts_df.agg(F.sum("approx_rows")).scalar()
    return route_counts_df.withColumn("total_rows", total_rows).filter(
        f"approx_rows * {one_in_n} >= total_rows"
    )


def build_daily_route_sketches(valid_df: DataFrame) -> DataFrame:
    """Return the row count and a compact HyperLogLog sketch of the routes for each pickup date."""
    return valid_df.groupBy(pickup_date().alias("trip_date")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64(*ROUTE_COLUMNS), HLL_LOG_BUCKETS).alias("routes"),
    )


def estimate_distinct_routes(daily_sketches_df: DataFrame) -> DataFrame:
    """Roll up daily sketches into row counts and approximate distinct routes by day, week, month and overall."""
    periods_sql = (
        "stack(4, 'day', trip_date, 'week', trunc(trip_date, 'WEEK'), 'month', trunc(trip_date, 'MONTH'),"
        " 'all', NULL) AS (grain, period_start)"
    )
    return (
        daily_sketches_df.selectExpr(periods_sql, "row_count", "routes")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("approx_routes"),
        )
    )
