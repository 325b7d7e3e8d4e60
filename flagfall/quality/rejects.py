"""Vendor data quality: daily reject rates, alerts against historical rates, and reporting gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    try_divide,
)

from flagfall.functions.amounts import sum_amount
from flagfall.functions.wallclock import seconds_between, time_bucket
from flagfall.operators.rules import ERROR_TYPE, ValidationRules
from flagfall.plans.audit import ERRORS_BY_TYPE_METRIC, TOTAL_METRIC
from flagfall.trips import DATASET, PICKUP, QUALITY_RULES, pickup_date


def vendor_daily_quality(
    raw_df: DataFrame, rules: ValidationRules = QUALITY_RULES
) -> DataFrame:
    """Return reject counts and the most frequent error per vendor and pickup date. Rule order breaks ties."""
    return (
        raw_df.groupBy("vendorid", pickup_date().alias("trip_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(~rules.passes()).alias("invalid_rows"),
            *rules.counts(),
        )
        .withColumns({"codes": lit(rules.codes), "counts": array(*rules.codes)})
        .selectExpr(
            "vendorid",
            "trip_date",
            "row_count",
            "invalid_rows",
            f"{' + '.join(rules.codes)} AS error_count",
            "invalid_rows / row_count AS invalid_share",
            "if(invalid_rows > 0, codes[array_position(counts, array_max(counts)) - 1], NULL) AS top_error",
            "array_max(counts) AS top_error_rows",
        )
    )


def error_combinations(
    raw_df: DataFrame, rules: ValidationRules = QUALITY_RULES
) -> DataFrame:
    """Aggregate rejected rows and their revenue by vendor and exact combination of error codes.

    Per-code counts don't show that one meter fault can raise several codes, or that fixing one column
    only recovers the rows with no other error.
    """
    return (
        raw_df.filter(~rules.passes())
        .groupBy("vendorid", rules.error_text().alias("errors"))
        .agg(
            count("*").alias("row_count"),
            sum_amount("greatest(total_amount, 0)").alias("held_revenue"),
        )
        .withColumn(
            "vendor_share",
            expr("row_count / sum(row_count) OVER (PARTITION BY vendorid)"),
        )
    )


def reject_rate_alarms(
    raw_df: DataFrame,
    quality_audit_df: DataFrame,
    num_stddevs: float = 3,
    rules: ValidationRules = QUALITY_RULES,
) -> DataFrame:
    """Return each error code's rate, flagged if over ``num_stddevs`` standard deviations above its historical mean.

    A run appended to the audit twice counts once, and a code missing from a run has a rate of 0 for that run.
    """
    current_rates_df = (
        raw_df.agg(count("*").alias("total"), *rules.counts())
        .unpivot("total", None, ERROR_TYPE, "errors")
        .select(ERROR_TYPE, try_divide("errors", "total").alias("current_rate"))
    )

    def build_metric_sql(metric_name: str, code_sql: str) -> str:
        return f"max(if(metric_name = '{metric_name}' AND {ERROR_TYPE} <=> {code_sql}, metric_value, NULL))"

    historical_rates_df = (
        quality_audit_df.filter(col("dataset") == DATASET)
        .groupBy("quality_run_id")
        .agg(
            expr(f"{build_metric_sql(TOTAL_METRIC, 'NULL')} AS total"),
            *(
                expr(
                    f"coalesce({build_metric_sql(ERRORS_BY_TYPE_METRIC, repr(code))}, 0) AS {code}"
                )
                for code in rules.codes
            ),
        )
        .filter("total > 0")
        .unpivot("total", rules.codes, ERROR_TYPE, "errors")
        .groupBy(ERROR_TYPE)
        .agg(
            expr("count(*) AS history_runs"),
            expr("avg(errors / total) AS mean_rate"),
            expr("stddev_samp(errors / total) AS stddev_rate"),
        )
    )
    return (
        current_rates_df.join(historical_rates_df, ERROR_TYPE, "left")
        .fillna(0, ["history_runs"])
        .selectExpr(
            "*",
            f"coalesce(current_rate > mean_rate + {num_stddevs} * stddev_rate, false) AS alarm",
        )
    )


def find_vendor_reporting_gaps(
    raw_df: DataFrame, threshold_seconds: int = 3 * 3600
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between a vendor's pickups, which may indicate missing trips.

    No such gap fits inside a time bucket of that length, so only the first and last pickup of each
    bucket are compared. This leaves a few rows per vendor and day, regardless of trip volume.
    """
    buckets_df = (
        raw_df.filter(f"vendorid IS NOT NULL AND {PICKUP} IS NOT NULL")
        .groupBy("vendorid", time_bucket(PICKUP, threshold_seconds).alias("slot"))
        .agg(F.min(PICKUP).alias("gap_end"), F.max(PICKUP).alias("last_pickup"))
    )
    return (
        buckets_df.withColumn(
            "gap_start",
            lag("last_pickup").over(Window.partitionBy("vendorid").orderBy("slot")),
        )
        .withColumn("seconds", seconds_between("gap_start", "gap_end"))
        .filter(f"seconds > {threshold_seconds}")
        .selectExpr(
            "vendorid",
            "gap_start",
            "gap_end",
            "CAST(seconds AS DOUBLE) / 3600 AS gap_hours",
        )
    )
