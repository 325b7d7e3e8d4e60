"""Impact of data quality errors and corrections on reported revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    count_if,
    desc,
    expr,
    lit,
    rank,
)

from flagfall.functions.amounts import sum_amount, round_amount
from flagfall.functions.wallclock import format_month, month_start
from flagfall.operators.joins import isin_null_safe
from flagfall.plans.resends import get_source_files
from flagfall.quality.repeats import RIDE_KEY
from flagfall.trips import PICKUP, QUALITY_RULES, SOURCE_FILE, TRIP_KEY, valid_rows
from flagfall.zones import with_zone


def build_revenue_waterfall(raw_df: DataFrame) -> DataFrame:
    """Reconcile the sum of all delivered totals to net revenue, by pickup month.

    ``reported_revenue`` is ``delivered_amount`` minus ``rejected_amount`` and ``repeated_amount``.
    It still includes trips whose reversal was rejected for its negative total; ``net_revenue`` excludes them.
    Each distinct reversal cancels at most one trip.
    """
    charges_df = (
        raw_df.groupBy(*TRIP_KEY)
        .agg(count("*").alias("copies"))
        .withColumn("is_valid", QUALITY_RULES.passes())
        .groupBy(*RIDE_KEY, F.abs("total_amount").alias("amount"))
        .agg(
            sum_amount("total_amount", times="copies").alias("delivered"),
            sum_amount("if(is_valid, NULL, total_amount)", times="copies").alias(
                "rejected"
            ),
            sum_amount(
                "if(is_valid AND copies > 1, total_amount, NULL)", times="copies - 1"
            ).alias("repeated"),
            sum_amount("if(is_valid, total_amount, NULL)").alias("reported"),
            expr("count_if(is_valid) AS trips"),
            expr("least(count_if(is_valid), count_if(total_amount < 0)) AS cancelled"),
        )
    )
    amount_aggs = {
        "delivered_amount": sum_amount("delivered"),
        "rejected_amount": sum_amount("rejected"),
        "repeated_amount": sum_amount("repeated"),
        "reported_revenue": sum_amount("reported"),
        "reversed_amount": sum_amount(
            "if(cancelled > 0, amount, NULL)", times="cancelled"
        ),
        "net_revenue": sum_amount(
            "if(trips > cancelled, amount, NULL)", times="trips - cancelled"
        ),
    }
    return (
        charges_df.groupBy(month_start(PICKUP).alias("month"))
        .agg(
            *(
                coalesce(agg_expr, lit(0.0)).alias(name)
                for name, agg_expr in amount_aggs.items()
            )
        )
        .select(format_month("month").alias("pickup_month"), *amount_aggs)
    )


def compute_resend_impact(
    current_df: DataFrame, resend_df: DataFrame, zones_df: DataFrame
) -> DataFrame:
    """Compare each pickup zone's trip count, revenue and rank before and after applying a resend.

    A file in ``resend_df`` replaces the file of the same name in ``current_df``. Both scenarios come from one
    aggregation of the trips, and nothing is written, so a resend can be reviewed before it changes a report.
    """
    is_replaced = isin_null_safe(SOURCE_FILE, get_source_files(resend_df))
    trips_df = (
        valid_rows(current_df)
        .select(*TRIP_KEY, lit(True).alias("before"), (~is_replaced).alias("after"))
        .union(valid_rows(resend_df).selectExpr(*TRIP_KEY, "false", "true"))
        .groupBy(*TRIP_KEY)
        .agg(bool_or("before").alias("before"), bool_or("after").alias("after"))
    )
    scenarios = ("before", "after")
    location_totals_df = trips_df.groupBy("pulocationid").agg(
        *(count_if(scenario).alias(f"trips_{scenario}") for scenario in scenarios),
        *(
            sum_amount(f"if({scenario}, total_amount, 0)").alias(f"revenue_{scenario}")
            for scenario in scenarios
        ),
    )
    return (
        with_zone(location_totals_df, zones_df, "pickup")
        .groupBy("zone", "borough")
        .agg(
            *(
                F.sum(f"trips_{scenario}").alias(f"trips_{scenario}")
                for scenario in scenarios
            ),
            *(
                sum_amount(f"revenue_{scenario}").alias(f"revenue_{scenario}")
                for scenario in scenarios
            ),
        )
        .withColumns(
            {
                f"revenue_{scenario}": round_amount(f"revenue_{scenario}")
                for scenario in scenarios
            }
        )
        .withColumns(
            {
                f"rank_{scenario}": rank().over(
                    Window.orderBy(desc(f"revenue_{scenario}"))
                )
                for scenario in scenarios
            }
        )
    )
