"""Payment type and tip rate analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide, when

from flagfall.functions.amounts import sum_amount, exceeds_sql, is_finite
from flagfall.functions.wallclock import format_month, month_start
from flagfall.totals import trip_total_aggs
from flagfall.trips import (
    CARD_PAYMENT_TYPE,
    PAYMENT_LABELS,
    PICKUP,
    UNKNOWN_PAYMENT,
    filter_card_fares,
    payment_label,
)
from flagfall.zones import with_zone

TIP_BAND_PCT = 5
TOP_TIP_BAND_PCT = 50


def compute_payment_mix_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip counts per payment label and the card revenue share, by month and pickup borough."""
    label_to_column = {
        label: label.lower().replace(" ", "_")
        for label in PAYMENT_LABELS.values()
        if label != UNKNOWN_PAYMENT
    }
    label_to_column[UNKNOWN_PAYMENT] = "unknown_payment"
    by_location = trips.groupBy(
        month_start(PICKUP).alias("month"), "pulocationid", "payment_type"
    ).agg(*trip_total_aggs())
    card_revenue = sum_amount(
        f"if(payment_type = {CARD_PAYMENT_TYPE}, total_revenue, 0)"
    )
    card_share = when(card_revenue == 0, 0.0).otherwise(
        try_divide(card_revenue, sum_amount("total_revenue"))
    )
    return (
        with_zone(by_location, zones, "pickup")
        .withColumn("label", payment_label())
        .groupBy(format_month("month").alias("pickup_month"), "borough")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            *(
                expr(f"sum(if(label = '{label}', trip_count, 0)) AS {column}")
                for label, column in label_to_column.items()
            ),
            card_share.alias("card_revenue_share"),
        )
    )


def compute_tip_rate_distribution(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return a histogram of card tip rates per dropoff borough, in bands of five percentage points.

    Preset tips put many trips exactly on a band boundary, where floating-point error matters: 2.8 / 14
    falls just below 20%. Each trip is therefore compared with its nearest boundary using exact arithmetic.
    """
    nearest_boundary = f"least(rint(100 * tip_amount / fare_amount / {TIP_BAND_PCT}) * {TIP_BAND_PCT}, {TOP_TIP_BAND_PCT})"
    is_below_boundary = exceeds_sql(
        "edge * {fare_amount}", "100 * {tip_amount}", ["fare_amount", "tip_amount"]
    )
    by_location = (
        filter_card_fares(trips)
        .filter(is_finite("fare_amount") & is_finite("tip_amount"))
        .withColumn("edge", expr(f"CAST(greatest({nearest_boundary}, 0) AS INT)"))
        .groupBy(
            "dolocationid",
            expr(f"edge - if({is_below_boundary}, {TIP_BAND_PCT}, 0) AS band_pct"),
        )
        .count()
    )
    return (
        with_zone(by_location, zones, "dropoff")
        .groupBy("borough", "band_pct")
        .agg(F.sum("count").alias("trip_count"))
        .selectExpr(
            "*",
            "trip_count / sum(trip_count) OVER (PARTITION BY borough) AS borough_share",
        )
    )
