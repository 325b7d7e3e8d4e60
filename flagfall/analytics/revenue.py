"""Revenue analytics by time, location and price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    desc,
    expr,
    first,
    try_divide,
    unix_date,
)

from flagfall.functions.amounts import sum_amount, round_amount
from flagfall.functions.wallclock import format_month, month_number_sql, month_start
from flagfall.operators.running import compute_rank_ranges
from flagfall.totals import rollup_total_aggs, compute_daily_totals, trip_total_aggs
from flagfall.trips import PICKUP
from flagfall.zones import parse_edition_zones, with_zone


def compute_daily_zone_revenue(trips: DataFrame) -> DataFrame:
    """Return daily revenue per pickup location, with rolling 7-calendar-day and month-to-date totals."""
    location_window = Window.partitionBy("pulocationid").orderBy(unix_date("trip_date"))
    month_to_date_window = Window.partitionBy(
        "pulocationid", month_start("trip_date")
    ).orderBy("trip_date")
    return compute_daily_totals(trips).select(
        "pulocationid",
        "trip_date",
        "trip_count",
        "total_revenue",
        sum_amount("total_revenue", over=location_window.rangeBetween(-6, 0)).alias(
            "revenue_7d"
        ),
        sum_amount("total_revenue", over=month_to_date_window).alias(
            "revenue_month_to_date"
        ),
    )


def compute_revenue_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up revenue by month, pickup borough and zone. ``grain`` distinguishes subtotals from null names."""
    return (
        with_zone(compute_daily_totals(trips), zones, "pickup")
        .withColumn("pickup_month", format_month("trip_date"))
        .rollup("pickup_month", "borough", "zone")
        .agg(
            expr(
                "elt(1 + bit_count(grouping_id()), 'zone', 'borough', 'month', 'all') AS grain"
            ),
            *rollup_total_aggs(),
            count_distinct("trip_date").alias("active_days"),
        )
        .selectExpr(
            "grain",
            "pickup_month",
            "borough",
            "zone",
            "trip_count",
            "total_revenue",
            "total_revenue / trip_count AS avg_ticket",
            "active_days",
        )
    )


def compute_monthly_zone_ranking(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank pickup zones by monthly revenue, including the previous calendar month's rank and revenue."""
    by_location = trips.groupBy(month_start(PICKUP).alias("month"), "pulocationid").agg(
        *trip_total_aggs()
    )
    by_zone = (
        with_zone(by_location, zones, "pickup")
        .groupBy(format_month("month").alias("pickup_month"), "zone", "borough")
        .agg(sum_amount("total_revenue").alias("total_revenue"))
        .withColumn("total_revenue", round_amount("total_revenue"))
    )
    month_window = Window.partitionBy("pickup_month")
    rank_window = month_window.orderBy(desc("total_revenue"))
    previous_month_window = (
        Window.partitionBy("zone", "borough")
        .orderBy(expr(month_number_sql("pickup_month")))
        .rangeBetween(-1, -1)
    )
    share = try_divide(
        sum_amount("total_revenue", over=rank_window),
        sum_amount("total_revenue", over=month_window),
    )
    return by_zone.withColumns(
        {"revenue_rank": F.rank().over(rank_window), "cumulative_share": share}
    ).withColumns(
        {
            "previous_rank": first("revenue_rank").over(previous_month_window),
            "previous_revenue": first("total_revenue").over(previous_month_window),
        }
    )


def compute_revenue_by_zone_as_of(trips: DataFrame, zone_lines: DataFrame) -> DataFrame:
    """Return revenue by zone, using a point-in-time join on pickup date to the raw zone lookup editions.

    The edition dates (at most one per day) are collected into an array, from which each daily total
    selects the edition in effect. This turns a range join into an equi-join.
    """
    edition_dates = zone_lines.agg(collect_set("edition_date")).scalar()
    return (
        compute_daily_totals(trips)
        .withColumn("edition_dates", edition_dates)
        .withColumn(
            "edition_date",
            expr("array_max(filter(edition_dates, date -> date <= trip_date))"),
        )
        .withColumnRenamed("pulocationid", "locationid")
        .join(parse_edition_zones(zone_lines), ["edition_date", "locationid"], "left")
        .groupBy("edition_date", "zone", "borough")
        .agg(*rollup_total_aggs())
    )


def compute_revenue_by_price_decile(trips: DataFrame) -> DataFrame:
    """Split trips into equal-sized price deciles and return the revenue of each.

    ``ntile`` would sort all trips in a single task. Instead, each distinct price gets a rank range,
    and its trips are allocated arithmetically to the deciles that the range overlaps.
    """

    def decile_sql(rank: str) -> str:
        return f"10 * ({rank} - 1) DIV group_size + 1"

    def last_rank_sql(decile: str) -> str:
        return f"(({decile}) * group_size + 9) DIV 10"

    decile_allocations = (
        compute_rank_ranges(trips, [], "total_amount")
        .withColumn(
            "decile",
            expr(
                f"explode(sequence({decile_sql('first_place')}, {decile_sql('last_place')}))"
            ),
        )
        .selectExpr(
            "CAST(decile AS INT) AS decile",
            "total_amount",
            f"least(last_place, {last_rank_sql('decile')})"
            f" - greatest(first_place - 1, {last_rank_sql('decile - 1')}) AS trips",
        )
    )
    return (
        decile_allocations.groupBy("decile")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.min("total_amount").alias("min_amount"),
            F.max("total_amount").alias("max_amount"),
            sum_amount("total_amount", times="trips").alias("total_revenue"),
        )
        .withColumn(
            "revenue_share",
            col("total_revenue")
            / sum_amount("total_revenue", over=Window.partitionBy()),
        )
    )
