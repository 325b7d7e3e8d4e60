"""Estimate each vendor's tariff from its fares, to detect meters that charge differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, covar_pop, expr, var_pop

from flagfall.functions.amounts import is_finite
from flagfall.functions.wallclock import minutes_between_sql
from flagfall.trips import DROPOFF, PICKUP, STANDARD_RATE


def select_metered_rides(valid_trips: DataFrame) -> DataFrame:
    """Select the vendor, ``fare``, ``miles`` and ``minutes`` of plausible standard-rate rides."""
    return (
        valid_trips.filter(f"ratecodeid = {STANDARD_RATE}")
        .withColumn("minutes", expr(minutes_between_sql(PICKUP, DROPOFF)))
        .selectExpr(
            "vendorid", "fare_amount AS fare", "trip_distance AS miles", "minutes"
        )
        .filter(is_finite("fare"))
        .filter("fare > 0 AND miles > 0 AND miles <= 100 AND minutes BETWEEN 1 AND 180")
    )


def fit_tariffs(rides: DataFrame, min_rows: int = 10) -> DataFrame:
    """Fit ``fare = base_fare + per_mile * miles + per_minute * minutes`` per vendor by ordinary least squares.

    One aggregation computes means and covariances for all vendors, and the normal equations are solved
    in closed form. A vendor's estimates are null if it has fewer than ``min_rows`` rides, or if miles and
    minutes are constant or collinear, since the rates are then not identifiable.
    """
    moments = rides.groupBy("vendorid").agg(
        count("*").alias("row_count"),
        *(avg(name).alias(name) for name in ("fare", "miles", "minutes")),
        *(var_pop(name).alias(f"var_{name}") for name in ("fare", "miles", "minutes")),
        covar_pop("miles", "minutes").alias("miles_minutes"),
        covar_pop("fare", "miles").alias("fare_miles"),
        covar_pop("fare", "minutes").alias("fare_minutes"),
    )
    determinant_sql = "var_miles * var_minutes - miles_minutes * miles_minutes"
    is_solvable_sql = (
        f"row_count >= {min_rows} AND var_miles > 1e-24 * miles * miles AND var_minutes > 1e-24 * minutes * minutes"
        f" AND {determinant_sql} > 1e-12 * var_miles * var_minutes"
    )
    return (
        moments.selectExpr(
            "*", f"if({is_solvable_sql}, {determinant_sql}, NULL) AS determinant"
        )
        .selectExpr(
            "*",
            "(var_minutes * fare_miles - miles_minutes * fare_minutes) / determinant AS per_mile",
            "(var_miles * fare_minutes - miles_minutes * fare_miles) / determinant AS per_minute",
        )
        .selectExpr(
            "vendorid",
            "row_count",
            "fare - per_mile * miles - per_minute * minutes AS base_fare",
            "per_mile",
            "per_minute",
            "sqrt(abs(var_fare - per_mile * fare_miles - per_minute * fare_minutes)) AS rmse",
        )
    )
