"""Forecast daily pickups per location."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    first,
    lit,
    sequence,
)

from flagfall.sources.workspace import materialize
from flagfall.trips import pickup_date

# Pseudo-counts, in trips, that shrink a location's share for a day type towards its share at the next
# coarser level. Weekends differ from working days far more than Mondays do from Tuesdays.
_PRIOR_TRIPS = {"is_weekend": 30, "weekday": 1000}

_GROWTH_LAG_DAYS = 28
_MAX_DAILY_GROWTH = 0.005
# Cap on the days of growth applied when trend-adjusting a historical daily total.
_MAX_GROWTH_DAYS = 365


def count_daily_pickups(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per pickup location and ``trip_date``. Days without pickups have no row."""
    return trips.groupBy("pulocationid", pickup_date().alias("trip_date")).agg(
        count("*").alias("trips")
    )


def forecast_pickups(
    daily_counts: DataFrame,
    start: date,
    horizon_days: int = 7,
    half_life_days: int = 56,
) -> DataFrame:
    """Return ``forecast_trips`` for ``horizon_days`` from ``start``, for every location with earlier pickups.

    Per-location counts are mostly noise, so the expected count is the city-wide daily count times the
    location's share, both estimated from the full history. Each day's weight decays exponentially with
    a half-life of ``half_life_days``. The forecast is the median of a Poisson distribution with that
    mean, which minimises the expected absolute error.
    """
    history = (
        daily_counts.withColumns(
            {
                "day": datediff("trip_date", lit(start)),
                "weekday": F.weekday("trip_date"),
            }
        )
        .filter("day < 0")
        .withColumn("weight", F.expr(f"pow(2, day / {half_life_days})"))
    )
    return (
        _estimate_location_shares(history.withColumn("trips", F.expr("trips * weight")))
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .withColumn("trip_date", date_add(lit(start), "day"))
        .filter("weekday = weekday(trip_date)")
        .join(_estimate_city_levels(history), "weekday", "left")
        .withColumn("mean", F.expr("share * level * exp(growth * day)"))
        .select(
            "pulocationid", "trip_date", _poisson_median("mean").alias("forecast_trips")
        )
    )


def backtest(trips: DataFrame, start: date) -> DataFrame:
    """Return a one-week forecast with the actuals and a seasonal naive baseline from the previous week."""
    daily_counts = materialize(count_daily_pickups(trips))
    join_keys = ["pulocationid", "trip_date"]
    return (
        forecast_pickups(daily_counts, start)
        .join(
            daily_counts.withColumnRenamed("trips", "actual_trips"), join_keys, "left"
        )
        .join(
            daily_counts.selectExpr(
                "pulocationid", "trip_date + 7 AS trip_date", "trips AS last_week_trips"
            ),
            join_keys,
            "left",
        )
        .fillna(0, ["actual_trips", "last_week_trips"])
        .select(*join_keys, "actual_trips", "last_week_trips", "forecast_trips")
    )


def _estimate_city_levels(history: DataFrame) -> DataFrame:
    """Estimate the city-wide daily ``growth`` rate and each weekday's trip ``level`` as of day 0.

    Both use weighted medians over the daily totals, so they are robust to storms, holidays and bad timestamps.
    """

    def weighted_median_sql(expr: str) -> str:
        return f"percentile({expr}, 0.5, floor(1e6 * weight) + 1)"

    lag_window = Window.orderBy("day").rangeBetween(
        -_GROWTH_LAG_DAYS, -_GROWTH_LAG_DAYS
    )
    growth_sql = f"nvl({weighted_median_sql('ln(trips / earlier_trips)')} OVER () / {_GROWTH_LAG_DAYS}, 0)"
    return (
        history.filter("trips > 0")
        .groupBy("day", "weekday", "weight")
        .agg(F.sum("trips").alias("trips"))
        .withColumn("earlier_trips", first("trips").over(lag_window))
        .withColumn(
            "growth",
            F.expr(
                f"greatest(least({growth_sql}, {_MAX_DAILY_GROWTH}), {-_MAX_DAILY_GROWTH})"
            ),
        )
        .groupBy("weekday", "growth")
        .agg(
            F.expr(
                weighted_median_sql(
                    f"trips * exp(growth * least(-day, {_MAX_GROWTH_DAYS}))"
                )
            ).alias("level")
        )
    )


def _estimate_location_shares(history: DataFrame) -> DataFrame:
    """Estimate each location's ``share`` of city-wide trips for each day of the week."""
    weekday_totals = array(
        *(F.expr(f"sum(if(weekday = {weekday}, trips, 0))") for weekday in range(7))
    )
    shares = (
        history.groupBy("pulocationid")
        .agg(weekday_totals.alias("week"), F.sum("trips").alias("trips"))
        .withColumn("share", F.expr("try_divide(trips, sum(trips) OVER ())"))
        .selectExpr("pulocationid", "share", "posexplode(week) AS (weekday, trips)")
        .withColumn("is_weekend", F.expr("weekday >= 5"))
    )
    for day_type_col, prior in _PRIOR_TRIPS.items():
        observed = F.sum("trips").over(Window.partitionBy(day_type_col, "pulocationid"))
        expected = col("share") * F.sum("trips").over(Window.partitionBy(day_type_col))
        shares = shares.withColumn(
            "share", col("share") * (observed + prior) / (expected + prior)
        )
    return shares


def _poisson_median(mean_col: str) -> Column:
    """Approximate the Poisson median with the standard closed form. Returns 0 for a null mean."""
    return F.expr(
        f"CAST(if({mean_col} > ln(2), floor({mean_col} + 1 / 3 - 0.02 / {mean_col}), 0) AS DOUBLE)"
    )
