"""Per-trip models for duration, tip probability and distance.

Each function trains on ``train_df`` and adds its prediction to ``score_df``. Features and labels are
clamped to plausible ranges, so outliers such as a meter left running all day can't skew the fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from flagfall.functions.wallclock import minutes_between_sql
from flagfall.models.linear import (
    FeatureSpec,
    log_scale_sql,
    predict_probability,
    predict_value,
)
from flagfall.trips import DROPOFF, PICKUP, STANDARD_RATE
from flagfall.zones import with_both_zones

PLAUSIBLE_MINUTES = (1, 180)
PLAUSIBLE_MILES = (0.1, 100)
PLAUSIBLE_FARE = (2, 500)

_MINUTES_SQL = minutes_between_sql(PICKUP, DROPOFF)
_TIME_OF_WEEK_SQL = f"if(weekday({PICKUP}) >= 5, 24, 0) + hour({PICKUP})"
_BOROUGH_FEATURES = {"from_borough": "pickup_borough", "to_borough": "dropoff_borough"}

_HAS_DISTANCE_SQL = (
    f"(trip_distance BETWEEN {PLAUSIBLE_MILES[0]} AND {PLAUSIBLE_MILES[1]}) IS TRUE"
)
_LOG_MILES_SQL = (
    f"if({_HAS_DISTANCE_SQL}, {log_scale_sql('trip_distance', *PLAUSIBLE_MILES)}, 0)"
)
DURATION_FEATURES = FeatureSpec(
    numbers={"miles": _LOG_MILES_SQL, "miles_squared": f"pow({_LOG_MILES_SQL}, 2)"},
    categories={
        "without_distance": f"if({_HAS_DISTANCE_SQL}, NULL, pulocationid = dolocationid)",
        "time_of_week": _TIME_OF_WEEK_SQL,
        **_BOROUGH_FEATURES,
    },
)

TIP_FEATURES = FeatureSpec(
    numbers={},
    categories={
        "minutes": log_scale_sql(_MINUTES_SQL, *PLAUSIBLE_MINUTES, steps=2),
        "part_of_day": f"hour({PICKUP}) DIV 2",
        "rate": "ratecodeid",
        **_BOROUGH_FEATURES,
    },
)

# Only metered fares are predictive of distance.
_IS_METERED_SQL = f"(ratecodeid <=> {STANDARD_RATE} OR ratecodeid IS NULL) AND (fare_amount > 0) IS TRUE"
_LOG_FARE_SQL = f"if({_IS_METERED_SQL}, {log_scale_sql('fare_amount', *PLAUSIBLE_FARE, steps=20)}, 0)"
_LOG_MINUTES_SQL = log_scale_sql(_MINUTES_SQL, *PLAUSIBLE_MINUTES)
DISTANCE_FEATURES = FeatureSpec(
    numbers={
        "fare": _LOG_FARE_SQL,
        "fare_squared": f"pow({_LOG_FARE_SQL}, 2)",
        "metered_minutes": f"if({_IS_METERED_SQL}, {_LOG_MINUTES_SQL}, 0)",
        "other_minutes": f"if({_IS_METERED_SQL}, 0, {_LOG_MINUTES_SQL})",
    },
    categories={
        "metered": _IS_METERED_SQL,
        "same_zone": "pulocationid = dolocationid",
        "time_of_week": _TIME_OF_WEEK_SQL,
    },
)


def predict_duration(
    train_df: DataFrame, score_df: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add ``predicted_minutes`` based on pickup time, pickup and dropoff boroughs, and distance."""
    label_sql = log_scale_sql(_MINUTES_SQL, *PLAUSIBLE_MINUTES, steps=1000)
    scored = predict_value(
        with_both_zones(train_df, zones),
        with_both_zones(score_df, zones),
        DURATION_FEATURES,
        label_sql,
    )
    return scored.select(
        *score_df.columns,
        _from_log_scale(*PLAUSIBLE_MINUTES).alias("predicted_minutes"),
    )


def predict_tipping(
    train_df: DataFrame, score_df: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add ``tip_probability`` based on duration, time of day, rate code and boroughs. Uses no monetary features."""
    labelled = with_both_zones(train_df.filter("tip_amount IS NOT NULL"), zones)
    scored = predict_probability(
        labelled, with_both_zones(score_df, zones), TIP_FEATURES, "tip_amount > 0"
    )
    return scored.select(*score_df.columns, col("chance").alias("tip_probability"))


def estimate_distance(train_df: DataFrame, score_df: DataFrame) -> DataFrame:
    """Add ``estimated_distance`` based on fare, duration and time of week."""
    label_sql = log_scale_sql("trip_distance", *PLAUSIBLE_MILES, steps=1000)
    scored = predict_value(train_df, score_df, DISTANCE_FEATURES, label_sql)
    return scored.select(
        *score_df.columns, _from_log_scale(*PLAUSIBLE_MILES).alias("estimated_distance")
    )


def _from_log_scale(low: float, high: float) -> Column:
    return expr(f"least(greatest(exp(prediction), {low}D), {high}D)")
