"""Model queries over an extract. Predictive models train on trips before a cutoff date and score the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flagfall.functions.wallclock import minutes_between_sql
from flagfall.models import anomalies, clusters, forecast, tariff, trip_models
from flagfall.sources import extract
from flagfall.trips import (
    DROPOFF,
    PICKUP,
    QUALITY_RULES,
    ROUTE_COLUMNS,
    SOURCE_FILE,
    TRIP_KEY,
    filter_card_fares,
    pickup_date,
)

SCORE_FROM = date(2026, 3, 1)
FORECAST_FROM = date(2026, 3, 25)


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's base fare and per-mile and per-minute rates."""
    return tariff.fit_tariffs(
        tariff.select_metered_rides(extract.valid_trips(spark, data_dir))
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup locations into four clusters by hourly demand profile."""
    return clusters.cluster_profiles(
        clusters.build_hourly_profiles(extract.valid_trips(spark, data_dir))
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_FROM
) -> DataFrame:
    """Return a one-week forecast of daily pickups per location, alongside the actuals."""
    return forecast.backtest(extract.clean_trips(spark, data_dir), start)


def trip_duration_model(
    spark: SparkSession, data_dir: str, score_from: date = SCORE_FROM
) -> DataFrame:
    """Return the actual and predicted duration in minutes for clean trips on or after ``score_from``."""
    train_df, score_df = _split_by_pickup_date(
        extract.clean_trips(spark, data_dir), score_from
    )
    score_df = score_df.selectExpr(
        "*", f"{minutes_between_sql(PICKUP, DROPOFF)} AS actual_minutes"
    )
    return trip_models.predict_duration(
        train_df, score_df, extract.zones(spark, data_dir)
    )


def tip_likelihood_model(
    spark: SparkSession, data_dir: str, score_from: date = SCORE_FROM
) -> DataFrame:
    """Return the tip outcome and predicted tip probability for card fares on or after ``score_from``."""
    fares = filter_card_fares(extract.valid_trips(spark, data_dir)).filter(
        "tip_amount IS NOT NULL"
    )
    train_df, score_df = _split_by_pickup_date(fares, score_from)
    return trip_models.predict_tipping(
        train_df, score_df, extract.zones(spark, data_dir)
    ).selectExpr(
        PICKUP,
        DROPOFF,
        *ROUTE_COLUMNS,
        "trip_distance",
        "fare_amount",
        "tip_amount > 0 AS tipped",
        "tip_probability",
    )


def estimate_missing_distance(
    spark: SparkSession, data_dir: str, check_from: date = SCORE_FROM
) -> DataFrame:
    """Impute distances for rows rejected only for a null distance, and score a holdout set for validation."""
    eligible = QUALITY_RULES.without("NULL_TRIP_DISTANCE").valid(
        extract.trips(spark, data_dir)
    )
    train_df, _ = _split_by_pickup_date(
        eligible.filter("trip_distance > 0"), check_from
    )
    score_df = eligible.filter(
        expr("trip_distance IS NULL")
        | expr("trip_distance > 0") & (pickup_date() >= check_from)
    )
    return trip_models.estimate_distance(train_df, score_df).selectExpr(
        *TRIP_KEY,
        "if(trip_distance IS NULL, 'MISSING', 'CHECK') AS row_kind",
        "estimated_distance",
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and top contributing feature for each valid trip."""
    return anomalies.score_anomalies(extract.valid_trips(spark, data_dir)).selectExpr(
        f"{SOURCE_FILE} AS source_file",
        *TRIP_KEY,
        "fare_amount",
        "tip_amount",
        "anomaly_score",
        "main_reason",
    )


def _split_by_pickup_date(
    trips: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    return trips.filter(pickup_date() < cutoff_date), trips.filter(
        pickup_date() >= cutoff_date
    )
