"""Trip anomaly scoring, to detect data quality issues that explicit rules don't cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from flagfall.functions.wallclock import minutes_between_sql
from flagfall.sources.workspace import materialize
from flagfall.trips import DROPOFF, PICKUP, ROUTE_COLUMNS, TOTAL_AMOUNT_COMPONENTS

_RESIDUAL_AMOUNT_SQL = "total_amount - " + " - ".join(
    f"nvl({component}, 0)" for component in TOTAL_AMOUNT_COMPONENTS
)

# Each feature is a metric and its context: the grouping expressions that define comparable trips.
# Metrics are scaled so that differences below 1 are negligible.
ANOMALY_FEATURES = {
    "speed_for_hour": (
        "try_divide(trip_distance * 60, _minutes)",
        (f"hour({PICKUP})",),
    ),
    "distance_for_route": ("trip_distance", ROUTE_COLUMNS),
    "duration_for_distance": ("_minutes", ("_miles_bin",)),
    "fare_for_distance": ("fare_amount", ("_miles_bin", "ratecodeid")),
    "tip_for_payment": ("try_divide(10 * tip_amount, fare_amount)", ("payment_type",)),
    "total_for_parts": (f"10 * ({_RESIDUAL_AMOUNT_SQL})", ("vendorid",)),
}

# Pseudo-count, in trips, that smooths each context's distribution towards the city-wide one.
_PRIOR_TRIPS = 10


def _log_bin_sql(metric: str) -> str:
    """Return SQL for a signed log2 bin index. Null gets its own bin, and NaN falls in the highest."""
    return f"if({metric} IS NULL, -99, CAST(greatest(least(rint(asinh({metric}) / ln(2)), 40), -40) AS INT))"


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Add each trip's ``anomaly_score`` and its top contributing feature as ``main_reason``.

    A feature's surprisal measures, in bits, how much rarer the trip's bin is than the most common
    bin in the same context. The score is the sum over all features, and is near 0 for a typical trip.
    Histogram counts need no sorting and, unlike a mean, are robust to outliers.
    """
    binned = trips.withColumns(
        {
            "_minutes": expr(minutes_between_sql(PICKUP, DROPOFF)),
            "_miles_bin": expr(_log_bin_sql("trip_distance")),
        }
    ).selectExpr(
        "*",
        *(
            f"xxhash64({', '.join(context)}) AS {feature}_setting"
            for feature, (_, context) in ANOMALY_FEATURES.items()
        ),
        *(
            f"{_log_bin_sql(metric)} AS {feature}_bin"
            for feature, (metric, _) in ANOMALY_FEATURES.items()
        ),
    )
    surprisal = materialize(_compute_surprisal(binned))
    for index, feature in enumerate(ANOMALY_FEATURES):
        feature_surprisal = surprisal.filter(f"aspect = {index}").selectExpr(
            f"setting AS {feature}_setting",
            f"bin AS {feature}_bin",
            f"bits AS {feature}",
        )
        binned = binned.join(
            feature_surprisal, [f"{feature}_setting", f"{feature}_bin"], "left"
        )
    reason_cases = " ".join(
        f"WHEN {feature} THEN '{feature}'" for feature in ANOMALY_FEATURES
    )
    return binned.selectExpr(
        *trips.columns,
        f"{' + '.join(ANOMALY_FEATURES)} AS anomaly_score",
        f"CASE greatest({', '.join(ANOMALY_FEATURES)}) WHEN 0 THEN NULL {reason_cases} END AS main_reason",
    )


def _compute_surprisal(binned: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"{index}, {feature}_setting, {feature}_bin"
        for index, feature in enumerate(ANOMALY_FEATURES)
    )
    bin_counts = materialize(
        binned.selectExpr(
            f"stack({len(ANOMALY_FEATURES)}, {stack_args}) AS (aspect, setting, bin)"
        )
        .groupBy("aspect", "setting", "bin")
        .count()
    )
    city_prior = (
        bin_counts.groupBy("aspect", "bin")
        .agg(F.sum("count").alias("trips"))
        .selectExpr(
            "aspect",
            "bin",
            "trips / sum(trips) OVER (PARTITION BY aspect) AS city_share",
        )
    )
    return (
        bin_counts.join(city_prior, ["aspect", "bin"])
        # Use a leave-one-out count so that a trip can't make its own bin look normal.
        .withColumn("others", expr(f"count - 1 + {_PRIOR_TRIPS} * city_share"))
        .withColumn(
            "most_common", expr("max(others) OVER (PARTITION BY aspect, setting)")
        )
        .selectExpr("aspect", "setting", "bin", "log2(most_common / others) AS bits")
    )
