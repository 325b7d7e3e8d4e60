"""Random sampling. A seed makes a sample reproducible as long as the input files stay the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, rand

from flagfall.operators.ranking import top_n_per_group
from flagfall.operators.rules import ERROR_TYPE
from flagfall.totals import rollup_total_aggs, trip_total_aggs
from flagfall.trips import SOURCE_FILE, TRIP_KEY
from flagfall.zones import with_zone


def estimate_revenue(
    valid_df: DataFrame,
    zones_df: DataFrame,
    one_in_n: int = 10,
    seed: int | None = None,
) -> DataFrame:
    """Estimate revenue and its standard error by pickup borough from a Bernoulli sample."""
    location_totals_df = (
        valid_df.sample(fraction=1 / one_in_n, seed=seed)
        .groupBy("pulocationid")
        .agg(*trip_total_aggs(), expr("sum(total_amount * total_amount) AS squares"))
    )
    return (
        with_zone(location_totals_df, zones_df, "pickup")
        .groupBy("borough")
        .agg(*rollup_total_aggs(), F.sum("squares").alias("squares"))
        .selectExpr(
            "borough",
            "trip_count AS sampled_rows",
            f"{one_in_n} * total_revenue AS est_revenue",
            f"sqrt({one_in_n * (one_in_n - 1)} * squares) AS std_error",
        )
    )


def sample_quarantine(
    quarantine_df: DataFrame, sample_size: int = 20, seed: int | None = None
) -> DataFrame:
    """Randomly sample up to ``sample_size`` rejected rows per file and error code for manual review."""
    strata_columns = [SOURCE_FILE, ERROR_TYPE]
    randomized_df = quarantine_df.select(*strata_columns, *TRIP_KEY).withColumn(
        "lot", rand(seed)
    )
    strata_counts_df = quarantine_df.groupBy(*strata_columns).agg(
        count("*").alias("stratum_rows")
    )
    return (
        top_n_per_group(
            randomized_df, strata_columns, [col("lot")], sample_size, "sample_no"
        )
        .join(strata_counts_df, strata_columns)
        .selectExpr(
            f"{SOURCE_FILE} AS source_file",
            ERROR_TYPE,
            "sample_no",
            "stratum_rows",
            *TRIP_KEY,
        )
    )
