"""Detection of rows that refer to the same trip: duplicates dropped in silver, and charge reversals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, struct, xxhash64

from flagfall.functions.content import get_business_columns, quoted
from flagfall.operators.dedup import find_duplicate_candidates
from flagfall.operators.rules import ValidationRules
from flagfall.sources.workspace import materialize
from flagfall.trips import (
    DROPOFF,
    PICKUP,
    QUALITY_RULES,
    ROUTE_COLUMNS,
    SOURCE_FILE,
    TRIP_KEY,
)

# Key columns that match a reversal to the charge it cancels.
RIDE_KEY = ("vendorid", PICKUP, DROPOFF, *ROUTE_COLUMNS)
CHARGE_KEY = (*RIDE_KEY, "amount")


def find_duplicate_keys(valid_df: DataFrame) -> DataFrame:
    """Return one row per duplicated trip key, with its row count, distinct versions, source files and tip range."""
    non_key_columns = [
        quoted(name)
        for name in get_business_columns(valid_df)
        if name.lower() not in TRIP_KEY
    ]
    return (
        find_duplicate_candidates(valid_df, TRIP_KEY)
        .groupBy(*TRIP_KEY, *non_key_columns, SOURCE_FILE)
        .count()
        .groupBy(*TRIP_KEY)
        .agg(
            F.sum("count").alias("copies"),
            count_distinct(struct(*non_key_columns)).alias("versions"),
            count_distinct(SOURCE_FILE).alias("file_count"),
            F.min(SOURCE_FILE).alias("first_file"),
            F.max(SOURCE_FILE).alias("last_file"),
            F.min("tip_amount").alias("min_tip"),
            F.max("tip_amount").alias("max_tip"),
        )
        .filter("copies > 1")
    )


def select_charges_and_reversals(
    raw_df: DataFrame, rules: ValidationRules = QUALITY_RULES
) -> DataFrame:
    """Select valid charges and candidate reversals (negative totals), with the `CHARGE_KEY` columns."""
    is_reversal = expr(
        " AND ".join(
            [
                "total_amount < 0",
                *(f"{c} IS NOT NULL" for c in (PICKUP, DROPOFF, *ROUTE_COLUMNS)),
            ]
        )
    )
    return raw_df.filter(rules.passes() | is_reversal).selectExpr(
        *RIDE_KEY,
        "abs(total_amount) AS amount",
        "total_amount < 0 AS is_reversal",
        SOURCE_FILE,
    )


def match_reversals(raw_df: DataFrame) -> DataFrame:
    """Return one row per reversed charge key, flagging whether the charge exists and so counts as revenue.

    Reversals are rare, so a semi join on their key hashes prefilters the charges. Both sides are then counted
    in one aggregation, so duplicates on either side cause no join fan-out.
    """
    transactions_df = select_charges_and_reversals(raw_df).withColumn(
        "_key_hash", xxhash64(*CHARGE_KEY)
    )
    return (
        transactions_df.join(
            materialize(
                transactions_df.filter("is_reversal").select("_key_hash").distinct()
            ),
            "_key_hash",
            "semi",
        )
        .groupBy(PICKUP, *(name for name in CHARGE_KEY if name != PICKUP))
        .agg(
            expr("count_if(is_reversal) AS reversal_rows"),
            expr("count_if(NOT is_reversal) AS charge_rows"),
            expr(f"min(if(is_reversal, {SOURCE_FILE}, NULL)) AS reversal_file"),
            expr(f"min(if(is_reversal, NULL, {SOURCE_FILE})) AS charge_file"),
        )
        .filter("reversal_rows > 0")
        .selectExpr(
            *CHARGE_KEY,
            "reversal_rows",
            "charge_rows",
            "charge_rows > 0 AS matched",
            "reversal_file",
            "charge_file",
        )
    )
