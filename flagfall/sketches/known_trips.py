"""Bloom filter pre-check of new deliveries against existing trips, without scanning those trips."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flagfall.operators.bloom import build_bloom_filter, probe_bloom_filter
from flagfall.operators.schema import conform_to_schema
from flagfall.trips import TRIP_KEY, TRIP_SCHEMA


def build_trip_bloom_filter(valid_df: DataFrame) -> DataFrame:
    """Build a Bloom filter of the trip keys (a few bytes per trip) to store for `screen_delivery`."""
    return build_bloom_filter(_select_typed_keys(valid_df), TRIP_KEY)


def screen_delivery(valid_df: DataFrame, bloom_filter_df: DataFrame) -> DataFrame:
    """Return a delivery's distinct trip keys with a ``maybe_known`` flag. False means definitely new."""
    return probe_bloom_filter(
        _select_typed_keys(valid_df).distinct(),
        bloom_filter_df,
        TRIP_KEY,
        "maybe_known",
    )


def _select_typed_keys(valid_df: DataFrame) -> DataFrame:
    """Select the key columns, cast to their declared types so that hashes match across source schemas."""
    return conform_to_schema(valid_df, TRIP_SCHEMA).select(*TRIP_KEY)
