"""Streaming deduplication state, stored in a table so that it can grow without bound."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from flagfall.operators.joins import join_null_safe
from flagfall.sources.files import Location
from flagfall.sources.table import Table
from flagfall.streaming.job import (
    BATCH_ID_COLUMN,
    BATCH_PARTITIONING,
    DATE_PARTITIONING,
    DATE_COLUMN,
    append_batch,
)
from flagfall.trips import pickup_date


class SeenKeyStore:
    """Stores each distinct key once, with the ID of the batch in which it first appeared.

    The key includes the pickup time, so duplicates always fall in the same date partition.
    """

    def __init__(self, location: Location, key: StructType) -> None:
        self.table = Table(location, DATE_PARTITIONING | BATCH_PARTITIONING)
        self.key = key

    def add(self, keys_df: DataFrame, batch_id: int) -> list[date]:
        """Store the keys not seen in any earlier batch, and return all of this batch's pickup dates.

        Stored keys for those dates are semi-joined to the batch first, so that a small batch can be
        broadcast and the stored keys need no shuffle.
        """
        incoming_df = keys_df.distinct().withColumn(DATE_COLUMN, pickup_date())
        dates = self.table.partitions_of(keys_df.withColumn(DATE_COLUMN, pickup_date()))
        duplicates_df = join_null_safe(
            self.read(dates).filter(col(BATCH_ID_COLUMN) < batch_id),
            incoming_df,
            self.key.names,
            "semi",
        )
        new_keys_df = join_null_safe(incoming_df, duplicates_df, self.key.names, "anti")
        append_batch(self.table, new_keys_df.hint("rebalance", DATE_COLUMN), batch_id)
        return dates

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the keys for the given pickup dates (default: all), with `DATE_COLUMN` and `BATCH_ID_COLUMN`."""
        schema = f"{self.key.toDDL()}, {DATE_COLUMN} DATE, {BATCH_ID_COLUMN} BIGINT"
        return (
            self.table.read(schema)
            if dates is None
            else self.table.read_partitions(dates, schema)
        )
