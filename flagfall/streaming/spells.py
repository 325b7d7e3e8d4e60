"""Gap-based sessionization of pickups by location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flagfall.functions.amounts import sum_amount
from flagfall.functions.wallclock import time_bucket
from flagfall.operators.intervals import merge_intervals
from flagfall.operators.rules import ValidationRules
from flagfall.sources.files import Location
from flagfall.sources.table import Table
from flagfall.streaming.job import (
    BATCH_PARTITIONING,
    DATE_PARTITIONING,
    DATE_COLUMN,
    StreamJob,
    append_batch,
    repartition_by_date,
)
from flagfall.trips import PICKUP, QUALITY_RULES, pickup_date

_SESSION_SCHEMA = (
    "pulocationid BIGINT, spell_start TIMESTAMP_NTZ, spell_end TIMESTAMP_NTZ, row_count BIGINT,"
    f" total_amount_sum DOUBLE, {DATE_COLUMN} DATE"
)


class PickupSessionizer(StreamJob):
    """Maintains sessions ("spells" in the output) of consecutive pickups at most ``max_gap_seconds`` apart.

    Spark's session windows sort all of a location's rows in one task. Instead, each batch is pre-aggregated
    into one partial session per location and time bucket. Buckets are as wide as the maximum gap, so
    pickups in one bucket always share a session. Affected dates are recomputed from all their partial
    sessions, so a late trip can bridge two sessions and writes are idempotent. Sessions are stored by day
    and merged across midnight on read, so a batch never touches other dates, however long a session gets.
    """

    def __init__(
        self,
        folder: Location,
        rules: ValidationRules = QUALITY_RULES,
        max_gap_seconds: int = 15 * 60,
    ) -> None:
        super().__init__(folder, rules)
        self.max_gap_seconds = max_gap_seconds
        self.pieces = Table(folder / "pieces", DATE_PARTITIONING | BATCH_PARTITIONING)
        self.daily_spells = Table(folder / "daily_spells", DATE_PARTITIONING)

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return self.rules.valid(raw_df).select(
            "pulocationid", PICKUP, "total_amount", pickup_date().alias(DATE_COLUMN)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions_df = batch_df.groupBy(
            DATE_COLUMN,
            "pulocationid",
            time_bucket(PICKUP, self.max_gap_seconds).alias("slot"),
        ).agg(
            F.min(PICKUP).alias("spell_start"),
            F.max(PICKUP).alias("spell_end"),
            count("*").alias("row_count"),
            sum_amount("total_amount").alias("total_amount_sum"),
        )
        append_batch(
            self.pieces, repartition_by_date(partial_sessions_df.drop("slot")), batch_id
        )
        affected_df = self.pieces.read_partitions(
            self.pieces.partitions_of(batch_df), _SESSION_SCHEMA
        )
        self.daily_spells.replace_partitions(
            self._merged(repartition_by_date(affected_df), DATE_COLUMN, "pulocationid")
        )

    def read(self) -> DataFrame:
        return self._merged(self.daily_spells.read(_SESSION_SCHEMA), "pulocationid")

    def _merged(self, partial_sessions_df: DataFrame, *keys: str) -> DataFrame:
        aggs = [
            F.sum("row_count").alias("row_count"),
            sum_amount("total_amount_sum").alias("total_amount_sum"),
        ]
        return merge_intervals(
            partial_sessions_df,
            keys,
            "spell_start",
            "spell_end",
            self.max_gap_seconds,
            aggs,
        )
