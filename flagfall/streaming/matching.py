"""Streaming jobs that persist every trip key to detect duplicates and reversals, however late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flagfall.functions.wallclock import hour_start
from flagfall.operators.joins import join_null_safe
from flagfall.operators.rules import ValidationRules
from flagfall.quality.repeats import CHARGE_KEY, RIDE_KEY, select_charges_and_reversals
from flagfall.sources.files import Location
from flagfall.sources.table import Table
from flagfall.streaming.job import (
    BATCH_ID_COLUMN,
    BATCH_PARTITIONING,
    DATE_PARTITIONING,
    DATE_COLUMN,
    StreamJob,
    append_batch,
    repartition_by_date,
)
from flagfall.streaming.seen import SeenKeyStore
from flagfall.totals import rollup_total_aggs, trip_total_aggs
from flagfall.trips import PICKUP, QUALITY_RULES, TRIP_KEY, get_trip_schema
from flagfall.zones import with_zone


class TripDeduplicator(StreamJob):
    """Deduplicates valid trips across batches by appending each trip key only when first seen."""

    def __init__(
        self, folder: Location, rules: ValidationRules = QUALITY_RULES
    ) -> None:
        super().__init__(folder, rules)
        self.trips = SeenKeyStore(folder / "trips", get_trip_schema(*TRIP_KEY))

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return self.rules.valid(raw_df).select(*TRIP_KEY)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.trips.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.trips.read().select(*TRIP_KEY)


class HourlyZoneRevenue(TripDeduplicator):
    """Maintains trip count and revenue by pickup hour and zone, ignoring duplicates however late they arrive.

    Each batch recomputes the affected dates from the deduplicated trips. Unlike incrementing the
    stored totals, this is idempotent.
    """

    def __init__(
        self,
        folder: Location,
        zones_df: DataFrame,
        rules: ValidationRules = QUALITY_RULES,
    ) -> None:
        super().__init__(folder, rules)
        self.zones = zones_df
        self.summary = Table(folder / "summary", DATE_PARTITIONING)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        trips_df = self.trips.read(self.trips.add(batch_df, batch_id))
        by_location_df = trips_df.groupBy(
            DATE_COLUMN, hour_start(PICKUP).alias("hour_start"), "pulocationid"
        ).agg(*trip_total_aggs())
        enriched_df = repartition_by_date(
            with_zone(by_location_df, self.zones, "pickup")
        )
        self.summary.replace_partitions(
            enriched_df.groupBy(DATE_COLUMN, "hour_start", "zone", "borough").agg(
                *rollup_total_aggs()
            )
        )

    def read(self) -> DataFrame:
        schema = "hour_start TIMESTAMP_NTZ, zone STRING, borough STRING, trip_count BIGINT, total_revenue DOUBLE"
        return self.summary.read(schema).drop(DATE_COLUMN)


class ReversalAlerts(StreamJob):
    """Emits one alert per reversed charge as soon as both the charge and its reversal have arrived, in either order."""

    def __init__(
        self, folder: Location, rules: ValidationRules = QUALITY_RULES
    ) -> None:
        super().__init__(folder, rules)
        self.sides = SeenKeyStore(
            folder / "sides",
            get_trip_schema(*RIDE_KEY)
            .add("amount", "double")
            .add("is_reversal", "boolean"),
        )
        self.alerts = Table(folder / "alerts", BATCH_PARTITIONING)

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return select_charges_and_reversals(raw_df, self.rules).select(
            *self.sides.key.names
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        transactions_df = self.sides.read(self.sides.add(batch_df, batch_id))
        join_keys = self.sides.key.names
        counterparts_df = transactions_df.filter(
            col(BATCH_ID_COLUMN) == batch_id
        ).withColumn("is_reversal", ~col("is_reversal"))
        matched_df = join_null_safe(
            transactions_df, counterparts_df.select(*join_keys), join_keys, "semi"
        )
        append_batch(self.alerts, matched_df.select(*CHARGE_KEY).distinct(), batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read(self.sides.key).select(*CHARGE_KEY)
