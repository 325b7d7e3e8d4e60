"""Streaming aggregations that produce a few rows per day, small enough for Spark's state store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, window
from pyspark.sql.streaming import StreamingQuery

from flagfall.operators.ranking import first_per_group, with_position
from flagfall.operators.rules import ValidationRules
from flagfall.plans.reports import TOP_TRIP_TIEBREAKERS, top_trip_sort_order
from flagfall.sources.files import Location
from flagfall.sources.table import Table
from flagfall.streaming.job import (
    BATCH_ID_COLUMN,
    BATCH_PARTITIONING,
    StreamJob,
    append_batch,
)
from flagfall.trips import PICKUP, QUALITY_RULES, TRIP_KEY, pickup_date, get_trip_schema

# Partial aggregation runs before the shuffle, so a few state partitions suffice for any batch size.
STATE_PARTITIONS = 4


class StreamingAggregation(StreamJob):
    """Appends the aggregates updated by each batch. Reads return the latest version for each key."""

    output_mode = "update"
    schema: str
    key: tuple[str, ...]

    def __init__(
        self, folder: Location, rules: ValidationRules = QUALITY_RULES
    ) -> None:
        super().__init__(folder, rules)
        self.summary = Table(folder / "summary", BATCH_PARTITIONING)

    def start(
        self,
        raw_df: DataFrame,
        trigger_interval: str | None = None,
        state_partitions: int = STATE_PARTITIONS,
    ) -> StreamingQuery:
        """Start the query. ``state_partitions`` is fixed by the checkpoint after the first run."""
        return super().start(
            _in_isolated_session(raw_df, state_partitions), trigger_interval
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        append_batch(self.summary, batch_df, batch_id)

    def read(self) -> DataFrame:
        versions_df = self.summary.read(f"{self.schema}, {BATCH_ID_COLUMN} BIGINT")
        return first_per_group(versions_df, self.key, [desc(BATCH_ID_COLUMN)]).drop(
            BATCH_ID_COLUMN
        )


class DailyTopTrips(StreamingAggregation):
    """Tracks each day's most expensive trip. Ties are broken as in the batch report, never by arrival order."""

    schema = ", ".join(
        [
            "trip_date DATE",
            *(
                f"{c.name} {c.dataType.simpleString()}"
                for c in get_trip_schema(*TRIP_KEY)
            ),
        ]
    )
    key = ("trip_date",)

    def transform(self, raw_df: DataFrame) -> DataFrame:
        # The top trip has the smallest sort key. The boolean fields sort NaN totals first and nulls last.
        sort_exprs = [
            "NOT isnan(total_amount)",
            "-total_amount",
            *(f"{c} IS NULL, {c}" for c in TOP_TRIP_TIEBREAKERS),
        ]
        return (
            self.rules.valid(raw_df)
            .groupBy(pickup_date().alias("trip_date"))
            .agg(expr(f"min(struct({', '.join(sort_exprs)}, total_amount)) AS winner"))
            .select("trip_date", *(f"winner.{name}" for name in TRIP_KEY))
        )

    def ranking(self) -> DataFrame:
        """Return all daily top trips with their position. The first five match the published report."""
        return with_position(self.read(), top_trip_sort_order())


class RejectRateMonitor(StreamingAggregation):
    """Tracks each vendor's reject rate over sliding windows of pickup time and flags threshold breaches."""

    schema = (
        "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, vendorid BIGINT, row_count BIGINT,"
        " invalid_rows BIGINT, invalid_share DOUBLE, alarm BOOLEAN"
    )
    key = ("window_start", "vendorid")

    def __init__(
        self,
        folder: Location,
        rules: ValidationRules = QUALITY_RULES,
        window_duration: str = "6 hours",
        slide_duration: str = "2 hours",
        threshold_pct: int = 20,
        min_invalid_rows: int = 2,
    ) -> None:
        super().__init__(folder, rules)
        self.length = window_duration
        self.slide = slide_duration
        self.alarm = f"invalid_rows >= {min_invalid_rows} AND 100 * invalid_rows > {threshold_pct} * row_count"

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return (
            raw_df.select(PICKUP, "vendorid", self.rules.passes().alias("is_valid"))
            .groupBy(window(PICKUP, self.length, self.slide), "vendorid")
            .agg(
                expr("count(*) AS row_count"),
                expr("count_if(NOT is_valid) AS invalid_rows"),
            )
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "vendorid",
                "row_count",
                "invalid_rows",
                "invalid_rows / row_count AS invalid_share",
                f"{self.alarm} AS alarm",
            )
        )


def _in_isolated_session(stream_df: DataFrame, shuffle_partitions: int) -> DataFrame:
    """Rebind the stream to a new session with the given number of shuffle partitions.

    That setting determines the number of state partitions, and the caller's session must not be modified.
    """
    parent_session = stream_df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = parent_session.newSession()
    for name, value in (
        parent_session.conf.getAll
        | {"spark.sql.shuffle.partitions": shuffle_partitions}
    ).items():
        if isolated_session.conf.isModifiable(name) or not name.startswith("spark."):
            isolated_session.conf.set(name, value)
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{parent_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        parent_session.catalog.dropGlobalTempView(view_name)
