"""Base class and helpers for streaming jobs: output directory, checkpointing and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from flagfall.operators.rules import ValidationRules
from flagfall.sources.files import Location
from flagfall.sources.table import Table
from flagfall.trips import QUALITY_RULES

# Partition columns: the ID of the batch that wrote a row, and the row's pickup date.
BATCH_ID_COLUMN = "_batch_id"
DATE_COLUMN = "_date"
BATCH_PARTITIONING = {BATCH_ID_COLUMN: "bigint"}
DATE_PARTITIONING = {DATE_COLUMN: "date"}


class StreamJob(ABC):
    """Base class for jobs that `transform` a stream and `store` each resulting micro-batch.

    On restart, Spark replays the uncommitted batch with the same ID and rows, so `store` must
    be idempotent.
    """

    output_mode = "append"

    def __init__(
        self, folder: Location, rules: ValidationRules = QUALITY_RULES
    ) -> None:
        self.folder = folder
        self.rules = rules
        self.spark = folder.spark

    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Select the rows and columns that `store` needs. Only filters applied here are pushed down to the scan."""
        return raw_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    def start(
        self, raw_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that processes available data and stops, or polls every ``trigger_interval`` (e.g. "1 hour")."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(raw_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "_checkpoint").path)
            .trigger(**trigger)
            .foreachBatch(self.store)
            .start()
        )

    def catch_up(self, raw_df: DataFrame) -> None:
        """Process all available data, blocking until it is written."""
        self.start(raw_df).awaitTermination()


def append_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently: a replay overwrites the previous attempt.

    The table's innermost partition column must be `BATCH_ID_COLUMN`.
    """
    table.replace_partitions(with_batch_id(df, batch_id))


def repartition_by_date(summary_df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with few rows per date by `DATE_COLUMN`.

    Without an explicit partition count, Spark would write all the small files in a single task.
    """
    return summary_df.repartition(
        summary_df.sparkSession.sparkContext.defaultParallelism, DATE_COLUMN
    )


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("long"))
