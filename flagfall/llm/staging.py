"""Stage intermediate tables in shared storage so that jobs can recover from executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from flagfall.llm.expressions import exclusive_running_sum
from flagfall.sources.files import Location
from flagfall.sources.workspace import materialize


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a corpus-sized result with zstd compression and release its upstream shuffle files."""
    staged = materialize(rows, compression="zstd")
    release_shuffles(rows.sparkSession)
    return staged


@dataclass(frozen=True)
class CheckpointStore:
    """Checkpoints for a job's named steps, stored in a folder that persists across Spark applications.

    Each attempt at a step writes to its own folder and is committed by a marker file. Nothing is ever deleted.
    """

    folder: Location

    @classmethod
    def of(cls, folder: Location, input_version: str) -> CheckpointStore:
        """Open or create the store for ``input_version``. Raise ValueError if the folder was created for other inputs."""
        checkpoints = cls(folder)
        if not (folder / "inputs").exists():
            checkpoints._mark("inputs", input_version)
        elif (folder / "inputs").read_text() != input_version:
            raise ValueError(
                f"{folder.path} holds the results of other inputs; name a new folder"
            )
        return checkpoints

    def has(self, step: str) -> bool:
        return (self.folder / f"{step}.finished").exists()

    def store(self, step: str, rows: DataFrame) -> None:
        attempt_dir = f"{step}-{uuid.uuid4().hex}"
        rows.write.parquet((self.folder / attempt_dir).path, compression="zstd")
        self._mark(f"{step}.finished", attempt_dir)
        release_shuffles(rows.sparkSession)

    def read(self, step: str) -> DataFrame:
        attempt_dir = (self.folder / f"{step}.finished").read_text()
        return self.folder.spark.read.parquet((self.folder / attempt_dir).path)

    def _mark(self, name: str, text: str) -> None:
        """Write a marker file atomically."""
        temp_path = self.folder / f"{name}.draft"
        temp_path.write_text(text)
        temp_path.move_to(self.folder / name)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of the shuffle files left by completed writes.

    Spark deletes them when their plans are garbage collected, but only forces a GC every 30 minutes.
    Its file writer keeps a reference to the latest plan, so an empty write runs first to replace that reference.
    """
    materialize(spark.range(0))
    spark._jvm.System.gc()


def assign_weighted_blocks(
    rows: DataFrame, order_by: Sequence[Column], weight: Column, capacity: int
) -> DataFrame:
    """Split rows sorted by ``order_by`` into blocks whose total weight exceeds ``capacity`` by at most one row.

    Returns a zero-based ``block`` and the original ``row`` as a struct. Rows with equal sort keys
    can still be split across tasks and blocks. ``rows`` is read twice, so pass a materialized table.
    """
    sort_key = struct(*order_by, monotonically_increasing_id())
    weighted = rows.select(
        struct("*").alias("row"),
        sort_key.alias("place"),
        weight.cast("long").alias("weight"),
    )
    partitioned = materialize(
        weighted.repartitionByRange("place").withColumn("part", spark_partition_id())
    )
    partition_totals = partitioned.groupBy("part").agg(F.sum("weight").alias("weight"))
    partition_offsets = partition_totals.select(
        "part",
        exclusive_running_sum("weight", Window.orderBy("part")).alias("part_start"),
    )
    row_offset = col("part_start") + exclusive_running_sum(
        "weight", Window.partitionBy("part").orderBy("place")
    )
    # The broadcast table has only one row per shuffle partition.
    with_offsets = partitioned.join(broadcast(partition_offsets), "part").withColumn(
        "start", row_offset
    )
    return with_offsets.select(expr(f"start DIV {capacity}").alias("block"), "row")
