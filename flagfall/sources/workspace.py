"""Working folders that every executor can reach, under ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections import deque
from collections.abc import Mapping, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_temp_dir().name


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="flagfall-", ignore_cleanup_errors=True)


def create_temp_dir(spark: SparkSession, purpose: str) -> Location:
    """Create an empty, uniquely named directory under `shared_folder` that is deleted on application exit."""
    temp_dir = (
        Location(spark, shared_folder(spark)) / f"flagfall-{purpose}-{uuid.uuid4().hex}"
    ).make_folder()
    temp_dir.file_system.deleteOnExit(temp_dir.hadoop_path)
    return temp_dir


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Compute ``rows`` once by writing them to a directory from `create_temp_dir` and reading them back.

    This truncates the lineage and survives executor loss. It also gives Spark real size statistics, so
    a later join broadcasts the result only if it is small. ``options`` are passed to the Parquet writer.
    """
    return _write_and_read_back(
        rows, create_temp_dir(rows.sparkSession, "step"), options
    )


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only its two most recent checkpoints."""

    def __init__(self) -> None:
        self._folders: deque[Location] = deque()

    def store(self, state_df: DataFrame) -> DataFrame:
        self._folders.append(create_temp_dir(state_df.sparkSession, "pass"))
        checkpointed_df = _write_and_read_back(state_df, self._folders[-1], {})
        if len(self._folders) > 2:
            self._remove(self._folders.popleft())
        return checkpointed_df

    def retract(self) -> None:
        """Delete the latest checkpoint so that iteration can resume from the previous one."""
        self._remove(self._folders.pop())

    @staticmethod
    def _remove(checkpoint_dir: Location) -> None:
        checkpoint_dir.file_system.delete(checkpoint_dir.hadoop_path, True)


def _write_and_read_back(
    rows: DataFrame, folder: Location, options: Mapping[str, str]
) -> DataFrame:
    rows.write.mode("append").options(**options).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of file or partition metadata, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
