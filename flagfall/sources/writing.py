"""Partitioned writes that use concurrent output writers to avoid a sort."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 32

_active_writes: Counter[str] = Counter()
_lock = Lock()


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_columns: Iterable[str],
    mode: str,
    options: Mapping[str, object] | None = None,
) -> None:
    """Write ``df`` as Parquet, partitioned by the given columns.

    By default, each task buffers and sorts all its rows to write one partition at a time. Here a task keeps
    one file open per partition, and only sorts the remaining rows once it reaches `MAX_OPEN_FILES`.
    """
    with _enable_concurrent_writers(df.sparkSession):
        df.write.mode(mode).options(**(options or {})).partitionBy(
            *partition_columns
        ).parquet(path)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers on the session until its last active write finishes.

    There is no per-write option for this. A value already configured on the session is left unchanged.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _lock:
        if (
            owns_setting := session_id in _active_writes
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _active_writes[session_id] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _lock:
                _active_writes[session_id] -= 1
                if not _active_writes[session_id]:
                    del _active_writes[session_id]
                    spark.conf.unset(OPEN_FILES_SETTING)
