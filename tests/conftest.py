from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from flagfall.plans.lake import Lake
from flagfall.sources.landing import LandingZone
from tests.awkward_extract import write_extract


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A Spark session in a time zone with daylight saving time, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", 8)
        .config("spark.sql.leafNodeDefaultParallelism", 3)
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """The path to a sample extract of about 35,000 realistic rows."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(tmp_path_factory.mktemp("awkward"), 4000)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"), 0)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def inbox(tmp_path: Path) -> str:
    """The directory used by the ``landing`` fixture. Its name requires URI escaping."""
    return str(tmp_path / "landed files")


@pytest.fixture
def landing(spark: SparkSession, inbox: str) -> LandingZone:
    return LandingZone.at(spark, inbox)


class Write(NamedTuple):
    path: str
    plan: str
    sorts_by_partition: bool


@pytest.fixture
def partitioned_writes(monkeypatch: pytest.MonkeyPatch) -> list[Write]:
    """Record every partitioned Parquet write made during the test, on any thread or session."""
    writes, partitioned_writers = [], set()
    original_partition_by = DataFrameWriter.partitionBy
    original_parquet = DataFrameWriter.parquet

    def spy_partition_by(writer: DataFrameWriter, *columns: str) -> DataFrameWriter:
        if columns:
            partitioned_writers.add(writer)
        return original_partition_by(writer, *columns)

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        if writer in partitioned_writers:
            max_writers = writer._spark.conf.get(
                "spark.sql.maxConcurrentOutputFileWriters"
            )
            writes.append(
                Write(
                    path,
                    writer._df._jdf.queryExecution().executedPlan().toString(),
                    max_writers == "0",
                )
            )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return writes
