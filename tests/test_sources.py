from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from flagfall.sources import workspace
from flagfall.sources.files import Location
from flagfall.sources.table import Table, IncompleteRewriteError
from flagfall.trips import DROPOFF, PICKUP, SOURCE_FILE, TRIP_SCHEMA
from flagfall.zones import InvalidLookupError
from tests.builders import (
    FEBRUARY,
    TRIP_ARROW_SCHEMA,
    JANUARY,
    MARCH,
    list_data_files,
    write_landing_trips,
    write_landing_lookup,
    make_raw_df,
    trip,
    collect_sorted,
)

ORIGINAL_ROWS = [(1, "a"), (2, "b"), (3, "c"), (4, None)]


def make_df(spark, *rows):
    return workspace.create_small_df(spark, rows, "n INT, part STRING")


@pytest.fixture
def table(spark, tmp_path):
    table = Table(Location(spark, str(tmp_path / "table")), {"part": "string"})
    table.replace(make_df(spark, *ORIGINAL_ROWS))
    return table


def test_replace_overwrites_all_existing_rows(spark, table):
    assert collect_sorted(table.replace(make_df(spark, (9, "b")))) == [(9, "b")]


def test_empty_table_preserves_schema(spark, tmp_path):
    table = Table(Location(spark, str(tmp_path / "table")), {"part": "string"})
    assert collect_sorted(table.read("n INT")) == []
    table.replace(make_df(spark))
    assert (table.read().dtypes, table.read().count()) == (
        [("n", "int"), ("part", "string")],
        0,
    )


@pytest.mark.parametrize("write", [Table.replace_partitions, Table.rewrite_partitions])
def test_partition_overwrite_replaces_or_clears_only_listed_partitions(
    spark, table, write
):
    untouched_files = list_data_files(table.partition("c").path)
    write(table, make_df(spark, (9, "a"), (8, "new")), ["a", "b", "new", "never", None])
    assert collect_sorted(table.read()) == [(3, "c"), (8, "new"), (9, "a")]
    assert list_data_files(table.partition("c").path) == untouched_files


def test_nested_partitions_can_be_rewritten_or_cleared_independently(spark, tmp_path):
    table = Table(
        Location(spark, str(tmp_path / "table")), {"part": "string", "n": "int"}
    )
    table.replace(
        make_df(spark, (1, "a"), (2, "a"), (None, "a"), (1, "b")).selectExpr(
            "*", "'old' AS value"
        )
    )
    table.rewrite_partitions(
        make_df(spark, (1, "a")).selectExpr("*", "'new' AS value"),
        [("a", 1), ("a", None), "b"],
    )
    assert collect_sorted(table.read()) == [("new", "a", 1), ("old", "a", 2)]


def test_failed_write_preserves_existing_rows(spark, table):
    failing_df = spark.range(9).selectExpr(
        "CAST(1 DIV (id - 8) AS INT) AS n", "'a' AS part"
    )
    for write in (
        lambda: table.replace(failing_df),
        lambda: table.rewrite_partitions(failing_df, ["a"]),
    ):
        with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
            write()
        assert collect_sorted(table.read()) == ORIGINAL_ROWS


@pytest.mark.parametrize("moves_made", range(6))
def test_interrupted_rewrite_leaves_table_unchanged_or_recoverable(
    table, monkeypatch, moves_made
):
    original_move_to = Location.move_to
    move_counter = count()

    def move_or_interrupt(source, target):
        if next(move_counter) == moves_made:
            raise InterruptedError
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", move_or_interrupt)
    with pytest.raises(InterruptedError):
        table.rewrite_partitions(
            table.read().filter("part IN ('a', 'b')").selectExpr("n", "'b' AS part"),
            ["a", "b"],
        )
    if moves_made == 0:
        assert collect_sorted(table.read()) == ORIGINAL_ROWS
        return
    with pytest.raises(IncompleteRewriteError):
        table.read()
    table.finish_rewrite()
    assert collect_sorted(table.read()) == [(1, "b"), (2, "b"), (3, "c"), (4, None)]


def test_rewrite_rejects_rows_for_unlisted_partition(spark, table):
    with pytest.raises(ValueError, match="part=c"):
        table.rewrite_partitions(make_df(spark, (9, "a"), (9, "c")), ["a"])
    assert collect_sorted(table.read()) == ORIGINAL_ROWS


def test_append_ignores_uncommitted_output_from_killed_job(spark, tmp_path):
    log_table = Table(Location(spark, str(tmp_path / "log")))
    entries_df = make_df(spark, (1, "a"))
    # Simulate the output left behind when the application dies between task commit and job commit.
    entries_df.write.parquet(
        f"{log_table.path}/_temporary/0/task_20260401000000_0001_m_000000"
    )
    log_table.append_once(entries_df, ["n"])
    assert collect_sorted(log_table.read()) == [(1, "a")]


def test_publish_writes_single_file_and_preserves_row_order(spark, tmp_path):
    table = Table(Location(spark, str(tmp_path / "report")))
    published_df = table.publish(
        spark.range(100, numPartitions=5).orderBy("id", ascending=False).limit(3)
    )
    assert collect_sorted(published_df, "position", "id") == [(1, 99), (2, 98), (3, 97)]
    assert (len(list_data_files(table.path)), table.read().columns) == (1, ["id"])


def test_landing_reads_only_requested_months_and_reports_all_missing_inputs(
    landing, inbox
):
    write_landing_trips(
        inbox,
        [
            trip(),
            trip(file=FEBRUARY),
            trip(file="upload.parquet"),
            trip(file="_incomplete.parquet"),
        ],
    )
    assert landing.deliveries() == [JANUARY, FEBRUARY, "upload.parquet"]
    assert collect_sorted(landing.read_trips(["2026-01", "2026-01"]), SOURCE_FILE) == [
        (JANUARY,)
    ]
    with pytest.raises(FileNotFoundError, match=f"{MARCH}.*taxi_zone_lookup.csv"):
        landing.require(["2026-01", "2026-03"])


def test_partition_directories_are_read_as_deliveries_named_by_partition_value(
    spark, landing, inbox
):
    make_raw_df(spark, [trip(), trip(file="_50%=half")]).write.partitionBy(
        SOURCE_FILE
    ).parquet(inbox)
    assert landing.deliveries() == ["_50%=half", JANUARY]
    assert collect_sorted(
        landing.read_trips(landing.months()), SOURCE_FILE, "total_amount"
    ) == [(JANUARY, 12.0)]


def test_read_trips_handles_schema_drift_between_deliveries(landing, inbox):
    utc_timestamp_type = pa.timestamp("us", "UTC")
    old_schema = pa.schema(
        {
            "passenger_count": pa.float64(),
            "VendorID": pa.int32(),
            PICKUP: utc_timestamp_type,
            DROPOFF: utc_timestamp_type,
        }
    )
    write_landing_trips(
        inbox,
        [trip(datetime(2026, 1, 5, 8, tzinfo=UTC), passenger_count=1.5, VendorID=7)],
        old_schema,
    )
    write_landing_trips(
        inbox,
        [trip(file=f"{FEBRUARY}/part-0.parquet", fee=0.75)],
        TRIP_ARROW_SCHEMA.append(pa.field("fee", pa.float64())),
    )

    columns = (SOURCE_FILE, "vendorid", PICKUP, "passenger_count", "fee")
    pickup = datetime(2026, 1, 5, 8)
    widened_df, declared_schema_df = (
        landing.read_trips(["2026-01", "2026-02"], schema)
        for schema in (None, TRIP_SCHEMA)
    )
    assert collect_sorted(widened_df, *columns) == [
        (JANUARY, 7, pickup, 1.5, None),
        (FEBRUARY, 1, pickup, 1.0, 0.75),
    ]
    assert collect_sorted(declared_schema_df, *columns) == [
        (JANUARY, 7, pickup, None, None),
        (FEBRUARY, 1, pickup, 1, 0.75),
    ]


def test_read_zones_preserves_text_verbatim(landing, inbox):
    write_landing_lookup(
        inbox,
        '1,N/A,"Old, ""New""", x ',
        "",
        "   ",
        "2,Île",
        "x,a,b,c,extra",
        '3,"",,back\\slash',
    )
    assert collect_sorted(landing.read_zones().drop(SOURCE_FILE)) == [
        (1, "N/A", 'Old, "New"', " x "),
        (2, "Île", None, None),
        (3, None, None, "back\\slash"),
        (None, "a", "b", "c"),
    ]


def test_read_zones_resolves_columns_by_header_name(landing, inbox):
    write_landing_lookup(
        inbox,
        "Harbor,outer,1,new,North",
        header="Zone,service_zone,LOCATIONID,Note,Borough",
    )
    assert collect_sorted(landing.read_zones().drop(SOURCE_FILE)) == [
        (1, "North", "Harbor", "outer", "new")
    ]
    write_landing_lookup(
        inbox, "1,Harbor,North,outer", header="LocationID,Zone,District,service_zone"
    )
    with pytest.raises(InvalidLookupError, match="borough"):
        landing.read_zones()


def test_materialize_writes_to_shared_folder(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(workspace.shared_folder(spark)).name in file for file in files
    )


def test_checkpointer_retains_only_last_two_checkpoints(spark):
    checkpointer = workspace.IterationCheckpointer()
    files = [checkpointer.store(spark.range(1)).inputFiles()[0] for _ in range(4)]
    assert [Location(spark, file).exists() for file in files] == [
        False,
        False,
        True,
        True,
    ]


def test_retracted_checkpoints_do_not_evict_previous_checkpoint(spark):
    checkpointer = workspace.IterationCheckpointer()
    files = checkpointer.store(spark.range(1).coalesce(1)).inputFiles()
    for _ in range(3):
        files += checkpointer.store(spark.range(1).coalesce(1)).inputFiles()
        checkpointer.retract()
    assert [Location(spark, file).exists() for file in files] == [
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    # The master URLs are placeholders; no connection is made.
    session = Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session)
    session.conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert workspace.shared_folder(session) == "hdfs:///shared"
