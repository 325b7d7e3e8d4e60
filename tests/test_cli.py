import inspect
from pathlib import Path

import pyarrow as pa
import pytest

from flagfall import cli
from flagfall.catalog import QUERIES
from flagfall.settings import Settings
from tests import worked_example as example
from tests.builders import (
    JANUARY,
    write_landing_trips,
    write_landing_lookup,
    trip,
    collect_sorted,
)


@pytest.fixture
def flagfall(spark, inbox, lake, tmp_path, capsys):
    """Return a CLI runner that captures stdout, using the worked example with one extra data quality rule."""
    example.write_example_landing_files(inbox)
    config_path = tmp_path / "lake.toml"
    config_path.write_text(
        f'lake_root = "{lake.root.path}"\ntrip_folder = "{inbox}"\nrules.DEAR = "total_amount > 50"'
    )

    def run_cli(*args):
        cli.main([*args, "--config", str(config_path)])
        return capsys.readouterr().out

    return run_cli


def test_layer_build_and_maintenance_commands(flagfall, lake, tmp_path):
    assert "2024-02" not in flagfall("bronze", "--months", "2024-01")
    assert flagfall("new-files").split()[::2] == ["SKIPPED", "LOADED", "LOADED"]
    assert "DEAR" in flagfall("silver")
    assert "|Harbor|North  |2         |36.0" in flagfall("gold")
    assert "still_rejected" in flagfall("replay")
    assert "files_after" in flagfall(
        "compact", "silver_valid", str(tmp_path / "compacted")
    )
    assert flagfall("gate").count("HELD") == 2
    assert lake.silver_valid.read().count() == 4


def test_run_can_be_paused_resumed_and_followed_by_resend(flagfall, lake):
    assert "silver_valid" not in flagfall(
        "run", "--run-id", "20260401T000000Z", "--stop-after", "bronze_zones"
    )
    assert "top_expensive_trips" in flagfall("run", "--run-id", "20260401T000000Z")
    assert "DEAR" in flagfall("resend", "2024-01", "--run-id", "20260402T000000Z")
    audit_counts_df = lake.ingestion_audit.read().groupBy("ingestion_run_id").count()
    assert collect_sorted(audit_counts_df) == [
        ("20260401T000000Z", 4),
        ("20260402T000000Z", 1),
    ]


def test_declared_types_handle_type_drift_across_runs(flagfall, inbox, lake, tmp_path):
    config_path = tmp_path / "lake.toml"
    config_path.write_text(config_path.read_text() + "\ndeclared_types = true")
    flagfall("new-files")
    write_landing_trips(inbox, [trip(vendorid=2**40)])
    flagfall("new-files")
    assert collect_sorted(lake.bronze_trips.read(), "count(*)", "max(vendorid)") == [
        (14, 2**40)
    ]


def test_stream_processes_available_landing_files(spark, flagfall, lake):
    flagfall("stream", "hourly-revenue")
    summary_df = spark.read.parquet(f"{lake.root.path}/streams/hourly-revenue/summary")
    assert collect_sorted(summary_df, "sum(trip_count)", "sum(total_revenue)") == [
        (6, 87.0)
    ]


def test_stream_fails_on_schema_drift_until_columns_are_declared_and_converted(
    spark, flagfall, inbox, lake, tmp_path
):
    write_landing_trips(
        inbox,
        [trip(ratecodeid=2.0, fee=1.5)],
        pa.schema({"ratecodeid": pa.float64(), "fee": pa.float64()}),
    )
    with pytest.raises(ValueError, match="fee isn't declared.*ratecodeid is double"):
        flagfall("stream", "bronze")
    config_path = tmp_path / "lake.toml"
    config_path.write_text(config_path.read_text() + '\ncolumns.fee = "double"')
    flagfall("convert", JANUARY)
    flagfall("stream", "bronze")
    bronze_df = spark.read.parquet(f"{lake.root.path}/streams/bronze/trips")
    assert collect_sorted(bronze_df, "count(*)", "max(ratecodeid)", "max(fee)") == [
        (14, 2, 1.5)
    ]


def test_update_check_and_correction_commands(flagfall, inbox, lake):
    assert len(flagfall("update").split()) == 4 and "Nothing" in flagfall("update")
    assert "false" not in flagfall("check")

    write_landing_trips(
        inbox, [trip(VendorID=1, PULocationID=1, DOLocationID=2)], example.TRIP_SCHEMA
    )
    assert "INSERTED" in flagfall("upsert", "2026-01")
    assert "2026-01-05" in flagfall("by-date")
    assert JANUARY in flagfall("check")

    flagfall("zone-history", "2026-01-01")
    write_landing_lookup(inbox, '1,North,"Quay, ""New""",outer')
    assert 'Quay, "New"' in flagfall("lookup")
    flagfall("zone-history", "2026-02-01")
    versions = collect_sorted(
        lake.zone_history.read().filter("locationid = 1"), "zone", "is_current"
    )
    assert versions == [("Harbor", False), ('Quay, "New"', True)]


def test_query_writes_full_result_to_output(spark, sample, tmp_path):
    cli.main(["query", "zone_revenue", sample, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() > cli.MAX_DISPLAY_ROWS


def test_all_queries_are_listed_and_documented(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert all(inspect.getdoc(query) for query in QUERIES.values())


def test_example_settings_load_and_unknown_key_is_rejected(tmp_path):
    example_path = Path(__file__).parent.parent / "lake.example.toml"
    assert len(Settings.load(str(example_path)).months) == 3
    invalid_path = tmp_path / "lake.toml"
    invalid_path.write_text(example_path.read_text().replace("months =", "month ="))
    with pytest.raises(ValueError, match="'month'"):
        Settings.load(str(invalid_path))
