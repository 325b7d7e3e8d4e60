"""Load, validate and report on taxi trip records."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.catalog import QUERIES
from flagfall.plans import (
    bronze,
    compaction,
    full_run,
    gate,
    gold,
    replay,
    resends,
    silver,
    upkeep,
    zone_history,
)
from flagfall.plans.run import Run
from flagfall.quality import integrity
from flagfall.settings import Settings
from flagfall.sources.files import Location
from flagfall.sources.table import Table
from flagfall.streaming import aggregates, intake, matching, spells
from flagfall.zones import to_edition_lines, require_unique_ids

MAX_DISPLAY_ROWS = 50

# Streaming job name -> (job class, LakeCommands attributes passed to it as keyword arguments).
STREAMS = {
    "bronze": (intake.BronzeIngest, []),
    "late-trips": (intake.LateTripRouter, []),
    "validation": (intake.TripValidator, ["rules"]),
    "unique-trips": (matching.TripDeduplicator, ["rules"]),
    "hourly-revenue": (matching.HourlyZoneRevenue, ["rules", "zones"]),
    "reversal-alerts": (matching.ReversalAlerts, ["rules"]),
    "daily-winners": (aggregates.DailyTopTrips, ["rules"]),
    "reject-rates": (aggregates.RejectRateMonitor, ["rules"]),
    "busy-spells": (spells.PickupSessionizer, ["rules"]),
}


class LakeCommands:
    """CLI commands that operate on the landing directory and lake configured in a settings file."""

    def __init__(self, spark: SparkSession, options: Namespace) -> None:
        self.options = options
        self.settings = Settings.load(options.config)
        self.landing, self.lake = self.settings.landing(spark), self.settings.lake(
            spark
        )
        self.rules, self.schema = (
            self.settings.quality_rules(),
            self.settings.trip_schema(),
        )
        self.run = Run.resume(options.run_id) if options.run_id else Run.start()

    @property
    def months(self) -> Sequence[str]:
        return self.options.months or self.settings.months or self.landing.months()

    @property
    def zones(self) -> DataFrame:
        return require_unique_ids(self.landing.read_zones())

    def run_all(self) -> DataFrame:
        """Process landed files through bronze, silver and gold. Pass an existing run id to resume that run."""
        stop_after = self.options.stop_after
        full_run.run_all(
            self.landing,
            self.lake,
            self.months,
            self.run,
            self.schema,
            self.rules,
            stop_after,
        )
        return full_run.compute_control_totals(self.lake)

    def bronze(self) -> DataFrame:
        """Load monthly trip files and the zone lookup with lineage, and audit each file."""
        return bronze.build_bronze(
            self.landing, self.lake, self.months, self.run, self.schema
        )

    def new_files(self) -> None:
        """Load the monthly files that have landed but were never loaded."""
        for name, status in bronze.load_new_files(
            self.landing, self.lake, self.run, self.schema
        ).items():
            print(f"{status:8}{name}")

    def silver(self) -> DataFrame:
        """Validate and deduplicate all of bronze, quarantine rejected rows and audit the row counts."""
        return silver.build_silver(self.lake, self.run, self.rules)

    def gate(self) -> DataFrame:
        """Rebuild the valid trips using only files that pass the reject-rate quality gate."""
        return gate.publish_with_gate(
            self.lake, self.lake.bronze_trips.read(), self.run, rules=self.rules
        )

    def gold(self) -> None:
        """Publish the three gold reports."""
        _show_reports(gold.build_gold(self.lake))

    def update(self) -> None:
        """Detect new and replaced files and update bronze, silver, the date-partitioned tables and the reports."""
        changed = upkeep.update_lake(
            self.landing, self.lake, self.run, self.schema, self.rules
        )
        print("\n".join(changed) or "Nothing has changed")

    def lookup(self) -> None:
        """Load a redelivered zone lookup and republish the reports without reloading trips."""
        _show_reports(upkeep.apply_lookup_update(self.landing, self.lake, self.run))

    def zone_history(self) -> DataFrame:
        """Merge the landed zone lookup into the zone history with the given effective date."""
        return zone_history.merge_editions(
            self.lake, to_edition_lines(self.zones, self.options.date)
        )

    def by_date(self) -> DataFrame:
        """Build the trips partitioned by pickup date and the daily revenue from silver. Resends then update both."""
        trips = self.lake.silver_valid.read()
        resends.build_daily_revenue(self.lake, trips)
        return silver.write_by_pickup_date(self.lake, trips)

    def upsert(self) -> DataFrame:
        """Upsert landed months into silver by trip key, without loading them into bronze or deleting trips."""
        incoming_trips = bronze.to_bronze_trips(
            self.landing.read_trips(self.options.months, self.schema), self.run
        )
        return (
            resends.upsert_silver(self.lake, incoming_trips, self.run, self.rules)
            .groupBy(resends.MERGE_ACTION)
            .count()
        )

    def check(self) -> DataFrame:
        """Reconcile silver, the quarantine and the daily revenue against bronze, and show any mismatches."""
        return (
            integrity.check_lake_integrity(self.lake, self.rules)
            .filter("NOT consistent")
            .orderBy("table_name", "table_part")
        )

    def resend(self) -> DataFrame:
        """Load new versions of the given months and incrementally update silver and gold."""
        return resends.apply_resend(
            self.landing,
            self.lake,
            self.options.months,
            self.run,
            self.schema,
            self.rules,
        )

    def replay(self) -> DataFrame:
        """Repair negative distances in quarantined rows and release those that pass revalidation."""
        return replay.replay_quarantine(self.lake, self.run, rules=self.rules)

    def compact(self) -> DataFrame:
        """Compact a partitioned table into fewer, larger files at a new path."""
        source = self.lake.table(self.options.table)
        return compaction.compact(
            source,
            Table(Location(source.spark, self.options.target), source.partitions),
        )

    def stream(self) -> None:
        """Run a streaming job on landed files, writing its tables under streams/ in the lake."""
        job_class, arg_names = STREAMS[self.options.job]
        job = job_class(
            self.lake.root / "streams" / self.options.job,
            **{name: getattr(self, name) for name in arg_names},
        )
        schema = self.settings.stream_schema()
        job.start(
            self.landing.require_layout(schema).stream_trips(schema), self.options.every
        ).awaitTermination()

    def convert(self) -> None:
        """Write a copy of a landed file or directory cast to the declared schema, which streams then read instead."""
        print(self.landing.convert(self.options.name, self.settings.stream_schema()))


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{_get_doc_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"flagfall {options.command}").getOrCreate()
    result = (
        _run_query(spark, options)
        if options.command == "query"
        else options.action(LakeCommands(spark, options))
    )
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_reports(reports: Mapping[str, DataFrame]) -> None:
    for name, report in reports.items():
        print(name)
        report.show(MAX_DISPLAY_ROWS, truncate=False)


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    result = QUERIES[options.name](spark, options.extract)
    if options.output is None:
        return result
    result.write.parquet(options.output)
    return spark.read.parquet(options.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="flagfall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_lake_command(name: str, action: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(action), description=_get_doc_summary(action)
        )
        subparser.add_argument(
            "--config", required=True, help="the TOML file with the paths"
        )
        subparser.add_argument(
            "--run-id",
            help="an id such as 20260105T220500Z (default: the time of the start)",
        )
        subparser.set_defaults(action=action)
        return subparser

    months_kwargs = {"nargs": "+", "metavar": "YYYY-MM"}
    run_parser = add_lake_command("run", LakeCommands.run_all)
    run_parser.add_argument("--stop-after", choices=full_run.STEPS)
    for subparser in (run_parser, add_lake_command("bronze", LakeCommands.bronze)):
        subparser.add_argument(
            "--months",
            **months_kwargs,
            help="default: those in the settings, else all that have landed",
        )
    add_lake_command("new-files", LakeCommands.new_files)
    add_lake_command("silver", LakeCommands.silver)
    add_lake_command("gate", LakeCommands.gate)
    add_lake_command("gold", LakeCommands.gold)
    add_lake_command("resend", LakeCommands.resend).add_argument(
        "months", **months_kwargs
    )
    add_lake_command("upsert", LakeCommands.upsert).add_argument(
        "months", **months_kwargs
    )
    add_lake_command("update", LakeCommands.update)
    add_lake_command("by-date", LakeCommands.by_date)
    add_lake_command("lookup", LakeCommands.lookup)
    add_lake_command("zone-history", LakeCommands.zone_history).add_argument(
        "date", type=date.fromisoformat
    )
    add_lake_command("check", LakeCommands.check)
    add_lake_command("convert", LakeCommands.convert).add_argument(
        "name", help="a file or folder in the trip folder"
    )
    add_lake_command("replay", LakeCommands.replay)
    compact_parser = add_lake_command("compact", LakeCommands.compact)
    compact_parser.add_argument(
        "table", help="a table of the lake, such as silver_valid"
    )
    compact_parser.add_argument("target", help="an unused path for the copy")
    stream_parser = add_lake_command("stream", LakeCommands.stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        help='keep polling, such as every "1 hour" (default: catch up and end)',
    )

    subparsers.add_parser("list", help="List the queries that run on an extract.")
    query_parser = subparsers.add_parser(
        "query", help="Run a query on an extract and show the first rows of its result."
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "extract", help="the folder that holds trips.parquet and the other tables"
    )
    query_parser.add_argument(
        "--output", help="an unused path for the whole result, as Parquet"
    )
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
