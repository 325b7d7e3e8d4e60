"""Readers for the raw trip files and zone lookup in the landing zone.

A *delivery* is one entry in the trip folder: a Parquet file or a folder of them. Names that
start with ``.`` or ``_`` are ignored, so an upload can be staged under a hidden name and renamed when complete.
A partition folder ``_source_file=<name>``, as written by Spark's ``partitionBy``, is treated as the delivery
``<name>``, regardless of what that name starts with.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode, when
from pyspark.sql.types import StructType

from flagfall.concurrency import run_concurrently
from flagfall.functions.parsing import CSV_DIALECT, build_string_schema
from flagfall.operators.joins import union_by_name
from flagfall.operators.schema import (
    conform_to_schema,
    find_type_conflicts,
    convert_timestamps_to_ntz,
)
from flagfall.sources.files import Location
from flagfall.trips import (
    MERGED_TRIP_SCHEMA,
    SOURCE_FILE,
    parse_file_month,
    monthly_file,
)
from flagfall.zones import (
    LOOKUP_FILE,
    ZONE_COLUMNS,
    InvalidLookupError,
    with_numeric_id,
)

_SOURCE_FILE_PREFIX = f"{SOURCE_FILE}="
_CONVERTED = ".converted"


@dataclass(frozen=True)
class LandingZone:
    trip_folder: Location
    zone_folder: Location

    @classmethod
    def at(
        cls, spark: SparkSession, trip_folder: str, zone_folder: str | None = None
    ) -> LandingZone:
        """Create a landing zone from folder paths. ``zone_folder`` defaults to ``trip_folder``."""
        return cls(
            Location(spark, trip_folder), Location(spark, zone_folder or trip_folder)
        )

    @property
    def spark(self) -> SparkSession:
        return self.trip_folder.spark

    def deliveries(self) -> list[str]:
        """List the names of all landed trip deliveries, monthly or not."""
        names = (name for name in self.trip_folder.names() if name != LOOKUP_FILE)
        return [
            (
                unquote(name.removeprefix(_SOURCE_FILE_PREFIX))
                if name.startswith(_SOURCE_FILE_PREFIX)
                else name
            )
            for name in names
        ]

    def months(self) -> list[str]:
        """List the months whose file has landed."""
        return [
            month for name in self.deliveries() if (month := parse_file_month(name))
        ]

    def versions(self) -> dict[str, str]:
        """Map the lookup and each monthly file, by name, to a fingerprint that changes when it is replaced."""
        lookup_path = self.zone_folder / LOOKUP_FILE
        _require_files_exist([lookup_path])
        monthly_versions = {
            name: self._locate(name).version()
            for name in map(monthly_file, self.months())
        }
        return {LOOKUP_FILE: lookup_path.version(), **monthly_versions}

    def require(self, months: Sequence[str]) -> LandingZone:
        """Check that the monthly files and the lookup exist, raising an error that lists all missing paths."""
        _require_files_exist(
            [*self._trip_files(months).values(), self.zone_folder / LOOKUP_FILE]
        )
        return self

    def read_trips(
        self, months: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read all rows and columns of the given months' files, tagging each row with its delivery name.

        Deliveries are read with their own schemas and unioned by column name. Without ``schema``, a
        column whose type differs between files takes the widest type. Otherwise it is cast to the declared type.
        """
        files = self._trip_files(months)
        _require_files_exist(files.values())

        def read_with_source_file(name: str) -> DataFrame:
            delivery_df = convert_timestamps_to_ntz(self._read_delivery(name))
            return (
                conform_to_schema(delivery_df, schema) if schema else delivery_df
            ).withColumn(SOURCE_FILE, lit(name))

        return union_by_name(
            run_concurrently(
                self.spark, *(partial(read_with_source_file, name) for name in files)
            )
        )

    def stream_trips(
        self,
        schema: StructType = MERGED_TRIP_SCHEMA,
        max_bytes_per_trigger: int | None = 256 << 30,
    ) -> DataFrame:
        """Stream the rows of all deliveries, oldest files first, regardless of file name.

        A file is read once, even if it is replaced. A delivery that has a copy from `convert` is skipped,
        even when retrying a micro-batch that it caused to fail. See `require_layout` for the schema requirements.
        """
        reader = self.spark.readStream.schema(schema).options(
            recursiveFileLookup=True,
            # Spark would otherwise ignore a file moved in with a modification time over a week old.
            maxFileAge="36500d",
        )
        if max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
        stream_df = reader.parquet(self.trip_folder.path).withColumn(
            SOURCE_FILE, self._delivery_name()
        )
        # The predicate depends only on the path, so Spark prunes these files without opening them.
        return stream_df.filter(~col(SOURCE_FILE).isin(LOOKUP_FILE, *self._converted()))

    def require_layout(self, schema: StructType) -> LandingZone:
        """Raise if streaming with this schema would drop a column of any delivery or fail on a type conflict."""
        declared_columns = {name.lower() for name in schema.names}

        def find_schema_errors(name: str) -> list[str]:
            actual_schema = self._read_delivery(name).schema
            undeclared_errors = [
                f"{column} isn't declared"
                for column in actual_schema.names
                if column.lower() not in declared_columns
            ]
            return [
                f"in {name}, {error}"
                for error in [
                    *undeclared_errors,
                    *find_type_conflicts(actual_schema, schema),
                ]
            ]

        names = sorted(set(self.deliveries()) - set(self._converted()))
        if errors := sum(
            run_concurrently(
                self.spark, *(partial(find_schema_errors, name) for name in names)
            ),
            [],
        ):
            raise ValueError(
                f"Declare new columns in the settings and convert other layouts: {'; '.join(errors)}"
            )
        return self

    def convert(self, name: str, schema: StructType = MERGED_TRIP_SCHEMA) -> str:
        """Write a copy of a delivery cast to ``schema`` for streams to read instead, and return the copy's name."""
        staging_path = self.trip_folder / f"_converting-{uuid.uuid4().hex}"
        conform_to_schema(
            convert_timestamps_to_ntz(self._read_delivery(name)), schema
        ).write.parquet(staging_path.path)
        staging_path.move_to(self.trip_folder / f"{name}{_CONVERTED}")
        return f"{name}{_CONVERTED}"

    def read_zones(self) -> DataFrame:
        """Read the zone lookup CSV as one row per non-blank data line, preserving text exactly as written.

        Columns are matched by header name, in any case and order, and extra columns are placed last.
        Each line is parsed independently, so an unbalanced quote can't corrupt other rows.
        """
        lookup_path = self.zone_folder / LOOKUP_FILE
        _require_files_exist([lookup_path])
        raw_df = self.spark.read.options(header=True, **CSV_DIALECT).csv(
            lookup_path.path
        )
        if missing_columns := sorted(
            set(ZONE_COLUMNS) - {name.lower() for name in raw_df.columns}
        ):
            raise InvalidLookupError(
                f"The header of {lookup_path.path} lacks {missing_columns}"
            )
        conformed_df = conform_to_schema(
            raw_df, StructType.fromDDL(build_string_schema(ZONE_COLUMNS))
        )
        return with_numeric_id(conformed_df).withColumn(SOURCE_FILE, lit(LOOKUP_FILE))

    def _converted(self) -> list[str]:
        return [
            name.removesuffix(_CONVERTED)
            for name in self.deliveries()
            if name.endswith(_CONVERTED)
        ]

    def _read_delivery(self, name: str) -> DataFrame:
        """Read a delivery, escaping glob characters in its path."""
        return self.spark.read.parquet(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._locate(name).path)
        )

    def _trip_files(self, months: Sequence[str]) -> dict[str, Location]:
        if not months:
            raise ValueError("List at least one month")
        return {name: self._locate(name) for name in sorted(map(monthly_file, months))}

    def _locate(self, name: str) -> Location:
        partition_path = self.trip_folder / f"{_SOURCE_FILE_PREFIX}{name}"
        return partition_path if partition_path.exists() else self.trip_folder / name

    def _delivery_name(self) -> Column:
        """Extract a row's delivery name from the first segment of its file path below the trip folder."""
        relative_path = substring_index(
            "_metadata.file_path", f"{self.trip_folder.uri_path}/", -1
        )
        entry = _decode_path(substring_index(relative_path, "/", 1))
        return when(
            entry.startswith(_SOURCE_FILE_PREFIX),
            _decode_path(substring_index(entry, "=", -1)),
        ).otherwise(entry)


def _decode_path(path: Column) -> Column:
    """Percent-decode a path, preserving plus signs that ``url_decode`` would turn into spaces."""
    return when(
        path.contains("%"), url_decode(replace(path, lit("+"), lit("%2B")))
    ).otherwise(path)


def _require_files_exist(files: Iterable[Location]) -> None:
    if missing_paths := [file.path for file in files if not file.exists()]:
        raise FileNotFoundError(f"Not landed: {', '.join(missing_paths)}")
