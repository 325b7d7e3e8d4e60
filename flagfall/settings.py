"""A deployment's settings, read from a TOML file such as ``lake.example.toml``."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from flagfall.operators.rules import ValidationRules
from flagfall.plans.lake import Lake
from flagfall.sources.landing import LandingZone
from flagfall.trips import MERGED_TRIP_SCHEMA, QUALITY_RULES, TRIP_SCHEMA


@dataclass(frozen=True)
class Settings:
    """Deployment configuration. See ``lake.example.toml`` for a description of each setting."""

    lake_root: str
    trip_folder: str
    zone_folder: str | None = None
    months: Sequence[str] = ()
    declared_types: bool = False
    columns: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, str] = field(default_factory=dict)
    rules: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> Settings:
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        try:
            return cls(**config)
        except TypeError as error:
            raise ValueError(
                f"{path} has a missing or unknown setting: {error}"
            ) from error

    def landing(self, spark: SparkSession) -> LandingZone:
        return LandingZone.at(spark, self.trip_folder, self.zone_folder)

    def lake(self, spark: SparkSession) -> Lake:
        return Lake.at(spark, self.lake_root, **self.tables)

    def quality_rules(self) -> ValidationRules:
        return QUALITY_RULES.plus(self.rules)

    def trip_schema(self) -> StructType | None:
        """Return the schema that batch loads cast to, or None if ``declared_types`` is disabled."""
        return self._with_columns(TRIP_SCHEMA) if self.declared_types else None

    def stream_schema(self) -> StructType:
        """Return the schema for streaming reads."""
        return self._with_columns(MERGED_TRIP_SCHEMA)

    def _with_columns(self, base_schema: StructType) -> StructType:
        custom_fields = (
            StructField(name, DataType.fromDDL(ddl_type))
            for name, ddl_type in self.columns.items()
        )
        return StructType(
            list(
                {
                    column.name.lower(): column
                    for column in (*base_schema, *custom_fields)
                }.values()
            )
        )
