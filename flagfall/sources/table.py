"""A path-based Parquet table and its read and write operations.

Assumes a single writer per table. No method depends on the session's overwrite settings.
"""

from __future__ import annotations

import secrets
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from flagfall.operators.joins import join_null_safe
from flagfall.operators.ranking import POSITION_COLUMN
from flagfall.sources.files import Location
from flagfall.sources.writing import write_partitioned

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class IncompleteRewriteError(RuntimeError):
    """Raised when reading a table with a pending rewrite. Call `Table.finish_rewrite` to complete it."""


@dataclass(frozen=True)
class Table:
    """A Parquet table. ``partitions`` maps each partition column to its SQL type, outermost first.

    Partition values passed to methods refer to the top-level partition column, or to the leading
    columns if given as a tuple. Values must be usable as directory names without escaping, such as
    months, dates or codes. ``options`` are passed to the Parquet writer for partition writes and appends.
    """

    location: Location
    partitions: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    @property
    def path(self) -> str:
        return self.location.path

    @property
    def partition_column(self) -> str:
        return next(iter(self.partitions))

    def exists(self) -> bool:
        return self.location.any_name() is not None

    def partition(self, value: object) -> Location:
        """Return the directory for a partition value."""
        return self.location / self._folder_name(value)

    def stored_partitions(self) -> list[str | None]:
        """List the existing top-level partition values as strings, with None for the null partition."""
        prefix = f"{self.partition_column}="
        values = (
            name.removeprefix(prefix)
            for name in self.location.names()
            if name.startswith(prefix)
        )
        return [None if value == NULL_PARTITION else value for value in values]

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct values of the top-level partition column in ``df``."""
        return [row[0] for row in df.select(self.partition_column).distinct().collect()]

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table, merging the schemas of all files by default.

        With an explicit schema, no footers are read for inference and a missing table reads as empty.
        """
        if schema is not None:
            return self.read_folders([self.location], schema)
        return self._read_merged([self.path])

    def stored_schema(self, values: Collection = ()) -> StructType:
        """Infer the merged schema of the given partitions (default: all) from one file per leaf directory."""
        leaf_dirs = (
            self.location / name
            for name in self._innermost([*map(self._folder_name, values)] or [""])
        )
        return self._read_merged(
            [
                (leaf_dir / name).path
                for leaf_dir in leaf_dirs
                if (name := leaf_dir.any_name())
            ]
        ).schema

    def read_whole_rows(
        self, values: Iterable, fallback_schema: StructType
    ) -> DataFrame:
        """Read partitions with schema merging. If none exist, return an empty DataFrame with ``fallback_schema``."""
        paths = sorted(
            directory.path
            for directory in map(self.partition, set(values))
            if directory.any_name()
        )
        return (
            self._read_merged(paths)
            if paths
            else self.read_folders([], fallback_schema)
        )

    def read_partitions(self, values: Iterable, schema: StructType | str) -> DataFrame:
        """Read the given partitions. Unlike filtering `read`, this avoids listing the other partitions."""
        return self.read_folders({self.partition(value) for value in values}, schema)

    def read_folders(
        self, directories: Iterable[Location], schema: StructType | str
    ) -> DataFrame:
        """Read the given directories of the table, skipping any that do not exist."""
        self._require_finished()
        paths = sorted(
            directory.path for directory in directories if directory.exists()
        )
        reader = self.spark.read.schema(schema)
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back. The table stays readable even if ``df`` is empty.

        A partitioned table keeps its old data until the new data is fully written.
        """
        if self.partitions:
            self.finish_rewrite()
            self.replace_partitions(df, self.stored_partitions())
        else:
            df.write.mode("overwrite").parquet(self.path)
        return self.read(df.schema)

    def replace_partitions(self, df: DataFrame, values: Collection = ()) -> None:
        """Overwrite the partitions present in ``df``, leaving all other files untouched.

        A partition listed in ``values`` that receives no rows is truncated, which dynamic partition
        overwrite alone would not do. Use `rewrite_partitions` if ``df`` is derived from this table.
        """
        leaf_dirs = [
            self.location / name
            for name in self._innermost(map(self._folder_name, values))
        ]
        old_files = [
            (leaf_dir, leaf_dir / name)
            for leaf_dir in leaf_dirs
            if (name := leaf_dir.any_name())
        ]
        self._write(df, "overwrite", {"partitionOverwriteMode": "dynamic"})
        for leaf_dir, old_file in old_files:
            if old_file.exists():
                self._write_no_rows(df, leaf_dir)
        self._keep_readable(df)

    def rewrite_partitions(self, df: DataFrame, values: Collection) -> None:
        """Overwrite the listed partitions with ``df`` using a crash-safe staged write.

        The new partitions are fully staged under ``_rewrites`` and then renamed into place. If the
        renames are interrupted, reads fail until `finish_rewrite` completes them. The old
        partitions are kept in ``_rewrites/<id>/replaced`` for rollback.
        """
        if not values:
            return
        rewrite_id = uuid.uuid4().hex
        staging_table = Table(
            self._rewrites / rewrite_id / "staged", self.partitions, self.options
        )
        staging_table.append(df)
        target_partitions = set(map(self._folder_name, values))
        if unexpected := set(staging_table._innermost([""])) - set(
            staging_table._innermost(target_partitions)
        ):
            raise ValueError(
                f"The rows would also replace {sorted(unexpected)} in {self.path}"
            )
        for name in self._innermost(target_partitions):
            if (self.location / name).exists() and not (
                staging_table.location / name
            ).exists():
                self._write_no_rows(df, staging_table.location / name)
        # The rewrite is committed once this marker is moved into place.
        commit_marker = self._rewrites / rewrite_id / "marker"
        commit_marker.write_text(rewrite_id)
        commit_marker.move_to(self._pending)
        self.finish_rewrite()
        self._keep_readable(df)

    def finish_rewrite(self) -> None:
        """Complete the pending rewrite, if any. Jobs that rewrite a table should call this first."""
        if not self._pending.exists():
            return
        rewrite_dir = self._rewrites / self._pending.read_text()
        staging_dir = rewrite_dir / "staged"
        backup_dir = rewrite_dir / "replaced"
        for name in Table(staging_dir, self.partitions)._innermost([""]):
            target_dir = self.location / name
            if target_dir.exists():
                target_dir.move_to(backup_dir / name)
            (staging_dir / name).move_to(target_dir)
        self._pending.move_to(rewrite_dir / "finished")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table.

        By default, appends share a temporary directory, so one could commit files left by a killed
        write. A random attempt ID gives each append its own directory.
        """
        self._write(
            df, "append", {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        )

    def append_once(self, entries_df: DataFrame, key_columns: Sequence[str]) -> None:
        """Idempotently append a small set of log entries, skipping those whose key already exists.

        The entries are written to a single file, so the append is atomic.
        """
        if self.exists():
            entries_df = join_null_safe(
                entries_df,
                self.read(entries_df.schema).select(*key_columns),
                key_columns,
                "anti",
            )
        self.append(entries_df.coalesce(1))

    def publish(self, sorted_df: DataFrame) -> DataFrame:
        """Overwrite the table with a small sorted result in a single file; see `read_in_order`."""
        sorted_df.coalesce(1).write.mode("overwrite").option(
            "maxRecordsPerFile", 0
        ).parquet(self.path)
        return self.read_in_order(sorted_df.schema)

    def read_in_order(self, schema: StructType | str | None = None) -> DataFrame:
        """Read a published result, adding each row's 1-based ``position`` in its file."""
        return self.read(schema).withColumn(
            POSITION_COLUMN, expr("CAST(_metadata.row_index + 1 AS INT)")
        )

    @property
    def _rewrites(self) -> Location:
        return self.location / "_rewrites"

    @property
    def _pending(self) -> Location:
        return self._rewrites / "pending"

    def _folder_name(self, value: object) -> str:
        partition_spec = zip(
            self.partitions, value if isinstance(value, tuple) else [value]
        )
        return "/".join(
            f"{column}={NULL_PARTITION if val is None else val}"
            for column, val in partition_spec
        )

    def _innermost(self, relative_paths: Iterable[str]) -> Iterator[str]:
        """Yield the leaf partition directories at or under the given paths, all relative to the table root."""
        for path in relative_paths:
            if path.count("=") == len(self.partitions):
                yield path
            else:
                yield from self._innermost(
                    f"{path}/{child}".lstrip("/") for child in self._subfolders(path)
                )

    def _subfolders(self, relative_path: str) -> list[str]:
        return [
            child for child in (self.location / relative_path).names() if "=" in child
        ]

    def _write(self, df: DataFrame, mode: str, options: Mapping[str, object]) -> None:
        write_partitioned(
            df, self.path, self.partitions, mode, {**self.options, **options}
        )

    def _read_merged(self, paths: Sequence[str]) -> DataFrame:
        self._require_finished()
        df = self.spark.read.options(mergeSchema=True, basePath=self.path).parquet(
            *paths
        )
        inferred_types = dict(df.dtypes)
        casts = {
            name: col(name).cast(dtype)
            for name, dtype in self.partitions.items()
            if inferred_types[name] != dtype
        }
        return df.withColumns(casts) if casts else df

    def _require_finished(self) -> None:
        if self._pending.exists():
            raise IncompleteRewriteError(
                f"A rewrite of {self.path} was stopped; run its job again"
            )

    def _keep_readable(self, template_df: DataFrame) -> None:
        """Add an empty file for schema inference if the table has none, as after an empty partitioned write."""
        if not self.exists():
            null_partition_path = "/".join(
                f"{name}={NULL_PARTITION}" for name in self.partitions
            )
            self._write_no_rows(template_df, self.location / null_partition_path)

    def _write_no_rows(self, template_df: DataFrame, directory: Location) -> None:
        template_df.drop(*self.partitions).limit(0).write.mode("overwrite").parquet(
            directory.path
        )
