"""Hadoop FileSystem helpers for listing and moving paths and for reading and writing small marker files."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path to a file or folder, which need not exist."""

    spark: SparkSession
    path: str
    parent: Location | None = field(default=None, compare=False, repr=False)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}", self)

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        if self.parent:
            return self.parent.file_system
        return self.hadoop_path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri_path(self) -> str:
        """The absolute path, percent-encoded as in the ``_metadata.file_path`` of a scan."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().getRawPath()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names that Spark would read, or an empty list if the folder doesn't exist."""
        return sorted(self._listing())

    def any_name(self) -> str | None:
        """Return any one of the `names` without listing the whole folder, or None if there are none."""
        return next(self._listing(), None)

    def total_bytes(self) -> int:
        """Return the size of this file, or of all files under this folder."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def version(self) -> str:
        """Return a fingerprint that changes when this file, or this folder's contents, are replaced or appended to."""
        status = self.file_system.getFileStatus(self.hadoop_path)
        child_name = self.any_name() if status.isDirectory() else None
        child_version = (
            f" {child_name} {(self / child_name).version()}" if child_name else ""
        )
        return f"{status.getModificationTime()} {self.total_bytes()}{child_version}"

    def make_folder(self) -> Location:
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def write_text(self, text: str = "") -> None:
        stream = self.file_system.create(self.hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _listing(self) -> Iterator[str]:
        if self.exists():
            entries = self.file_system.listStatusIterator(self.hadoop_path)
            while entries.hasNext():
                if _is_data_path(name := entries.next().getPath().getName()):
                    yield name


def _is_data_path(name: str) -> bool:
    """Return whether Spark reads this name. It skips ``.`` and ``_`` prefixes, except partitions such as ``_x=1``."""
    return not name.startswith(".") and (not name.startswith("_") or "=" in name)
