"""Read trips by pickup date from a table that is partitioned by source file month.

Late-arriving rows and bad timestamps mean that any partition may contain any date, so a small index maps months to dates.
The index also tracks each partition's version and rescans changed partitions on read, so writers don't have to maintain it.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from flagfall.operators.joins import join_null_safe
from flagfall.sources.table import Table
from flagfall.sources.workspace import create_small_df
from flagfall.trips import FILE_MONTH, PICKUP, pickup_date

MAX_SCAN_RANGES = 32

_ENTRY_SCHEMA = f"version STRING, pickup_date DATE, {FILE_MONTH} STRING"


@dataclass(frozen=True)
class DateIndex:
    trips: Table
    entries: Table

    def read(self, dates: Collection[date], schema: StructType | str) -> DataFrame:
        """Return the rows with the given pickup dates, pruning partitions that contain none of them."""
        self._catch_up()
        dates_df = create_small_df(
            self.trips.spark, [(day,) for day in dates], "_wanted DATE"
        )
        matching_entries = self.entries.read(_ENTRY_SCHEMA).join(
            dates_df, expr("pickup_date = _wanted"), "semi"
        )
        df = self.trips.read_partitions(
            self.entries.partitions_of(matching_entries), schema
        )
        # Timestamp range predicates are pushed down to the file scan, unlike a predicate on the derived date.
        predicates = (
            f"{PICKUP} >= TIMESTAMP_NTZ'{start}' AND {PICKUP} <= TIMESTAMP_NTZ'{end} 23:59:59.999999'"
            for start, end in merge_date_ranges(dates)
        )
        return df.filter(" OR ".join(predicates) or "false").join(
            dates_df, pickup_date() == col("_wanted"), "semi"
        )

    def _catch_up(self) -> None:
        current_versions = {
            (month, self.trips.partition(month).version())
            for month in self.trips.stored_partitions()
        }
        indexed_versions = (
            self.entries.read(_ENTRY_SCHEMA)
            .select(FILE_MONTH, "version")
            .distinct()
            .collect()
        )
        if changed := dict(current_versions - set(map(tuple, indexed_versions))):
            df = self.trips.read_partitions(
                changed, f"{PICKUP} TIMESTAMP_NTZ, {FILE_MONTH} STRING"
            )
            dates_df = df.select(
                FILE_MONTH, pickup_date().alias("pickup_date")
            ).distinct()
            versions_df = create_small_df(
                self.trips.spark,
                list(changed.items()),
                f"{FILE_MONTH} STRING, version STRING",
            )
            entries = join_null_safe(versions_df, dates_df, [FILE_MONTH], "left")
            self.entries.replace_partitions(entries.repartition(FILE_MONTH))


def merge_date_ranges(
    dates: Collection[date], most: int = MAX_SCAN_RANGES
) -> list[tuple[date, date]]:
    """Group consecutive dates into inclusive ranges, merging across the smallest gaps to stay within ``most`` ranges."""
    days = sorted(set(dates))
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if (next_day - prev_day).days > 1
    ]
    largest_gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: most - 1])
    return list(
        zip(
            [*days[:1], *(next_day for _, next_day in largest_gaps)],
            [*(prev_day for prev_day, _ in largest_gaps), *days[-1:]],
        )
    )
