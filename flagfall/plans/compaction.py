"""Compact a partitioned table's small files into fewer, larger files."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, regexp_extract

from flagfall.concurrency import run_concurrently
from flagfall.functions.amounts import sum_amount
from flagfall.functions.content import quoted
from flagfall.operators.joins import join_null_safe
from flagfall.operators.sieve import BloomFilter
from flagfall.sources.table import NULL_PARTITION, Table
from flagfall.sources.workspace import create_small_df

TARGET_FILE_BYTES = 128 << 20


class PartitionStats(NamedTuple):
    files: int
    size: int


def get_partition_stats(table: Table) -> dict[str | None, PartitionStats]:
    """Return each partition's data file count and total size in bytes, without opening any files."""
    files_df = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table.path)
    )
    partition_value = nullif(
        regexp_extract("path", "=([^/]*)/[^/]*$", 1), lit(NULL_PARTITION)
    )
    stats_df = files_df.groupBy(partition_value).agg(count("*"), F.sum("length"))
    return {
        partition_value: PartitionStats(num_files, size)
        for partition_value, num_files, size in stats_df.collect()
    }


def compact(
    source: Table, target: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Copy a table with one partition column to a new path, in files of about ``target_file_bytes``.

    Small files are coalesced without a shuffle. The source is not modified: switch readers to the
    target when this returns, then retire the source. Returns each partition's
    ``files_before``, ``files_after`` and ``bytes_after``.
    """
    if len(source.partitions) != 1 or target.partitions != source.partitions:
        raise ValueError("Both tables must be partitioned by the same single column")
    if target.exists():
        raise FileExistsError(f"{target.path} already holds a table")
    spark = source.spark
    partition_col = source.partition_column
    schema, stats_before = run_concurrently(
        spark,
        lambda: source.read().drop(partition_col).schema,
        lambda: get_partition_stats(source),
    )

    def rewrite_partition(value: str | None, stats: PartitionStats) -> None:
        num_files = max(1, min(stats.files, round(stats.size / target_file_bytes)))
        df = (
            spark.read.schema(schema)
            .parquet(source.partition(value).path)
            .coalesce(num_files)
        )
        df.write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(
            target.partition(value).path
        )

    # Small files compress poorly, so the input size overestimates the output size. If a partition's new
    # files are under half the target size, rewrite it using the measured output size.
    pending_partitions = stats_after = stats_before
    while pending_partitions:
        run_concurrently(
            spark,
            *(
                partial(rewrite_partition, value, stats)
                for value, stats in pending_partitions.items()
            ),
        )
        stats_after = get_partition_stats(target)
        pending_partitions = {
            value: stats
            for value, stats in stats_after.items()
            if stats.files > 1 + 2 * stats.size / target_file_bytes
        }

    report_df = create_small_df(
        spark,
        [
            (value, stats_before[value].files, *stats)
            for value, stats in stats_after.items()
        ],
        f"{partition_col} STRING, files_before BIGINT, files_after BIGINT, bytes_after BIGINT",
    )
    return report_df.withColumn(
        partition_col, col(partition_col).cast(source.partitions[partition_col])
    )


def with_control_totals(report_df: DataFrame, trips_table: Table) -> DataFrame:
    """Add each partition's row count, distinct row count and total amount to a report to reconcile the copy."""
    trips_df = trips_table.read()
    partition_col = trips_table.partition_column
    candidates_df, unique_df = BloomFilter.of_repeats(trips_df, trips_df.columns).split(
        trips_df
    )
    totals_df = (
        candidates_df.groupBy(*map(quoted, trips_df.columns))
        .agg(count("*").alias("_copies"))
        .union(unique_df.withColumn("_copies", lit(1)))
        .groupBy(partition_col)
        .agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            sum_amount("total_amount", times="_copies").alias("total_amount_sum"),
        )
    )
    return join_null_safe(totals_df, report_df, [partition_col])
