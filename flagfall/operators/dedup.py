"""Deterministic deduplication by business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, struct, xxhash64

from flagfall.functions.content import get_business_columns
from flagfall.operators.ranking import ascending_nulls_last, first_per_group
from flagfall.operators.sieve import BloomFilter
from flagfall.sources.workspace import materialize


def resolve_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Resolve ``columns`` case-insensitively to their names in ``df``, skipping any that are missing."""
    actual_names = {name.lower(): name for name in df.columns}
    return [
        actual_names[name.lower()] for name in columns if name.lower() in actual_names
    ]


def resolve_key_columns(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the key columns in ``df``. Raise if there are none, as an empty key would collapse all rows into one."""
    key_cols = resolve_columns(df, key)
    if not key_cols:
        raise ValueError(f"None of the key columns {list(key)} is among {df.columns}")
    return key_cols


def deduplicate(
    df: DataFrame, key: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Keep one complete row per key. Null keys compare equal, and missing key columns are skipped.

    Keeps the first row in ascending order of ``prefer`` (nulls last), breaking ties on the other
    business columns so that reruns and task retries give the same result. Each input task
    deduplicates locally first, so even a row with a billion duplicates is shuffled once per task.
    """
    key = resolve_key_columns(df, key)
    candidate_cols = dict.fromkeys(
        [*resolve_columns(df, prefer), *get_business_columns(df)]
    )
    unsortable_cols = {
        name for name, dtype in df.dtypes if "map<" in dtype or "variant" in dtype
    }
    order_cols = [
        name
        for name in candidate_cols
        if name not in key and name not in unsortable_cols
    ]
    return (
        first_per_group(df, key, ascending_nulls_last(*order_cols))
        if order_cols
        else df.dropDuplicates(key)
    )


def deduplicate_sparse(
    df: DataFrame, key: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Like `deduplicate`, but optimized for few duplicates: rows with a unique key skip the sort and shuffle.

    Keys are counted eagerly and ``df`` is read again afterwards, so it must return the same rows on every read.
    """
    candidates_df, unique_df = BloomFilter.of_repeats(
        df, resolve_key_columns(df, key)
    ).split(df)
    return deduplicate(candidates_df, key, prefer).union(unique_df)


def count_rows_per_key(
    df: DataFrame, key: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return each key with its row count as ``copies`` and the ``passthrough_cols`` from one of its rows."""
    key = resolve_key_columns(df, key)
    return (
        df.groupBy(*key)
        .agg(
            count("*").alias("copies"), F.min(struct(*passthrough_cols)).alias("_kept")
        )
        .select(*key, "copies", "_kept.*")
    )


def find_duplicate_candidates(
    df: DataFrame, key: Sequence[Column | str], regardless: Column | None = None
) -> DataFrame:
    """Return all rows that have a duplicate key or satisfy ``regardless``, plus rare false positives.

    Use this as a prefilter for an expensive comparison. Only 8-byte key hashes are counted, and a
    hash collision merely adds an unnecessary candidate.
    """
    hashed_df = df.withColumn("_key_hash", xxhash64(*key))
    is_candidate = (
        (count("*") > 1)
        if regardless is None
        else (count("*") > 1) | bool_or(regardless)
    )
    candidate_hashes_df = (
        hashed_df.groupBy("_key_hash")
        .agg(is_candidate.alias("wanted"))
        .filter("wanted")
        .select("_key_hash")
    )
    return hashed_df.join(materialize(candidate_hashes_df), "_key_hash", "semi").drop(
        "_key_hash"
    )
