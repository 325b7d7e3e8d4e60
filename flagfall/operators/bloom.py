"""A distributed Bloom filter stored as a table, so it never has to fit on a single machine.

Each key sets a few bits within a single 64-bit word. Building the filter is a ``bit_or`` aggregation
by word index, and probing it is a single equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, bit_or, expr, lit

# Together these give a false positive rate of about 0.2%.
KEYS_PER_WORD = 3
BITS_PER_KEY = 7


def build_bloom_filter(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the keys, with one row per non-empty ``word`` holding ``bits`` and ``word_count``."""
    approx_key_count = df.agg(approx_count_distinct(expr(_hash_sql(key, 0)))).first()[0]
    word_count = approx_key_count // KEYS_PER_WORD + 1
    return (
        df.groupBy(_word_index(key, word_count).alias("word"))
        .agg(bit_or(_bit_mask(key)).alias("bits"))
        .withColumn("word_count", lit(word_count).cast("long"))
    )


def probe_bloom_filter(
    df: DataFrame, bloom_df: DataFrame, key: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean column that is true for every key in the filter and for rare false positives.

    The key columns must have the same types as when the filter was built.
    """
    first_row = bloom_df.select("word_count").first()
    return (
        df.withColumns(
            {
                "_word": _word_index(key, first_row.word_count if first_row else 1),
                "_wanted": _bit_mask(key),
            }
        )
        .join(bloom_df.selectExpr("word AS _word", "bits AS _bits"), "_word", "left")
        .withColumn(output_col, expr("(_bits & _wanted) <=> _wanted"))
        .drop("_word", "_wanted", "_bits")
    )


def _hash_sql(key: Sequence[str], salt: int) -> str:
    """Return SQL for a salted hash of the key. A null bitmask is included because ``xxhash64`` skips nulls."""
    null_mask = " + ".join(
        f"if({name} IS NULL, {1 << i}L, 0L)" for i, name in enumerate(key)
    )
    return f"xxhash64(xxhash64({', '.join(key)}, {null_mask}), {salt})"


def _word_index(key: Sequence[str], word_count: int) -> Column:
    return expr(f"pmod({_hash_sql(key, 0)}, {word_count}L)")


def _bit_mask(key: Sequence[str]) -> Column:
    bit_positions = (
        f"CAST(shiftright({_hash_sql(key, 1)}, {6 * i}) & 63 AS INT)"
        for i in range(BITS_PER_KEY)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
