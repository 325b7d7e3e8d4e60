"""A broadcast Bloom filter that prefilters rows for an exact key comparison without a shuffle.

The filter has at most 2^20 words, so it can be broadcast regardless of table size. It has no false negatives.
With tens of millions of keys the false positive rate is high, which affects performance but not correctness.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, shiftrightunsigned, xxhash64

from flagfall.functions.content import quoted
from flagfall.sources.workspace import materialize

WORD_INDEX_BITS = 20

_BIT_MASK_SQL = "shiftleft(1L, int(_sieve_hash & 63)) | shiftleft(1L, int(shiftright(_sieve_hash, 6) & 63))"


@dataclass(frozen=True)
class BloomFilter:
    key: Sequence[str]
    words: DataFrame

    @classmethod
    def of_keys(cls, df: DataFrame, key: Sequence[str]) -> BloomFilter:
        """Build a filter containing every key in ``df``."""
        return cls(key, _build_bitset(df.select(_hash_key(key))))

    @classmethod
    def of_repeats(cls, df: DataFrame, key: Sequence[str]) -> BloomFilter:
        """Build a filter containing every duplicate key in ``df``. Only 8-byte key hashes are counted."""
        return cls(
            key, _build_bitset(df.groupBy(_hash_key(key)).count().filter("count > 1"))
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. Rows with equal keys stay together.

        The key columns must have the same types as when the filter was built.
        """
        hashed_df = df.select("*", _hash_key(self.key))
        probed_df = hashed_df.join(
            broadcast(self.words), _word_index() == col("_sieve_word"), "left"
        )
        might_contain = expr(f"(_sieve_bits & ({_BIT_MASK_SQL})) <=> ({_BIT_MASK_SQL})")
        temp_cols = "_sieve_hash", *self.words.columns
        return probed_df.filter(might_contain).drop(*temp_cols), probed_df.filter(
            ~might_contain
        ).drop(*temp_cols)


def _hash_key(key: Sequence[str]) -> Column:
    return xxhash64(*map(quoted, key)).alias("_sieve_hash")


def _word_index() -> Column:
    return shiftrightunsigned("_sieve_hash", 64 - WORD_INDEX_BITS)


def _build_bitset(hashes_df: DataFrame) -> DataFrame:
    """Materialize the bitset, reading it back as an RDD to keep its files out of a filtered DataFrame's ``inputFiles``."""
    spark = hashes_df.sparkSession
    bitset_df = materialize(
        hashes_df.groupBy(_word_index().alias("_sieve_word")).agg(
            expr(f"bit_or({_BIT_MASK_SQL}) AS _sieve_bits")
        )
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            bitset_df._jdf.rdd(), bitset_df._jdf.schema()
        ),
        spark,
    )
