"""Pack documents into training sequences, splitting only those longer than a sequence.

Implements best-fit decreasing as in Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
Packing is global across the corpus. It depends only on the histogram of piece lengths, so the plan is built
from those counts and each piece looks up its placement by rank. The plan's size is bounded by the sequence
capacity, regardless of the number of pieces.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from flagfall.llm import corpus
from flagfall.llm.batches import map_texts
from flagfall.llm.staging import assign_weighted_blocks, stage
from flagfall.llm.tokenization import ENCODER_BYTES, Encoder, Vocabulary

SEQUENCE_TOKENS = 2048

_ID_TYPE = "<u4"
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class OpenBins:
    """Bin ranges indexed by free space, with a segment tree for best-fit lookup in logarithmic time.

    Leaf r holds r if some bin has exactly r free space, and 0 otherwise. Internal nodes hold their children's maximum.
    """

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_ids: range, free_space: int) -> None:
        self._bins[free_space].append(bin_ids)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[range, int] | None:
        """Pop the best-fit bin range for a positive ``length``. Return it and its free space, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        free_space = node - self._first_leaf
        bin_ids = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set_leaf(free_space, 0)
        return bin_ids, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node //= 2


class PackingPlan:
    """Best-fit bin assignments for items given as (length, count) pairs.

    A bin remains the best fit for items of the same length until they no longer fit. Each step therefore
    fills a whole range of bins with equal free space, and each length adds at most two ranges.
    """

    def __init__(self, counts: Iterable[tuple[int, int]], capacity: int) -> None:
        open_bins, steps, rank = OpenBins(capacity), [], 0
        open_bins.add(range(sys.maxsize), capacity)
        for length, count in counts:
            end = rank + count
            while rank < end:
                bin_ids, free_space = open_bins.take_tightest(length)
                per_bin = min(free_space // length, end - rank)
                filled_bins = bin_ids[: (end - rank) // per_bin]
                if remaining_bins := bin_ids[len(filled_bins) :]:
                    open_bins.add(remaining_bins, free_space)
                open_bins.add(filled_bins, free_space - per_bin * length)
                steps.append(
                    (rank, filled_bins.start, per_bin, capacity - free_space, length)
                )
                rank += per_bin * len(filled_bins)
        self._steps = np.array(steps, np.int64).reshape(-1, 5)

    def locate(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bin id and offset for each zero-based item rank."""
        steps = self._steps[np.searchsorted(self._steps[:, 0], ranks, side="right") - 1]
        first_rank, first_bin, per_bin, first_offset, length = steps.T
        bins_before, items_before = np.divmod(ranks - first_rank, per_bin)
        return first_bin + bins_before, first_offset + items_before * length


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack items in input order using best fit, and return their bin ids and offsets."""
    bin_ids, offsets = PackingPlan(
        ((length, 1) for length in lengths), capacity
    ).locate(np.arange(len(lengths)))
    return bin_ids.tolist(), offsets.tolist()


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize the documents and pack all tokens into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, ``start`` and ``length`` in the
    document's tokens, ``ids`` as little-endian 32-bit integers, ``ids_crc32``, ``sequence_id`` and the ``offset``
    in that sequence. Token ids are stored once and shuffled once, in the narrowest type the vocabulary allows.

    Each document ends with the end token, so a null or empty text is one token. Only documents longer than
    a sequence are split, into full-length pieces and a remainder. Duplicate rows are each packed.
    The result doesn't depend on how the input is partitioned.
    """
    id_bytes = 2 if vocabulary.size <= 1 << 16 else 4
    texts = docs.select(
        col("doc_id").cast("long"), corpus.text().cast("binary").alias("text")
    )
    split_batch = partial(
        _split_into_pieces,
        encoder=Encoder(vocabulary, id_bytes),
        id_bytes=id_bytes,
        capacity=capacity,
    )
    pieces = stage(
        map_texts(texts, split_batch, _PIECE_SCHEMA, ENCODER_BYTES).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    piece_metadata = pieces.select(
        "serial", "doc_id", "piece", "length", xxhash64("ids").alias("digest")
    )

    placements = stage(_assign_placements(stage(piece_metadata), capacity))
    # Placements grow with the corpus, so they aren't broadcast. A shuffle hash join avoids sorting the token ids.
    joined = (
        pieces.join(placements.hint("shuffle_hash"), "serial")
        .drop("serial")
        .withColumnRenamed("ids", "text")
    )
    widened = map_texts(
        joined,
        partial(_widen_token_ids, id_bytes=id_bytes),
        f"{_PIECE_SCHEMA}, sequence_id long, offset long",
    )
    return widened.select(
        *pieces.drop("serial").columns,
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the ``pieces`` that define attention mask boundaries."""
    return packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sort_array(collect_list(struct("offset", "length", "doc_id", "piece"))).alias(
            "pieces"
        ),
    )


def _split_into_pieces(
    docs: pa.RecordBatch, encoder: Encoder, id_bytes: int, capacity: int
) -> list:
    pieces = []
    for doc_id, ids in zip(docs["doc_id"].to_pylist(), encoder.encode(docs["text"])):
        for piece_index, start in enumerate(range(0, len(ids) // id_bytes, capacity)):
            piece_bytes = ids[start * id_bytes : (start + capacity) * id_bytes]
            pieces.append(
                (doc_id, piece_index, start, len(piece_bytes) // id_bytes, piece_bytes)
            )
    return [list(column) for column in zip(*pieces)]


def _widen_token_ids(pieces: pa.RecordBatch, id_bytes: int) -> list:
    """Return all columns, with the token ids in ``text`` widened to 32-bit integers."""
    ids = [
        np.frombuffer(piece_bytes, f"<u{id_bytes}").astype(_ID_TYPE).tobytes()
        for piece_bytes in pieces["text"].to_pylist()
    ]
    return [ids if name == "text" else pieces[name] for name in pieces.schema.names]


def _assign_placements(piece_metadata: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece's ``serial``, placing the longest pieces first."""
    # Safe to collect: there are at most ``capacity`` distinct lengths.
    plan = PackingPlan(
        sorted(piece_metadata.groupBy("length").count().collect(), reverse=True),
        capacity,
    )

    @arrow_udf("sequence_id long, offset long")
    def locate(ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            plan.locate(ranks.to_numpy()), ["sequence_id", "offset"]
        )

    ranked = assign_weighted_blocks(
        piece_metadata,
        [-col("length"), *map(col, ("doc_id", "piece", "digest"))],
        lit(1),
        1,
    )
    return ranked.select("row.serial", locate("block").alias("place")).select(
        "serial", "place.*"
    )
