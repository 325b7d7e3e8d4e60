"""Write a corpus as binary token shards that are already in training order.

Documents are shuffled, tokenized and concatenated into one stream, which is split into fixed-length sequences.
A keyed permutation assigns each sequence a *slot*, its position in training order. Each shard stores a range of
slots as fixed-size records, so a trainer reads sequentially and can resume at any slot with one seek. Layout:

* ``tokens/shard=<n>/``: one file per shard. A record is a sequence's little-endian token IDs plus `RECORD_END`.
* ``documents/``: a Parquet index of each document's ``start`` and ``length`` in the stream.
* ``manifest.json``: the `ShardLayout`. It is written last, so a directory without it is incomplete.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from flagfall.llm import corpus
from flagfall.llm.batches import map_texts
from flagfall.llm.corpus import KEY_COLUMNS
from flagfall.llm.expressions import index_range, let
from flagfall.llm.feistel import FeistelPermutation
from flagfall.llm.staging import release_shuffles, stage
from flagfall.llm.tokenization import ENCODER_BYTES, Encoder, Vocabulary
from flagfall.sources.files import Location
from flagfall.sources.workspace import create_small_df

# Record terminator. Lets readers detect a bad offset and keeps both 2-byte and 4-byte token IDs aligned.
RECORD_END = "EOS\n"

_MANIFEST_FILE = "manifest.json"
# Number of hash buckets in the token stream. Tasks only need per-bucket token counts to compute global offsets.
_N_BUCKETS = 1 << 16


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. The stream's last sequence is padded with ``end_id``."""

    tokenizer: str
    end_id: int
    id_bytes: int
    n_tokens: int
    sequence_tokens: int
    shard_sequences: int
    key: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_tokens)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def record(self) -> np.dtype:
        """The NumPy dtype of one record. Its ``itemsize`` is the stride in bytes."""
        return np.dtype(
            [
                ("ids", f"<u{self.id_bytes}", (self.sequence_tokens,)),
                ("end", f"S{len(RECORD_END)}"),
            ]
        )

    @property
    def slots(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)


def write_shards(
    docs: DataFrame,
    output_dir: Location,
    vocabulary: Vocabulary,
    seed: int = 0,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    n_passes: int = 2,
) -> ShardLayout:
    """Tokenize all documents and write shards to an empty directory. Output is deterministic for a given seed.

    Null or empty text is encoded as just the end token, and duplicate rows are kept. Empty input produces
    a manifest with no shards. Shards are written in ``n_passes`` passes, each of which shuffles only its
    share of the tokens. Spark commits the files, so task retries leave no partial output.
    """
    if output_dir.any_name():
        raise FileExistsError(f"{output_dir.path} is not empty")
    id_bytes = 2 if vocabulary.size <= 1 << 16 else 4
    stream = _build_token_stream(docs, Encoder(vocabulary, id_bytes), id_bytes, seed)
    stream.select("doc_id", "start", "length").write.parquet(
        (output_dir / "documents").path
    )
    n_tokens = stream.agg(F.sum("length")).first()[0] or 0
    layout = ShardLayout(
        vocabulary.name,
        vocabulary.end_id,
        id_bytes,
        n_tokens,
        sequence_length,
        sequences_per_shard,
        seed,
    )

    pieces = _assign_piece_slots(stream, layout)
    for shard_ids in filter(len, np.array_split(np.arange(layout.n_shards), n_passes)):
        first = int(shard_ids[0])
        last = int(shard_ids[-1])
        pass_pieces = pieces.filter(col("shard").between(first, last)).withColumn(
            "task", col("shard") - first
        )
        records = _assemble_records(
            pass_pieces.repartitionById(len(shard_ids), "task"), layout
        )
        records.write.mode("append").partitionBy("shard").text(
            (output_dir / "tokens").path, "none", RECORD_END
        )
        release_shuffles(docs.sparkSession)
    (output_dir / _MANIFEST_FILE).write_text(json.dumps(asdict(layout), indent=2))
    return layout


def read_layout(dataset_dir: Location) -> ShardLayout:
    return ShardLayout(**json.loads((dataset_dir / _MANIFEST_FILE).read_text()))


def read_sequences(dataset_dir: Location) -> DataFrame:
    """Read all records, returning ``slot``, ``shard``, ``byte_offset`` within the shard file and ``ids``."""
    layout = read_layout(dataset_dir)
    spark = dataset_dir.spark
    stride = layout.record.itemsize
    if layout.n_shards:
        files = spark.read.format("binaryFile").load((dataset_dir / "tokens").path)
    else:
        files = create_small_df(spark, [], "shard INT, content BINARY")

    def split_records(content: Column) -> Column:
        indices = index_range((F.length(content) / stride).cast("int"))
        return transform(
            indices,
            lambda i: substring(content, i * stride + 1, stride - len(RECORD_END)),
        )

    return files.select(
        "shard", posexplode(let(col("content"), split_records)).alias("place", "ids")
    ).selectExpr(
        f"shard * {layout.shard_sequences}L + place AS slot",
        "shard",
        f"place * {stride}L AS byte_offset",
        "ids",
    )


def read_provenance(dataset_dir: Location) -> DataFrame:
    """Return the ``sequence_id``, ordered source ``doc_ids`` and unpadded ``n_tokens`` for each ``slot``."""
    layout = read_layout(dataset_dir)

    def add_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.add_column(
                0, "slot", pa.array(layout.slots.forward(batch["sequence_id"]))
            )

    spans = _explode_sequences(
        dataset_dir.spark.read.parquet((dataset_dir / "documents").path), layout
    )
    doc_ids = sort_array(collect_list(struct("first", "doc_id")))["doc_id"]
    sequences = spans.groupBy("sequence_id").agg(
        doc_ids.alias("doc_ids"), F.sum("count").alias("n_tokens")
    )
    return sequences.mapInArrow(
        add_slots, "slot long, sequence_id long, doc_ids array<long>, n_tokens long"
    )


def iter_training_sequences(
    dataset_dir: str, start_slot: int = 0
) -> Iterator[np.ndarray]:
    """Yield each sequence's token IDs, starting at ``start_slot``. Reads a mounted directory without Spark."""
    layout = ShardLayout(**json.loads(Path(dataset_dir, _MANIFEST_FILE).read_text()))
    start_shard, start_record = divmod(start_slot, layout.shard_sequences)
    for shard in range(start_shard, layout.n_shards):
        (shard_file,) = Path(dataset_dir, "tokens", f"shard={shard}").glob("part-*")
        for ids, terminator in np.memmap(shard_file, layout.record, "r")[
            start_record if shard == start_shard else 0 :
        ]:
            if terminator != RECORD_END.encode():
                raise ValueError(f"{shard_file} is damaged")
            yield ids


class _BucketEncoder:
    """Tokenizes a partition sorted by bucket (``lane``) and tracks each document's offset within its bucket."""

    def __init__(self, encoder: Encoder, id_bytes: int) -> None:
        self._encoder, self._id_bytes = encoder, id_bytes
        self._lane, self._position = None, 0

    def __call__(self, batch: pa.RecordBatch) -> list:
        encoded = self._encoder.encode(batch["text"])
        lengths = [len(ids) // self._id_bytes for ids in encoded]
        offsets = []
        for bucket, length in zip(batch["lane"].to_pylist(), lengths):
            offsets.append(self._position if bucket == self._lane else 0)
            self._lane, self._position = bucket, offsets[-1] + length
        return [batch["lane"], batch["doc_id"], offsets, lengths, encoded]


def _build_token_stream(
    docs: DataFrame, encoder: Encoder, id_bytes: int, seed: int
) -> DataFrame:
    """Shuffle and tokenize documents, returning ``doc_id``, ``ids`` and their ``start`` and ``length`` in the stream."""
    hashed = corpus.select_keyed_bytes(docs).withColumn(
        "draw", xxhash64(lit(seed), *KEY_COLUMNS)
    )
    bucketed = hashed.withColumn("lane", pmod("draw", lit(_N_BUCKETS))).repartition(
        "lane"
    )
    ordered = bucketed.sortWithinPartitions("lane", "draw", *KEY_COLUMNS).select(
        "lane", corpus.doc_id(), "text"
    )
    schema = "lane long, doc_id long, start long, length long, ids binary"
    tokens = stage(
        map_texts(ordered, _BucketEncoder(encoder, id_bytes), schema, ENCODER_BYTES)
    )

    totals = (
        tokens.groupBy("lane")
        .agg(F.sum("length").alias("total"))
        .toArrow()
        .sort_by("lane")
    )
    offsets = np.cumsum(totals["total"].to_numpy()) - totals["total"].to_numpy()
    buckets = docs.sparkSession.createDataFrame(
        pa.table({"lane": totals["lane"], "lane_start": offsets})
    )
    return tokens.join(broadcast(buckets), "lane").selectExpr(
        "doc_id", "lane_start + start AS start", "length", "ids"
    )


def _explode_sequences(documents: DataFrame, layout: ShardLayout) -> DataFrame:
    """Explode documents to one row per ``sequence_id`` spanned, with the ``first`` token offset and token ``count``."""
    seq_len = layout.sequence_tokens
    sequence_ids = expr(
        f"sequence(start DIV {seq_len}, (start + length - 1) DIV {seq_len})"
    )
    return (
        documents.withColumn("sequence_id", explode(sequence_ids))
        .withColumn("first", expr(f"greatest(start, sequence_id * {seq_len})"))
        .withColumn(
            "count",
            expr(f"least(start + length, (sequence_id + 1) * {seq_len}) - first"),
        )
    )


def _assign_piece_slots(stream: DataFrame, layout: ShardLayout) -> DataFrame:
    split_batch = partial(_split_at_sequence_boundaries, layout=layout)
    pieces = map_texts(
        stream.selectExpr("start", "ids AS text"),
        split_batch,
        "slot long, offset int, ids binary",
    )
    return pieces.withColumn(
        "shard", expr(f"CAST(slot DIV {layout.shard_sequences} AS INT)")
    )


def _split_at_sequence_boundaries(
    documents: pa.RecordBatch, layout: ShardLayout
) -> list:
    sequence_ids, offsets, pieces = [], [], []
    for start, ids in zip(
        documents["start"].to_pylist(), documents["text"].to_pylist()
    ):
        byte_pos = 0
        while byte_pos < len(ids):
            sequence_id, offset = divmod(
                start + byte_pos // layout.id_bytes, layout.sequence_tokens
            )
            sequence_ids.append(sequence_id)
            offsets.append(offset)
            pieces.append(
                ids[
                    byte_pos : byte_pos
                    + (layout.sequence_tokens - offset) * layout.id_bytes
                ]
            )
            byte_pos += len(pieces[-1])
    return [layout.slots.forward(sequence_ids), offsets, pieces]


def _assemble_records(pieces: DataFrame, layout: ShardLayout) -> DataFrame:
    """Concatenate and pad each slot's pieces. Spark's text writer preserves string bytes even if not valid UTF-8."""
    sequences = pieces.groupBy("task", "shard", "slot").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids")
    )
    padding = lit(layout.end_id.to_bytes(layout.id_bytes, "little"))
    record = rpad("ids", layout.sequence_tokens * layout.id_bytes, padding).cast(
        "string"
    )
    return sequences.sortWithinPartitions("shard", "slot").select(
        "shard", record.alias("record")
    )
