"""Tests for tokenization, sequence packing and shuffled training shards."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flagfall.llm import packing, queries, training_shards
from flagfall.llm.feistel import FeistelPermutation
from flagfall.llm.tokenization import Encoder, Vocabulary
from flagfall.sources.files import Location
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    generate_prose,
    read_stored_rows,
)

# Edge cases for Unicode normalisation, lowercasing and pre-tokenization.
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85  \x00aZ7'.ΣİẠ̊́̈́가क़字😀",
    "'ll",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [*' ÀÞßÿ×ª,!")*', " Word", " été"]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition.value)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(5000)
    ]
    texts += [" " * 3_000_000, ""]
    tokenizer = Tokenizer.from_file(path)
    encoder = Encoder(Vocabulary.load(spark, path, end_id=7), 4)
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts, pa.binary()))
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_best_fit_matches_linear_scan(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=500)
    free_by_bin = {}
    for length, bin_id, offset in zip(
        lengths, *packing.pack_best_fit(lengths, capacity)
    ):
        best_fit_space = min(
            (free_space for free_space in free_by_bin.values() if free_space >= length),
            default=capacity,
        )
        assert free_by_bin.get(bin_id, capacity) == best_fit_space == capacity - offset
        free_by_bin[bin_id] = best_fit_space - length


def compute_bin_loads(bin_ids, lengths):
    return sorted(np.bincount(bin_ids, lengths).tolist())


def compute_reference_bin_loads(lengths, capacity):
    """Return sorted bin loads from a naive best-fit decreasing that scans every bin for each item."""
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if best_fit_load := max(
            (load for load in bin_loads if load + length <= capacity), default=0
        ):
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    return sorted(bin_loads)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_packing_plan_from_histogram_matches_per_item_best_fit(capacity):
    rng = random.Random(capacity)
    for _ in range(50):
        lengths = sorted(
            rng.choices(
                rng.choices(range(1, capacity + 1), k=rng.randint(1, 30)), k=300
            ),
            reverse=True,
        )
        bin_ids, offsets = packing.PackingPlan(
            Counter(lengths).items(), capacity
        ).locate(np.arange(300))
        assert compute_bin_loads(bin_ids, lengths) == compute_reference_bin_loads(
            lengths, capacity
        )
        bin_loads = Counter()
        for bin_id, offset, length in zip(bin_ids, offsets, lengths):
            assert offset == bin_loads[bin_id]
            bin_loads[bin_id] += length


def test_large_corpus_packs_into_full_sequences(spark, vocabulary):
    docs_df = spark.range(35 * 2048).selectExpr("id AS doc_id", "'' AS text")
    sequence_lengths_df = (
        packing.pack_documents(docs_df, vocabulary).groupBy("sequence_id").sum("length")
    )
    assert collect_multiset(sequence_lengths_df) == Counter(
        (sequence_id, 2048) for sequence_id in range(35)
    )


def assert_valid_packing(pieces, rows, tokenize, capacity):
    """Assert that each token is packed once with no gaps. Return the sequence count and its lower bound."""
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(tokenize(text), "<u4")
        for piece_index, piece_ids in enumerate(
            np.split(ids, range(capacity, len(ids), capacity))
        ):
            expected[
                doc_id,
                piece_index,
                piece_index * capacity,
                len(piece_ids),
                crc32(piece_ids),
            ] += 1
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
            for row in pieces
        )
        == expected
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
    return len(sequence_lengths), sum(sequence_lengths.values()) / capacity


def test_packing_handles_edge_cases_and_is_independent_of_partitioning(
    spark, vocabulary, ids_of
):
    rows = [
        *EDGE_CASE_ROWS,
        *[(1, "a " * 255)] * 150,
        (2, "a " * 256),
        *((n, generate_prose(n, n)) for n in range(3, 90)),
    ]
    packed_df = packing.pack_documents(
        make_documents_df(spark, rows), vocabulary, capacity=256
    )
    pieces = packed_df.collect()
    assert_valid_packing(pieces, rows, ids_of, 256)
    lengths = [row.length for row in pieces]
    assert compute_bin_loads(
        [row.sequence_id for row in pieces], lengths
    ) == compute_reference_bin_loads(lengths, 256)
    repacked_df = packing.pack_documents(
        make_documents_df(spark, rows[::-1]).repartition(2), vocabulary, 256
    )
    assert Counter(repacked_df.collect()) == Counter(pieces)

    expected = defaultdict(bytes)
    for row in sorted(pieces, key=lambda row: row.offset):
        expected[row.sequence_id] += row.ids
    assert (
        dict(
            packing.assemble_sequences(packed_df).select("sequence_id", "ids").collect()
        )
        == expected
    )


def test_sample_packs_within_one_percent_of_lower_bound(spark, sample, ids_of):
    n_sequences, lower_bound = assert_valid_packing(
        queries.packed_pieces(spark, sample).collect(),
        read_stored_rows(sample),
        ids_of,
        2048,
    )
    assert n_sequences <= 1.01 * lower_bound


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    slots = FeistelPermutation(size, key=3).forward(range(size))
    assert (
        sorted(slots)
        == FeistelPermutation(size, key=3).inverse(slots).tolist()
        == list(range(size))
    )


def test_permutation_is_pseudorandom_key_dependent_and_supports_large_domains():
    first, second = (
        FeistelPermutation(10_000, key).forward(range(10_000)) for key in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([range(10_000), first, np.roll(first, 1), second])
            - np.identity(4)
        ).max()
        < 0.04
    )
    large_permutation = FeistelPermutation(10**15, key=-1)
    assert large_permutation.inverse(
        large_permutation.forward([0, 10**15 - 1])
    ).tolist() == [0, 10**15 - 1]
    with pytest.raises(ValueError):
        large_permutation.forward([-1])


def test_shards_round_trip_and_resume_from_any_slot(
    spark, vocabulary, ids_of, tmp_path
):
    def write_shards(name, docs_df):
        return training_shards.write_shards(
            docs_df, Location(spark, str(tmp_path / name)), vocabulary, 5, 100, 150
        )

    def read_shard_bytes(name):
        return [
            file.read_bytes()
            for file in sorted(Path(tmp_path, name).glob("tokens/*/part-*"))
        ]

    layout = write_shards("first", make_documents_df(spark, EDGE_CASE_ROWS))
    output_dir = str(tmp_path / "first")
    sequences_by_slot = np.array(
        list(training_shards.iter_training_sequences(output_dir))
    )
    token_stream = (
        sequences_by_slot[layout.slots.forward(range(layout.n_sequences))]
        .reshape(-1)
        .tolist()
    )
    spans = spark.read.parquet(f"{output_dir}/documents").collect()
    actual = Counter(
        (doc_id, *token_stream[start : start + length])
        for doc_id, start, length in spans
    )
    assert actual == Counter((doc_id, *ids_of(text)) for doc_id, text in EDGE_CASE_ROWS)
    assert len({row.start for row in spans}) == len(spans) and not any(
        token_stream[layout.n_tokens :]
    )

    assert layout.n_shards > 3 and set(map(len, read_shard_bytes("first")[:-1])) == {
        150 * (100 * 2 + 4)
    }
    for slot in (149, 150, 317, layout.n_sequences):
        assert [
            ids.tolist()
            for ids in training_shards.iter_training_sequences(output_dir, slot)
        ] == sequences_by_slot[slot:].tolist()
    sequence_rows = (
        training_shards.read_sequences(Location(spark, output_dir))
        .orderBy("slot")
        .collect()
    )
    assert [row.ids for row in sequence_rows] == [
        ids.tobytes() for ids in sequences_by_slot
    ]

    write_shards(
        "second", make_documents_df(spark, EDGE_CASE_ROWS[::-1]).repartition(2)
    )
    assert read_shard_bytes("second") == read_shard_bytes("first")
    with pytest.raises(FileExistsError):
        write_shards("first", make_documents_df(spark, []))


def test_sample_shards_cover_all_slots_and_documents(spark, sample, ids_of):
    records = queries.shuffled_shards(spark, sample).collect()
    rows = read_stored_rows(sample)
    assert (
        sorted(row.slot for row in records)
        == sorted(row.sequence_id for row in records)
        == [*range(len(records))]
    )
    assert sum(row.n_tokens for row in records) == sum(
        len(ids_of(text)) for _, text in rows
    )
    assert {doc_id for row in records for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in rows
    }
