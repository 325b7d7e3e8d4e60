import os
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest

from flagfall.llm import bwt, minimizers, queries
from flagfall.llm.substring_dedup import (
    SubstringDedupConfig,
    drop_repeated_passages,
    remove_repeated_substrings,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    mutate_text,
    generate_prose,
    read_stored_rows,
)


def deduplicate_by_brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[offset : offset + window]
        for text in texts
        for offset in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - window + 1):
            if counts[text[offset : offset + window]] > 1:
                duplicate_mask[offset : offset + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def build_reference_suffix_array(strings):
    return sorted(
        (string[offset:], string_index, offset)
        for string_index, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )


@pytest.mark.parametrize("seed", range(30))
def test_merged_bwt_order_and_lcp_match_reference_suffix_array(seed):
    rng = random.Random(seed)
    alphabet = b"\x00\xffa"[: 1 + seed % 3]
    depth = rng.randrange(1, 20)
    shards = [
        [bytes(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(count)]
        for count in (3, 1, 5)
    ]
    transforms = [bwt.transform(strings) for strings in shards]
    for strings, (symbols, starts) in zip(shards, transforms):
        for row, (_, string_index, offset) in enumerate(
            build_reference_suffix_array(strings)
        ):
            assert (
                symbols[row] == strings[string_index][offset - 1]
                if offset
                else starts[string_index] == row
            )

    merged = bwt.merge_transforms(transforms, depth)
    prefixes = [
        suffix[:depth]
        for strings in shards
        for suffix, _, _ in build_reference_suffix_array(strings)
    ]
    assert [prefixes[row] for row in merged.interleave] == sorted(prefixes)
    assert merged.common_prefixes.tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise(sorted(prefixes))
    ]


@pytest.mark.parametrize("window", [16, 31, 200])
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(window):
    text = (generate_prose(1, 9000) + "ab" * 300 + generate_prose(1, 9000)).encode()
    starts, counts, anchors = map(
        np.concatenate, zip(*minimizers.iter_segments(text, window))
    )
    assert [*starts, len(text) - window + 1] == [0, *np.cumsum(counts)]
    anchor_by_window = {}
    for offset, anchor in enumerate(np.repeat(anchors, counts)):
        assert (
            anchor_by_window.setdefault(text[offset : offset + window], anchor)
            == anchor
        )


@pytest.mark.parametrize(
    "repeats",
    [
        SubstringDedupConfig(),
        SubstringDedupConfig(window=40, range_bytes=20_000, shards=3, max_variants=8),
    ],
)
def test_remove_repeated_substrings_matches_brute_force(spark, repeats):
    rng, window = random.Random(0), repeats.window
    letters = "".join(rng.choices("abcdefgh", k=6 * window))
    long_enough, too_short, split_text, first, second = (
        letters[n * window : (n + 1) * window] for n in range(5)
    )
    texts = [
        f"1{long_enough}2",
        f"3{long_enough}4",
        f"5{too_short[1:]}6",
        f"7{too_short[1:]}8",
    ]
    texts += [
        split_text,
        split_text[:9],
        split_text[9:],
        first + second,
        first,
        second,
        "z" * window,
        "y" * (window + 1),
    ]
    texts += [
        f"é{generate_prose(5, 50)}ä",
        f"©{generate_prose(5, 50)}ö",
        f"{generate_prose(6, 70)} {generate_prose(7, 9)} {generate_prose(6, 70)}",
        "tick " * 300,
    ]
    texts += [
        f"{generate_prose(n, n % 40)} {generate_prose(8, 48)} {generate_prose(-n, n % 7)}"
        for n in range(100, 160)
    ]
    texts += [mutate_text(generate_prose(9, 300), 6, seed) for seed in range(15)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (9999, generate_prose(9250, 100))]
    result_df = remove_repeated_substrings(make_documents_df(spark, rows), repeats)
    assert collect_multiset(result_df) == Counter(
        deduplicate_by_brute_force(rows, window)
    )


def test_drop_repeated_passages_preserves_other_columns_and_valid_utf8(spark):
    # In UTF-8, é and © share their last byte, and ä and ö share their first byte.
    rows = [
        (1, f"Aé{generate_prose(5, 50)}äB"),
        (2, f"C©{generate_prose(5, 50)}öD"),
        *EDGE_CASE_ROWS,
    ]
    expected = [
        (1, "AB"),
        (2, "CD"),
        *((doc_id, "" if doc_id == 9006 else text) for doc_id, text in EDGE_CASE_ROWS),
    ]
    assert collect_multiset(
        drop_repeated_passages(make_documents_df(spark, rows))
    ) == collect_multiset(make_documents_df(spark, expected))


def test_repeated_passages_match_brute_force_on_sample(spark, sample):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in deduplicate_by_brute_force(
            read_stored_rows(sample), 200
        )
    )
    assert collect_multiset(queries.repeated_passages(spark, sample)) == expected
