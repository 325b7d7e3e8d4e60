"""Shingle sets and their SuperMinHash signatures.

See Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from xxhash import xxh3_64_intdigest

from flagfall.llm.batches import find_run_starts
from flagfall.llm.hashing import chain, mix64, generate_salts

UNFILLED = np.uint64(2**64 - 1)


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the distinct ``width``-word shingles. Fewer words form a single shingle.

    Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = max(1, min(width, len(word_hashes)))
    n_shingles = len(word_hashes) - width + 1
    shingles = np.sort(
        reduce(
            chain,
            (word_hashes[offset : offset + n_shingles] for offset in range(width)),
        )
    )
    return shingles[find_run_starts(shingles)]


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], size: int, seed: int = 0
) -> np.ndarray:
    """Return a ``size``-slot signature per set. Two match in a slot with probability equal to their Jaccard similarity.

    Each element generates its own permutation of the slots and gives its j-th slot the value j plus a random
    fraction; each slot keeps the minimum. An element can't have a low rank in many slots, which reduces the
    variance. All elements advance one Fisher-Yates step at a time. A set terminates early once all its slots are
    filled, since later ranks can't lower a minimum, so a large set costs one step per element.
    """
    signatures = np.full((len(shingle_sets), size), UNFILLED)
    elements = np.concatenate(shingle_sets)
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    permutations = active_rows = None
    for rank, salt in enumerate(generate_salts(seed, size)):
        hashes = mix64(elements ^ salt)
        swap_indices = rank + ((hashes >> 32) * (size - rank) >> 32).astype(np.intp)
        slots = permutations[active_rows, swap_indices] if rank else swap_indices
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * size + slots,
            (hashes & 0xFFFFFFFF) | (rank << 32),
        )

        is_active = (signatures.max(axis=1) == UNFILLED)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        swap_indices = swap_indices[is_active]
        if not len(elements):
            break
        if rank:
            active_rows = active_rows[is_active]
        else:
            active_rows = np.arange(len(elements))
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size - 1)), (len(elements), 1)
            )
        permutations[active_rows, swap_indices] = permutations[active_rows, rank]
    return signatures


def compute_band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit hash for each LSH band of each signature. Each band uses a different salt."""
    by_band = mix64(signatures).reshape(len(signatures), n_bands, -1)
    return mix64(
        reduce(chain, by_band.transpose(2, 0, 1), generate_salts(0, n_bands))
    ).view(np.int64)
