"""Exact Jaccard verification of candidate pairs within a size-bounded block of shingle sets."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

MULTIPLE_OWNERS = -1


def meets_jaccard_threshold(overlap, size, other_size, percent: int):
    """Check whether two sets sharing ``overlap`` elements have a Jaccard similarity of at least ``percent`` percent."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def find_unique_owners(
    elements: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct elements and their owners, using `MULTIPLE_OWNERS` for those that occur more than once."""
    distinct, first_indices, counts = np.unique(
        elements, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, owners[first_indices], MULTIPLE_OWNERS)


def union_similar_sets(
    sets: Sequence[np.ndarray],
    buckets: Sequence[Sequence[int]],
    labels: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return the minimum label in each set's connected component.

    Two sets are connected if they have the same label, or share a bucket and meet the Jaccard threshold.
    The union-find is kept fully path-compressed, so the roots of all of a set's candidates are looked up at once.
    A pair is skipped if it is already connected, or if either set has too many unique elements to meet the
    threshold. A cluster of near-duplicates therefore costs only a few comparisons per member.
    """
    sizes = np.array([len(members) for members in sets])
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared_codes = [
        set_codes[counts[set_codes] > 1]
        for set_codes in np.split(codes, np.cumsum(sizes)[:-1])
    ]
    n_shared = np.array([len(set_codes) for set_codes in shared_codes])
    bucket_index = _build_bucket_index(buckets)

    roots = labels.copy()
    visited = np.zeros(len(sets), bool)
    in_current_set = np.zeros(len(counts), bool)
    for current in np.flatnonzero(100 * n_shared >= percent * sizes):
        shares_bucket = np.zeros(len(sets), bool)
        shares_bucket[
            np.concatenate([bucket_index[bucket] for bucket in buckets[current]])
        ] = True
        candidates = np.flatnonzero(shares_bucket & visited)
        max_overlap = np.minimum(n_shared[current], n_shared[candidates])
        candidates = candidates[
            meets_jaccard_threshold(
                max_overlap, sizes[current], sizes[candidates], percent
            )
        ]

        in_current_set[shared_codes[current]] = True
        batch_size = 4
        while len(candidates := candidates[roots[candidates] != roots[current]]):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                4 * batch_size,
            )
            hits = in_current_set[
                np.concatenate([shared_codes[candidate] for candidate in batch])
            ]
            overlap = np.add.reduceat(
                hits, np.cumsum(n_shared[batch]) - n_shared[batch], dtype=np.int64
            )
            matches = batch[
                meets_jaccard_threshold(overlap, sizes[current], sizes[batch], percent)
            ]
            if len(matches):
                roots_to_merge = np.unique(roots[np.append(matches, current)])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
        in_current_set[shared_codes[current]] = False
        visited[current] = True
    return roots


def _build_bucket_index(buckets: Sequence[Sequence[int]]) -> dict[int, np.ndarray]:
    bucket_index = defaultdict(list)
    for set_id, set_buckets in enumerate(buckets):
        for bucket in set_buckets:
            bucket_index[bucket].append(set_id)
    return {bucket: np.array(set_ids) for bucket, set_ids in bucket_index.items()}
