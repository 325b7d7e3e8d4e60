"""Build and merge multi-string Burrows-Wheeler transforms (BWTs) to find repeated substrings.

Merging follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). Longest common
prefixes (LCPs) are derived from the merge passes as in Egidi and Manzini, "Lightweight BWT and LCP merging via
the gap algorithm" (2017). Those algorithms extend the sort depth by one symbol per pass. This implementation
doubles it, so 200 bytes take 8 passes.

The *rows* of a BWT are its strings' suffixes in sorted order. Each string ends in a unique terminator that
sorts before every byte, so matches never cross string boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class BurrowsWheelerTransform(NamedTuple):
    """A multi-string BWT.

    ``symbols`` holds the byte preceding each row's suffix. ``starts[i]`` is the row of the whole string i,
    whose symbol is the terminator.
    """

    symbols: np.ndarray
    starts: np.ndarray


class MergedTransform(NamedTuple):
    """The result of merging BWTs, with rows numbered consecutively across shards.

    ``interleave`` lists the rows in merged order, and ``common_prefixes`` holds each one's LCP length with the
    next, capped at the merge depth. ``successors`` maps each row to the row of the suffix one byte shorter, and
    ``starts`` holds the row of each whole string.
    """

    interleave: np.ndarray
    common_prefixes: np.ndarray
    successors: np.ndarray
    starts: np.ndarray


def transform(strings: Sequence[bytes]) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard, sorting its suffixes by prefix doubling."""
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    sizes = np.array([len(string) + 1 for string in strings])
    ends = np.cumsum(sizes) - 1
    ranks = text.astype(np.int64) + len(strings)
    ranks[ends] = np.arange(len(strings))

    # A suffix's rank is the first row of its tie group. Only tied suffixes are re-sorted.
    suffix_array = np.arange(len(text))
    tied_rows = np.arange(len(text))
    depth = 1
    while len(tied_rows):
        suffixes = suffix_array[tied_rows]
        keys = ranks[suffixes] << 32 | ranks.take(suffixes + depth, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied_rows] = suffixes = suffixes[sort_order]
        is_boundary = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(tied_rows * is_boundary[:-1])
        tied_rows = tied_rows[~(is_boundary[:-1] & is_boundary[1:])]
        depth = 2 * depth
    return BurrowsWheelerTransform(text[suffix_array - 1], ranks[ends + 1 - sizes])


def merge_transforms(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> MergedTransform:
    """Merge BWTs, ordering rows by their first ``depth`` bytes. The original strings are not needed.

    Rows with the same first h bytes form a *block*. The blocks of a row and its h-th successor determine
    its block at depth 2h. Each shard is already in that order, so a pass only merges sorted runs.
    """
    blocks, successors, starts = _build_first_column(shards)
    passes, jumps = [], successors
    while 1 << len(passes) <= depth:
        passes.append((blocks, jumps))
        keys = blocks.astype(np.int64) << 32 | blocks[jumps]
        # For 64-bit keys, NumPy's stable sort detects and merges presorted runs.
        interleave = np.argsort(keys, kind="stable")
        blocks = np.empty(len(keys), np.int32)
        blocks[interleave] = np.cumsum(
            np.diff(keys[interleave], prepend=-1) != 0, dtype=np.int32
        )
        jumps = jumps[jumps]

    left_rows = interleave[:-1].copy()
    right_rows = interleave[1:].copy()
    lcp = np.zeros(len(left_rows), np.int32)
    for level, (blocks, jumps) in reversed(list(enumerate(passes))):
        matches = np.flatnonzero(blocks[left_rows] == blocks[right_rows])
        lcp[matches] += 1 << level
        left_rows[matches], right_rows[matches] = (
            jumps[left_rows[matches]],
            jumps[right_rows[matches]],
        )
    return MergedTransform(interleave, np.minimum(lcp, depth), successors, starts)


def find_repeated_windows(
    merged: MergedTransform, length: int, reach: int
) -> np.ndarray:
    """Flag which of each string's first ``reach`` positions start a repeated substring of ``length`` bytes.

    These correspond to rows whose LCP with an adjacent row in merged order is at least ``length``.
    """
    is_repeated = np.zeros(len(merged.interleave), bool)
    pairs = np.flatnonzero(merged.common_prefixes >= length)
    is_repeated[merged.interleave[pairs]] = is_repeated[
        merged.interleave[pairs + 1]
    ] = True
    flags = np.empty((len(merged.starts), reach), bool)
    rows = merged.starts
    for position in range(reach):
        flags[:, position], rows = is_repeated[rows], merged.successors[rows]
    return flags


def _build_first_column(
    shards: Sequence[BurrowsWheelerTransform],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's first symbol and successor, and each string's start row.

    A terminator's row is its own successor.
    """
    n_strings = sum(len(shard.starts) for shard in shards)
    first_columns, successors, starts = [], [], []
    row_offset = string_offset = 0
    for shard in shards:
        symbols = shard.symbols.astype(np.int16)
        symbols[shard.starts] = -1
        # Inverse LF mapping: the successor of the k-th row starting with a byte holds its k-th occurrence in the BWT.
        shard_successors = np.argsort(symbols, kind="stable")
        first_column = symbols[shard_successors].astype(np.int32) + n_strings
        terminators = np.arange(len(shard.starts))
        first_column[terminators], shard_successors[terminators] = (
            string_offset + terminators,
            terminators,
        )
        first_columns.append(first_column)
        successors.append(shard_successors + row_offset)
        starts.append(shard.starts + row_offset)
        row_offset = row_offset + len(symbols)
        string_offset = string_offset + len(terminators)
    return (
        np.concatenate(first_columns),
        np.concatenate(successors).astype(np.int32),
        np.concatenate(starts),
    )
