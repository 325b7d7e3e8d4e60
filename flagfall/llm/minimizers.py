"""Split a text into minimizer segments, so that identical windows have the same minimizer at any position.

See Roberts et al., "Reducing storage requirements for biological sequence comparison" (2004).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from flagfall.llm.batches import find_run_starts
from flagfall.llm.hashing import GOLDEN_GAMMA, chain, mix64

# Process long texts in chunks so that the arrays fit in the CPU cache.
_WINDOWS_PER_CHUNK = 1 << 16
_POSITION_BITS = 24


def iter_segments(
    text: bytes, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of each segment's first window position, window count and minimizer.

    A window's minimizer is the minimum hash of its fixed-length substrings, which are at most half its length.
    Consecutive windows usually share a minimizer position and form a segment. Each window is in exactly one segment.
    """
    if window < 16:
        raise ValueError("A window must have at least 16 bytes")
    minimizer_bytes = 1 << (window.bit_length() - 2)
    for offset in range(0, len(text) - window + 1, _WINDOWS_PER_CHUNK):
        hashes = _substring_hashes(
            text[offset : offset + _WINDOWS_PER_CHUNK + window - 1], minimizer_bytes
        )
        packed_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        minima = _sliding_minimum(packed_keys, window - minimizer_bytes + 1)
        starts = find_run_starts(minima)
        minimizers = hashes[minima[starts] & (1 << _POSITION_BITS) - 1]
        yield starts + offset, np.append(
            starts[1:], len(minima)
        ) - starts, minimizers.view(np.int64)


def _substring_hashes(text: bytes, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position. ``length`` must be a power of two and at least 8."""
    hashes = mix64(np.ndarray(len(text) - 7, "<u8", text, strides=1).copy())
    hashed_bytes = 8
    while hashed_bytes < length:
        hashes = chain(hashes[:-hashed_bytes], hashes[hashed_bytes:])
        hashed_bytes = 2 * hashed_bytes
    return hashes * GOLDEN_GAMMA


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
