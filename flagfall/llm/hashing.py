"""Vectorized hashing of 64-bit values."""

from __future__ import annotations

import numpy as np

# SplitMix64 constants: the state increment and the finalizer multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of well-mixed hashes element-wise. The result depends on argument order."""
    return (left ^ (left >> 29)) * GOLDEN_GAMMA + right


def generate_salts(seed: int, count: int) -> np.ndarray:
    """Generate ``count`` deterministic pseudorandom values from ``seed``."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
        + np.uint64(seed % 2**64)
    )
