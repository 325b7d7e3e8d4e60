"""A keyed permutation of 0 to size - 1 that computes each position independently, without a lookup table.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). Intended for shuffling, not cryptography.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

from flagfall.llm.hashing import mix64, generate_salts


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over the smallest power-of-four domain that covers ``size``. Out-of-range values are
    permuted again until they are in range (cycle walking), which takes at most four passes on average.
    """

    size: int
    key: int
    rounds: int = 8

    def forward(self, positions: ArrayLike) -> np.ndarray:
        return self._walk(positions, generate_salts(self.key, self.rounds))

    def inverse(self, positions: ArrayLike) -> np.ndarray:
        return self._walk(positions, generate_salts(self.key, self.rounds)[::-1])

    def _walk(self, positions: ArrayLike, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(positions, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Positions must be from 0 to {self.size - 1}")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right + round_key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)
