"""64-bit hashes of any range of a sequence, from sums over its beginnings."""

from __future__ import annotations

from functools import cache

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2^64."""
    def of(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return of(MULTIPLIER), of(pow(MULTIPLIER, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all bits; different values stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RangeHashes:
    """Hashes of ranges of ``values`` that depend on nothing outside the range."""

    def __init__(self, values: np.ndarray) -> None:
        up, self._down = _powers(1 << max(16, int(len(values)).bit_length()))
        self._total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self._total[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._total[ends] - self._total[starts]) * self._down[starts])
