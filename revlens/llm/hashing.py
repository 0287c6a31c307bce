"""64-bit hashes of all windows of a text at once."""

from __future__ import annotations

import numpy as np

#: Odd multiplier of the rolling hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: A random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)


def powers(factor: int, size: int) -> np.ndarray:
    """The first ``size`` powers of a number modulo 2**64.

    They are computed for every call: a table that stayed in each worker process would take
    more memory than the texts it is for.
    """
    steps = np.full(size, factor, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, out=steps)


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class WindowHashes:
    """Hashes of any windows of some bytes; equal windows have equal hashes in every text."""

    def __init__(self, data: np.ndarray) -> None:
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(BYTE_VALUES[data], powers(BASE, len(data)), out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._down = powers(INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])
