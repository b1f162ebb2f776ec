"""Vectorised 64-bit hashes of byte ranges, computed from running sums so that any range costs the same."""

from __future__ import annotations

import numpy as np

#: Longest input of one ``RangeHash``; callers go through longer texts in pieces.
LONGEST = 1 << 17

_BASE = 0x5851F42D4C957F2D
_tables: dict[str, np.ndarray] = {}


def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64; built once per process."""
    if not _tables:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(LONGEST + 1, np.uint64(base))
            steps[0] = 1
            _tables[name] = np.cumprod(steps, dtype=np.uint64)
    return _tables["up"], _tables["down"]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class RangeHash:
    """Hashes of ranges of one byte array of at most ``LONGEST`` bytes; equal bytes give equal hashes."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = (ends - starts).astype(np.uint64)
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts] + lengths)

    def windows(self, size: int) -> np.ndarray:
        """The hash of every range of ``size`` bytes, by start."""
        count = max(len(self.sums) - size, 0)
        return mixed((self.sums[size : size + count] - self.sums[:count]) * self.down[:count] + np.uint64(size))
