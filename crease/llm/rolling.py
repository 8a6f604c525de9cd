"""Polynomial prefix hashes of byte strings, vectorised with numpy.

One cumulative sum over a text gives the hash of any of its substrings in constant time,
which repeated-text removal and word shingling both build on.  Arithmetic wraps at 64 bits;
callers confirm equality of what matters by other means.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.RandomState(7).randint(1, 1 << 62, size=256).astype(np.uint64)

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        for name, factor in (("_powers", _MULTIPLIER), ("_inverses", _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of a hash over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class PrefixHash:
    """Hashes of the substrings of ``data``."""

    def __init__(self, data: bytes):
        n = len(data)
        _grow(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[np.frombuffer(data, np.uint8)] * _powers[:n], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of ``data[s:e]`` for each pair of ``starts`` and ``ends``."""
        return mix((self.sums[ends] - self.sums[starts]) * _inverses[starts])
