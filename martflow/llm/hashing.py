"""Polynomial hashes of byte ranges and word shingles, vectorised with NumPy.

With the prefix sums of ``value[byte] * BASE ** place`` (modulo 2**64), the hash
of any range is one subtraction and one multiplication, whatever its length.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
VALUES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)
#: The same values with A to Z hashed as a to z.
CASELESS = VALUES.copy()
CASELESS[65:91] = VALUES[97:123]
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _table(kind: str, factor: int, n: int) -> np.ndarray:
    """Powers 0 to n of a factor; kept for the next text and doubled when one is longer."""
    if len(_powers[kind]) <= n:
        steps = np.full(max(2 * n, 1 << 16), factor, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_sums(data: np.ndarray, values: np.ndarray = VALUES) -> np.ndarray:
    """Prefix sums, starting with 0, from which :func:`range_hashes` reads."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _table("up", BASE, len(data))[:len(data)], out=out[1:])
    return out


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges from starts to ends (exclusive)."""
    return mix((sums[ends] - sums[starts]) * _table("down", INVERSE, len(sums))[starts])


def window_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all byte strings of a length, by start."""
    n = max(0, len(sums) - length)
    return mix((sums[length:] - sums[:n]) * _table("down", INVERSE, len(sums))[:n])


def shingles(text: str | None, k: int) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of k words, ignoring the case of A to Z.

    A text of fewer words is one shingle, one without words has none.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[data].astype(np.int8), prepend=1, append=1))
    if not len(edges):
        return np.zeros(0, np.uint64)
    words = range_hashes(prefix_sums(data, CASELESS), edges[::2], edges[1::2])
    k = min(k, len(words))
    found = words[:len(words) - k + 1] + np.uint64(k)
    for i in range(1, k):
        found = mix(found) + words[i:len(words) - k + 1 + i]
    return np.unique(mix(found))
