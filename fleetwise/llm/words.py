"""Words of many texts at once, as arrays over the bytes of an Arrow column.

A word is a run of bytes other than space and the control characters 9 to 13.
UTF-8 never uses those bytes inside a character, so texts are not decoded."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

ODD = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """Distinct numbers in order. Sorts, which for mostly distinct numbers is many times
    faster than the hash table behind ``np.unique``."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])[: len(x)]]


class Powers:
    """Powers of an odd number modulo 2^64, and their inverses."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_FOR_BYTES, _FOR_WORDS = Powers(ODD), Powers(0xD1342543DE82EF95)


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers):
    """A hash of ``values[start:end]`` for each span, the same wherever it lies."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_bytes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row, and where each begins, with the end added.
    Null texts are empty. ``lower`` turns A-Z into a-z."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return LOWER[data] if lower else data, offsets - offsets[0]


@dataclass
class Words:
    """Where each word begins and ends, and its hash; ``first`` has the number of
    each text's first word, with the count of words added."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split(data: np.ndarray, offsets: np.ndarray) -> Words:
    seen = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.empty(len(data), dtype=bool)
    before[:1], before[1:] = True, ~seen[:-1]
    start = np.flatnonzero(seen & (before | edge[:-1]))
    after = np.empty(len(data), dtype=bool)
    after[-1:], after[:-1] = True, ~seen[1:]
    end = np.flatnonzero(seen & (after | edge[1:])) + 1
    hashes = _span_hashes(_BYTES[data], start, end, _FOR_BYTES)
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the number of
    each one's first word."""
    text = words.text
    at = np.arange(max(0, len(text) - size + 1))
    at = at[text[at] == text[at + size - 1]]
    return _span_hashes(words.hash, at, at + size, _FOR_WORDS), at
