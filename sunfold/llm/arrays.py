"""Columnar text helpers: words, word hashes and shingle hashes of whole Arrow columns in numpy.

Words are runs of bytes other than the ASCII blanks (space, tab to carriage
return), which is safe on UTF-8 because those bytes never occur inside a
multi-byte character. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are hashed in runs of about this many bytes, so memory does not grow with the batch.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finalizer of the public splitmix64 generator)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BLANKS = np.zeros(256, bool)
_BLANKS[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_CODES[_BLANKS] = 0
_LOWER_CODES = _BYTE_CODES[_LOWER]
_STEP = 0x5851F42D4C957F2D
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_STEP, _STEP_INVERSE):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the start of each text in them (one more entry than rows).

    A null text is empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, starts, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(bounds: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``size`` bytes together; one longer text is a range of its own."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        yield first, min(last, rows)
        first = min(last, rows)


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of the texts, in order, and the index of each text's first word.

    ``data`` are the texts' bytes and ``bounds`` their starts (from ``utf8``, or
    a chunk of it moved to start at 0). ``lower`` folds A-Z.
    """
    rows = len(bounds) - 1
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64)
    inside = ~_BLANKS[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = bounds[:-1][bounds[:-1] < len(data)]
    first[starts] = inside[starts]
    at = np.flatnonzero(first)
    if len(at) == 0:
        return np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64)
    powers, inverse = _powers(max(CHUNK_BYTES * 2, 1 << int(len(data)).bit_length()))
    codes = (_LOWER_CODES if lower else _BYTE_CODES)[data]
    codes *= powers[: len(data)]
    hashes = mix(np.add.reduceat(codes, at) * inverse[at])
    return hashes, np.searchsorted(at, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """One hash per window of ``size`` words, in order, and the index of each text's first window.

    A text with fewer words has one window, the whole of it; a text without words has none.
    """
    if len(words) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    counts = np.diff(bounds)
    ends = np.repeat(bounds[1:], counts)
    at = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    weight = 1
    for step in range(size):
        moved = np.zeros(len(words), np.uint64)
        moved[: len(words) - step] = words[step:] if step else words
        moved[at + step >= ends] = 0
        total += moved * np.uint64(weight)
        weight = weight * _STEP % (1 << 64)
    whole = at + size <= ends
    whole[bounds[:-1][counts > 0]] = True
    windows = np.concatenate([[0], np.cumsum(np.where(counts > 0, np.maximum(counts - size + 1, 1), 0))])
    return mix(total[whole]), windows


class HashIndex:
    """Position of 64-bit keys in a sorted-free table, looked up for whole arrays at once.

    Keys are placed into a few tables of power-of-two size, each with its own
    multiplier; a key that finds its slot taken goes to the next table.
    """

    def __init__(self, keys: np.ndarray):
        keys = keys.astype(np.uint64)
        rows = np.arange(len(keys), dtype=np.int32)
        self.tables: list[tuple[np.uint64, np.uint64, np.ndarray, np.ndarray]] = []
        level = 0
        while len(rows):
            bits = max(4, int(len(rows) * 2).bit_length())
            factor = np.uint64(int(mix(np.array([level + 7], np.uint64))[0]) | 1)
            shift = np.uint64(64 - bits)
            slots = (keys[rows] * factor) >> shift
            held, owner = np.zeros(1 << bits, np.uint64), np.full(1 << bits, -1, np.int32)
            owner[slots] = rows
            won = owner[slots] == rows
            held[slots[won]] = keys[rows[won]]
            self.tables.append((factor, shift, held, owner))
            rows = rows[~won]
            level += 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        found = np.full(len(keys), -1, np.int32)
        left = None
        for factor, shift, held, owner in self.tables:
            wanted = keys if left is None else keys[left]
            slots = (wanted * factor) >> shift
            rows = np.where(held[slots] == wanted, owner[slots], -1)
            if left is None:
                found = rows
                left = np.flatnonzero(rows < 0)
            else:
                found[left] = rows
                left = left[rows < 0]
            if len(left) == 0:
                break
        return found
