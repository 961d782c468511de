"""Whole columns of text as NumPy arrays: words, their hashes, and shingles.

The helpers work on the UTF-8 bytes of an Arrow text column, a few megabytes at
a time, so the memory of a task does not depend on the size of its partition.
A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def byte_class(separators: bytes) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    inside[np.frombuffer(separators, dtype=np.uint8)] = False
    return inside


# Words between white space, and words of letters and digits (every non-ASCII character counts as a letter).
SPACED = byte_class(b"\t\n\x0b\x0c\r ")
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))


class Slice(NamedTuple):
    """Consecutive texts: their row range in the column, bytes, and where each begins and the last ends."""
    rows: slice
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice in text order; ``first[i]:first[i + 1]`` are those of text ``i``."""
    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of whole texts of about ``size`` bytes (one longer text is a run of its own)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield Slice(slice(row, end), data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(29))) * _STEP
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[65:91] = values[97:123]  # A-Z count as a-z
    return values


@lru_cache(maxsize=2)
def _powers(bits: int, base: int) -> np.ndarray:
    out = np.ones(1 << bits, dtype=np.uint64)
    for k in range(bits):
        out[1 << k:2 << k] = out[:1 << k] * np.uint64(pow(base, 1 << k, 1 << 64))
    return out


def words(part: Slice, inside: np.ndarray = SPACED) -> Words:
    """Find the words of a slice and hash each (ASCII letters without case) to 64 bits."""
    size = len(part.data)
    letters = inside[part.data]
    begins, ends = letters.copy(), letters.copy()
    begins[1:] &= ~letters[:-1]
    ends[:-1] &= ~letters[1:]
    filled = part.offsets[1:] > part.offsets[:-1]
    heads, tails = part.offsets[:-1][filled], part.offsets[1:][filled] - 1
    begins[heads], ends[tails] = letters[heads], letters[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    bits = 19 if size < 1 << 19 else max(21, int(size).bit_length())
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[part.data] * _powers(bits, int(_BASE))[:size], out=total[1:])
    hashes = mix((total[end] - total[start]) * _powers(bits, int(_INVERSE))[start] + (end - start).astype(np.uint64))
    return Words(hashes, np.searchsorted(start, part.offsets), start, end)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words, and where each text's runs begin.

    A text of fewer words, but not none, has one run of all its words.
    """
    counts = np.diff(first)
    ends = np.repeat(first[1:], counts)
    at = np.arange(len(hashes))
    out = hashes.copy()
    for k in range(1, size):
        following = np.zeros_like(hashes)
        if k < len(hashes):
            following[:-k] = hashes[k:]
        following[at + k >= ends] = 0
        out = out * _STEP + following
    keep = (at + size <= ends) | (at == np.repeat(first[:-1], counts))
    lengths = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mix(out[keep]), np.concatenate([[0], np.cumsum(lengths)])


def per_text(first: np.ndarray) -> np.ndarray:
    """The text number of each item, for items of text ``i`` at ``first[i]:first[i + 1]``."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    total = np.concatenate([np.zeros(1, dtype=np.float64), np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]
