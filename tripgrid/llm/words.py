"""Vectorised words of Arrow text columns.

Text is handled as UTF-8 bytes in numpy arrays, a piece of 256 KB at a
time, so memory doesn't grow with a batch. Each word gets a 64-bit hash that
is the same in every process. Two of n different words share a hash with a
probability of about n * n / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18
_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words between white space, and of words of digits, letters and non-ASCII characters.
NOT_SPACE = ~np.isin(_BYTES, [32, *range(9, 14)])
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of consecutive rows. ``bounds[i]:bounds[i + 1]`` are those of row ``first_row + i``."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """Each word's row, counted from ``first_row``."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes all output bits."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(size: int, base: int) -> np.ndarray:
    factors = np.full(size + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0 to ``size`` or more, and their inverses, modulo 2**64."""
    size = 1 << max(16, int(size).bit_length())
    return _powers(size, BASE), _powers(size, pow(BASE, -1, 1 << 64))


class Substrings:
    """Hashes of any parts of a sequence, in constant time each."""

    def __init__(self, values: np.ndarray):
        self.up, self.down = powers(len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of ``values[start:end]`` for each pair."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of slices of a text column. A null is an empty text."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Iterator[Words]:
    """The words of a text column, with A to Z lower-cased."""
    for first_row, data, offsets in pieces(column):
        data = LOWER[data]
        inside = np.concatenate([[False], word_bytes[data], [False]])
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        here = inside[1:-1]
        starts = np.flatnonzero(here & (cut[:-1] | ~inside[:-2]))
        ends = np.flatnonzero(here & (cut[1:] | ~inside[2:])) + 1
        yield Words(first_row, np.searchsorted(starts, offsets), Substrings(_VALUES[data]).hashes(starts, ends))


def word_hashes(text: str, word_bytes: np.ndarray = NOT_SPACE) -> np.ndarray:
    """Hashes of one text's words."""
    return np.concatenate([w.hashes for w in words(pa.array([text]), word_bytes)])
