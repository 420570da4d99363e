"""Hashed words of whole Arrow text columns, computed with numpy on the UTF-8 bytes.

A batch of texts is one byte buffer with offsets, so words are found and hashed for
all its texts at once. Nulls and empty texts have no words. Memory per batch stays
near the size of its text: long texts are hashed in blocks of ``BLOCK`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 16
CHUNK_BYTES = 1 << 20
_PRIME = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the splitmix64 finaliser)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            size = max(count, 2 * len(self.up), BLOCK)
            self.up = _powers(_PRIME, size)
            self.down = _powers(pow(_PRIME, -1, 1 << 64), size)
        return self.up, self.down


_POWERS = _Powers()


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair of bounds."""
    up, down = _POWERS.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Alphabet:
    """Which bytes make up words, and what each counts as."""

    def __init__(self, word_bytes: np.ndarray, lower: bool) -> None:
        codes = np.arange(256, dtype=np.uint64)
        if lower:
            codes[65:91] += np.uint64(32)
        self.codes = mix((codes + np.uint64(1)) * np.uint64(_PRIME))
        self.inside = word_bytes


def _not_space() -> np.ndarray:
    inside = np.ones(256, bool)
    inside[[0x20, *range(0x09, 0x0E)]] = False
    return inside


def _alphanumeric() -> np.ndarray:
    inside = np.zeros(256, bool)
    for low, high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
        inside[low:high] = True
    return inside


#: Runs of anything but ASCII white space, as they stand.
EXACT = Alphabet(_not_space(), lower=False)
#: The same with A-Z lower-cased.
LOWER = Alphabet(_not_space(), lower=True)
#: Runs of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased.
ALPHANUMERIC = Alphabet(_alphanumeric(), lower=True)


class Words(NamedTuple):
    """Words of a batch; those of text i are ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text in them."""
    large = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if large else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(column: pa.Array, alphabet: Alphabet) -> Words:
    """All words of a string column with their hashes and byte positions."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = alphabet.inside[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + BLOCK, BLOCK))
    for low, high in zip(cuts[:-1], cuts[1:]):
        if low < high:
            base = starts[low]
            codes = alphabet.codes[data[base : ends[high - 1]]]
            hashes[low:high] = run_hashes(codes, starts[low:high] - base, ends[low:high] - base)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Cut a string column in parts of up to ``size`` bytes, or one text.

    A part has at most one text for each KB of ``size``, for tables of texts by features.
    """
    _, offsets = text_bytes(column)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1
        high = min(max(high, low + 1), low + max(1, size // 1024), len(column))
        yield column.slice(low, high - low)
        low = high
