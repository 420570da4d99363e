"""Hashed byte n-grams of whole texts, batch by batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tessera.llm.words import EXACT, find_words, mix, text_bytes

BLOCK = 1 << 20


def _trigrams(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """A feature number for each run of three codes; dimensions is a power of two."""
    mixed = codes[:-2] * np.uint32(0x9E3779B1)
    mixed += codes[1:-1] * np.uint32(0x85EBCA77)
    mixed += codes[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    return mixed >> np.uint32(32 - dimensions.bit_length() + 1)


def _blocks(column: pa.Array, table: np.ndarray, dimensions: int):
    """Text number times dimensions plus trigram feature, a bounded block at a time."""
    data, offsets = text_bytes(column)
    for start in range(0, len(data), BLOCK):
        codes = table[data[start : start + BLOCK + 2]]
        if len(codes) < 3:
            break
        first = np.searchsorted(offsets, start, "right") - 1
        edges = np.clip(offsets[first:] - start, 0, len(codes) - 2)
        texts = np.repeat(np.arange(first, first + len(edges) - 1) * dimensions, np.diff(edges))
        grams = _trigrams(codes, dimensions)
        whole = np.ones(len(grams), bool)
        ends = offsets[1:] - start
        for back in (1, 2):
            crossing = ends - back
            whole[crossing[(crossing >= 0) & (crossing < len(grams))]] = False
        whole = whole[: len(texts)]
        yield (texts + grams[: len(texts)])[whole]


def trigram_counts(column: pa.Array, table: np.ndarray, dimensions: int) -> np.ndarray:
    """How often each hashed trigram occurs in each text: texts by dimensions."""
    counts = np.zeros((len(column), dimensions), np.float32)
    for keys in _blocks(column, table, dimensions):
        counts += np.bincount(keys, minlength=counts.size).reshape(counts.shape)
    return counts


def _classes() -> np.ndarray:
    """Adds up to counts of capitals, symbols and digits in fields of 21 bits."""
    classes = np.zeros(256, np.int64)
    for low, high in ((0x21, 0x30), (0x3A, 0x41), (0x5B, 0x61), (0x7B, 0x7F)):
        classes[low:high] = 1 << 21
    classes[0x41:0x5B] = 1
    classes[0x30:0x3A] = 1 << 42
    return classes


_CLASSES = _classes()
_FIELD = (1 << 21) - 1


def _word_shapes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A small code per word (capitals, symbols, digits, same as the word before)."""
    words = find_words(column, EXACT)
    data, _ = text_bytes(column)

    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_CLASSES[data], out=total[1:])
    counts = total[words.ends] - total[words.starts]
    shapes = np.minimum(counts & _FIELD, 2)
    shapes += 3 * np.minimum((counts >> 21) & _FIELD, 3)
    shapes += 12 * (counts >> 42 > 0)
    same = np.zeros(len(shapes), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.first[:-1][words.first[:-1] < len(same)]] = False
    return shapes + 24 * same, words.first


def indicators(column: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Which features each text has, as (text, feature) pairs in order.

    Features are byte trigrams as written and runs of three word shapes, hashed to
    ``dimensions`` numbers. Shapes are padded, so a text of one word has a feature.
    """
    seen = np.zeros(len(column) * dimensions, bool)
    for keys in _blocks(column, np.arange(256, dtype=np.uint32), dimensions):
        seen[keys] = True
    shapes, first = _word_shapes(column)
    if len(shapes):
        texts = np.repeat(np.arange(len(column)), np.diff(first))
        padded = np.concatenate([[63, 63], shapes]).astype(np.uint64)
        starts = first[:-1][np.diff(first) > 0]
        before, twice = padded[1:-1].copy(), padded[:-2].copy()
        before[starts] = twice[starts] = 63
        follow = starts[np.diff(first)[np.diff(first) > 0] > 1] + 1
        twice[follow] = 63
        code = mix((twice * np.uint64(64) + before) * np.uint64(64) + padded[2:] + np.uint64(1))
        seen[texts * dimensions + (code % np.uint64(dimensions)).astype(np.int64)] = True
    return np.divmod(np.flatnonzero(seen), dimensions)
