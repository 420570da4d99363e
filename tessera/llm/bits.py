"""Bit sets of hashed keys, to tell rows early that cannot find a partner.

A bit set has at most ``MOST_BITS`` bits whatever the number of keys. When it is full,
more rows pass than need to; a row whose key is in the set is never lost.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 28


class BitSet:
    """A broadcast array of bits, about sixteen for each distinct key."""

    def __init__(self, bits: Broadcast, size: int) -> None:
        self.bits, self.size = bits, size

    @classmethod
    def of(cls, keys: DataFrame) -> BitSet:
        """The bit set of a frame's column ``key`` (64-bit hashes)."""
        size = min(MOST_BITS, 1 << max(10, int(keys.count() * 16 - 1).bit_length()))
        place = F.col("key").bitwiseAND(F.lit(size - 1))
        bit = F.expr("shiftleft(1L, cast(place & 63 AS int))")
        words = keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
        found = words.agg(F.bit_or(bit).alias("bits")).toArrow()
        bits = np.zeros(size // 64, np.int64)
        bits[found["word"].to_numpy()] = found["bits"].to_numpy()
        return cls(keys.sparkSession.sparkContext.broadcast(bits), size)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False for unsigned keys that are certainly not in the set."""
        place = (keys & np.uint64(self.size - 1)).astype(np.int64)
        return (self.bits.value[place >> 6] >> (place & 63)) & 1 == 1
