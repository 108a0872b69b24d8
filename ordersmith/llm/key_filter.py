"""A small filter of keys, which tells tasks the rows that a join would drop.

Rows with long texts are then found where they lie, and needn't be shuffled to meet their
keys.  The filter keeps every row whose key it was built from, and few others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY, PROBES = 16, 3
# Bits of one value of bitmap_construct_agg.
BITMAP = 2**15
# 32 MB.  With more than some 17 million keys, more of the other rows pass.
MOST_BITMAPS = 2**13


def _places(key: str, n_bits: int) -> Column:
    """The bits, from 0, that stand for a key."""
    return F.array(*[F.pmod(F.xxhash64(key, F.lit(k)), F.lit(n_bits)) for k in range(PROBES)])


class KeyFilter:
    """The keys in a column of ``keys``."""

    def __init__(self, keys: DataFrame, key: str):
        bitmaps = min(MOST_BITMAPS, 1 + keys.count() * BITS_PER_KEY // BITMAP)
        self.n_bits = bitmaps * BITMAP
        # Spark numbers bits from 1.
        bits = keys.select(F.explode(_places(key, self.n_bits)).alias("bit")).select((F.col("bit") + 1).alias("bit"))
        rows = bits.groupBy(F.bitmap_bucket_number("bit").alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
        self.bits = np.zeros((bitmaps, BITMAP // 8), np.uint8)
        for row in rows.collect():
            self.bits[row.k - 1] = np.frombuffer(row.bits, np.uint8)

    def places(self, key: str) -> Column:
        """What ``holds`` needs to know of each row's key."""
        return _places(key, self.n_bits)

    def holds(self, places: np.ndarray) -> np.ndarray:
        """Whether each key may be one of the filter's, from the flat values of ``places``."""
        found = self.bits.reshape(-1)[places >> 3] >> (places & 7).astype(np.uint8) & 1
        return found.reshape(-1, PROBES).all(axis=1)
