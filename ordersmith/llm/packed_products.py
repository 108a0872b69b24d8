"""Exact inner products of whole-number vectors, several candidates at a time.

Components are first made non-negative.  Then those of several candidates are packed into
separate fields of one wide integer, wide enough for the whole inner product.  Multiplying
it by an anchor's component multiplies all of them at once, and the sum over the components
holds each candidate's product in its own field.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Doubles hold whole numbers up to this many bits exactly, and multiply fastest.
EXACT_BITS = 53


@dataclass(frozen=True)
class Packing:
    """How vectors of ``length`` components between -``largest`` and ``largest`` are packed."""

    length: int
    largest: int

    @property
    def width(self) -> int:
        """Bits of a field."""
        return max(1, (self.length * (2 * self.largest) ** 2).bit_length())

    @property
    def fields(self) -> int:
        return max(1, EXACT_BITS // self.width)

    @property
    def number(self) -> type:
        """The type to multiply in.  Whole numbers of 64 bits take over where doubles end."""
        return np.float64 if self.width <= EXACT_BITS else np.int64

    def packed(self, vectors: np.ndarray) -> np.ndarray:
        """Candidates in rows, to one column for each ``fields`` of them; the last fields may stay empty."""
        columns = -(-len(vectors) // self.fields)
        wide = np.zeros((self.length, columns), np.int64)
        for k in range(self.fields):
            own = vectors[k * columns : (k + 1) * columns]
            wide[:, : len(own)] += (own.T + self.largest) << (k * self.width)
        return wide

    def products(self, anchors: np.ndarray, wide: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Inner product of each anchor with each packed candidate; ``sums`` adds up each candidate's components."""
        lifted = anchors + self.largest
        total = (lifted.astype(self.number) @ wide.astype(self.number)).astype(np.int64)
        if self.fields > 1:
            mask = (1 << self.width) - 1
            total = np.concatenate([(total >> (k * self.width)) & mask for k in range(self.fields)], axis=1)[:, : len(sums)]
        # (a + m)(c + m) holds a c, and m times both sums besides.
        total -= self.largest * lifted.sum(axis=1)[:, None]
        total -= self.largest * sums[None, :]
        return total
