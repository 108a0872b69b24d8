"""Words of a text and 64-bit hashes of words and word windows, for use inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  Texts are handled as UTF-8 bytes, where those six are the only
bytes that ``bytes.split`` breaks at.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
LOWER_CASE = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CACHED_WORDS = 150_000


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of ``text``; a null text has none."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def lower_cased(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case and every other character as it is."""
    return encoded(text).translate(LOWER_CASE)


class WordHashes(dict):
    """Stable hashes of words.  Words seen before cost one lookup; memory stays bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


WORD_HASHES = WordHashes()


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash, so that hashes sort as if at random."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each window of ``size`` consecutive words, in order of their start."""
    count = len(hashes) - size + 1
    if count <= 0 or size <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for k in range(1, size):
        total *= MULTIPLIER
        total += hashes[k : count + k]
    return mixed(total)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased text's ``size``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text without
    words has none.
    """
    hashes = WORD_HASHES.of(lower_cased(text).split())
    return np.unique(window_hashes(hashes, min(size, len(hashes))))
