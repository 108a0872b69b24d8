"""Token ids of whole texts by a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
WORD_END = "</w>"
CACHED_WORDS = 400_000
# Characters of text that are encoded together.
SLICE_CHARS = 4_000_000
# Byte-level vocabularies write each byte as a character: bytes that print in Latin-1 stand
# for themselves, the others follow from character 256 on.
PRINTED_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
OTHER_BYTES = sorted(set(range(0x100)) - PRINTED_BYTES)
BYTE_CHARACTERS = [chr(b if b in PRINTED_BYTES else 256 + OTHER_BYTES.index(b)) for b in range(0x100)]


def default_vocabulary() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class TextEncoder:
    """Texts to ids, as little-endian unsigned 32-bit integers.

    A vocabulary that ignores case and white space and marks the ends of words gives a word
    the same ids in any text.  The distinct words of many texts are then encoded once, and
    their ids put together again for each text: several times faster than encoding texts.
    With other vocabularies whole texts are encoded.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        self.by_word = settings["model"].get("end_of_word_suffix") == WORD_END and "Lowercase" in json.dumps(settings["normalizer"])
        self.largest_id = max(self.tokenizer.get_vocab().values())
        self.merge = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """Ids of each text, without special tokens; a null text has none."""
        texts = texts.fill_null("")
        if not self.by_word:
            return self._encode_whole(texts.to_pylist())
        special = pc.any(pc.match_substring(texts, "<|")).as_py()
        words = pc.ascii_split_whitespace(texts if special else pc.ascii_lower(texts))
        distinct = words.flatten().dictionary_encode()
        found = self._look_up(distinct.dictionary.to_pylist())

        sizes = np.fromiter(map(len, found), np.int32, len(found)) // 4
        at, starts = distinct.indices.to_numpy(), np.cumsum(sizes) - sizes
        word_sizes = sizes[at]
        word_ends = np.concatenate([[0], np.cumsum(word_sizes)])
        moved = np.repeat((starts[at] - word_ends[:-1]).astype(np.int32), word_sizes)
        moved += np.arange(len(moved), dtype=np.int32)
        ids = np.frombuffer(b"".join(found), "<u4")[moved]
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        bounds = word_ends[offsets].tolist()
        return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _look_up(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words.  Those that end in a mark are their letters' ids and the mark's."""
        known = self.known
        if len(known) > CACHED_WORDS:
            known = self.known = {w: known[w] for w in [*words, ""] if w in known}
        marked, others = [], [m for m in ",." if m not in known]
        for word in words:
            if word in known:
                continue
            letters = word[:-1] if word[-1] in ",." else word
            if not letters.isalpha() or not letters.isascii() and max(letters) > "\xff":
                others.append(word)
                continue
            if letters not in known:
                known[letters] = self._merged(letters)
            if letters is not word:
                marked.append(word)
        known.update(zip(others, self._encode_whole(others)))
        known.update((w, known[w[:-1]] + known[w[-1]]) for w in marked)
        return [known[w] for w in words]

    def _merged(self, word: str) -> bytes:
        """Ids of a word of Latin-1 letters, whose normal form is its lower case."""
        word = word.lower()
        if not word.isascii():
            word = "".join([BYTE_CHARACTERS[b] for b in word.encode()])
        return array("I", [x.id for x in self.merge(word)]).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, kept by the Python worker between tasks."""
    return TextEncoder(path)


def encoded_documents(keys: pa.Array, texts: pa.StringArray, path: str) -> Iterator[tuple[object, bytes]]:
    """(key, ids) of each document, the end id last, a bounded amount of text at a time."""
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    chars = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = chars[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(chars, before + SLICE_CHARS, side="right")))
        yield from zip(keys[start:stop].to_pylist(), [x + end for x in encoder(path).encode(texts[start:stop])])
        start = stop
