"""How often each source uses each term, by sorted runs that are merged shard by shard.

A task counts the terms of its documents in memory.  When it holds enough of them, it
writes what it has as a run that is sorted by term, and starts again.  Each run is cut into
shards by the terms' hashes, and the runs of a shard are then merged through a heap, which
brings equal terms together however many runs hold them.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.staging import staged
from ordersmith.llm.text import LOWER_CASE

# Bytes of UTF-8 text that end a term: all of ASCII but its letters.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in LOWER_CASE)
# A run is written once this many counts are held, which take some 100 MB.
HELD_COUNTS = 500_000
# Text for which a shard is made.
SHARD_BYTES = 16 << 20
MERGED_TOGETHER = 1024

POSTINGS = ("terms", "groups", "counts", "documents")
RUNS = "shard int, languages array<string>, sources array<string>, terms array<binary>, groups array<int>, counts array<long>, documents array<long>"
FREQUENCIES = "lang string, term string, sources array<string>, counts array<long>"


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text: its runs of letters and non-ASCII characters, with A-Z in lower case."""
    return text.translate(LETTERS).split()


class Counted:
    """How often each term occurs in a group of documents, and in how many of them."""

    def __init__(self):
        self.counts, self.documents = Counter(), Counter()

    def add(self, terms: list[bytes]) -> int:
        """Count a document's terms; returns how many of them are new."""
        before = len(self.counts)
        self.counts.update(terms)
        self.documents.update(set(terms))
        return len(self.counts) - before


def _run(counted: dict[tuple[str, str], Counted], shards: int) -> Iterator[pa.RecordBatch]:
    """A sorted run of what has been counted, one row a shard."""
    terms = list(chain.from_iterable(c.counts for c in counted.values()))
    groups = np.repeat(np.arange(len(counted), dtype=np.int32), [len(c.counts) for c in counted.values()])
    counts = np.fromiter(chain.from_iterable(c.counts.values() for c in counted.values()), np.int64, len(terms))
    documents = np.fromiter(chain.from_iterable(map(c.documents.__getitem__, c.counts) for c in counted.values()), np.int64, len(terms))
    shard = np.fromiter((zlib.crc32(t) % shards for t in terms), np.int32, len(terms))
    run = pa.table([pa.array(shard), pa.array(terms, pa.binary()), groups, counts, documents], ["shard", *POSTINGS])
    run = run.take(pc.sort_indices(run, [("shard", "ascending"), ("terms", "ascending")])).combine_chunks()
    ends = np.searchsorted(run["shard"].to_numpy(), np.arange(shards + 1))
    names = [pa.array([x], pa.list_(pa.string())) for x in zip(*counted)]
    for k, (start, end) in enumerate(zip(ends, ends[1:])):
        if start < end:
            parts = [run[c].slice(start, end - start).combine_chunks() for c in POSTINGS]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(p)], pa.int32()), p) for p in parts]
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), *names, *lists], ["shard", "languages", "sources", *POSTINGS])


def _indexed(shards: int, held_counts: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: dict[tuple[str, str], Counted] = defaultdict(Counted)
        held = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary())):
                held += counted[lang, source].add(terms_of(text.as_py()))
                if held >= held_counts:
                    yield from _run(counted, shards)
                    counted.clear()
                    held = 0
        if held:
            yield from _run(counted, shards)

    return index


def _merged(least_documents: int):
    def merge(runs: pa.Table) -> pa.Table:
        """Frequencies of a shard's terms, from all of its runs."""
        numbers: dict[tuple[str, str], int] = {}

        def stream(k: int) -> Iterator[tuple[bytes, int, int, int]]:
            names = zip(runs["languages"][k].as_py(), runs["sources"][k].as_py())
            number = [numbers.setdefault(name, len(numbers)) for name in names]
            terms, *others = (runs[c][k].values for c in POSTINGS)
            for at in range(0, len(terms), MERGED_TOGETHER):
                groups, counts, documents = (x.slice(at, MERGED_TOGETHER).to_pylist() for x in others)
                yield from zip(terms.slice(at, MERGED_TOGETHER).to_pylist(), [number[g] for g in groups], counts, documents)

        found: list[tuple] = []
        for term, postings in groupby(heapq.merge(*map(stream, range(len(runs)))), itemgetter(0)):
            by_group: dict[int, int] = {}
            held_by: dict[int, int] = {}
            for _, group, count, own_documents in postings:
                by_group[group] = by_group.get(group, 0) + count
                held_by[group] = held_by.get(group, 0) + own_documents
            if sum(held_by.values()) < least_documents:
                continue
            names, documents = list(numbers), Counter()
            for group, own_documents in held_by.items():
                documents[names[group][0]] += own_documents
            counts = {names[group]: count for group, count in by_group.items()}
            for lang, total in documents.items():
                if total >= least_documents:
                    own = sorted((source, n) for (of, source), n in counts.items() if of == lang)
                    found.append((lang, term.decode("utf-8", "replace"), *map(list, zip(*own))))
        kinds = (pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()))
        columns = zip(*found) if found else [[]] * len(kinds)
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["lang", "term", "sources", "counts"])

    return merge


def term_frequencies(documents: DataFrame, least_documents: int, held_counts: int = HELD_COUNTS) -> DataFrame:
    """(lang, term, sources, counts) of each term that at least so many documents of its language hold.

    ``documents`` has lang, source and text, none of them null.  ``counts`` tells how often
    each of the ``sources`` that use the term does.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(documents.sparkSession.sparkContext.defaultParallelism, -(-size // SHARD_BYTES))
    runs = staged(documents.select("lang", "source", "text").mapInArrow(_indexed(shards, held_counts), RUNS), "term-runs")
    return staged(runs.groupBy("shard").applyInArrow(_merged(least_documents), FREQUENCIES), "term-frequencies")
