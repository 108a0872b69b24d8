"""Passages that repeat across documents, found with a sparse suffix array.

Of all suffixes of all texts, only those stay that start at a minimiser: the word sequence
with the smallest hash among WINDOW neighbours.  Equal passages have equal minimisers, so
two copies of a passage keep suffixes at the same places.  The suffixes are sorted over
all tasks by their first words, so those of copies stand next to each other, and
neighbours are compared.  Matches are then extended left and right to the full length of
the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.llm.staging import staged
from ordersmith.llm.text import WORD_HASHES, lower_cased, mixed, window_hashes
from ordersmith.sources.tables import table_path

LEAST_WORDS = 50
MINIMISER_WORDS = 8
# Any passage of LEAST_WORDS has a minimiser among its first WINDOW places.
WINDOW = 25


def minimisers(hashes: np.ndarray) -> np.ndarray:
    """Places of the smallest word sequence of each window; the last of equal ones."""
    values = window_hashes(hashes, MINIMISER_WORDS)
    if len(values) < WINDOW:
        return np.empty(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(values[::-1], WINDOW)
    places = len(values) - 1 - (np.arange(len(windows)) + windows.argmin(axis=1))
    return np.unique(places)


def suffixes(text: str | None, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(first ``width`` words, place) of each suffix that stays.

    A byte stands for a word.  Suffixes are sorted by these bytes; different words that
    share one can only add candidates, which don't survive the extension.
    """
    hashes = WORD_HASHES.of(lower_cased(text).split())
    places = minimisers(hashes)
    places = places[places <= len(hashes) - width]
    if not len(places):
        return np.empty((0, width), np.uint8), places
    return np.lib.stride_tricks.sliding_window_view(mixed(hashes).astype(np.uint8), width)[places], places


def _heads(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """One list of (head, place) for each pair of arrays."""
    ends = np.concatenate([[0], np.cumsum([len(x[1]) for x in parts])]).astype(np.int32)
    heads, places = _binary(np.concatenate([x[0] for x in parts])), np.concatenate([x[1] for x in parts]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([heads, pa.array(places)], ["head", "place"]))


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of bytes as one value."""
    offsets = (np.arange(len(rows) + 1) * rows.shape[1]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def equal_neighbours(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Of suffixes sorted by head and document, those whose head another document has too.

    Neighbours may stand in another task.  So the first and the last head of a task come
    along for a comparison between tasks, with the suffixes that are still undecided; some
    come twice.  Memory holds a batch, and the suffixes of one document with one head.
    """
    held = first = kind = None

    def rows(heads: pa.Array, docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(docs, kind), pa.array(places, pa.int32()), heads], ["doc_id", "place", "head"])

    for batch in batches:
        if not batch.num_rows:
            continue
        heads = np.frombuffer(b"".join(batch["head"].to_pylist()), np.uint8).reshape(-1, width)
        docs, places, kind = batch["doc_id"].to_numpy(zero_copy_only=False), batch["place"].to_numpy(), batch["doc_id"].type
        if held:
            heads, docs, places = (np.concatenate(x) for x in zip(held, (heads, docs, places)))
        first = heads[0] if first is None else first
        starts = np.concatenate([[0], np.flatnonzero((heads[1:] != heads[:-1]).any(axis=1)) + 1])
        sizes = np.diff(np.append(starts, len(heads)))
        several = docs[starts] != docs[starts + sizes - 1]
        found = np.repeat(several, sizes)
        yield rows(pa.nulls(int(found.sum()), pa.binary()), docs[found], places[found])

        def evidence(run: int) -> list[np.ndarray]:
            """All suffixes of a head that one document has so far; the first and the last tell enough of others."""
            end = starts[run] + sizes[run]
            at = [starts[run], end - 1] if several[run] else slice(starts[run], end)
            return [heads[at], docs[at], places[at]]

        if (heads[0] == first).all():
            own = evidence(0)
            yield rows(_binary(own[0]), *own[1:])
        held = evidence(-1)
    if held:
        yield rows(_binary(held[0]), *held[1:])


def matched_suffixes(array: DataFrame, width: int) -> DataFrame:
    """(doc_id, place) of the suffixes (doc_id, head, place) whose head another document has too; some come twice.

    The order includes doc_id, so that the copies of a very common passage spread over tasks.
    """
    ordered = array.repartitionByRange("head", "doc_id").sortWithinPartitions("head", "doc_id", "place")
    schema = f"doc_id {array.schema['doc_id'].dataType.simpleString()}, place int, head binary"
    found = staged(ordered.mapInArrow(lambda batches: equal_neighbours(batches, width), schema), "equal-neighbours")
    borders = found.filter("head is not null")
    # Two heads at most for each task.
    shared = borders.groupBy("head").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("least < most").select("head")
    return found.filter("head is null").select("doc_id", "place").unionByName(borders.join(shared, "head").select("doc_id", "place"))


def _structs(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """One list of (hash, place) for each pair of arrays."""
    ends = np.concatenate([[0], np.cumsum([len(x[0]) for x in parts])]).astype(np.int32)
    hashes = np.concatenate([x[0] for x in parts] or [np.empty(0, np.uint64)]).view(np.int64)
    places = np.concatenate([x[1] for x in parts] or [np.empty(0, np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(hashes), pa.array(places)], ["hash", "place"]))


def _in_several(rows: DataFrame) -> DataFrame:
    """Of rows (doc_id, hash, place), those whose hash another document has too, with the first such document."""
    same = Window.partitionBy("hash")
    rows = rows.withColumn("first_doc", F.min("doc_id").over(same)).withColumn("last_doc", F.max("doc_id").over(same))
    return rows.filter("first_doc < last_doc").drop("last_doc")


def repeated_passages(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, start_word, n_words, first_doc) of all passages that two or more documents share.

    A word belongs to one if ``least`` consecutive words around it, A-Z in lower case, occur
    in another document as well; neighbouring ones make one passage.  ``first_doc`` is the
    smallest id among the documents that share some part of it, so all rows but those
    where it equals doc_id can go.  Null and short texts share nothing; rows without a
    doc_id are left out; repeated rows count as one document.
    """
    # A passage has at least so many words from its minimiser on.
    width = least - WINDOW + 1

    @F.arrow_udf("array<struct<head: binary, place: int>>")
    def kept_suffixes(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield _heads([suffixes(x, width) for x in batch.to_pylist()])

    @F.arrow_udf("array<struct<hash: long, place: int>>")
    def extended(texts: pa.Array, places: pa.Array) -> pa.Array:
        found = []
        for text, at in zip(texts.to_pylist(), places.to_pylist()):
            windows = window_hashes(WORD_HASHES.of(lower_cased(text).split()), least)
            starts = np.unique((np.array(at)[:, None] - np.arange(WINDOW)).ravel())
            starts = starts[(starts >= 0) & (starts < len(windows))]
            found.append((windows[starts], starts))
        return _structs(found)

    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    # Written first, because finding the ranges of the sort reads it once more.
    array = staged(docs.select("doc_id", F.explode(kept_suffixes("text")).alias("s")).select("doc_id", "s.*"), "suffixes")
    matched = matched_suffixes(array, width).groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    windows = docs.join(matched, "doc_id").select("doc_id", F.explode(extended("text", "places")).alias("s")).select("doc_id", "s.*")

    in_text = Window.partitionBy("doc_id").orderBy("place")
    rows = _in_several(windows).withColumn("new", F.col("place") > F.coalesce(F.lag("place").over(in_text) + least, F.lit(-1)))
    rows = rows.withColumn("passage", F.sum(F.col("new").cast("int")).over(in_text))
    spans = rows.groupBy("doc_id", "passage").agg(
        F.min("place").alias("start_word"), (F.max("place") - F.min("place") + least).alias("n_words"), F.min("first_doc").alias("first_doc")
    )
    return spans.drop("passage")


def repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents in ``folder`` share with others."""
    return repeated_passages(spark.read.parquet(table_path(folder, "documents")))
