"""Hard negatives: for an anchor and a row like it, rows of other labels that score nearly as high.

Every anchor is compared with every row.  The rows are packed once into blocks of wide
integers, which all tasks read.  Each task has some of the anchors and goes through the
blocks twice: first for their positives, then for the negatives that those allow.  Nothing
is shuffled afterwards, and a label or a vector that very many rows share costs no more than
others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.packed_products import Packing
from ordersmith.llm.staging import staged
from ordersmith.llm.token_files import _located
from ordersmith.sources.tables import table_path

POSITIVES = NEGATIVES = 5
# A negative scores between these percentages of the positive.
LEAST_PERCENT, MOST_PERCENT = 80, 100
SCALE = 256
BLOCK_ROWS = 1024
ANCHORS_TOGETHER = 1000
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max

BLOCKS = "ids array<long>, labels array<long>, sums array<long>, wide array<long>"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Best:
    """The first few candidates of each query: higher scores first, then smaller ids."""

    def __init__(self, queries: int, size: int):
        self.scores = np.full((queries, size), LOWEST)
        self.ids = np.full((queries, size), HIGHEST)

    def add(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        last = self.scores[query, -1]
        better = (scores > last) | (scores == last) & (ids < self.ids[query, -1])
        query, scores, ids = query[better], scores[better], ids[better]
        touched, size = np.unique(query), self.scores.shape[1]
        query = np.concatenate([query, np.repeat(touched, size)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, ~scores, query))
        first = order[np.searchsorted(query[order], touched)[:, None] + np.arange(size)]
        self.scores[touched], self.ids[touched] = scores[first], ids[first]


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), length)


def _pack(packing: Packing):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                vectors = _matrix(part["vector"], packing.length)
                columns = [part["vec_id"].to_numpy(), part["label"].to_numpy(), vectors.sum(axis=1), packing.packed(vectors).ravel()]
                yield pa.RecordBatch.from_arrays([pa.array([c], pa.list_(pa.int64())) for c in columns], ["ids", "labels", "sums", "wide"])

    return pack


def _scored(anchors: np.ndarray, packing: Packing, paths: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, labels, scores of each anchor) of all rows, a block at a time."""
    for path in paths:
        store, inner = _located(path)
        with store.open_input_file(inner) as source:
            for batch in pq.ParquetFile(source).iter_batches(batch_size=16):
                for k in range(len(batch)):
                    ids, labels, sums, wide = (batch[c].slice(k, 1).flatten().to_numpy() for c in ("ids", "labels", "sums", "wide"))
                    yield ids, labels, packing.products(anchors, wide.reshape(packing.length, -1), sums)


def _mined(anchor_ids: np.ndarray, anchor_labels: np.ndarray, vectors: np.ndarray, packing: Packing, paths: list[str]) -> pa.RecordBatch:
    """All hard negatives of some anchors."""
    positives = Best(len(anchor_ids), POSITIVES)
    for ids, labels, scores in _scored(vectors, packing, paths):
        likely = (scores >= positives.scores[:, -1:]) & (labels == anchor_labels[:, None]) & (ids != anchor_ids[:, None])
        anchor, row = np.nonzero(likely)
        positives.add(anchor, scores[anchor, row], ids[row])

    known = positives.ids != HIGHEST
    most = np.where(known, positives.scores * MOST_PERCENT // 100, LOWEST)
    least = np.where(known, -(-positives.scores * LEAST_PERCENT // 100), HIGHEST)
    negatives = Best(known.size, NEGATIVES)
    for ids, labels, scores in _scored(vectors, packing, paths):
        worth = np.maximum(least, negatives.scores[:, -1].reshape(least.shape)).min(axis=1)
        likely = (scores >= worth[:, None]) & (scores <= most.max(axis=1)[:, None]) & (labels != anchor_labels[:, None])
        anchor, row = np.nonzero(likely)
        score, found = scores[anchor, row], ids[row]
        for k in range(POSITIVES):
            fits = (score >= least[anchor, k]) & (score <= most[anchor, k])
            negatives.add(anchor[fits] * POSITIVES + k, score[fits], found[fits])

    query, rank = np.nonzero(negatives.ids != HIGHEST)
    columns = [anchor_ids[query // POSITIVES], positives.ids.ravel()[query], (rank + 1).astype(np.int32), negatives.ids[query, rank],
               positives.scores.ravel()[query], negatives.scores[query, rank]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])


def whole_numbers(embedding: Column) -> Column:
    """Components as whole numbers, the fraction of SCALE times each cut off downwards."""
    return F.transform(embedding, lambda x: F.floor(SCALE * x.cast("double")).cast("long"))


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of each anchor among (vec_id, label, embedding) rows.

    A score is the inner product of two vectors in whole numbers.  An anchor's positives are
    the first POSITIVES other rows of its label.  For each of them, the first NEGATIVES rows
    of other labels count that score from LEAST_PERCENT to MOST_PERCENT of the positive.
    Higher scores come first, then smaller ids.

    Rows without an id or a label take no part, nor do those whose vector is null or holds a
    null or non-finite component.  Of rows with the same id, one counts.  A shorter vector
    counts as if zeros followed.  An anchor without positives or negatives gives no row.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    numbers = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole_numbers(F.col("embedding")).alias("vector"))
    one = numbers.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector")
    rows = staged(one, "whole-numbers")
    largest = F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))
    size = rows.agg(F.max(F.size("vector")).alias("length"), largest.alias("largest"), F.count_if(is_anchor).alias("anchors")).first()
    if size["length"] is None:
        return spark.createDataFrame([], FOUND)
    packing = Packing(max(1, size["length"]), size["largest"] or 0)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), packing.length - F.size("vector")))
    rows = rows.withColumn("vector", padded)
    paths = staged(rows.mapInArrow(_pack(packing), BLOCKS), "packed-vectors").inputFiles()

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ANCHORS_TOGETHER):
                part = batch.slice(start, ANCHORS_TOGETHER)
                yield _mined(part["vec_id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"], packing.length), packing, paths)

    tasks = max(spark.sparkContext.defaultParallelism, -(-size["anchors"] // ANCHORS_TOGETHER))
    return rows.where(is_anchor).repartition(tasks, "vec_id").mapInArrow(mine, FOUND)


def hard_negatives_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of the embeddings in ``folder``.

    Every hundredth row is an anchor, and every seventh has the label after its own: rows
    that are labelled wrongly, which such mining is meant to bring up.
    """
    rows = spark.read.parquet(table_path(folder, "embeddings"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)
