"""Masked pseudo-likelihood of documents under a small network trained on the whole corpus.

Texts are read as subwords, so that rare words are spelled in pieces and none is unknown.
The network predicts each subword from those on both its sides.  A document's score is the
sum of the log-probabilities of all its subwords.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from math import ceil, prod, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.staging import staged
from ordersmith.llm.text import WORD_PATTERN
from ordersmith.llm.tokens import default_vocabulary, encoded_documents, encoder
from ordersmith.sources.tables import table_path

EDGE = 0
SIDE = 2
WIDTH, HIDDEN = 12, 32
# Each place of a text trains the network in one of the rounds.
ROUNDS = 3
RATE = 0.05
BATCH = 1024
# Subwords whose contexts are laid out together.
PLACES_TOGETHER = 1_000_000


def group_size(n_ids: int) -> int:
    """Number of groups, and of members in each: id = size * group + member.

    The network predicts the group, then the member.
    """
    return ceil(sqrt(n_ids))


def shapes(size: int) -> dict[str, tuple[int, ...]]:
    return {
        "embedding": (size * size, WIDTH), "hidden": (2 * SIDE * WIDTH, HIDDEN), "hidden_bias": (HIDDEN,), "group": (HIDDEN, size),
        "group_bias": (size,), "member": (HIDDEN, size), "member_bias": (size, size),
    }


@lru_cache
def _layout(size: int) -> list[tuple[str, slice, tuple[int, ...]]]:
    found, start = [], 0
    for k, shape in shapes(size).items():
        found.append((k, slice(start, start + prod(shape)), shape))
        start += prod(shape)
    return found


def unpacked(values: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Views of one flat array of parameters."""
    return {k: values[at].reshape(shape) for k, at, shape in _layout(size)}


def first_parameters(counts: np.ndarray) -> np.ndarray:
    """Random weights, and biases that predict each id as often as ``counts`` has it."""
    rng, size = np.random.default_rng(0), group_size(len(counts))
    values = np.zeros(sum(int(np.prod(s)) for s in shapes(size).values()), np.float32)
    p = unpacked(values, size)
    for k, x in p.items():
        if "bias" not in k:
            x[:] = rng.normal(0, 0.3 if k == "embedding" else 1 / np.sqrt(x.shape[0]), x.shape)
    seen = np.pad(counts, (0, size * size - len(counts))).reshape(size, size) + 0.1
    p["group_bias"][:], p["member_bias"][:] = np.log(seen.sum(axis=1) / seen.sum()), np.log(seen / seen.sum(axis=1, keepdims=True))
    return values


def laid_out(texts: list[np.ndarray], turn: int = 0, rounds: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row with SIDE times EDGE around each, and where in it every ``rounds``-th place of each text is."""
    edge, parts, places, start = np.full(SIDE, EDGE, "<u2"), [], [], SIDE
    for ids in texts:
        parts += [edge, ids]
        places.append(np.arange(start + turn, start + len(ids), rounds))
        start += len(ids) + SIDE
    return np.concatenate([*parts, edge]), np.concatenate(places)


def contexts(row: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The SIDE ids before and after each of ``places``."""
    return row.take(places[:, None] + [k for k in range(-SIDE, SIDE + 1) if k])


def _softmax(x: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Probabilities of each row of ``x + bias``; overwrites ``x``."""
    x += bias
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def _summed_rows(at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different number in ``at``, and the sum of its ``rows``."""
    order = np.argsort(at.astype("<u2"), kind="stable")  # two bytes are sorted in one pass
    at = at[order]
    starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return at[starts], np.add.reduceat(rows.take(order, axis=0), starts, axis=0)


def _step(values: np.ndarray, squares: np.ndarray, slopes: np.ndarray, at: np.ndarray | slice = slice(None)) -> None:
    """An Adagrad step of the rows ``at``; the slopes of all others are 0, which would not move them."""
    squares[at] += slopes**2
    values[at] -= RATE * slopes / np.sqrt(squares[at] + 1e-8)


def predicted(p: dict[str, np.ndarray], around: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """(input, hidden, probabilities of groups, of members in the word's own group) for each row of contexts."""
    x = p["embedding"].take(around, axis=0, mode="clip").reshape(len(around), -1)
    hidden = np.tanh(x @ p["hidden"] + p["hidden_bias"])
    group = _softmax(hidden @ p["group"], p["group_bias"])
    return x, hidden, group, _softmax(hidden @ p["member"], p["member_bias"][ids // len(p["member_bias"])])


def log_likelihoods(values: np.ndarray, size: int, texts: list[np.ndarray]) -> np.ndarray:
    """For each text, the sum of the log-probabilities of its ids, given those around them."""
    p, ends = unpacked(values, size), np.cumsum([0, *map(len, texts)])
    if not ends[-1]:
        return np.zeros(len(texts))
    (row, places), found = laid_out(texts), []
    for k in range(0, len(places), BATCH):
        here = places[k : k + BATCH]
        own = row[here].astype(np.int64)
        _, _, group, member = predicted(p, contexts(row, here), own)
        at = np.arange(len(own))
        found.append(np.log(group[at, own // size]) + np.log(member[at, own % size]))
    sums = np.concatenate([[0.0], np.cumsum(np.concatenate(found), dtype=np.float64)])
    return sums[ends[1:]] - sums[ends[:-1]]


def train(values: np.ndarray, size: int, around: np.ndarray, ids: np.ndarray, squares: np.ndarray) -> None:
    """One Adagrad step on a batch; changes ``values`` and the sums of squared slopes."""
    p, q, at = unpacked(values, size), unpacked(squares, size), np.arange(len(ids))
    x, hidden, group, member = predicted(p, around, ids)
    group[at, ids // size] -= 1
    member[at, ids % size] -= 1
    group /= len(ids)
    member /= len(ids)
    back = (group @ p["group"].T + member @ p["member"].T) * (1 - hidden**2)
    words, embedding = _summed_rows(around.ravel(), (back @ p["hidden"].T).reshape(-1, WIDTH))
    groups, member_bias = _summed_rows(ids // size, member)
    _step(p["embedding"], q["embedding"], embedding, words)
    _step(p["member_bias"], q["member_bias"], member_bias, groups)
    slopes = {"hidden": x.T @ back, "hidden_bias": back.sum(0), "group": hidden.T @ group, "group_bias": group.sum(0), "member": hidden.T @ member}
    for k, slope in slopes.items():
        _step(p[k], q[k], slope)


def subword_ids(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, n_words, ids) of each text, and how often each id occurs.

    ``ids`` has two bytes for each subword.  Every subword that the texts have gets an id of
    its own, the most frequent ones first after EDGE.
    """
    path = default_vocabulary()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(x, "<u4")[:-1].astype("<u2").tobytes() for _, x in encoded_documents(batch[0], batch[2], path)]
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], pa.array(ids, pa.binary())], ["doc_id", "n_words", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2**16, np.int64)
        for batch in batches:
            for raw in batch[0].to_pylist():
                total += np.bincount(np.frombuffer(raw, "<u2"), minlength=2**16)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["subword", "n"])

    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("n_words")
    rows = docs.select(F.col("doc_id").cast("long"), n_words, F.col("text").cast("string"))
    texts = staged(rows.mapInArrow(encode, "doc_id long, n_words long, ids binary"), "subwords")
    counts = texts.select("ids").mapInArrow(count, "subword long, n long").groupBy("subword").agg(F.sum("n").alias("n"))
    counts = counts.orderBy(F.desc("n"), "subword").toPandas()
    numbers = np.zeros(2**16, "<u2")
    numbers[counts["subword"].to_numpy(np.int64)] = np.arange(1, len(counts) + 1)

    @F.arrow_udf("binary")
    def numbered(ids: pa.Array) -> pa.Array:
        encoder.cache_clear()
        return pa.array([numbers[np.frombuffer(x, "<u2")].tobytes() for x in ids.to_pylist()], pa.binary())

    # Each round reads the numbered ids, and one Python worker a task is then enough.
    return staged(texts.withColumn("ids", numbered("ids")), "numbered-subwords"), np.array([0, *counts["n"]], np.float64)


def id_lists(ids: pa.Array) -> Iterator[list[np.ndarray]]:
    """The texts of a batch as arrays of ids, in lists of about PLACES_TOGETHER ids."""
    found, places = [], 0
    for raw in ids:
        found.append(np.frombuffer(raw.as_buffer(), "<u2"))
        places += len(found[-1])
        if places >= PLACES_TOGETHER:
            yield found
            found, places = [], 0
    if found:
        yield found


def learned(batches: Iterator[pa.RecordBatch], start: np.ndarray, size: int, turn: int, rounds: int) -> Iterator[pa.RecordBatch]:
    """Parameters after one round over the texts of a task, times its number of places, and that number."""
    encoder.cache_clear()  # workers that have encoded texts hold it until then
    own, squares, seen = start.copy(), np.full(len(start), 1e-4, np.float32), 0
    for found in (x for batch in batches for x in id_lists(batch[0])):
        row, places = laid_out(found, turn, rounds)
        places = places[np.random.default_rng(turn).permutation(len(places))]
        for k in range(0, len(places), BATCH):
            at = places[k : k + BATCH]
            train(own, size, contexts(row, at), row[at].astype(np.int64), squares)
        seen += len(places)
    if seen:
        columns = [pa.array(np.arange(len(own))), pa.array(own.astype(np.float64) * seen), pa.array(np.full(len(own), float(seen)))]
        yield pa.RecordBatch.from_arrays(columns, ["k", "value", "weight"])


def fit_model(texts: DataFrame, counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Parameters trained on every place of every text of ``subword_ids``.

    In each round all tasks start from the same parameters and train on their own texts;
    the mean of what they arrive at, weighted by their number of places, starts the next.
    """
    values, size = first_parameters(counts), group_size(len(counts))
    for turn in range(rounds):
        task = partial(learned, start=values, size=size, turn=turn, rounds=rounds)
        means = texts.select("ids").mapInArrow(task, "k long, value double, weight double")
        means = means.groupBy("k").agg((F.sum("value") / F.sum("weight")).alias("value")).orderBy("k").toPandas()
        if len(means):
            values = means["value"].to_numpy(np.float32)
    return values


def text_scores(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(doc_id, n_words, log_likelihood, mean_log_likelihood) of each (doc_id, text) row.

    The mean is by word.  Null and empty texts have no words, a sum of 0 and no mean.  Null
    ids and repeated rows are scored like any other; an empty table gives no scores.
    """
    texts, counts = subword_ids(docs)
    values, size = fit_model(texts, counts, rounds), group_size(len(counts))

    @F.arrow_udf("double")
    def score(ids: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *[log_likelihoods(values, size, x) for x in id_lists(ids)]]))

    scored = texts.select("doc_id", "n_words", score("ids").alias("log_likelihood"))
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))


def text_scores_report(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of each document in ``folder``."""
    return text_scores(spark.read.parquet(table_path(folder, "documents")))
