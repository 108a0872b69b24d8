"""Quality rules: base rules and boosted trees over statistics of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.boosted_trees import BoostedTrees, fit_trees
from ordersmith.llm.text import WORD_HASHES, encoded, window_hashes
from ordersmith.sources.tables import table_path

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = CAPITALS + CAPITALS.lower()
DIGITS = b"0123456789"

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# What the trees see, and how the probability of good quality may move with it.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "capital_share": 0,
    "mark_share": 0,
    "digit_share": 0,
    "distinct_word_share": 0,
}
# Labelled documents to fit on at most; all are used below this.
MOST_LABELLED = 20_000
# A document goes if the trees give it less than this probability of good quality.
LEAST_PROBABILITY = 0.5


def _without(text: bytes, characters: bytes) -> int:
    """Number of bytes of ``text`` that are among ``characters``."""
    return len(text) - len(text.translate(None, characters))


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """COUNTS and FEATURES of one whole text; a null text has no words."""
    raw = encoded(text)
    words = raw.split()
    n, hashes = len(words), WORD_HASHES.of(words)
    chars = len(text or "") - _without(raw, WHITE_SPACE)
    symbols = _without(raw, SYMBOLS)

    lines = [x for x in raw.split(b"\n") if x.strip(WHITE_SPACE)]
    repeated_lines = len(lines) - len(set(lines))

    windows = window_hashes(hashes, REPEAT_WINDOW)
    repeated = np.zeros(n, bool)
    if len(windows):
        order = np.argsort(windows, kind="stable")
        same = windows[order][1:] == windows[order][:-1]
        found = np.concatenate([order[1:][same], order[:-1][same]])
        for k in range(REPEAT_WINDOW):
            repeated[found + k] = True
    n_repeated = int(repeated.sum())

    letters = max(1, _without(raw, LETTERS))
    marks = _without(raw, bytes(range(33, 127))) - _without(raw, LETTERS + DIGITS)
    features = [
        float(np.log1p(n)), chars / max(1, n), symbols / max(1, n), repeated_lines / max(1, len(lines)), n_repeated / max(1, n),
        _without(raw, CAPITALS) / letters, marks / max(1, chars), _without(raw, DIGITS) / max(1, chars), len(set(words)) / max(1, n),
    ]
    return [n, chars, symbols, repeated_lines, n_repeated], features


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Whether rows of COUNTS have too few words or too many in repeated windows."""
    return (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED_PERCENT * counts[:, 0])


def _statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found = [text_statistics(x) for x in texts.to_pylist()]
    counts = np.array([x[0] for x in found], np.int64).reshape(-1, len(COUNTS))
    return counts, np.array([x[1] for x in found], np.float64).reshape(-1, len(FEATURES))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> BoostedTrees | None:
    """Trees fitted on labelled documents, ``most`` at most, picked by a hash of their id.

    ``labels``: (doc_id, quality 0 or 1).  Null ids and labels are left out.  Returns None
    where the rest doesn't hold both classes.
    """

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_statistics(texts)[1]), pa.list_(pa.float64()))

    labels = labels.select("doc_id", "quality").filter("doc_id is not null and quality in (0, 1)")
    picked = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    found = rows.select(features("text").alias("x"), "quality").toPandas()
    if found["quality"].nunique() < 2:
        return None
    return fit_trees(np.stack(found["x"]), found["quality"].to_numpy(np.float64), np.array(list(FEATURES.values())))


def quality_verdicts(trees: BoostedTrees | None, least: float = LEAST_PROBABILITY) -> Callable:
    """A column function: text to a struct of COUNTS, base_failed and kept.

    Without trees only the base rules decide.
    """

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean")
    def verdicts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            counts, features = _statistics(batch)
            failed = base_failed(counts)
            kept = ~failed if trees is None else ~failed & (trees.probability(features) >= least)
            columns = [pa.array(x) for x in (*counts.T, failed, kept)]
            yield pa.StructArray.from_arrays(columns, [*COUNTS, "base_failed", "kept"])

    return verdicts


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics, base rules and verdict of each document in ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    trees = fit_quality(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.select("doc_id", quality_verdicts(trees)("text").alias("q")).select("doc_id", "q.*")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep; the labels come from ``folder``.

    Null, empty and short texts fail the base rules.  Repeated rows share one verdict.
    """
    trees = fit_quality(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.filter(quality_verdicts(trees)("text")["kept"])
