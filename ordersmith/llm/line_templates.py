"""Line dedup by templates: a parse tree finds lines that recur across documents.

Lines are parsed to a fixed depth: by their number of words, then by their first words.
Words with digits, addresses and links are variable fields from the start.  Among the lines
that reach the same leaf, the words of a line that most documents have at their place are
constants, and the others variable fields.  The constants make the line's template.  Short
lines and lines of fields alone have no template and recur only as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.staging import carries_other_columns, staged
from ordersmith.llm.text import CACHED_WORDS, MULTIPLIER, WordHashes, encoded, mixed
from ordersmith.sources.tables import table_path

LEADING_WORDS = 3
# Documents that must share a template before its lines go.
LEAST_DOCUMENTS = 10
# Words of a line that must be constants.
LEAST_CONSTANT_PERCENT = 80
# Shorter lines have too few words for a template: they must be equal.
LEAST_WORDS = 3
DIGITS = b"0123456789"
FIELD = xxhash.xxh3_64_intdigest(b"*")
# What stands for a field among the words of a line.
FIELD_WORD = 0


class FieldHashes(WordHashes):
    """Hashes of words; those that look like values of a field share one."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        field = word.translate(None, DIGITS) != word or b"@" in word or b"://" in word
        self[word] = value = FIELD if field else xxhash.xxh3_64_intdigest(word)
        return value


FIELD_HASHES = FieldHashes()
# Stands between lines while texts are split into words; UTF-8 has no such byte.
LINE_END = b"\xff"
LINE_END_HASH = np.uint64(xxhash.xxh3_64_intdigest(LINE_END))
# Bytes of text that are parsed at once; a longer text is parsed alone.
PARSED_BYTES = 4_000_000
LINE_DDL = "struct<at: int, leaf: long, line: long, new_leaf: boolean, new_line: boolean, words: array<short>, again: array<int>>"


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive ``values`` as lists of the given sizes."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, values if isinstance(values, pa.Array) else pa.array(values))


def _first_ones(keys: np.ndarray) -> np.ndarray:
    """Whether each key is the first of its kind."""
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def parsed_lines(texts: list[bytes]) -> pa.Array:
    """For each text a list of its lines that have words: number, leaf, hash and words of the line.

    ``new_leaf`` and ``new_line`` tell whether the text has them for the first time.
    ``again`` has the places of a new line whose word another line of the text has there,
    in the same leaf.
    """
    words = b"\n".join(texts).replace(b"\n", b" " + LINE_END + b" ").split() + [LINE_END]
    hashes = FIELD_HASHES.of(words)
    is_end = hashes == LINE_END_HASH
    ends = np.flatnonzero(is_end)
    starts = np.concatenate([[0], ends[:-1] + 1])
    n_lines = np.array([x.count(b"\n") + 1 for x in texts])
    text = np.repeat(np.arange(len(texts)), n_lines)
    at = np.arange(len(text)) - np.repeat(np.cumsum(n_lines) - n_lines, n_lines)
    filled = ends > starts
    text, at, starts, ends = text[filled], at[filled], starts[filled], ends[filled]

    # All words without the line ends, and the line and the place in it of each.
    hashes, sizes = hashes[~is_end], ends - starts
    first_words = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(hashes)) - first_words[owner]
    fields = hashes == np.uint64(FIELD)
    literal = (sizes < LEAST_WORDS) | (np.bincount(owner, ~fields, len(sizes)) == 0)

    leaf, line = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
    whole = [xxhash.xxh3_64_intdigest(b" ".join(words[starts[k] : ends[k]])) for k in np.flatnonzero(literal)]
    leaf[literal] = line[literal] = np.array(whole, np.uint64)
    for k in range(LEADING_WORDS):
        leaf[~literal] = leaf[~literal] * MULTIPLIER + hashes[first_words[~literal] + k] + sizes[~literal].astype(np.uint64)
    leaf[~literal] = mixed(leaf[~literal])
    if len(sizes):
        placed = np.add.reduceat(mixed(hashes + mixed(place.astype(np.uint64) + np.uint64(1))), first_words)
        line[~literal] = mixed(placed[~literal])

    # A literal line counts as one word.
    values = np.where(fields, FIELD_WORD, np.maximum(mixed(hashes).astype(np.uint16), 1)).astype(np.uint16)
    stays = ~literal[owner] | (place == 0)
    owner, place, values = owner[stays], place[stays], np.where(literal[owner], 1, values)[stays].astype(np.uint16)
    in_text = mixed(text.astype(np.uint64) + np.uint64(1))
    text_leaf, new_line = mixed(leaf ^ in_text), _first_ones(line ^ in_text)
    # Only where a text has several different lines of a leaf can a word come again.
    _, kind, lines_of_kind = np.unique(text_leaf[new_line], return_inverse=True, return_counts=True)
    several = new_line.copy()
    several[new_line] = lines_of_kind[kind] > 1
    new = np.flatnonzero(several[owner])
    seen = mixed(text_leaf[owner[new]] + place[new].astype(np.uint64) * np.uint64(2**16) + values[new])
    again = new[~_first_ones(seen)]

    columns = {
        "at": pa.array(at.astype(np.int32)), "leaf": pa.array(leaf.view(np.int64)), "line": pa.array(line.view(np.int64)),
        "new_leaf": pa.array(_first_ones(text_leaf)), "new_line": pa.array(new_line),
        "words": _lists(values.view(np.int16), np.bincount(owner, minlength=len(sizes))),
        "again": _lists(place[again].astype(np.int32), np.bincount(owner[again], minlength=len(sizes))),
    }
    return _lists(pa.StructArray.from_arrays(list(columns.values()), list(columns)), np.bincount(text, minlength=len(texts)))


def in_portions(texts: list[str | None], size: int = PARSED_BYTES) -> Iterator[list[bytes]]:
    """The texts in order as UTF-8, in lists of about ``size`` bytes; one list at least."""
    portion, held = [], 0
    for text in map(encoded, texts):
        if portion and held + len(text) > size:
            yield portion
            portion, held = [], 0
        portion.append(text)
        held += len(text)
    yield portion


def line_templates(kinds: DataFrame, again: DataFrame, least: int) -> DataFrame:
    """(leaf, line, docs, template) of the distinct lines ``kinds`` that have a template.

    As many words as may vary are left out, those that the fewest documents have at their
    place; the other words, and those as frequent, are constants.  So a common value of a
    field is no constant where the words around it are more common still, however many
    documents there are.  One constant at least is a word.  ``again`` has a row (leaf,
    place, word) for each time that a document is counted once too often.
    """
    words = kinds.select("leaf", "line", "docs", F.posexplode("words").alias("place", "word"))
    counts = words.select("leaf", "place", "word", "docs").unionByName(again.withColumn("docs", F.lit(-1).cast("long")))
    counts = counts.groupBy("leaf", "place", "word").agg(F.sum("docs").alias("n")).filter(F.col("n") >= least)
    counted = words.join(counts, ["leaf", "place", "word"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    lines = counted.groupBy("leaf", "line", "docs").agg(F.array_sort(F.collect_list(F.struct("n", "place", "word"))).alias("words"))
    varying = F.floor(F.size("words") * (100 - LEAST_CONSTANT_PERCENT) / 100).cast("int")
    most_of_a_word = F.array_max(F.filter("words", lambda w: w["word"] != FIELD_WORD))["n"]
    lines = lines.withColumn("least", F.least(F.get("words", varying)["n"], most_of_a_word)).filter(F.col("least") >= least)
    return lines.select("leaf", "line", "docs", F.xxhash64(F.filter("words", lambda w: w["n"] >= F.col("least"))).alias("template"))


def recurring_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(doc_id, dropped): for documents with lines to drop, the numbers of those lines.

    A template that ``least`` documents share keeps its first line, in the order of
    doc_id, and loses the others.  Leaves with fewer documents can't hold such a template
    and drop out first.  Lines without a doc_id are left alone.
    """

    @F.arrow_udf(f"array<{LINE_DDL}>")
    def lines(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.concat_arrays([parsed_lines(x) for x in in_portions(batch.to_pylist())])

    rows = docs.filter("doc_id is not null").select("doc_id", F.explode(lines("text")).alias("l")).select("doc_id", "l.*")
    rows = staged(rows, "lines")
    # Written first, so that the join can split a leaf with very many lines.
    leaves = staged(rows.filter("new_leaf").groupBy("leaf").count().filter(F.col("count") >= least).select("leaf"), "recurring-leaves")
    rows = staged(rows.join(leaves, "leaf", "left_semi"), "lines-in-recurring-leaves")

    kinds = rows.groupBy("leaf", "line").agg(F.sum(F.col("new_line").cast("long")).alias("docs"), F.first("words").alias("words"))
    kinds = staged(kinds, "distinct-lines")
    again = rows.select("leaf", "words", F.explode("again").alias("at")).select("leaf", F.col("at").alias("place"), F.get("words", "at").alias("word"))
    marked = staged(line_templates(kinds, again, least), "line-templates")
    likely = marked.groupBy("leaf", "template").agg(F.sum("docs").alias("n")).filter(F.col("n") >= least).select("leaf", "template")

    found = staged(rows.join(marked.join(likely, ["leaf", "template"]), ["leaf", "line"]).select("leaf", "template", "doc_id", "at"), "recurring-lines")
    first = found.groupBy("leaf", "template", "doc_id").agg(F.min("at").alias("at"))
    first = first.groupBy("leaf", "template").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("docs")).filter(F.col("docs") >= least)
    dropped = found.join(first, ["leaf", "template"]).filter(F.struct("doc_id", "at") != F.col("first"))
    return dropped.groupBy("doc_id").agg(F.collect_set("at").alias("dropped"))


def without_recurring_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``docs`` with the text that is left, and the columns n_lines and n_dropped_lines.

    Null texts stay null and have no lines; rows without a doc_id keep their text.
    """
    dropped = recurring_lines(docs, least).withColumnRenamed("doc_id", "_doc_id")
    # The dropped lines grow with the documents, so they are never broadcast.
    rows = docs.join(dropped.hint("merge"), docs["doc_id"] == dropped["_doc_id"], "left")
    lines = F.split("text", "\n", -1)
    left = F.array_join(F.filter(lines, lambda _, at: ~F.array_contains("dropped", at)), "\n")
    counts = F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped_lines")
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(left).alias("text")
    return rows.select(*[text if c == "text" else docs[c] for c in docs.columns], *counts)


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines, dropped lines and text left of each document in ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return without_recurring_lines(docs).select("doc_id", "n_lines", "n_dropped_lines", "text")


@carries_other_columns
def documents_without_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without recurring lines; documents that lose all their words go.

    ``n_chars`` follows the text.
    """
    rows = without_recurring_lines(docs).filter("n_dropped_lines = 0 or text rlike '[^ \\\\t-\\\\r]'")
    return rows.withColumn("n_chars", F.when(F.col("n_dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)
