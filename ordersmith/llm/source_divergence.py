"""How far the sources of each language differ in the words they use, and in which words.

Each term that is common enough in a language has a share in the language and in each of
its sources.  The distance of two sources is the sum of the differences between their
shares.  Most sources lack most terms, and all terms that both of two sources lack add the
same.  So the distance starts from that for all terms, and only terms that a source does
use correct it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.llm.staging import staged
from ordersmith.llm.term_runs import HELD_COUNTS, term_frequencies
from ordersmith.llm.token_files import _located
from ordersmith.sources.tables import table_path

LEAST_DOCUMENTS = 30
# Shares are whole billionths, counted from 1, as if every term occurred ADDED times more.
BILLION = 1_000_000_000
ADDED = 5
TOP_TERMS = 50
# Distances that a task holds at a time.
HELD_PAIRS = 1 << 22


def share(count: Column, total: Column) -> Column:
    """A count's share of a total that holds ADDED more for every term; exact for any size."""
    wide = "decimal(38,0)"
    return F.lit(1) + F.call_function("div", (F.lit(BILLION).cast("decimal(10,0)") * (count + ADDED).cast("decimal(20,0)")).cast(wide), total.cast(wide))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same as :func:`share`, by long division in three steps, so that no product leaves 64 bits."""
    result, rest = np.zeros_like(counts), counts + ADDED
    for _ in range(3):
        rest = rest * 1000
        result = result * 1000 + rest // totals
        rest %= totals
    return 1 + result


def _corrected(paths: list[str]):
    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What terms in use add to the distances of sources, per pair and part of the terms."""
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                own = batch.filter(pc.equal(batch["lang"], lang))
                groups = _groups(paths, lang)
                totals = groups["total"].to_numpy()
                unused = shares(np.zeros_like(totals), totals)
                at = pc.index_in(own["sources"].flatten(), groups["source"].combine_chunks()).to_numpy()
                used = shares(own["counts"].flatten().to_numpy(), totals[at])
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(own["sources"]).to_numpy())])
                rows = max(1, HELD_PAIRS // len(totals))
                for first in range(0, len(totals), rows):
                    yield _pairs(lang, groups["source"], first, _corrections(at, used, ends, unused, first, min(first + rows, len(totals))))

    return correct


def _groups(paths: list[str], lang: str) -> pa.Table:
    """A language's sources in code point order, with the total that their shares refer to."""
    parts = []
    for path in paths:
        store, inner = _located(path)
        with store.open_input_file(inner) as source:
            parts.append(pq.read_table(source, columns=["lang", "source", "total"], filters=pc.field("lang") == lang))
    return pa.concat_tables(parts).sort_by("source")


def _corrections(at: np.ndarray, used: np.ndarray, ends: np.ndarray, unused: np.ndarray, first: int, last: int) -> np.ndarray:
    """Corrections to the distances of sources ``first`` to ``last`` from all sources.

    Where both sources use a term, the earlier one's row has the correction.
    """
    total = np.zeros((last - first, len(unused)), np.int64)
    for start, end in zip(ends, ends[1:]):
        users, theirs = at[start:end], used[start:end]
        now = unused.copy()
        now[users] = theirs
        here = (users >= first) & (users < last)
        change = np.abs(theirs[here, None] - now) - np.abs(unused[users[here], None] - unused)
        change[:, users] *= users[here, None] < users
        total[users[here] - first] += change
    return total


def _pairs(lang: str, sources: pa.ChunkedArray, first: int, total: np.ndarray) -> pa.RecordBatch:
    a, b = np.nonzero(total)
    names = sources.combine_chunks()
    columns = [pa.array([lang] * len(a), pa.string()), names.take(pa.array(a + first)), names.take(pa.array(b)), pa.array(total[a, b])]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "correction"])


def source_divergence(documents: DataFrame, held_counts: int = HELD_COUNTS) -> DataFrame:
    """(lang, source, part, item, value, rank) for the documents' columns lang, source and text.

    Part ``pair`` has each source's distance from every other source of its language.  Part
    ``term`` has the terms that a source uses more than its language does, by how much, up
    to the first TOP_TERMS.  Greater values come first, then items by code point.

    Terms count that LEAST_DOCUMENTS documents of the language hold.  Null values read as
    empty text.  Sources without terms have distances too, which are 0 where the language
    has no term that counts.  A table without documents gives no rows.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = term_frequencies(texts, LEAST_DOCUMENTS, held_counts)
    uses = terms.select("lang", "term", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("in_lang"),
                        F.inline(F.arrays_zip(F.col("sources").alias("source"), F.col("counts").alias("count"))))
    languages = uses.groupBy("lang").agg(F.sum("count").alias("lang_words"), F.count_distinct("term").alias("terms"))
    words = uses.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    groups = texts.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = groups.fillna(0, ["words", "lang_words", "terms"]).withColumn("total", F.col("words") + ADDED * F.col("terms"))
    groups = staged(groups.withColumn("lang_total", F.col("lang_words") + ADDED * F.col("terms")), "source-sizes")

    more = share(F.col("count"), F.col("total")) - share(F.col("in_lang"), F.col("lang_total"))
    special = uses.join(groups, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value"))
    special = _ranked(special.where("value > 0")).where(F.col("rank") <= TOP_TERMS)

    found = terms.mapInArrow(_corrected(groups.inputFiles()), "lang string, source string, item string, correction long")
    both_ways = found.unionByName(found.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "correction"))
    corrections = both_ways.groupBy("lang", "source", "item").agg(F.sum("correction").alias("correction"))
    unused = F.when(F.col("terms") > 0, share(F.lit(0), F.greatest("total", F.lit(1)))).otherwise(0)
    sizes = groups.select("lang", "source", "terms", unused.alias("unused"))
    others = sizes.select("lang", F.col("source").alias("item"), F.col("unused").alias("other_unused"))
    pairs = sizes.join(others, "lang").where("source != item").join(corrections, ["lang", "source", "item"], "left")
    value = F.col("terms") * F.abs(F.col("unused") - F.col("other_unused")) + F.coalesce("correction", F.lit(0))
    return _ranked(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))).unionByName(special)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of the documents in ``folder``."""
    return source_divergence(spark.read.parquet(table_path(folder, "documents")))
