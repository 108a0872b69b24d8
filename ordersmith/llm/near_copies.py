"""Near copies: an exact join of documents on the Jaccard similarity of their word shingles.

The join is size-aware.  Small sets meet on hashes of their fixed-size subsets, which
needs no comparison of sets at all.  Large sets meet in inverted lists of their rarest
shingles.  Where small ends and large begins is chosen by the cost of either way on the
corpus at hand; sets near the boundary take both ways.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.llm.components import connected_components
from ordersmith.llm.key_filter import KeyFilter
from ordersmith.llm.staging import carries_other_columns, staged
from ordersmith.llm.text import mixed, shingle_set
from ordersmith.sources.tables import table_path

SHINGLE_WORDS = 5
PERCENT = 80
# Shingles looked at first, as a share of a set: the 20 % that must hold one shared
# shingle, and 5 % more, so that two near copies share at least 5 % of either set there.
EXTRA_PERCENT = 5
# Sets above this size always go through the inverted lists.
LARGEST_SMALL_SET = 24


def lost_at_most(n: int, percent: int) -> int:
    """Shingles of a set of ``n`` that a near copy can lack."""
    return n * (100 - percent) // 100


def subset_keys(shingles: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """(hash, size) of each subset that can be all that the set shares with a near copy."""
    total, n = int(mixed(shingles).sum(dtype=np.uint64)), len(shingles)
    values = [int(x) for x in mixed(shingles)]
    keys = []
    for lost in range(lost_at_most(n, percent) + 1):
        for gone in combinations(values, lost):
            keys.append((np.uint64((total - sum(gone)) % 2**64).astype(np.int64).item(), n - lost))
    return keys


def _lists(parts: list[np.ndarray]) -> pa.Array:
    """One list of longs for each array."""
    ends = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int32)
    flat = np.concatenate(parts).view(np.int64) if parts else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _summaries(texts: Iterator[pa.Array], words: int, percent: int) -> Iterator[pa.Array]:
    for batch in texts:
        sets = [shingle_set(x, words) for x in batch.to_pylist()]
        first = [x[: -(-len(x) * (100 - percent + EXTRA_PERCENT) // 100)] for x in sets]
        prints = [xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets]
        sizes = pa.array([len(x) for x in sets], pa.int64())
        yield pa.StructArray.from_arrays([sizes, pa.array(prints, pa.binary()), _lists(first)], ["n", "print", "first"])


def choose_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest size to enumerate subsets for, at the least total number of rows.

    ``sizes``: the number of sets of each small size.  A subset or a listed shingle counts
    as one row; sets that a larger near copy can reach are listed as well.
    """

    def rows(limit: int) -> int:
        subsets = sum(c * sum(comb(n, k) for k in range(lost_at_most(n, percent) + 1)) for n, c in sizes.items() if n <= limit)
        return subsets + sum(c * n for n, c in sizes.items() if 100 * n >= percent * (limit + 1))

    return min(range(100 // (100 - percent) - 1, LARGEST_SMALL_SET + 1), key=rows)


def _small_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets of (id, n, shingles) that share one of their subsets.

    Two sets that share a subset of m shingles are near copies if their sizes add up to
    little enough for m.  If any partner's size is, the smallest set's is; so tying each
    set to the smallest of the subset's holders connects the same sets as all pairs would.
    """

    @F.arrow_udf("array<struct<key: long, m: long>>")
    def keys(shingles: pa.Array) -> pa.Array:
        found = [subset_keys(np.array(x, np.int64).view(np.uint64), percent) for x in shingles.to_pylist()]
        return pa.array([[{"key": k, "m": m} for k, m in x] for x in found], pa.list_(pa.struct([("key", pa.int64()), ("m", pa.int64())])))

    held = sets.select("id", "n", F.explode(keys("shingles")).alias("s")).select("id", "n", "s.*")
    least = held.groupBy("key", "m").agg(F.min(F.struct("n", "id")).alias("least"), F.count("*").alias("c")).filter("c > 1")
    tied = held.join(least, ["key", "m"]).filter(F.col("id") != F.col("least.id"))
    tied = tied.filter(100 * F.col("m") >= percent * (F.col("n") + F.col("least.n") - F.col("m")))
    return tied.select(F.col("id").alias("a"), F.col("least.id").alias("b")).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of distinct pairs (a, b), those whose sets are near copies, by an exact count."""
    left = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("s_a"))
    right = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("s_b"))
    both = F.size(F.array_intersect("s_a", "s_b"))
    near = 100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)
    return pairs.join(left, "a").join(right, "b").filter(near).select("a", "b")


def _possible(n_a: str, s_a: str, n_b: str, s_b: str, percent: int) -> Column:
    """Whether sets of these sizes and numbers of shared shingles can be near copies."""
    most = F.least(s_a, s_b)
    return 100 * most >= percent * (F.col(n_a) + F.col(n_b) - most)


def _star_links(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links from sets to the most typical one in a list of theirs, unless both are in one component already."""
    hub = F.max(F.struct("typical", "id", "n", "s", "component_id")).over(Window.partitionBy("shingle"))
    stars = lists.withColumn("hub", hub).select("*", F.col("hub.id").alias("b"), F.col("hub.n").alias("n_b"), F.col("hub.s").alias("s_b"))
    stars = stars.filter(F.col("component_id") != F.col("hub.component_id")).filter(_possible("n", "s", "n_b", "s_b", percent))
    return staged(_verified(stars.select(F.col("id").alias("a"), "b").distinct(), sets, percent), "near-links")


def _open_lists(lists: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """The lists that still hold several components, without sets that can't be near copies of any other there."""
    found, in_list = connected_components(links).withColumnRenamed("node", "id"), Window.partitionBy("shingle")
    rows = lists.drop("component_id").join(found, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    rows = rows.withColumn("least_n", F.greatest(F.min("n").over(in_list), "ahead"))
    rows = rows.filter(100 * F.col("ahead") >= percent * (F.col("n") + F.col("least_n") - F.col("ahead")))
    several = F.min("component_id").over(in_list) != F.max("component_id").over(in_list)
    return staged(rows.withColumn("several", several).filter("several").select(*lists.columns), "open-lists")


def _large_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all near copies among sets of (id, n, shingles).

    Only shingles that several sets have can be shared, and a near copy shares at least
    ``percent`` of a set.  So most sets drop out, and of the others a few of the rarest
    shared shingles must hold one that a near copy has as well.  In the list of each such
    shingle, every set is first compared with one: that whose shingles the most sets have,
    mostly the text the others were copied from.  This is repeated among the components
    that are left as long as it finds links.  What then still lies in several components is
    compared pair by pair.  All sets list their shingles in one order, so the first that two
    sets share has all others they share ahead of it; where too few are, they can't be near
    copies, which leaves few pairs even within a large group.
    """
    rows = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    listed = rows.withColumn("df", F.count("*").over(Window.partitionBy("shingle"))).filter("df > 1")
    per_set = Window.partitionBy("id")
    listed = listed.withColumn("s", F.count("*").over(per_set)).filter(100 * F.col("s") >= percent * F.col("n"))
    listed = listed.withColumn("typical", F.sum(F.log2("df")).over(per_set) / F.col("n"))
    listed = listed.withColumn("at", F.row_number().over(per_set.orderBy("df", "shingle")))
    needed = F.ceil(F.col("n") * percent / F.lit(100)).cast("long")
    listed = listed.withColumn("ahead", F.col("s") - F.col("at") + 1).filter(F.col("ahead") >= needed)
    lists = staged(listed.select("shingle", "id", "n", "s", "ahead", "typical", F.col("id").alias("component_id")), "lists")
    kept = staged(sets.join(lists.select("id").distinct(), "id"), "candidate-sets")

    links = new = _star_links(lists, kept, percent)
    while not new.isEmpty():
        lists = _open_lists(lists, links, percent)
        new = _star_links(lists, kept, percent)
        links = links.union(new)
    other = lists.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "ahead", "component_id")])
    rest = lists.join(other, "shingle").filter("component_id < component_id_b")
    rest = rest.filter(_possible("n", "ahead", "n_b", "ahead_b", percent))
    rest = rest.select(F.col("id").alias("a"), F.col("id_b").alias("b")).distinct()
    return links.union(_verified(rest, kept, percent))


def near_copy_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    Two documents link when they share ``percent`` of the distinct shingles that either
    has; ``component_id`` is the smallest id that links lead to.  Documents with equal
    sets stand as one in the join.  Texts that are null or hold no word have no shingles
    and link with nothing, as do rows with a null id, whose component is null.  Repeated
    rows each return a row.  Other columns are ignored; an empty table gives an empty one.
    """

    @F.arrow_udf("n long, print binary, first array<long>")
    def summary(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _summaries(texts, words, percent)

    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    all_sets = staged(docs.select("id", summary("text").alias("s")).select("id", "s.*"), "shingle-summaries")
    real = all_sets.filter("id is not null and n > 0")
    distinct = real.groupBy("print").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.count("*").alias("copies"))
    distinct = staged(distinct, "distinct-sets")
    sizes = {r["n"]: r["count"] for r in real.filter(F.col("n") <= LARGEST_SMALL_SET).groupBy("n").count().collect()}
    boundary = choose_boundary(sizes, percent)
    large = 100 * F.col("n") >= percent * (boundary + 1)

    short = F.xxhash64("print").alias("short")
    listed = real.filter(large).select(short, F.explode("first").alias("shingle"))
    same = Window.partitionBy("shingle")
    shared = listed.withColumn("least", F.min("short").over(same)).withColumn("most", F.max("short").over(same)).filter("least < most")
    counts = shared.groupBy("short").count().join(distinct.withColumn("short", short), "short")
    likely = counts.filter(100 * F.col("count") >= EXTRA_PERCENT * F.col("n") * F.col("copies")).select("id", "n")
    small = distinct.filter(F.col("n") <= boundary).select("id", "n")
    wanted = KeyFilter(staged(likely.union(small).select("id").distinct(), "likely-sets"), "id")

    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array, places: pa.Array) -> pa.Array:
        held = wanted.holds(places.flatten().to_numpy())
        return _lists([shingle_set(x.as_py() if here else None, words) for x, here in zip(texts, held)])

    # The few other documents that the filter lets through are compared like the wanted ones.
    sets = staged(docs.filter("id is not null").select("id", shingles("text", wanted.places("id")).alias("shingles")), "shingle-sets")
    sets = sets.filter(F.size("shingles") > 0).select("id", F.size("shingles").cast("long").alias("n"), "shingles")

    links = _small_links(sets.filter(F.col("n") <= boundary), percent).union(_large_links(sets.filter(large), percent))
    found = connected_components(links).withColumnRenamed("node", "id")
    named = distinct.join(found, "id", "left").select("print", F.coalesce("component_id", "id").alias("component_id"))
    out = all_sets.select("id", "n", "print").join(named, "print", "left")
    return out.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def near_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near copies of each document in ``folder``."""
    return near_copy_components(spark.read.parquet(table_path(folder, "documents")))


@carries_other_columns
def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    A repeated id keeps one row; rows with a null id are kept, as nothing tells what they
    copy.
    """
    first = near_copy_components(docs).filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi")
    kept = kept.withColumn("_row", F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")))
    return kept.filter("_row = 1").drop("_row").unionByName(docs.filter("doc_id is null"))
