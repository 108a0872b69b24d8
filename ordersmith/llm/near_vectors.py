"""Near-duplicate embeddings, found by small-world graphs over shards of the vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.components import connected_components
from ordersmith.llm.small_world import SmallWorld
from ordersmith.llm.staging import shared_folder, staged
from ordersmith.llm.token_files import _located
from ordersmith.sources.tables import table_path

LEAST_COSINE = 0.9
# Single precision finds candidates with this much to spare; double precision decides.
MARGIN = 1e-4
DIGITS = 6
# Shards by default; more when the vectors of one would take more than this.
SHARDS = 8
SHARD_BYTES = 256 << 20
FIRST_BEAM = 32
# For each shard, a task also compares some of its queries with all vectors: more of them
# until so many true neighbours are known, up to AUDITED.  The beam widens until the search
# finds LEAST_RECALL of those neighbours.
FIRST_AUDITED, AUDITED, TESTED_NEIGHBOURS = 32, 512, 200
LEAST_RECALL = 0.98
# Queries whose links a task holds at a time.
TOGETHER = 1024
PAIRS_TOGETHER = 100_000


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of doubles of unit length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1) if len(vectors) else np.empty((0, 1))
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def write_graphs(vectors: DataFrame, folder: str) -> DataFrame:
    """Build a graph over each shard of (vec_id, copies, embedding, shard) and write it; returns (path) of the files."""

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        exact = _matrix(rows["embedding"].combine_chunks())
        directions = np.round(exact, DIGITS).astype(np.float32) + np.float32(0)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, directions), np.uint64, len(exact))
        _, first, direction = np.unique(hashes, return_index=True, return_inverse=True)
        graph = SmallWorld.build(exact[first].astype(np.float32))
        store, inner = _located(f"{folder}/graph-{key[0].as_py()}.npz")
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        parts = {f"links{k}": x for k, x in enumerate(graph.links)} | {f"members{k}": x for k, x in enumerate(graph.members)}
        with store.open_output_stream(inner) as sink:
            np.savez(sink, ids=rows["vec_id"].to_numpy(), copies=rows["copies"].to_numpy(), exact=exact, first=first, direction=direction, **parts)
        return pa.table({"path": [f"{folder}/graph-{key[0].as_py()}.npz"]})

    return staged(vectors.groupBy("shard").applyInArrow(build, "path string"), "graph-files")


@dataclass
class Shard:
    """Unit vectors in double precision, the number of rows that each stands for, and a graph of their directions.

    Vectors whose directions agree to DIGITS digits share a place in the graph, where they
    would only link to one another.
    """

    ids: np.ndarray
    copies: np.ndarray
    exact: np.ndarray
    direction: np.ndarray
    graph: SmallWorld

    def __post_init__(self):
        self.by_direction = np.argsort(self.direction, kind="stable")
        self.starts = np.searchsorted(self.direction[self.by_direction], np.arange(len(self.graph.vectors) + 1))

    @classmethod
    def read(cls, path: str) -> "Shard":
        store, inner = _located(path)
        with store.open_input_file(inner) as source:
            x = np.load(pa.BufferReader(source.read()))
            layers = range(sum(k.startswith("links") for k in x))
            exact = x["exact"]
            graph = SmallWorld(exact[x["first"]].astype(np.float32), [x[f"members{k}"] for k in layers], [x[f"links{k}"] for k in layers])
            return cls(x["ids"], x["copies"], exact, x["direction"], graph)

    def near(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) for pairs of at least that cosine: all pairs where the beam is as wide as the graph."""
        if beam >= len(self.graph.vectors):
            return np.nonzero(queries @ self.exact.T.astype(np.float32) >= least)
        query, place = self.graph.near(queries, least, beam)
        sizes = np.diff(self.starts)[place]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.repeat(query, sizes), self.by_direction[np.repeat(self.starts[place], sizes) + within]

    def widened(self, ids: np.ndarray, queries: np.ndarray, beam: int) -> int:
        """The beam, from ``beam`` on, that finds enough of the true neighbours of some queries; the graph's size where none does."""
        size, audited, true = len(self.graph.vectors), FIRST_AUDITED // 2, 0
        while true < TESTED_NEIGHBOURS and audited < min(AUDITED, len(ids)):
            audited *= 2
            some = np.linspace(0, len(ids) - 1, min(audited, len(ids))).astype(int)
            query, other = self.near(queries[some], LEAST_COSINE, size)
            true = int((ids[some][query] != self.ids[other]).sum())
        while beam < size:
            query, other = self.near(queries[some], LEAST_COSINE, beam)
            if (ids[some][query] != self.ids[other]).sum() >= LEAST_RECALL * true:
                return beam
            beam *= 2
        return size

    def linked(self, ids: np.ndarray, exact: np.ndarray, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query and another vector of the shard that link, some queries at a time."""
        for k in range(0, len(ids), TOGETHER):
            query, other = self.near(exact[k : k + TOGETHER].astype(np.float32), LEAST_COSINE - MARGIN, beam)
            query += k
            for at in range(0, len(query), PAIRS_TOGETHER):
                q, o = query[at : at + PAIRS_TOGETHER], other[at : at + PAIRS_TOGETHER]
                near = (np.einsum("nd,nd->n", exact[q], self.exact[o]) >= LEAST_COSINE) & (ids[q] != self.ids[o])
                yield q[near], o[near]


class Forest:
    """Keeps of a stream of links those that connect something new."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def root(self, x: int) -> int:
        while (up := self.above.get(x, x)) != x:
            self.above[x] = x = self.above.get(up, up)
        return x

    def ties(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.above[max(a, b)] = min(a, b)
        return a != b


def near_vector_components(vectors: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each (vec_id, embedding) row.

    Vectors link at a cosine of LEAST_COSINE or more in double precision.  Equal vectors are
    one vector that counts several times, so however many there are, they don't crowd others
    out.  Every vector is searched for in the graph of every shard.  ``n_links`` counts the other vectors found
    for it, ``component_id`` is the smallest vec_id that links lead to, and ``kept`` tells
    the one of each component to keep.  Vectors of different lengths aren't compared.
    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, nor do rows with a null id.  Repeated rows link with each other's ids only once.
    """
    rows = staged(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding")), "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter("vec_id is not null and size(embedding) > 0").filter(finite & F.exists("embedding", lambda x: x != 0))
    usable = usable.dropDuplicates(["vec_id"]).withColumn("length", F.size("embedding")).withColumn("hash", F.xxhash64("embedding"))
    usable = staged(usable, "usable-vectors")
    same = ["hash", "length", "embedding"]
    distinct = staged(usable.groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors")
    linked = None
    for length, count in distinct.groupBy("length").count().collect():
        own = distinct.filter(F.col("length") == length).select(F.col("first_id").alias("vec_id"), "copies", "embedding")
        found = _search(own, max(min(shards, -(-count // 256)), -(-count * length * 8 // SHARD_BYTES)))
        linked = found if linked is None else linked.union(found)
    if linked is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    linked = staged(linked.withColumnRenamed("vec_id", "first_id"), "vector-links")
    components = connected_components(linked.select(F.col("first_id").alias("a"), F.explode("ties").alias("b"))).withColumnRenamed("node", "first_id")
    of_distinct = linked.select("first_id", "n_links").join(components, "first_id", "left")
    members = usable.join(distinct, same).select("vec_id", "first_id", "copies")
    out = rows.select("vec_id").join(members.join(of_distinct, "first_id"), "vec_id", "left")
    component = F.coalesce("component_id", "first_id", "vec_id")
    n_links = F.coalesce(F.col("n_links") + F.col("copies") - 1, F.lit(0))
    return out.select("vec_id", n_links.alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def _search(vectors: DataFrame, shards: int) -> DataFrame:
    """(vec_id, n_links, ties) of distinct vectors: the rows linked to each, and those links that connect something new in its task."""
    placed = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    spark = vectors.sparkSession
    paths = [r["path"] for r in write_graphs(placed.select("vec_id", "copies", "embedding", "shard"), shared_folder(spark, "graphs")).collect()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))]))
        if not len(table):
            return
        ids, exact = table["vec_id"].to_numpy(), _matrix(table["embedding"].combine_chunks())
        counts, ties, forest, beam = np.zeros(len(ids), np.int64), [[] for _ in ids], Forest(), FIRST_BEAM
        for path in paths:
            shard = Shard.read(path)
            wide = shard.widened(ids, exact.astype(np.float32), beam)
            beam = wide if wide < len(shard.graph.vectors) else beam
            for query, other in shard.linked(ids, exact, wide):
                np.add.at(counts, query, shard.copies[other])
                for at, a, b in zip(query.tolist(), ids[query].tolist(), shard.ids[other].tolist()):
                    if forest.ties(a, b):
                        ties[at].append(b)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts), pa.array(ties, pa.list_(pa.int64()))], ["vec_id", "n_links", "ties"])

    tasks = max(2 * shards, spark.sparkContext.defaultParallelism)
    return vectors.select("vec_id", "embedding").repartition(tasks, "vec_id").mapInArrow(search, "vec_id long, n_links long, ties array<long>")


def near_vectors_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors among the embeddings in ``folder``."""
    return near_vector_components(spark.read.parquet(table_path(folder, "embeddings")))
