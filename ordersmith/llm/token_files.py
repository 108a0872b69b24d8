"""Token ids in Arrow files of equal-length rows that open without being read or copied."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.llm.staging import shared_folder, staged
from ordersmith.llm.tokens import default_vocabulary, encoded_documents, encoder
from ordersmith.sources.tables import table_path

ROW_TOKENS = 2048
ROWS_TOGETHER = 256
INDEX = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


def file_schema(kind: pa.DataType) -> pa.Schema:
    """ids: ROW_TOKENS token ids; ends: whether a document ends at each; used: how many are no padding."""
    return pa.schema([("ids", pa.list_(kind, ROW_TOKENS)), ("ends", pa.list_(pa.bool_(), ROW_TOKENS)), ("used", pa.int32())])


def _located(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path if ":" in path.split("/")[0] else f"file://{path}")


class TokenFile:
    """Random access to the rows of one file.  Local files are mapped, so ids are views of the file itself."""

    def __init__(self, path: str):
        store, inner = _located(path)
        source = pa.memory_map(inner) if isinstance(store, pa.fs.LocalFileSystem) else store.open_input_file(inner)
        self.batches = pa.ipc.open_file(source)

    def row(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and document ends of row ``k``, without padding."""
        batch, at = self.batches.get_batch(k // ROWS_TOGETHER), k % ROWS_TOGETHER
        used = batch["used"][at].as_py()
        ids, ends = (batch[c].slice(at, 1).flatten().slice(0, used) for c in ("ids", "ends"))
        return ids.to_numpy(), ends.to_numpy(zero_copy_only=False)

    def chunks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and document ends of all rows, one batch after another."""
        for k in range(self.batches.num_record_batches):
            batch = self.batches.get_batch(k)
            used = int(batch["used"].to_numpy().sum())
            yield batch["ids"].flatten().to_numpy()[:used], batch["ends"].flatten().slice(0, used).to_numpy(zero_copy_only=False)


class _Writer:
    """Collects documents and writes full batches of rows; padding occurs at the end of the file only."""

    def __init__(self, sink, kind: np.dtype):
        self.kind, self.schema = kind, file_schema(pa.from_numpy_dtype(kind))
        self.file = pa.ipc.new_file(sink, self.schema)
        self.parts: list[np.ndarray] = []
        self.lengths: list[int] = []
        self.held = 0

    def add(self, ids: bytes) -> None:
        self.parts.append(np.frombuffer(ids, "<u4").astype(self.kind))
        self.held += len(self.parts[-1])
        self.lengths.append(self.held)
        if self.held >= ROW_TOKENS * ROWS_TOGETHER:
            self.flush()

    def flush(self, last: bool = False) -> None:
        ids, size = np.concatenate([*self.parts, np.empty(0, self.kind)]), ROW_TOKENS * ROWS_TOGETHER
        ends = np.zeros(len(ids), bool)
        ends[np.array([x for x in self.lengths if x > 0], np.int64) - 1] = True
        while len(ids) >= size or last and len(ids):
            self.write(ids[:size], ends[:size])
            ids, ends = ids[size:], ends[size:]
        self.parts, self.held = [ids.copy()], len(ids)
        self.lengths = (np.flatnonzero(ends) + 1).tolist()

    def write(self, ids: np.ndarray, ends: np.ndarray) -> None:
        rows = -(-len(ids) // ROW_TOKENS)
        used = np.full(rows, ROW_TOKENS, np.int32)
        used[-1] = len(ids) - ROW_TOKENS * (rows - 1)
        padding = (0, rows * ROW_TOKENS - len(ids))
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(np.pad(x, padding)), ROW_TOKENS) for x in (ids, ends)]
        self.file.write_batch(pa.RecordBatch.from_arrays([*columns, pa.array(used)], schema=self.schema))

    def close(self) -> None:
        self.flush(last=True)
        self.file.close()


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write the token ids of (doc_id, text) rows to ``folder``; returns (part, path, n_tokens) of its files.

    Documents lie in ascending order of doc_id, a null one first, within and across files.
    Each file comes with an index of its documents.  A task writes under a name of its own
    and renames the finished files, so one that is lost leaves no half file.  A null or
    empty text is a document of the end id alone; repeated rows are written each.
    """
    path = vocabulary or default_vocabulary()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, inner = _located(folder)
        store.create_dir(inner, recursive=True)
        target, own = f"{inner}/part-{part:06d}.arrow", f"{inner}/.writing-{part:06d}-{uuid.uuid4().hex[:8]}"
        kind = np.dtype("uint16" if encoder(path).largest_id < 2**16 else "uint32")
        total, seen = 0, False
        with store.open_output_stream(own) as sink, store.open_output_stream(f"{own}.index") as index_sink:
            writer, index = _Writer(sink, kind), pa.ipc.new_file(index_sink, INDEX)
            for batch in batches:
                lengths = []
                for _, ids in encoded_documents(batch[0], batch[1], path):
                    writer.add(ids)
                    lengths.append(len(ids) // 4)
                index.write_batch(pa.RecordBatch.from_arrays([batch[0], pa.array(lengths, pa.int64())], schema=INDEX))
                total, seen = total + sum(lengths), seen or bool(lengths)
            writer.close(), index.close()
        if not seen:
            store.delete_file(own), store.delete_file(f"{own}.index")
            return
        store.move(f"{own}.index", f"{target}.index"), store.move(own, target)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/part-{part:06d}.arrow"], "n_tokens": [total]})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return staged(rows.mapInArrow(write, "part long, path string, n_tokens long"), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in files that ``write_token_files`` lists.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of
    its ids as little-endian unsigned 32-bit integers.  All of it comes from the files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                store, inner = _located(f"{path}.index")
                with store.open_input_file(inner) as source:
                    ids = pa.ipc.open_file(source).read_all()["doc_id"].combine_chunks()
                sums, sizes, crc, size = [], [], 0, 0
                for tokens, ends in TokenFile(path).chunks():
                    raw, at = memoryview(tokens.astype("<u4")).cast("B"), 0
                    for end in (np.flatnonzero(ends) + 1).tolist():
                        sums.append(zlib.crc32(raw[4 * at : 4 * end], crc))
                        sizes.append(size + end - at)
                        at, crc, size = end, 0, 0
                    crc, size = zlib.crc32(raw[4 * at :], crc), size + len(tokens) - at
                starts = start + np.concatenate([[0], np.cumsum(sizes)])[:-1].astype(np.int64)
                columns = [ids, pa.array(starts), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents in ``folder`` to token files and say what the files hold of each."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return read_token_files(write_token_files(docs, shared_folder(spark, "token-files")))
