"""Hierarchical packing of documents into training sequences of several lengths."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.tokens import default_vocabulary, encoded_documents
from ordersmith.sources.tables import table_path

# Context sizes, each twice the one before, so that a full window of any size needs no padding.
TIERS = (256, 512, 1024, 2048)
# Tokens of one training step: all windows of a step have one size.
STEP_TOKENS = 32 * 2048
# Steps whose windows are dealt out together, to even out their attention cost.
STEPS_TOGETHER = 8

PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
     ("sequence_id", pa.int64()), ("offset", pa.int64()), ("tier", pa.int32()), ("step_id", pa.int64()), ("ids", pa.binary())]
)
PIECES_DDL = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, tier int, step_id long, ids binary"
)


@dataclass
class Piece:
    """Part of a document: ``length`` tokens from ``start`` on."""

    doc_id: int | None
    ids: bytes
    start: int
    length: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """The first ``length`` tokens, and the rest."""
        return Piece(self.doc_id, self.ids, self.start, length), Piece(self.doc_id, self.ids, self.start + length, self.length - length)


@dataclass
class Packer:
    """Packs a stream of documents.  Between documents at most a few pieces wait in each tier."""

    first_id: int
    tiers: tuple[int, ...] = TIERS
    with_ids: bool = False
    waiting: dict[int, list[Piece]] = field(init=False)
    closed: dict[int, list[list[Piece]]] = field(init=False)
    sequences: int = 0
    steps: int = 0

    def __post_init__(self):
        self.waiting = {t: [] for t in self.tiers}
        self.closed = {t: [] for t in self.tiers}

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Cut full windows of the longest tier off a document and route the rest by its length."""
        piece, longest = Piece(doc_id, ids, 0, len(ids) // 4), self.tiers[-1]
        while piece.length > longest:
            window, piece = piece.cut(longest)
            self.closed[longest].append([window])
        self.route(piece)

    def route(self, piece: Piece) -> None:
        if piece.length:
            self.waiting[next(t for t in self.tiers if piece.length <= t)].append(piece)

    def close_windows(self) -> None:
        """Fill a window around each waiting piece, longest tier first, as long as there is enough to fill it."""
        for tier in reversed(self.tiers):
            while self.waiting[tier]:
                window = [self.waiting[tier].pop()]
                gap = tier - window[0].length
                if gap > sum(p.length for t in self.tiers if t <= tier for p in self.waiting[t]):
                    self.waiting[tier].append(window[0])
                    break
                while gap:
                    piece = self.filler(tier, gap)
                    gap -= piece.length
                    window.append(piece)
                self.closed[tier].append(window)

    def filler(self, tier: int, gap: int) -> Piece:
        """A piece for a gap: the longest waiting one of the tiers that fit in, else one cut to size."""
        for t in reversed(self.tiers):
            if t <= gap and self.waiting[t]:
                return self.waiting[t].pop()
        piece = next(self.waiting[t] for t in self.tiers if t <= tier and self.waiting[t]).pop()
        piece, rest = piece.cut(min(gap, piece.length))
        self.route(rest)
        return piece

    def last_windows(self) -> None:
        """Put what is left one after another into windows of the longest tier; the last may stay short."""
        window, gap, longest = [], self.tiers[-1], self.tiers[-1]
        for piece in [p for t in reversed(self.tiers) for p in self.waiting[t]]:
            while piece.length:
                part, piece = piece.cut(min(gap, piece.length))
                window.append(part)
                gap -= part.length
                if not gap:
                    self.closed[longest].append(window)
                    window, gap = [], longest
        if window:
            self.closed[longest].append(window)

    def rows(self, last: bool = False) -> Iterator[dict]:
        """The pieces of closed windows, in steps of one tier with similar attention cost.

        Windows are sorted by cost and dealt to the steps forth and back.
        """
        for tier, windows in self.closed.items():
            together = STEPS_TOGETHER * STEP_TOKENS // tier
            while len(windows) >= together or last and windows:
                dealt = sorted(windows[:together], key=lambda w: -sum(p.length**2 for p in w))
                del windows[:together]
                steps = -(-len(dealt) * tier // STEP_TOKENS)
                for k, window in enumerate(dealt):
                    lap, at = divmod(k, steps)
                    step = self.first_id + self.steps + (at if lap % 2 == 0 else steps - 1 - at)
                    yield from self.window_rows(tier, window, step)
                self.steps += steps

    def window_rows(self, tier: int, window: list[Piece], step: int) -> Iterator[dict]:
        offset = 0
        for p in window:
            ids = memoryview(p.ids)[4 * p.start : 4 * (p.start + p.length)]
            yield {
                "doc_id": p.doc_id, "start": p.start, "length": p.length, "ids_crc32": zlib.crc32(ids), "doc_tokens": len(p.ids) // 4,
                "sequence_id": self.first_id + self.sequences, "offset": offset, "tier": tier, "step_id": step, "ids": bytes(ids) if self.with_ids else None,
            }
            offset += p.length
        self.sequences += 1


def pack_documents(docs: DataFrame, vocabulary: str | None = None, with_ids: bool = True) -> DataFrame:
    """Pack (doc_id, text) rows into windows of TIERS tokens; one row for each piece of a document.

    Each task packs the documents it reads, so nothing is shuffled and only its last window
    can need padding.  A document's token ids end with the end id; each lies in exactly one
    piece.  ``ids`` holds a piece's ids as little-endian unsigned 32-bit integers.
    A null or empty text is a document of the end id alone.  Null ids and repeated rows are
    packed like any other row; an empty table gives no pieces.
    """
    path = vocabulary or default_vocabulary()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 32, with_ids=with_ids)
        for batch in batches:
            rows = []
            for k, (doc_id, ids) in enumerate(encoded_documents(batch[0], batch[1], path), 1):
                packer.add(doc_id, ids)
                if k % 100 == 0:
                    packer.close_windows()
                    rows += packer.rows()
                    if len(rows) >= 2000:
                        yield pa.RecordBatch.from_pylist(rows, PIECES)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, PIECES)
        packer.close_windows()
        packer.last_windows()
        yield pa.RecordBatch.from_pylist(list(packer.rows(last=True)), PIECES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES_DDL)


def packed_sequences_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the documents in ``folder`` lies in the packed sequences."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")), with_ids=False).drop("ids")


def in_written_order(docs: DataFrame) -> DataFrame:
    """Rows read from Parquet files, in the order in which Spark wrote them.

    A scan takes files by size and puts several in one task.  Names have the number of the
    task that wrote the file, and of the file among those of the task.
    """
    name = F.col("_metadata.file_name")
    numbers = [F.regexp_extract(name, pattern, 1).try_cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    order = {"_part": numbers[0], "_file": numbers[1], "_name": name, "_row": F.col("_metadata.row_index")}
    rows = docs.select("*", *[c.alias(k) for k, c in order.items()])
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).drop(*order)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The packed sequences of ``docs`` with their token ids, numbered in the order in which the documents were written."""
    return pack_documents(in_written_order(docs.select("doc_id", "text")))
