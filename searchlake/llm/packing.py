"""Pack tokenised documents into sequences of fixed length with bounded memory.

Each task keeps a fixed number of open windows. A document goes into the
fullest window that still has room for it. If none has, the fullest window is
topped up with the document's head and closed. What is open when a partition
ends is merged with the leftovers of neighbouring partitions.

Documents are cut only where they exceed a window or top one up, so most stay
whole, and padding is left only in gaps too short to be worth a piece.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.llm.text_arrays import blocks
from searchlake.llm.tokens import word_encoder
from searchlake.session import new_work_dir

WINDOW = 4096
OPEN_WINDOWS = 64
LEAST_PIECE = 16
END_OF_TEXT = 2
# Partitions whose leftovers one task merges: at most 16 x 64 windows.
MERGED_PARTITIONS = 16
MERGED_IDS = 1 << 60

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@dataclass
class Piece:
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, low: int, high: int) -> Piece:
        return Piece(self.doc_id, self.start + low, self.ids[low:high], self.doc_tokens)


@dataclass
class Packer:
    """Open windows of one task; closed windows leave through ``closed`` as lists of pieces."""

    window: int = WINDOW
    open_windows: int = OPEN_WINDOWS
    least_piece: int = LEAST_PIECE
    closed: list[list[Piece]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.held: list[list[Piece]] = [[] for _ in range(self.open_windows)]
        self.room = np.full(self.open_windows, self.window)

    def _put(self, at: int, piece: Piece) -> None:
        self.held[at].append(Piece(piece.doc_id, piece.start, piece.ids.copy(), piece.doc_tokens))
        self.room[at] -= len(piece.ids)
        if not self.room[at]:
            self._close(at)

    def _close(self, at: int) -> None:
        self.closed.append(self.held[at])
        self.held[at], self.room[at] = [], self.window

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.window:
            self.closed.append([piece.cut(0, self.window)])
            piece = piece.cut(self.window, len(piece.ids))
        while len(piece.ids):
            best = int(np.where(self.room >= len(piece.ids), self.room, self.window + 1).argmin())
            if self.room[best] >= len(piece.ids):
                return self._put(best, piece)
            fullest = int(self.room.argmin())
            gap = int(self.room[fullest])
            if gap < self.least_piece:
                self._close(fullest)
                continue
            self._put(fullest, piece.cut(0, gap))
            piece = piece.cut(gap, len(piece.ids))


def merged(pieces: Iterator[Piece], window: int) -> Iterator[list[Piece]]:
    """Pour leftovers into full windows; the last one is cut to lengths that are powers of two and need no padding."""
    held: list[Piece] = []
    room = window
    for piece in pieces:
        while len(piece.ids) >= room:
            yield [*held, piece.cut(0, room)]
            piece, held, room = piece.cut(room, len(piece.ids)), [], window
        if len(piece.ids):
            held.append(piece)
            room -= len(piece.ids)
    if room < window:
        rest = window - room
        yield from merged(iter(held), 1 << (rest.bit_length() - 1))


def _batch(windows: list[tuple[int, list[Piece]]], with_ids: bool) -> pa.RecordBatch:
    rows = []
    for sequence, pieces in windows:
        offset = 0
        for p in pieces:
            raw = p.ids.tobytes()
            rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(raw), p.doc_tokens, sequence, offset, raw if with_ids else None))
            offset += len(p.ids)
    columns = list(zip(*rows)) or [[]] * 8
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    types = [pa.int64()] * 7 + [pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW, open_windows: int = OPEN_WINDOWS, with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document in a sequence, from (doc_id, text) rows.

    ``vocabulary`` is a ``tokenizers`` file; every document ends with the id 2, so a null
    or empty text has this one id. ``start`` counts the document's ids before the piece,
    ``offset`` those of the sequence. With ``with_ids``, ``ids`` holds the piece's ids as
    little-endian 32-bit integers. The pieces are written to the session's checkpoint
    folder once, so that a lost executor cannot change a packing that is half used.
    """

    def run(batches):
        encoder, packer = word_encoder(vocabulary), Packer(window, open_windows)
        first, count = TaskContext.get().partitionId() << 32, 0
        for block in blocks(batches):
            ids, offsets = encoder.encode(block.rows.column("text").to_pylist())
            for doc_id, low, high in zip(block.rows.column("doc_id").to_pylist(), offsets, offsets[1:]):
                own = np.append(ids[low:high], np.uint32(END_OF_TEXT))
                packer.add(Piece(doc_id, 0, own, len(own)))
            yield _batch([(first + count + i, pieces) for i, pieces in enumerate(packer.closed)], with_ids).append_column("open", pa.array([False] * sum(map(len, packer.closed)), pa.bool_()))
            count += len(packer.closed)
            packer.closed = []
        encoder.shrink()
        left = [(first + count + i, pieces) for i, pieces in enumerate(filter(None, packer.held))]
        yield _batch(left, True).append_column("open", pa.array([True] * sum(len(p) for _, p in left), pa.bool_()))

    def merge(key, table):
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        rows = (Piece(r["doc_id"], r["start"], np.frombuffer(r["ids"], np.uint32), r["doc_tokens"]) for r in table.to_pylist())
        first = MERGED_IDS + (key[0].as_py() << 32)
        done = _batch([(first + i, pieces) for i, pieces in enumerate(merged(rows, window))], with_ids)
        return pa.Table.from_batches([done])

    spark, schema = docs.sparkSession, f"{PIECES}, ids binary"
    folder = new_work_dir(spark, "packing")
    docs.select("doc_id", "text").mapInArrow(run, f"{schema}, open boolean").write.parquet(folder)
    packed = spark.read.parquet(folder)
    group = F.shiftright("sequence_id", 32) / MERGED_PARTITIONS
    rest = packed.where("open").drop("open").withColumn("neighbours", F.floor(group)).groupBy("neighbours").applyInArrow(merge, schema)
    result = packed.where("not open").drop("open").unionByName(rest)
    return result if with_ids else result.drop("ids")
