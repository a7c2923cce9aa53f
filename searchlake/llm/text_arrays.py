"""Whole-column text measurements for Arrow batches, without a Python loop over characters or words.

A task sees its texts in blocks of a few megabytes: one array of UTF-8 bytes
with the start and end of every document in it. Segments of the block (words,
lines) are hashed from one running sum, so that hashing costs the same however
the text is cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20210401).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

# ASCII white space; every other byte belongs to a word.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


@dataclass
class Block:
    """Some rows of a batch: their bytes end to end, and where each row's text starts and ends."""

    rows: pa.RecordBatch
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text holds."""
        return sums(marked, self.starts, self.ends)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and its ``len + 1`` offsets; nulls count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def blocks(batches, column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of whole rows with about ``block_bytes`` of text, more only for a longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        number = np.concatenate([[0], np.cumsum(sizes.astype(np.int64))])[:-1] // block_bytes
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(number)) + 1, [batch.num_rows]])
        for low, high in zip(cuts[:-1], cuts[1:]):
            rows = batch.slice(low, high - low)
            data, offsets = utf8_bytes(rows.column(column))
            yield Block(rows, data, offsets[:-1], offsets[1:])


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each range; empty ranges give 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[np.maximum(ends, starts)] - total[starts]


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        length = max(size, BLOCK_BYTES * 5 // 4)
        table = np.full(length, base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if length <= BLOCK_BYTES * 2:
            _powers[base] = table
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each segment, wherever in ``data`` it stands."""
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=running[1:])
    back = _power_table(_BASE_INVERSE, len(data) + 1)
    return mix((running[ends] - running[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def segments(inside: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of marked bytes, cut where a new text starts: their starts, ends and row numbers."""
    size = len(inside)
    if not size:
        none = np.zeros(0, np.int64)
        return none, none, none
    first = np.zeros(size + 1, bool)
    first[block.starts] = True
    begins = inside & (np.concatenate([[True], ~inside[:-1]]) | first[:-1])
    stops = inside & (np.concatenate([~inside[1:], [True]]) | first[1:])
    starts = np.flatnonzero(begins)
    rows = np.searchsorted(block.starts, starts, side="right") - 1
    return starts, np.flatnonzero(stops) + 1, rows


def words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes other than ASCII white space."""
    return segments(~IS_SPACE[block.data], block)


def joined_segments(block: Block, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, separator: str) -> pa.Array:
    """The given segments of each text, joined by a ``separator`` of one byte; at least one byte must lie between two."""
    between = ends[:-1][rows[1:] == rows[:-1]]
    data = block.data.copy()
    data[between] = ord(separator)
    change = np.zeros(len(data) + 1, np.int8)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    inside[between] = True
    offsets = np.concatenate([[0], np.cumsum(block.count(inside))])
    return pa.LargeStringArray.from_buffers(len(block.starts), pa.py_buffer(offsets), pa.py_buffer(data[inside])).cast(pa.string())


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` consecutive words of one text, and the position of its first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = np.zeros(count, np.uint64)
    for i in range(size):
        joined = joined * np.uint64(_BASE) + hashes[i:i + count]
    at = np.flatnonzero(rows[:count] == rows[size - 1:])
    return mix(joined[at]), at


def with_measures(docs: DataFrame, measure: Callable[[Block], dict], added: str) -> DataFrame:
    """Append columns that ``measure`` computes from the ``text`` of each block of rows.

    ``added`` is their DDL schema, in the order of the returned dict. All input columns
    stay, except those that carry the name of an added one.
    """
    fields = StructType.fromDDL(added)
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c not in fields.names])

    def run(batches):
        for block in blocks(batches):
            columns = dict(zip(block.rows.schema.names, block.rows.columns))
            yield pa.record_batch(columns | measure(block))

    return kept.mapInArrow(run, StructType(kept.schema.fields + fields.fields))
