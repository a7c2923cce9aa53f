"""Remove lines that many documents share, and keep the record of them up to date as documents come and go.

A store counts in how many documents each line occurs. The counts are exact, so a
document that is taken out again leaves the store as it was. They lie in shards by
line, and every shard has a cuckoo filter of its common lines, to which lines are
added, and from which they are taken, as they become common or cease to be. With
the filter go the few other lines of the store that it takes for common ones by
mistake. Both together tell for each line of the store whether it is common, and
are small enough to be sent to where the documents are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.llm import cuckoo
from searchlake.llm.components import stored
from searchlake.llm.text_arrays import IS_SPACE, Block, blocks, joined_segments, segment_hashes
from searchlake.session import new_work_dir

MIN_DOCUMENTS = 10
LINES_PER_SHARD = 1 << 20
# Filters sent out at once; larger ones are applied part by part.
FILTER_BYTES = 64 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every line; an empty text is one empty line."""
    breaks = np.flatnonzero(block.data == 0x0A)
    rows = np.concatenate([np.arange(len(block.starts)), np.searchsorted(block.ends, breaks, side="right")])
    starts = np.concatenate([block.starts, breaks + 1])
    order = np.lexsort((starts, rows))
    starts, rows = starts[order], rows[order]
    ends = block.ends[rows].copy()
    same = np.flatnonzero(rows[1:] == rows[:-1])
    ends[same] = starts[same + 1] - 1
    return starts, ends, rows


def line_keys(block: Block, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each line without surrounding white space and with A-Z in lower case, and whether anything is left."""
    visible = np.append(np.flatnonzero(~IS_SPACE[block.data]), len(block.data))
    first = np.minimum(visible[np.searchsorted(visible, starts)], ends)
    last = np.maximum(visible[np.searchsorted(visible, ends) - 1] + 1, first)
    last = np.where(first < ends, last, first)
    return segment_hashes(_LOWER[block.data], first, last), last > first


def _documents_per_line(batches):
    """How many texts of each block hold a line."""
    for block in blocks(batches):
        starts, ends, rows = lines(block)
        keys, filled = line_keys(block, starts, ends)
        keys, rows = keys[filled], rows[filled]
        order = np.lexsort((rows, keys))
        keys, rows = keys[order], rows[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
        keys, counts = np.unique(keys[new], return_counts=True)
        yield pa.record_batch({"line": keys.view(np.int64), "documents": counts})


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys >> np.uint64(32)).astype(np.int64) & (shards - 1)


@dataclass
class LineStore:
    """The lines of some documents, as stored in ``folder``.

    ``counts`` holds a line's hash, in how many ``documents`` it occurs, and in how many it
    did ``before`` the last change. ``filters`` has a row for each shard.
    """

    folder: str
    min_documents: int
    shards: int
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> LineStore:
        about = spark.read.parquet(f"{folder}/about").first()
        return cls(folder, about.min_documents, about.shards, spark.read.parquet(f"{folder}/counts"), spark.read.parquet(f"{folder}/filters"))

    def with_documents(self, docs: DataFrame) -> LineStore:
        """The store after adding documents."""
        return _changed(self, docs, 1, self.min_documents)

    def without_documents(self, docs: DataFrame) -> LineStore:
        """The store after taking out documents that had been added, as if they had never been."""
        return _changed(self, docs, -1, self.min_documents)


def line_store(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> LineStore:
    """A new store of the lines of ``docs``. A line is common if at least ``min_documents`` rows hold it."""
    return _changed(None, docs, 1, min_documents)


def _changed(store: LineStore | None, docs: DataFrame, sign: int, min_documents: int) -> LineStore:
    spark = docs.sparkSession
    folder = new_work_dir(spark, "line-store")
    changes = docs.select("text").mapInArrow(_documents_per_line, "line long, documents long").select(
        "line", F.lit(0).cast("long").alias("before"), (sign * F.col("documents")).alias("change")
    )
    if store:
        changes = changes.union(store.counts.where("documents > 0").select("line", F.col("documents").alias("before"), F.lit(0).cast("long")))
    counts = changes.groupBy("line").agg(F.sum("before").alias("before"), F.sum("change").alias("change")).select(
        "line", "before", F.when(F.expr("before + change >= 0"), F.expr("before + change")).otherwise(
            F.raise_error(F.lit("documents to take out were never added")).cast("long")).alias("documents")
    )
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    shards = 1 << max(0, math.ceil(math.log2(max(1, counts.count() / LINES_PER_SHARD))))
    kept = store.filters if store and store.shards == shards else spark.createDataFrame([], "shard long, table binary, mistaken binary")
    by_shard = counts.withColumn("shard", F.shiftrightunsigned("line", 32).bitwiseAND(F.lit(shards - 1))).groupBy("shard")
    by_shard.cogroup(kept.groupBy("shard")).applyInArrow(_updated_filter(min_documents), "shard long, table binary, mistaken binary").write.parquet(f"{folder}/filters")
    spark.createDataFrame([(min_documents, shards)], "min_documents int, shards int").write.parquet(f"{folder}/about")
    return LineStore.read(spark, folder)


def _updated_filter(min_documents: int):
    """Bring one shard's filter up to date, or build it if there is none or it has become too small."""

    def update(key, counts: pa.Table, kept: pa.Table) -> pa.Table:
        line = counts["line"].to_numpy().view(np.uint64)
        common, was_common = (counts[c].to_numpy() >= min_documents for c in ("documents", "before"))
        fits = False
        if len(kept):
            table = np.frombuffer(kept["table"][0].as_py(), np.uint16).reshape(-1, cuckoo.SLOTS).copy()
            cuckoo.remove(table, line[was_common & ~common])
            fits = cuckoo.insert(table, line[common & ~was_common])
        size = int(common.sum())
        while not fits:
            table = cuckoo.empty_table(size)
            fits = cuckoo.insert(table, line[common])
            size = 2 * size + 1
        mistaken = line[~common & (counts["documents"].to_numpy() > 0) & cuckoo.holds(table, line)]
        shard = key[0].as_py() if len(counts) else kept["shard"][0].as_py()
        return pa.table({"shard": [shard], "table": [table.tobytes()], "mistaken": [mistaken.tobytes()]})

    return update


def drop_common_lines(docs: DataFrame, store: LineStore, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``docs`` without the common lines in ``text``, with ``n_lines`` before and ``n_dropped``.

    The documents must be in the store; of lines that are not, about one in ten thousand is
    taken for a common one. Lines without anything visible always stay. A null text becomes an
    empty one, which has one line. Columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    docs = docs.withColumns({
        "text": F.coalesce("text", F.lit("")), "n_dropped": F.lit(0).cast("long"),
        "n_lines": F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long"),
    })
    size = store.filters.agg(F.sum(F.expr("length(table) + length(mistaken)"))).first()[0] or 0
    parts = math.ceil(size / filter_bytes)
    for part in range(parts):
        found = store.filters.where(F.col("shard") % parts == part).toArrow()
        docs = _without_lines_of(docs, found, store.shards)
        if part < parts - 1:
            docs = stored(docs, "lines-dropped")
    return docs


def _without_lines_of(docs: DataFrame, filters: pa.Table, shards: int) -> DataFrame:
    tables = [np.frombuffer(t.as_py(), np.uint16).reshape(-1, cuckoo.SLOTS) for t in filters["table"]]
    sizes = np.array([len(t) for t in tables], np.int64)
    first, mask = np.full(shards, -1), np.zeros(shards, np.uint64)
    number = filters["shard"].to_numpy()
    first[number], mask[number] = np.cumsum(sizes) - sizes, sizes - 1
    mistaken = np.sort(np.frombuffer(b"".join(m.as_py() for m in filters["mistaken"]), np.uint64))
    empty = np.zeros((1, cuckoo.SLOTS), np.uint16)
    shared = docs.sparkSession.sparkContext.broadcast((np.concatenate([*tables, empty]), first, mask, mistaken))

    def run(batches):
        table, first, mask, mistaken = shared.value
        for block in blocks(batches):
            starts, ends, rows = lines(block)
            keys, filled = line_keys(block, starts, ends)
            shard = _shard(keys, shards)
            common = filled & (first[shard] >= 0) & cuckoo.holds(table, keys, first[shard], mask[shard])
            at = np.flatnonzero(common)
            common[at] = ~np.isin(keys[at], mistaken)
            dropped = np.bincount(rows[common], minlength=len(block.starts))
            columns = dict(zip(block.rows.schema.names, block.rows.columns))
            columns["text"] = joined_segments(block, starts[~common], ends[~common], rows[~common], "\n")
            columns["n_dropped"] = pa.array(columns["n_dropped"].to_numpy() + dropped)
            yield pa.record_batch(columns)

    return docs.mapInArrow(run, docs.schema)


def common_line_report(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per document how many lines it has, how many of them are common, and a digest of the rest."""
    docs = docs.select("doc_id", "text")
    kept = drop_common_lines(docs, line_store(docs, min_documents))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
