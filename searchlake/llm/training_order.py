"""Write token sequences in training order, as binary shards that can be read from any point.

A keyed permutation gives every sequence a slot among all of them. It is a
Feistel network, which maps numbers of a fixed number of bits one to one; a
result beyond the last slot is mapped again until it falls within. Nothing has
to be sorted or stored to know the order, and slot ``s`` always starts at byte
``(s % slots_per_shard) * stride`` of shard ``s // slots_per_shard``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.llm.components import stored
from searchlake.llm.packing import END_OF_TEXT
from searchlake.llm.text_arrays import blocks, mix
from searchlake.llm.tokens import word_encoder

SEQUENCE = 2048
SLOTS_PER_SHARD = 4096
ROUNDS = 4
TOKEN = np.dtype("<u2")


def permuted(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """Slots of the given indexes under the keyed permutation of ``range(count)``."""
    half = max(1, -(-max(count - 1, 1).bit_length() // 2))
    mask = np.uint64((1 << half) - 1)
    slots = np.asarray(index).astype(np.uint64)
    outside = np.ones(len(slots), bool)
    while outside.any():
        left, right = slots[outside] >> np.uint64(half), slots[outside] & mask
        for turn in range(ROUNDS):
            drawn = mix(right + np.uint64((key * ROUNDS + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
            left, right = right, left ^ (drawn & mask)
        slots[outside] = left << np.uint64(half) | right
        outside = slots >= count
    return slots.astype(np.int64)


def sequences(docs: DataFrame, vocabulary: str, length: int = SEQUENCE) -> DataFrame:
    """Whole texts as token ids, end to end, cut every ``length`` ids; ids are compressed 16-bit integers.

    Each text ends with the id 2. Only the last sequence of a partition can be shorter.
    Null and empty texts have no other id. Ids take 16 bits; an id that needs more is an error.
    """

    def run(batches):
        encoder, part = word_encoder(vocabulary), TaskContext.get().partitionId()
        rest, count = np.zeros(0, TOKEN), 0

        def cut(ids: np.ndarray) -> pa.RecordBatch:
            pieces = [ids[i:i + length] for i in range(0, len(ids), length)]
            packed = [pa.compress(p.tobytes(), "zstd", asbytes=True) for p in pieces]
            return pa.record_batch({
                "part": np.full(len(pieces), part), "place": np.arange(count, count + len(pieces)),
                "n_tokens": np.array([len(p) for p in pieces], np.int64), "ids": pa.array(packed, pa.binary()),
            })

        for block in blocks(batches):
            ids, offsets = encoder.encode(block.rows.column("text").to_pylist())
            if ids.max(initial=0) > np.iinfo(TOKEN).max:
                raise ValueError(f"the vocabulary {vocabulary} has ids that need more than 16 bits")
            ids = np.concatenate([rest, np.insert(ids, offsets[1:], END_OF_TEXT).astype(TOKEN)])
            whole = len(ids) - len(ids) % length
            yield cut(ids[:whole])
            count, rest = count + whole // length, ids[whole:]
        encoder.shrink()
        yield cut(rest)

    return docs.select("text").mapInArrow(run, "part long, place long, n_tokens long, ids binary")


def write_training_order(
    docs: DataFrame, vocabulary: str, folder: str, key: int = 1, length: int = SEQUENCE, slots_per_shard: int = SLOTS_PER_SHARD
) -> DataFrame:
    """Write all texts as shuffled token sequences below ``folder`` and list them by slot.

    Shards are named ``00000000.bin`` and so on. A sequence takes ``2 * length`` bytes; a
    shorter one is filled up with the id 2. ``folder`` must be reachable from all executors by
    a path or address that Arrow can open. Files appear under their names only when complete,
    so tasks can be run again.
    """
    spark = docs.sparkSession
    held = stored(sequences(docs, vocabulary, length), "sequences")
    sizes = held.groupBy("part").count().orderBy("part").collect()  # one row a partition
    total = sum(r["count"] for r in sizes)
    firsts = np.cumsum([0, *(r["count"] for r in sizes)])
    offsets = spark.createDataFrame([(r.part, int(first)) for r, first in zip(sizes, firsts)], "part long, first long")

    @F.arrow_udf("long")
    def slot(index: pa.Array) -> pa.Array:
        return pa.array(permuted(index.to_numpy(), total, key))

    def write(batches: Iterator[pa.RecordBatch]):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        attempt, shard, out = TaskContext.get().taskAttemptId(), None, None

        def finish() -> None:
            if out:
                out.close()
                store.move(f"{root}/_{shard:08d}.{attempt}", f"{root}/{shard:08d}.bin")

        for batch in batches:
            checks = []
            for number, packed, size in zip(*(batch.column(c).to_pylist() for c in ("shard", "ids", "n_tokens"))):
                if number != shard:
                    finish()
                    shard, out = number, store.open_output_stream(f"{root}/_{number:08d}.{attempt}")
                ids = pa.decompress(packed, size * TOKEN.itemsize, "zstd", asbytes=True)
                out.write(ids + np.full(length - size, END_OF_TEXT, TOKEN).tobytes())
                checks.append(zlib.crc32(ids))
            yield pa.record_batch({
                "slot": batch.column("slot"), "shard": batch.column("shard"), "n_tokens": batch.column("n_tokens"),
                "ids_crc32": np.array(checks, np.int64),
            })
        finish()

    placed = held.join(F.broadcast(offsets), "part").withColumn("slot", slot(F.col("first") + F.col("place")))
    placed = placed.select("slot", F.expr(f"slot div {slots_per_shard}").alias("shard"), "n_tokens", "ids")
    shards = max(1, -(-total // slots_per_shard))
    # A partition is the range of slots of one shard; the bounds are known, so none have to be sampled.
    ordered = placed.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("slot")
    return stored(ordered.mapInArrow(write, "slot long, shard long, n_tokens long, ids_crc32 long"), "slots")


def read_slots(folder: str, first: int, count: int, length: int = SEQUENCE, slots_per_shard: int = SLOTS_PER_SHARD) -> np.ndarray:
    """Up to ``count`` sequences from slot ``first`` on, one a row, read without touching earlier ones."""
    store, root = fs.FileSystem.from_uri(folder)
    stride, found = length * TOKEN.itemsize, []
    while count > 0:
        shard, place = divmod(first, slots_per_shard)
        path = f"{root}/{shard:08d}.bin"
        if store.get_file_info(path).type == fs.FileType.NotFound:
            break
        with store.open_input_file(path) as source:
            source.seek(place * stride)
            raw = source.read(min(count, slots_per_shard - place) * stride)
        if not raw:
            break
        found.append(np.frombuffer(raw, TOKEN).reshape(-1, length))
        first, count = first + len(found[-1]), count - len(found[-1])
    return np.concatenate(found) if found else np.zeros((0, length), TOKEN)
