"""Shuffle a corpus larger than memory into shards, in two passes.

The first pass scatters records over buckets that fit into a task's memory, by
seeded hashes of their key. The second shuffles each bucket as a whole
(Fisher-Yates) and writes it. A shard is a row of buckets, so its records stand
in a random order that the seed alone decides.

Which shard a record goes to depends on its key and the number of shards only.
With one more shard, records move into the new shard and nowhere else.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SHARDS = 40
BUCKET_BYTES = 32 << 20
RECORD_OVERHEAD = 16


def record_size() -> Column:
    """Bytes that a record takes: its UTF-8 text and a fixed share for the rest."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def shard_of(key: str, shards: int, seed: int = 0) -> Column:
    """The shard whose draw for this key is the highest; draws do not depend on how many shards there are."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), F.col(key)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def write_shards(
    docs: DataFrame, folder: str, shards: int = SHARDS, key: str = "doc_id", seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write all records below ``folder`` as ``shard=S/bucket=B`` Parquet files and return them read back.

    ``position`` is a record's place in its bucket. Buckets of a shard follow each other by
    number. Null and repeated keys are records like any others; columns named ``shard``,
    ``bucket`` or ``position`` are replaced.
    """
    docs = docs.drop("shard", "bucket", "position")
    total = docs.agg(F.sum(record_size())).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    scattered = docs.withColumn("shard", shard_of(key, shards, seed)).withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), F.col(key), "text"), F.lit(buckets)).cast("int")
    )

    def shuffle(group, table):
        shard, bucket = (k.as_py() for k in group)
        table = table.sort_by([(key, "ascending"), ("text", "ascending")])
        order = np.random.default_rng([seed, shard, bucket]).permutation(len(table))
        return table.take(pa.array(order)).append_column("position", pa.array(np.arange(len(table))))

    schema = StructType(scattered.schema.fields + [StructField("position", LongType())])
    shuffled = scattered.groupBy("shard", "bucket").applyInArrow(shuffle, schema)
    shuffled.sortWithinPartitions("shard", "bucket", "position").write.partitionBy("shard", "bucket").parquet(folder)
    return docs.sparkSession.read.schema(schema).parquet(folder)


def shard_slots(written: DataFrame, shards: int = SHARDS, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Where each written record stands: its shard, its slot there, and its shard if there were one more.

    ``text_crc32`` is taken from the text as read back from the shard.
    """
    sizes = {(r.shard, r.bucket): r["count"] for r in written.groupBy("shard", "bucket").count().collect()}
    first, before = [], 0
    for shard, bucket in sorted(sizes):
        before = 0 if not first or first[-1][0] != shard else before
        first.append((shard, bucket, before))
        before += sizes[shard, bucket]
    firsts = written.sparkSession.createDataFrame(first, "shard int, bucket int, first long")
    # One row for each bucket: some megabytes for 100 TB.
    return written.join(F.broadcast(firsts), ["shard", "bucket"]).select(
        key,
        record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        (F.col("first") + F.col("position")).alias("slot"),
        shard_of(key, shards + 1, seed).alias("grown_shard"),
    )
