"""Near-duplicate vectors by lattice hashing.

Vectors are projected at random to eight dimensions and decoded to the nearest
point of the E8 lattice, the densest packing there. Vectors at a small angle
often share a cell. Several tables of cells, and a look into the neighbouring
cell of each, catch the rest. Pairs that meet are verified by their cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType, StructField, StructType

from searchlake.llm.components import connected_components, spanning_links, stored, whole_runs
from searchlake.llm.text_arrays import mix

COSINE = 0.9
TABLES = 6
CELLS = 2  # lattice points that make up one key
SCALE = 0.35
SEED = 8
# Vectors of one cell that a task compares at a time; fuller cells are split.
COMPARED = 1024


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates of even sum."""
    near = np.rint(points)
    off = points - near
    worst = np.abs(off).argmax(axis=-1)[..., None]
    odd = near.sum(axis=-1, keepdims=True) % 2 != 0
    step = np.where(np.take_along_axis(off, worst, -1) >= 0, 1.0, -1.0)
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + np.where(odd, step, 0.0), -1)
    return near


def decode_e8(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest E8 lattice point of each row of eight, and the nearest of the other half of the lattice, both doubled."""
    whole, halves = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(-1, keepdims=True) <= ((points - halves) ** 2).sum(-1, keepdims=True)
    return (2 * np.where(closer, whole, halves)).astype(np.int64), (2 * np.where(closer, halves, whole)).astype(np.int64)


def cell_keys(vectors: np.ndarray, tables: int = TABLES, scale: float = SCALE, seed: int = SEED) -> np.ndarray:
    """Keys of each unit vector's own cell and its neighbours in every table: ``1 + CELLS`` a table."""
    # The length is part of the seed, so vectors of different lengths share no key.
    draw = np.random.default_rng([seed, vectors.shape[1]])
    projection = draw.standard_normal((vectors.shape[1], tables * CELLS * 8)) * scale
    points = (vectors @ projection + draw.uniform(0, 2, tables * CELLS * 8)).reshape(len(vectors), tables, CELLS, 8)
    weights = draw.integers(1, 1 << 62, (tables, CELLS, 8), dtype=np.int64)
    own, other = ((p * weights).sum(-1).view(np.uint64) for p in decode_e8(points))
    own, other = mix(own), mix(other)
    total = own.sum(axis=-1, dtype=np.uint64)
    keys = [total] + [total - own[..., i] + other[..., i] for i in range(CELLS)]
    return mix(np.stack(keys, axis=-1).reshape(len(vectors), -1)).view(np.int64)


def unit_vectors(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow on the way."""
    values = values.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def hashed(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding, keys) of all vectors that can be compared: not null, finite throughout and not zero."""

    given = vectors.schema["embedding"].dataType
    kind = pa.list_(pa.float32() if isinstance(given.elementType, FloatType) else pa.float64())
    schema = StructType([StructField("vec_id", LongType()), StructField("embedding", given), StructField("keys", ArrayType(LongType()))])

    def run(batches):
        for batch in batches:
            ids, rows = batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist()
            by_size: dict[int, list[int]] = {}
            for i, row in enumerate(rows):
                if ids[i] is not None and row and None not in row:
                    by_size.setdefault(len(row), []).append(i)
            for at in by_size.values():
                values = np.array([rows[i] for i in at], np.float64)
                fine = np.isfinite(values).all(axis=1) & values.any(axis=1)
                values = values[fine]
                yield pa.record_batch({
                    "vec_id": np.array([ids[i] for i in at], np.int64)[fine],
                    "embedding": pa.array(list(values), kind),
                    "keys": pa.array(list(cell_keys(unit_vectors(values))) if len(values) else [], pa.list_(pa.int64())),
                })

    return vectors.select("vec_id", "embedding").mapInArrow(run, schema)


def _matrix(lists: pa.ChunkedArray, low: int, high: int) -> np.ndarray:
    part = lists.slice(low, high - low).combine_chunks()
    return part.flatten().to_numpy().reshape(high - low, -1)


def _verify(cosine: float):
    """Links of each cell: rows (a, b, 0) connect what is linked, rows (a, a, n) count links found here first."""

    def run(batches):
        for table in whole_runs(batches, "run"):
            crossed = table["crossed"].to_numpy()
            names, ids = table["run"].to_numpy(), table["vec_id"].to_numpy()
            block, key = table["block"].to_numpy(), table["key"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
            found = [np.zeros((0, 3), np.int64)]
            for low, high in zip(starts, np.append(starts[1:], len(names))):
                if high - low < 2:
                    continue
                unit = unit_vectors(_matrix(table["embedding"], low, high))
                own = block[low:high]
                linked = unit @ unit.T >= cosine
                np.fill_diagonal(linked, False)
                if crossed[low]:
                    linked &= own[:, None] != own[None, :]
                a, b = np.nonzero(np.triu(linked))
                if not len(a):
                    continue
                # A pair counts in the first key that both have, and only there.
                keys = _matrix(table["keys"], low, high)
                first = np.full(len(a), np.iinfo(np.int64).max)
                for column in range(keys.shape[1]):
                    value = keys[a, column]
                    shared = (keys[b] == value[:, None]).any(axis=1)
                    first = np.where(shared, np.minimum(first, value), first)
                here = first == key[low]
                a, b = a[here], b[here]
                linked[:] = False
                linked[a, b] = linked[b, a] = True
                left, right = spanning_links(linked)
                own_ids, counts = ids[low:high], linked.sum(axis=1)
                found.append(np.stack([own_ids[left], own_ids[right], np.zeros(len(left), np.int64)], axis=1))
                some = counts > 0
                found.append(np.stack([own_ids[some], own_ids[some], counts[some]], axis=1))
            rows = np.concatenate(found)
            yield pa.record_batch({"a": rows[:, 0], "b": rows[:, 1], "n": rows[:, 2]})

    return run


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Number of links, component and whether it is kept, for every row of (vec_id, embedding).

    Vectors link if their cosine in double precision is at least ``cosine``. A component is
    named after its smallest vec_id, the one that is kept. Vectors that are null, zero, or
    hold a null or non-finite value link with nothing. Only vectors of one length are compared.
    """
    described = stored(hashed(vectors), "cells")
    cells = described.withColumn("key", F.explode(F.array_distinct("keys")))
    # At most one key in COMPARED of all entries can be that full.
    full = cells.groupBy("key").count().where(F.col("count") > COMPARED)
    full = full.select("key", F.ceil(F.col("count") / COMPARED).alias("blocks"))
    cells = cells.join(full, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    cells = cells.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = cells.withColumn("run", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")))
    cells = cells.withColumn("crossed", F.col("block") != F.col("other")).select("run", "key", "block", "crossed", "vec_id", "embedding", "keys")
    found = stored(cells.repartition("run").sortWithinPartitions("run").mapInArrow(_verify(cosine), "a long, b long, n long"), "vector-links")
    counts = found.where("n > 0").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    names = connected_components(found.where("n = 0").select("a", "b")).withColumnRenamed("id", "vec_id")
    result = vectors.select("vec_id").join(counts, "vec_id", "left").join(names, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
