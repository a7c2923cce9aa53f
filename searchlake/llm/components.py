"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.session import new_work_dir


# Lets Spark remove shuffle files once the query that made them has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it back, which cuts its lineage for good.

    What was shuffled for it is not needed any more then, and leaves the disk at once.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the (a, b) links; a component is named after its smallest id.

    Each round hangs the larger neighbours of every id below its smallest neighbour, then
    the smaller ones. The number of rounds grows with the logarithm of the longest chain.
    """
    links = stored(_below(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    before = None
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = _below(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(_below(small.union(least.select("a", "least"))), "links")


def tree_roots(parents: DataFrame) -> DataFrame:
    """(id, component) for every id in (id, parent) rows of a forest, named after the tree's root.

    Every round doubles how far each id looks up, so it takes as many as the logarithm of the depth.
    """
    climbing = stored(parents.select("id", F.col("parent").alias("component")), "roots")
    arrived = climbing.where("false")
    while True:
        further = arrived.union(climbing).select(F.col("id").alias("component"), F.col("component").alias("further"))
        step = stored(climbing.join(further, "component", "left").select(
            "id", F.coalesce("further", "component").alias("component"), F.col("further").isNotNull().alias("moved")
        ), "roots")
        arrived = arrived.union(step.where("not moved").drop("moved"))
        climbing = step.where("moved").drop("moved")
        if climbing.isEmpty():
            return arrived


def _below(links: DataFrame) -> DataFrame:
    return links.where("a > b").distinct()


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect whatever the symmetric matrix ``linked`` connects, at most one less than it has rows."""
    count = len(linked)
    group = np.arange(count)
    left, right = [], []
    for i in range(1, count):
        near = np.flatnonzero(linked[i, :i])
        if len(near):
            groups, first = np.unique(group[near], return_index=True)
            left += [i] * len(groups)
            right += near[first].tolist()
            group[np.isin(group[:i + 1], [*groups, i]).nonzero()[0]] = groups[0]
    return np.array(left, np.int64), np.array(right, np.int64)


def whole_runs(batches, column: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``column`` so that rows with an equal value arrive in one table."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        values = table[column].to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut)
    if held is not None:
        yield held
