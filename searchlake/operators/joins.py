"""Joins of a large, possibly skewed fact table to a lookup with a unique key.

``lookup_join`` chooses the physical strategy from measured sizes instead of
trusting estimates:

* a lookup with at most ``broadcast_max_rows`` rows is broadcast, so the fact
  side never shuffles and hot keys cost nothing;
* a larger lookup is joined by a shuffle in which the fact side's hot keys
  (keys holding at least ``hot_fraction`` of the fact rows) are salted over
  ``salt_buckets`` partitions and only their lookup rows are replicated;
* a stream of facts is shuffled, without salt, from ``STREAM_BROADCAST_MAX_ROWS`` on.

The hot-key list is bounded by construction: at most ``1 / hot_fraction``
keys can each hold that share of the rows, so broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
# Every micro-batch of a stream collects a broadcast lookup on Spark's driver anew.
STREAM_BROADCAST_MAX_ROWS = 50_000
DEFAULT_HOT_FRACTION = 0.002
DEFAULT_SALT_BUCKETS = 64


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    how: str = "left",
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    hot_fraction: float = DEFAULT_HOT_FRACTION,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on ``facts[fact_key] = lookup[lookup_key]``.

    ``lookup`` must be unique on ``lookup_key`` (each fact row matches at most
    one lookup row); ``how`` is ``"left"`` or ``"inner"``. The result has the
    fact columns followed by the lookup's non-key columns. Pass a lookup that
    is already materialised (read from Parquet or checkpointed): its row
    count is taken once to pick the strategy, unless ``lookup_rows`` gives it.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type {how!r}")
    extra = [c for c in lookup.columns if c != lookup_key]
    right = lookup.withColumnRenamed(lookup_key, "_lk")
    if facts.isStreaming:
        # A stream cannot be counted to find its hot keys.
        size = lookup.count() if lookup_rows is None else lookup_rows
        small = size <= min(broadcast_max_rows, STREAM_BROADCAST_MAX_ROWS)
        right = F.broadcast(right) if small else right.hint("merge")
        return facts.join(right, F.col(fact_key) == F.col("_lk"), how).drop("_lk")
    size = lookup.count() if lookup_rows is None else lookup_rows
    if size <= broadcast_max_rows:
        joined = facts.join(F.broadcast(right), F.col(fact_key) == F.col("_lk"), how)
        return joined.drop("_lk")
    return _salted_join(facts, right, fact_key, extra, how, hot_fraction, salt_buckets)


def _salted_join(
    facts: DataFrame,
    right: DataFrame,
    fact_key: str,
    extra: list[str],
    how: str,
    hot_fraction: float,
    salt_buckets: int,
) -> DataFrame:
    total = facts.count()
    threshold = max(1, int(total * hot_fraction))
    hot = (
        facts.where(F.col(fact_key).isNotNull())
        .groupBy(F.col(fact_key).alias("_hk"))
        .count()
        .where(F.col("count") >= threshold)
        .select("_hk", F.lit(True).alias("_hot"))
    )
    fact_cols = facts.columns
    salted_facts = (
        facts.join(F.broadcast(hot), F.col(fact_key) == F.col("_hk"), "left")
        .withColumn(
            "_salt",
            # Keys that are NULL match nothing, so they can go anywhere.
            F.when(F.col("_hot") | F.col(fact_key).isNull(), F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in fact_cols]), F.lit(salt_buckets)))
            .otherwise(F.lit(0)),
        )
        .drop("_hk", "_hot")
    )
    salted_lookup = (
        right.join(F.broadcast(hot), F.col("_lk") == F.col("_hk"), "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
            ),
        )
        .drop("_hk", "_hot")
    )
    cond = (F.col(fact_key) == F.col("_lk")) & (salted_facts["_salt"] == salted_lookup["_salt"])
    # Without the hint, adaptive execution can still collect the lookup on Spark's driver.
    joined = salted_facts.join(salted_lookup.hint("merge"), cond, how)
    return joined.select(*[salted_facts[c] for c in fact_cols], *[salted_lookup[c] for c in extra])
