"""What was known about a key just before each event: an as-of join with running totals.

All events of a key are read in the order of time. A key can hold a third of all
events, so events are cut into pieces by key and time, each small enough for one task.
A piece hands on one row for each key, which later pieces of the key start from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.session import new_work_dir


def with_history(events: DataFrame, key: str, at: str, counts: dict[str, Column], latest: dict[str, Column]) -> DataFrame:
    """Add to each event what earlier events of the same ``key`` hold; events at the same time don't count.

    ``counts`` gives for each new column a condition: how many earlier events meet it.
    ``latest`` gives for each new column a value: the greatest one, so a struct that starts
    with the time finds the latest event. Nothing is known about a NULL key.
    """
    measures = {name: F.when(condition, 1).otherwise(0).cast("long") for name, condition in counts.items()} | latest
    measured = events.withColumns({f"_{name}": measure for name, measure in measures.items()})
    folder = new_work_dir(events.sparkSession, "history")
    # Events of one key and time are never cut apart.
    measured.repartitionByRange(key, at).withColumn("_piece", F.spark_partition_id()).write.parquet(folder)
    pieces = events.sparkSession.read.parquet(folder)

    total = lambda name: F.sum if name in counts else F.max
    before = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = pieces.where(F.col(key).isNotNull()).groupBy(key, "_piece").agg(*[total(n)(f"_{n}").alias(f"_{n}") for n in measures]).select(
        F.col(key).alias("_key"), F.col("_piece").alias("_from"), *[total(n)(f"_{n}").over(before).alias(f"_earlier_{n}") for n in measures]
    )
    earlier = f"OVER (PARTITION BY `{key}`, _piece ORDER BY `{at}` RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"
    own = pieces.withColumns({f"_own_{n}": F.expr(f"{'sum' if n in counts else 'max'}(`_{n}`) {earlier}") for n in measures})
    joined = own.join(handed_on, (F.col(key) == F.col("_key")) & (F.col("_piece") == F.col("_from")), "left")
    known = F.col(key).isNotNull()

    def found(name: str) -> Column:
        here, carried = F.when(known, F.col(f"_own_{name}")), F.col(f"_earlier_{name}")
        return F.coalesce(here, F.lit(0)) + F.coalesce(carried, F.lit(0)) if name in counts else F.greatest(here, carried)

    return joined.select(*events.columns, *[found(name).alias(name) for name in measures])
