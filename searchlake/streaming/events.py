"""Event-time streaming over the search log: replay removal and hourly counts.

Watermarks need a time-zone-aware timestamp, while the log's times carry no
zone. ``as_event_time`` reads a zone-less time as that wall-clock time in
UTC (through its epoch seconds), so watermarks, windows and results do not
depend on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlake.functions.columns import event_time, hour_start
from searchlake.streaming.logs import bounded_reader, start_query


def as_event_time(column: str | Column) -> Column:
    """A zone-less timestamp as the instant of the same wall-clock time in UTC, to the second."""
    col = F.col(column) if isinstance(column, str) else column
    return F.timestamp_seconds(F.unix_timestamp(col))


def dedup_replays(
    spark: SparkSession,
    source: str,
    schema,
    out: str,
    checkpoint: str,
    lateness: str = "2 days",
    available_now: bool = True,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Emit each searchId once from a log stream arriving in loggedAt order.

    A replay repeats searchId and loggedAt, so the key (searchId, loggedAt)
    with a watermark on loggedAt drops replays while the state keeps only
    keys younger than ``lateness``. ``lateness`` must cover how far apart in
    loggedAt the records of one micro-batch can be.
    """
    events = bounded_reader(spark, schema, max_files, max_bytes).parquet(source).select(
        "searchId", "loggedAt", "userId", as_event_time("loggedAt").alias("_t")
    )
    unique = events.withWatermark("_t", lateness).dropDuplicates(["searchId", "_t"]).drop("_t")
    return start_query(unique.writeStream.format("parquet").option("path", out), checkpoint, available_now)


def hourly_search_counts(
    spark: SparkSession,
    source: str,
    schema,
    out: str,
    checkpoint: str,
    lateness: str = "4 days",
    watermark_delay: str = "5 days",
    available_now: bool = True,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> StreamingQuery:
    """Distinct searches per event-time hour, accepting records up to ``lateness`` after the search.

    Event time is the search's ``date``; a record logged more than
    ``lateness`` after it is not counted, whenever it arrives. The watermark
    trails the newest event time by ``watermark_delay``, which must exceed
    ``lateness`` by the loggedAt spread of one micro-batch so that no
    countable record is ever dropped as late. Replays
    share searchId and event time, so dropping duplicates of that pair
    under the same watermark counts each search once. Counts are written
    in update mode under the micro-batch id; ``read_hourly_counts`` keeps
    each window's newest value. Windows older than the watermark are final
    and leave the state.
    """
    logs = bounded_reader(spark, schema, max_files, max_bytes).parquet(source)
    ran = event_time("date")
    timed = (
        logs.select("searchId", "loggedAt", ran.alias("_ran"))
        .where(F.col("_ran").isNotNull())
        .where(F.col("loggedAt") <= F.col("_ran") + F.expr(f"INTERVAL {lateness}"))
        .select("searchId", as_event_time("_ran").alias("_t"), hour_start("_ran").alias("hourStart"))
    )
    counts = (
        timed.withWatermark("_t", watermark_delay)
        .dropDuplicates(["searchId", "_t"])
        .groupBy(F.window("_t", "1 hour"), "hourStart")
        .agg(F.count(F.lit(1)).alias("searches"))
        .select(F.col("hourStart").cast("timestamp_ntz").alias("hourStart"), "searches")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return start_query(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Each hour's newest count: ``hourStart`` (zone-less) and ``searches``."""
    updates = spark.read.parquet(out)
    newest = updates.groupBy("hourStart").agg(F.max_by("searches", "batch").alias("searches"))
    return newest.select(F.col("hourStart").cast("timestamp_ntz").alias("hourStart"), "searches")
