"""Merge new log batches into stored clean data, idempotently.

The store keeps the distinct accepted records (the 21 search fields before
defaults are filled), one folder per batch: ``<store>/batch=<id>/``. Merging
a batch keeps its non-broker, not-all-NULL records, removes those equal to a
record of any other stored batch (null-safe comparison of all 21 fields, a
hash join shuffled on the record), and stores the remainder under the
batch's folder. Since a record is stored once whatever the batch order, the
clean data read from the store equals a one-shot load.

``merge_batch`` commits one batch with an atomic rename and skips a batch
whose folder exists. ``merge_hour_batches`` applies several consecutive
hourly batches in one job: each record goes to the first of those hours in
which it appears, exactly as merging the hours one by one would store it,
and the hours' folders are replaced through dynamic partition overwrite, so
replaying the same hours rewrites the same folders.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlake.operators.cleaning import (
    distinct_rows, drop_all_null_rows, drop_fields, keep_empty_array_rows, keep_null_rows, select_fields,
)
from searchlake.operators.fill import fill_search_ranges
from searchlake.schemas import BROKER_COLUMNS, SEARCH_COLUMNS, SEARCH_SCHEMA
from searchlake.sinks.files import path_exists


def _batch_folder(store: str, batch_id: str) -> str:
    return f"{store.rstrip('/')}/batch={batch_id}"


def stored_records(spark: SparkSession, store: str) -> DataFrame | None:
    """All stored records with their ``batch`` column, or None for an empty store."""
    if not path_exists(spark, store):
        return None
    schema = T.StructType([*SEARCH_SCHEMA.fields, T.StructField("batch", T.StringType(), True)])
    return spark.read.schema(schema).parquet(store)


def merge_batch(spark: SparkSession, store: str, batch: DataFrame, batch_id: str) -> bool:
    """Merge one batch of log rows into ``store``; returns False when the batch was already merged."""
    final = _batch_folder(store, batch_id)
    if path_exists(spark, final):
        return False
    records = (
        batch.transform(select_fields)
        .transform(distinct_rows)
        .transform(drop_all_null_rows)
        .transform(keep_null_rows, "brokerID")
        .transform(keep_empty_array_rows, "brokerIDs")
    )
    existing = stored_records(spark, store)
    if existing is not None:
        others = existing.where(F.col("batch") != F.lit(batch_id)).select(*SEARCH_COLUMNS)
        same = reduce(
            lambda a, b: a & b, [records[c].eqNullSafe(others[c]) for c in SEARCH_COLUMNS]
        )
        records = records.join(others, same, "left_anti")
    staging = f"{store.rstrip('/')}/_attempt-{batch_id}-{uuid.uuid4().hex[:12]}"
    records.write.mode("errorifexists").parquet(staging)
    jvm = spark.sparkContext._jvm
    src, dst = jvm.org.apache.hadoop.fs.Path(staging), jvm.org.apache.hadoop.fs.Path(final)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not commit batch {batch_id}")
    return True


def clean_from_store(spark: SparkSession, store: str) -> DataFrame:
    """The clean dataset (19 columns, defaults filled) from every merged batch."""
    records = stored_records(spark, store)
    if records is None:
        records = spark.createDataFrame([], SEARCH_SCHEMA).withColumn("batch", F.lit(None).cast("string"))
    return records.select(*SEARCH_COLUMNS).transform(drop_fields, BROKER_COLUMNS).transform(fill_search_ranges)


def _batch_id(batch_hours: int = 1) -> F.Column:
    """``yyyyMMddHH`` of the first hour of the batch holding ``loggedAt``; ``batch_hours`` divides a day.

    Read from the timestamp's text: date functions would pass through the session's time
    zone, where an hour can be missing.
    """
    if 24 % batch_hours:
        raise ValueError("batch_hours must divide 24")
    text = F.col("loggedAt").cast("string")
    hour = F.substring(text, 12, 2).cast("int")
    first = (hour - hour % F.lit(batch_hours)).cast("string")
    return F.concat(F.translate(F.substring(text, 1, 10), "-", ""), F.lpad(first, 2, "0"))


def hour_batches(search_logs: DataFrame, batch_hours: int = 1) -> list[str]:
    """Batch ids (``yyyyMMddHH`` of the batch's first hour) present in the log, in time order.

    Only the distinct batch starts are collected: at most 24 per day of log.
    """
    ids = search_logs.select(_batch_id(batch_hours).alias("b"))
    return [r.b for r in ids.distinct().orderBy("b").collect()]


def batch_rows(search_logs: DataFrame, batch_id: str, batch_hours: int = 1) -> DataFrame:
    """Rows whose loggedAt falls in the batch starting at ``batch_id``; the filter reaches the scan."""
    start = F.to_timestamp_ntz(F.lit(batch_id), F.lit("yyyyMMddHH"))
    end = start + F.make_dt_interval(F.lit(0), F.lit(batch_hours))
    return search_logs.where((F.col("loggedAt") >= start) & (F.col("loggedAt") < end))


def _kept_records(rows: DataFrame) -> DataFrame:
    return (
        rows.transform(drop_all_null_rows, SEARCH_COLUMNS)
        .transform(keep_null_rows, "brokerID")
        .transform(keep_empty_array_rows, "brokerIDs")
    )


def merge_hour_batches(spark: SparkSession, store: str, search_logs: DataFrame, hour_ids: list[str]) -> None:
    """Merge the consecutive hourly batches ``hour_ids`` (``yyyyMMddHH``) of the log in one job."""
    if not hour_ids:
        return
    hour = _batch_id()
    start = F.to_timestamp_ntz(F.lit(hour_ids[0]), F.lit("yyyyMMddHH"))
    end = F.to_timestamp_ntz(F.lit(hour_ids[-1]), F.lit("yyyyMMddHH")) + F.make_dt_interval(F.lit(0), F.lit(1))
    rows = search_logs.where((F.col("loggedAt") >= start) & (F.col("loggedAt") < end))
    records = _kept_records(rows.select(*SEARCH_COLUMNS, hour.alias("batch")))
    first_seen = records.groupBy(*SEARCH_COLUMNS).agg(F.min("batch").alias("batch"))
    existing = stored_records(spark, store)
    if existing is not None:
        others = existing.where(~F.col("batch").isin(*hour_ids)).select(*SEARCH_COLUMNS)
        same = reduce(lambda a, b: a & b, [first_seen[c].eqNullSafe(others[c]) for c in SEARCH_COLUMNS])
        first_seen = first_seen.join(others, same, "left_anti")
    (
        first_seen.hint("rebalance", "batch")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(store)
    )


def merge_log_by_hour(
    spark: SparkSession, search_logs: DataFrame, store: str, hours_per_job: int = 24
) -> DataFrame:
    """Merge the log into ``store`` hour by hour in time order; returns the clean data.

    Hourly batches are applied ``hours_per_job`` at a time (one Spark job
    each); the stored batches are the same for any value, 1 included.
    """
    hours = hour_batches(search_logs, 1)
    for i in range(0, len(hours), hours_per_job):
        merge_hour_batches(spark, store, search_logs, hours[i:i + hours_per_job])
    return clean_from_store(spark, store)
