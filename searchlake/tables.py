"""Read the input tables from a folder holding one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("search_logs", "geography", "raw_log_lines", "json_log_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def search_logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_logs")


def geography(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "geography")


def raw_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_log_lines")


def json_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "json_log_lines")
