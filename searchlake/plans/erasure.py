"""Erase the searches of users who asked for it from all stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlake.operators.enrich import enrich_searches
from searchlake.plans.load import clean_search_data
from searchlake.schemas import CLEAN_SCHEMA, ENRICHED_COLUMNS
from searchlake.sinks.files import path_exists, write_parquet_partitioned


def erase_user_searches(
    spark: SparkSession, requests: DataFrame, area_country: DataFrame, log: str, clean: str, enriched: str, staging: str
) -> None:
    """Remove all records of the users in ``requests`` (userId) from the log, the clean and the enriched data.

    A search stays in the clean and enriched data if a remaining record has the same fields.
    Records without a user stay. The remaining log is first written to ``staging``, since a
    dataset cannot be overwritten while it is read. After a stop, a call with the same
    ``staging`` goes on from there; use a new folder for new requests. Nothing stored
    holds an erased record at the end, ``staging`` included.
    """
    remaining = f"{staging}/log"
    if not path_exists(spark, f"{remaining}/_SUCCESS"):
        kept = spark.read.parquet(log).join(requests.select("userId").distinct(), "userId", "left_anti")
        kept.select(spark.read.parquet(log).columns).write.mode("overwrite").parquet(remaining)
    # Both have files of a fair size without another shuffle.
    spark.read.parquet(remaining).write.mode("overwrite").parquet(log)
    clean_search_data(spark.read.parquet(remaining)).write.mode("overwrite").parquet(clean)
    stored = spark.read.schema(CLEAN_SCHEMA).parquet(clean)
    write_parquet_partitioned(enrich_searches(stored, area_country).select(*ENRICHED_COLUMNS), enriched)
