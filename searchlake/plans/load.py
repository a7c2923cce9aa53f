"""The load job: clean searches, fill defaults, tag countries, write both datasets.

``run_load`` is the production entry point. It writes ``clean_data`` first
and builds the enriched dataset from that Parquet output, so the log is
scanned and deduplicated once; the area-to-country lookup is written once to
``area_country`` and reused. Every write raises on failure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.operators.cleaning import clean_searches
from searchlake.operators.enrich import enrich_searches
from searchlake.operators.fill import fill_search_ranges
from searchlake.operators.hierarchy import area_countries
from searchlake.schemas import CLEAN_SCHEMA, ENRICHED_SCHEMA
from searchlake.sinks.files import write_parquet, write_parquet_partitioned


def clean_search_data(search_logs: DataFrame) -> DataFrame:
    """The clean dataset: ``clean_searches`` then ``fill_search_ranges`` (19 columns)."""
    return search_logs.transform(clean_searches).transform(fill_search_ranges)


def enriched_searches(search_logs: DataFrame, geography: DataFrame, **join_options) -> DataFrame:
    """One row per searched area of every clean search, tagged with its country."""
    lookup = area_countries(geography, **join_options)
    return enrich_searches(clean_search_data(search_logs), lookup, **join_options)


@dataclass(frozen=True)
class LoadPaths:
    """Output layout of one load below ``root``."""

    root: str

    @property
    def clean(self) -> str:
        return f"{self.root}/clean_data"

    @property
    def enriched(self) -> str:
        return f"{self.root}/enriched"

    @property
    def area_country(self) -> str:
        return f"{self.root}/area_country"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"


def read_clean(spark: SparkSession, paths: LoadPaths) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(paths.clean)


def read_enriched(spark: SparkSession, paths: LoadPaths) -> DataFrame:
    """Read ``enriched`` with its declared schema; the country comes from the folder name."""
    return spark.read.schema(ENRICHED_SCHEMA).parquet(paths.enriched)


def write_area_country(geography: DataFrame, paths: LoadPaths, **join_options) -> DataFrame:
    """Resolve the geography once, store the lookup, and return it read back from storage."""
    lookup = area_countries(geography, **join_options)
    write_parquet(lookup, paths.area_country)
    return geography.sparkSession.read.parquet(paths.area_country)


def run_load(
    records: DataFrame,
    geography: DataFrame,
    out_root: str,
    **join_options,
) -> LoadPaths:
    """Run the whole load over parsed search records and the geography table.

    ``records`` holds at least the 21 search fields. Writes ``clean_data``
    (unpartitioned, overwritten), ``area_country`` and ``enriched``
    (partitioned by country, all partitions overwritten).
    """
    spark = records.sparkSession
    paths = LoadPaths(out_root.rstrip("/"))
    write_parquet(clean_search_data(records), paths.clean)
    lookup = write_area_country(geography, paths, **join_options)
    enriched = enrich_searches(read_clean(spark, paths), lookup, **join_options)
    write_parquet_partitioned(enriched, paths.enriched, "country")
    return paths


def load_summary(spark: SparkSession, paths: LoadPaths, rejected: DataFrame | None = None) -> DataFrame:
    """Row counts of a finished load: ``clean``, ``enriched`` per country and ``rejected``."""
    clean = read_clean(spark, paths).groupBy().count().select(
        F.lit("clean").alias("dataset"), F.lit(None).cast("string").alias("country"), F.col("count").alias("rows")
    )
    enriched = read_enriched(spark, paths).groupBy("country").count().select(
        F.lit("enriched").alias("dataset"), "country", F.col("count").alias("rows")
    )
    out = clean.unionByName(enriched)
    if rejected is not None:
        out = out.unionByName(
            rejected.groupBy().count().select(
                F.lit("rejected").alias("dataset"), F.lit(None).cast("string").alias("country"),
                F.col("count").alias("rows"),
            )
        )
    return out
