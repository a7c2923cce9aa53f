"""Figures that can be given to outsiders, because enough users stand behind each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.operators.cleaning import keep_empty_array_rows, keep_null_rows
from searchlake.operators.hierarchy import resolve_hierarchy
from searchlake.operators.joins import lookup_join
from searchlake.session import new_work_dir

LEAST_USERS = 10


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def anonymous_area_demand(search_logs: DataFrame, geography: DataFrame, least_users: int = LEAST_USERS) -> DataFrame:
    """Searches and distinct users per area, each figure resting on at least ``least_users`` users.

    An area with fewer users is left out, and its searches count for the area above it. So the
    hierarchy is settled from its deepest level up, one level at a time; only the small groups move on.
    A search that reaches an area by several ways counts once. Broker-made searches, anonymous ones
    and areas outside any country don't count. A replay repeats the searchId.
    """
    work = new_work_dir(search_logs.sparkSession, "anonymous-demand")
    areas = _stored(
        resolve_hierarchy(geography).where("country IS NOT NULL").select("geographyId", "parentId", "depth"), f"{work}/areas"
    )
    searches = (
        search_logs.where("userId IS NOT NULL").transform(keep_null_rows, "brokerID").transform(keep_empty_array_rows, "brokerIDs")
        .select("searchId", "userId", F.explode("areaIDs").alias("areaID")).distinct()
    )
    placed = lookup_join(searches, areas.select("geographyId", "depth"), "areaID", "geographyId", "inner")
    placed.write.partitionBy("depth").parquet(f"{work}/searches")
    placed = search_logs.sparkSession.read.schema(placed.schema).parquet(f"{work}/searches")

    deepest = areas.agg(F.max("depth")).first()[0]
    handed_up = placed.drop("depth").where("false")
    released = areas.select("geographyId", F.lit(0).cast("long").alias("searches"), F.lit(0).cast("long").alias("users")).where("false")
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        group = _stored(placed.where(F.col("depth") == depth).drop("depth").union(handed_up).distinct(), f"{work}/group-{depth}")
        counted = group.groupBy("areaID").agg(F.count("*").alias("searches"), F.count_distinct("userId").alias("users"))
        counted = _stored(counted.join(areas, F.col("areaID") == F.col("geographyId")), f"{work}/counted-{depth}")
        released = released.union(counted.where(F.col("users") >= least_users).select("geographyId", "searches", "users"))
        small = counted.where(F.col("users") < least_users).select("geographyId", "parentId")
        handed_up = lookup_join(group, small, "areaID", "geographyId", "inner").select("searchId", "userId", F.col("parentId").alias("areaID"))
    return released
