"""Time zones, missing names, streams with large lookups, and strict literals."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from searchlake.operators.hierarchy import resolve_hierarchy
from searchlake.operators.joins import lookup_join
from searchlake.plans import merge
from searchlake.schemas import SEARCH_SCHEMA
from searchlake.session import spread_for_cpu
from searchlake.streaming.events import hour_start


@pytest.fixture()
def berlin(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_records_of_an_hour_that_the_session_zone_skips_are_merged(spark, berlin, scratch):
    logged = F.lit("2021-03-28 02:30:00").cast("timestamp_ntz")
    row = spark.createDataFrame([tuple(None for _ in SEARCH_SCHEMA)], SEARCH_SCHEMA).withColumn("date", F.lit("2021-03-28 02:29:00"))
    log = row.withColumn("loggedAt", logged)
    hours = merge.hour_batches(log)
    assert hours == ["2021032802"]
    merge.merge_hour_batches(spark, f"{scratch}/store", log, hours)
    assert merge.clean_from_store(spark, f"{scratch}/store").count() == 1
    assert log.select(hour_start("loggedAt")).first()[0] == datetime.datetime(2021, 3, 28, 2)


def test_nearest_area_without_a_name_keeps_its_own_id(spark):
    rows = [
        (1, "0", "Land", "country"), (2, "1", "Outer", "municipality"),
        (3, "2", None, "municipality"), (4, "3", "Block", "block"),
    ]
    areas = spark.createDataFrame(rows, "geographyId long, parentId string, name string, areaType string")
    found = {r.geographyId: (r.municipality, r.municipalityId) for r in resolve_hierarchy(areas, with_levels=True).collect()}
    assert found == {1: (None, None), 2: ("Outer", 2), 3: (None, 3), 4: (None, 3)}


def test_a_stream_joins_a_lookup_beyond_the_broadcast_limit(spark, scratch):
    spark.createDataFrame([(1,), (2,), (None,)], "area long").write.parquet(f"{scratch}/in")
    lookup = spark.createDataFrame([(1, "a"), (3, "c")], "id long, country string")
    stream = spark.readStream.schema("area long").parquet(f"{scratch}/in")
    joined = lookup_join(stream, lookup, "area", "id", broadcast_max_rows=1)
    query = joined.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start(f"{scratch}/out")
    query.awaitTermination(120)
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()} == {(1, "a"), (2, None), (None, None)}


@pytest.mark.parametrize("streaming", [True, False])
def test_a_lookup_beyond_the_broadcast_limit_is_not_collected(spark, scratch, capsys, streaming):
    spark.createDataFrame([(1,), (2,), (None,)], "area long").write.parquet(f"{scratch}/in")
    reader = spark.readStream if streaming else spark.read
    facts = reader.schema("area long").parquet(f"{scratch}/in")
    lookup = spark.range(3).selectExpr("id", "string(id) AS country")
    lookup_join(facts, lookup, "area", "id", broadcast_max_rows=1).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_null_keys_spread_over_tasks(spark):
    facts = spark.range(2000).select(F.lit(None).cast("long").alias("area"), "id")
    lookup = spark.createDataFrame([(1, "a"), (3, "c")], "key long, country string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup_join(facts, lookup, "area", "key", broadcast_max_rows=1)
        assert joined.count() == 2000
        assert joined.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_spreading_rows_runs_no_job(spark):
    spark.sparkContext.setJobGroup("spread", "spread")
    spread_for_cpu(spark.range(10).groupBy("id").count())
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("spread")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
