"""Database and file sources: SQLite ranges, permissive JSON scan, derived columns."""

from __future__ import annotations

import os
import sqlite3
from collections import Counter

from pyspark.sql import functions as F

from searchlake import tables
from searchlake.operators.cleaning import derive_columns
from searchlake.sources.sqlite import read_sqlite_table


def test_sqlite_table_read_in_ranges_equals_table(spark, tiny_tables, scratch):
    rows = [tuple(r) for r in tables.geography(spark, tiny_tables).collect()]
    path = os.path.join(scratch, "geo.db")
    with sqlite3.connect(path) as con:
        con.execute("CREATE TABLE geography (geographyId INTEGER, parentId TEXT, name TEXT, areaType TEXT)")
        con.executemany("INSERT INTO geography VALUES (?, ?, ?, ?)", rows)
    df = read_sqlite_table(spark, path, "geography", num_partitions=4)
    assert df.schema.simpleString() == "struct<geographyId:bigint,parentId:string,name:string,areaType:string>"
    assert df.rdd.getNumPartitions() == 5
    assert Counter(tuple(r) for r in df.collect()) == Counter(rows)
    by_key = read_sqlite_table(spark, path, "geography", key="geographyId", num_partitions=3)
    assert Counter(tuple(r) for r in by_key.collect()) == Counter(rows)


def test_derive_columns(spark):
    df = spark.createDataFrame([(1, "a")], "x bigint, name string")
    out = derive_columns(df, {"country": F.col("name"), "x": F.col("x") + 1}).collect()[0]
    assert (out.x, out.country) == (2, "a")


def test_command_line_load_and_report(spark, tiny_tables, scratch, capsys):
    from searchlake.__main__ import main
    from searchlake.sinks.files import write_json_lines

    logs = os.path.join(scratch, "logs")
    write_json_lines(tables.json_log_lines(spark, tiny_tables), logs)
    out = os.path.join(scratch, "lake")
    assert main(["load", "--logs", logs, "--out", out,
                 "--geography-parquet", os.path.join(tiny_tables, "geography.parquet")]) == 0
    assert spark.read.parquet(os.path.join(out, "clean_data")).count() > 0
    assert main(["report", "area_searches_by_country", "--tables", tiny_tables]) == 0
    assert "searches" in capsys.readouterr().out
