"""Normalisation against the standard library, writer round trips, overwrite rules and pruning."""

from __future__ import annotations

import ast
import json
import os
from collections import Counter

import pytest

from searchlake import jobs, tables
from searchlake.schemas import CLEAN_SCHEMA, ENRICHED_SCHEMA
from searchlake.sinks.files import write_json_lines, write_parquet, write_parquet_partitioned


def stdlib_json(line):
    try:
        return json.dumps(ast.literal_eval(line.strip()), allow_nan=False) if line and line.strip() else None
    except Exception:
        return None


def expected_normalized(spark, folder):
    raw = tables.raw_log_lines(spark, folder).collect()
    return Counter((r.file, r.lineNo, stdlib_json(r.value)) for r in raw if stdlib_json(r.value) is not None)


def test_normalize_matches_standard_library(spark, small_tables):
    got = Counter(tuple(r) for r in jobs.normalize_log_lines(spark, small_tables).collect())
    assert got == expected_normalized(spark, small_tables)


def test_written_json_lines_read_back_with_raw_line_numbers(spark, small_tables):
    got = Counter(tuple(r) for r in jobs.write_json_lines(spark, small_tables).collect())
    assert got == expected_normalized(spark, small_tables)


def test_json_lines_writer_refuses_existing_folders(spark, scratch):
    lines = spark.createDataFrame([("a", 1, "{}"), ("b", 1, "{}")], "file string, lineNo bigint, value string")
    out = os.path.join(scratch, "out")
    write_json_lines(lines, out)
    before = sorted(os.listdir(os.path.join(out, "file=a")))
    with pytest.raises(FileExistsError):
        write_json_lines(lines.where("file = 'a'"), out)
    assert sorted(os.listdir(os.path.join(out, "file=a"))) == before


def test_clean_parquet_overwrite_and_empty(spark, scratch, small_tables):
    out = os.path.join(scratch, "clean")
    clean = jobs.clean_search_data(spark, small_tables)
    write_parquet(clean, out)
    write_parquet(clean.limit(0), out)
    assert spark.read.schema(CLEAN_SCHEMA).parquet(out).count() == 0
    write_parquet(clean, out)
    assert spark.read.schema(CLEAN_SCHEMA).parquet(out).count() == clean.count()


def test_enriched_overwrite_removes_old_partitions_and_prunes(spark, scratch):
    out = os.path.join(scratch, "enriched")
    schema = ENRICHED_SCHEMA
    row = dict.fromkeys(schema.fieldNames())
    old = spark.createDataFrame([tuple({**row, "country": c, "areaID": 1}.values()) for c in ["A", "B", None]], schema)
    write_parquet_partitioned(old, out)
    new = spark.createDataFrame([tuple({**row, "country": c, "areaID": 2}.values()) for c in ["A", None]], schema)
    write_parquet_partitioned(new, out)
    back = spark.read.schema(schema).parquet(out)
    assert Counter((r.country, r.areaID) for r in back.collect()) == Counter({("A", 2): 1, (None, 2): 1})
    one = jobs.read_country(spark, out, "A")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country" in plan
    assert [r.areaID for r in one.collect()] == [2]
    assert [r.country for r in jobs.read_country(spark, out, None).collect()] == [None]
