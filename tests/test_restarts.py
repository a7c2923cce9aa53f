"""Restarts: streams fed in two arrivals, a load stopped inside a stage, merges replayed."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from searchlake import tables
from searchlake.operators.hierarchy import area_countries
from searchlake.plans import merge
from searchlake.reference_sql import (
    CLEAN_SEARCH_DATA,
)
from searchlake.sinks.files import write_json_lines
from tests.compare import diff, duckdb_for, rows_of_spark, rows_of_sql


def _arrive(spark, folder, root, first_half: bool):
    lines = tables.json_log_lines(spark, folder)
    names = sorted(r.file for r in lines.select("file").distinct().collect())
    part = names[: len(names) // 2] if first_half else names[len(names) // 2:]
    write_json_lines(lines.where(F.col("file").isin(part)), root)


class Boom(RuntimeError):
    pass


def test_merge_is_idempotent_and_order_free(spark, tiny_tables, scratch):
    logs = tables.search_logs(spark, tiny_tables)
    store = os.path.join(scratch, "store")
    ids = merge.hour_batches(logs, 24)
    for batch_id in reversed(ids):
        merge.merge_batch(spark, store, merge.batch_rows(logs, batch_id, 24), batch_id)
    assert not merge.merge_batch(spark, store, merge.batch_rows(logs, ids[0], 24), ids[0])
    got = rows_of_spark(merge.clean_from_store(spark, store))
    want = rows_of_sql(duckdb_for(tiny_tables), CLEAN_SEARCH_DATA)
    assert got == want, diff(got, want)
    assert Counter(r.batch for r in merge.stored_records(spark, store).collect())


def test_hour_batches_in_one_job_store_what_hourly_merges_store(spark, tiny_tables, scratch):
    logs = tables.search_logs(spark, tiny_tables)
    hours = merge.hour_batches(logs, 1)[:30]
    one_by_one, grouped = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    for hour in hours:
        merge.merge_batch(spark, one_by_one, merge.batch_rows(logs, hour, 1), hour)
    merge.merge_hour_batches(spark, grouped, logs, hours[:12])
    merge.merge_hour_batches(spark, grouped, logs, hours[12:])
    merge.merge_hour_batches(spark, grouped, logs, hours[:12])

    def stored(store):
        return Counter(str(r) for r in merge.stored_records(spark, store).collect())

    assert stored(one_by_one) == stored(grouped)
