"""Every table job equals its DuckDB reference SQL, as a multiset of rows."""

from __future__ import annotations

import pytest

from searchlake import jobs
from searchlake.reference_sql import BY_QUERY
from tests.compare import diff, duckdb_for, rows_of_spark, rows_of_sql

# Jobs that read staged files rather than the tables are checked elsewhere.
TABLE_JOBS = sorted(name for name in BY_QUERY if hasattr(jobs, name))


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_job_matches_reference_sql(spark, small_tables, name):
    con = duckdb_for(small_tables)
    got = rows_of_spark(getattr(jobs, name)(spark, small_tables))
    want = rows_of_sql(con, BY_QUERY[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize(
    "name", ["clean_search_data", "enrich_searches", "area_countries", "unresolved_areas", "load_quality_report"]
)
def test_job_matches_reference_sql_with_odd_rows(spark, name):
    import os

    from tests.conftest import data_dir

    folder = os.path.join(data_dir(), "odd")
    con = duckdb_for(folder)
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    want = rows_of_sql(con, BY_QUERY[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize(
    "name",
    ["clean_search_data", "array_length", "area_countries", "parse_json_logs", "daily_searches_by_country",
     "late_arrivals_by_day", "cast_numeric_keys"],
)
def test_job_matches_reference_sql_in_both_ansi_modes(spark, tiny_tables, ansi, name):
    con = duckdb_for(tiny_tables)
    got = rows_of_spark(getattr(jobs, name)(spark, tiny_tables))
    want = rows_of_sql(con, BY_QUERY[name])
    assert got == want, diff(got, want)
