"""Reports and streams over a few rows written here, with the expected rows beside them."""

from __future__ import annotations

import os

from searchlake.plans import reports
from searchlake.schemas import SEARCH_FIELDS

SEARCHES = [
    # searchId, areaIDs, brokerID, brokerIDs
    ("a", [1, 2, 2], None, None),
    ("a", [1, 2, 2], None, None),
    ("b", [1, 2, 2], None, None),
    ("c", [3, None], None, []),
    ("d", [], None, None),
    ("e", [1], 7, [7, 8, 8, None]),
    ("f", [1], None, [8]),
    ("g", None, None, None),
]


def _log(spark):
    fields = ", ".join(f"`{name}` {dtype.simpleString()}" for name, dtype in SEARCH_FIELDS)
    names = [name for name, _ in SEARCH_FIELDS]
    rows = [
        (key, *[{"areaIDs": areas, "brokerID": broker, "brokerIDs": group}.get(name) for name in names])
        for key, areas, broker, group in SEARCHES
    ]
    return spark.createDataFrame(rows, f"searchId string, {fields}")


def _exchanges_of_all_fields(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("hashpartitioning(" in line and "petsAllowed" in line for line in plan.split("Initial Plan")[-1].splitlines())


def test_load_quality_report_counts_every_stage_in_one_deduplication(spark):
    countries = spark.createDataFrame([(1, "Greece"), (2, None)], "geographyId long, country string")
    report = reports.load_quality_report(_log(spark), countries)
    assert {r.stage: r.rows for r in report.collect()} == {
        "input": 8, "distinct": 6, "not_all_null": 5, "no_broker": 4, "no_broker_group": 3,
        "enriched": 5, "enriched_no_country": 4,
    }
    assert _exchanges_of_all_fields(reports.load_quality_report(_log(spark), countries)) == 1
    nothing = reports.load_quality_report(_log(spark).where("false"), countries)
    assert {r.rows for r in nothing.collect()} == {0} and nothing.count() == 7


def test_broker_activity_counts_own_and_group_searches_in_one_deduplication(spark):
    report = reports.broker_search_activity(_log(spark))
    assert sorted(map(tuple, report.collect())) == [(7, 1, 1), (8, 0, 2)]
    assert _exchanges_of_all_fields(reports.broker_search_activity(_log(spark))) == 1


def test_duplicate_report_does_not_multiply_rows(spark):
    report = reports.duplicate_search_report(_log(spark))
    assert tuple(report.first()) == (8, 7, 1, 6, 1)
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()
    assert tuple(reports.duplicate_search_report(_log(spark).where("false")).first()) == (0, 0, 0, 0, 0)
