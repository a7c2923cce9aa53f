"""Survey summaries and erasure over a few made-up rows, with the expected result beside them."""

from __future__ import annotations

import datetime

from searchlake.plans.behaviour import municipality_survey_summary
from searchlake.plans.erasure import erase_user_searches
from searchlake.schemas import ENRICHED_SCHEMA, SEARCH_FIELDS
from searchlake.sinks.files import write_parquet


def test_the_latest_valid_answer_of_a_user_counts_for_the_municipality(spark):
    day = [datetime.datetime(2021, 4, d) for d in range(1, 4)]
    rows = [
        (1, 5, 10, "safety", 1, day[0]), (2, 5, 11, "safety", 4, day[1]), (3, 5, 10, "safety", 9, day[2]),
        (4, None, 10, "safety", 2, day[0]), (5, None, 10, "safety", 2, day[0]), (6, 6, 20, "safety", 5, day[0]),
        (7, 6, 99, "safety", 5, day[0]), (8, 6, 10, None, 5, day[0]), (9, 6, 1, "safety", 5, day[0]),
    ]
    answers = spark.createDataFrame(
        rows, "answerId long, userId long, geographyId long, question string, rating long, answeredAt timestamp_ntz"
    )
    levels = spark.createDataFrame(
        [(1, "Greece", None, None), (10, "Greece", 10, "North"), (11, "Greece", 10, "North"), (20, "Greece", 20, None)],
        "geographyId long, country string, municipalityId long, municipality string",
    )
    got = {r.municipalityId: tuple(r)[2:] for r in municipality_survey_summary(answers, levels).collect()}
    assert got == {
        10: ("North", "safety", 3, 8 / 3, 2 / 3),
        20: (None, "safety", 1, 5.0, 0.0), None: (None, "safety", 4, 13 / 4, 0.5),
    }


def test_erasure_keeps_searches_that_others_made_too_and_can_run_again(spark, scratch):
    names = [name for name, _ in SEARCH_FIELDS]
    rows = [(user, *[{"areaIDs": [area]}.get(name) for name in names]) for user, area in [(1, 7), (2, 7), (1, 8), (None, 9)]]
    fields = ", ".join(f"`{name}` {dtype.simpleString()}" for name, dtype in SEARCH_FIELDS)
    log, clean, enriched = f"{scratch}/log", f"{scratch}/clean", f"{scratch}/enriched"
    write_parquet(spark.createDataFrame(rows, f"userId long, {fields}"), log)
    countries = spark.createDataFrame([(7, "Greece"), (8, "Cyprus")], "geographyId long, country string")
    requests = spark.createDataFrame([(1,), (1,), (None,)], "userId long")
    for staging in ("first", "first", "second"):
        erase_user_searches(spark, requests, countries, log, clean, enriched, f"{scratch}/{staging}")
        assert sorted((r.userId or 0, r.areaIDs[0]) for r in spark.read.parquet(log).collect()) == [(0, 9), (2, 7)]
        assert sorted(r.areaIDs[0] for r in spark.read.parquet(clean).collect()) == [7, 9]
        found = spark.read.schema(ENRICHED_SCHEMA).parquet(enriched).collect()
        assert {(r.areaID, r.country) for r in found} == {(7, "Greece"), (9, None)}
