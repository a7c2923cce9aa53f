"""Users' history with keys cut into pieces, and active users against exact counts."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from searchlake import jobs, tables
from searchlake.operators.hierarchy import area_countries
from searchlake.operators.history import with_history


def test_history_of_a_key_that_holds_most_events(spark):
    draw = random.Random(4)
    start = datetime(2021, 4, 1)
    events = [
        (i, draw.choice([1, 1, 1, 1, 2, 3, None]), start + timedelta(microseconds=draw.randint(0, 400)), draw.random() < 0.5) for i in range(3000)
    ]
    table = spark.createDataFrame(events, "id long, who long, at timestamp_ntz, flag boolean")
    found = with_history(table, "who", "at", {"flagged": F.col("flag")}, {"last": F.struct("at", "id")})
    by_key = defaultdict(list)
    for event in events:
        by_key[event[1]].append(event)
    for row in found.collect():
        earlier = [e for e in by_key[row.who] if e[2] < row["at"]] if row.who else []
        assert row.flagged == sum(e[3] for e in earlier)
        assert (tuple(row["last"]) if row["last"] else None) == max(((e[2], e[0]) for e in earlier), default=None)


def test_active_users_are_close_to_exact_counts(spark, small_tables):
    countries = {r.geographyId: r.country for r in area_countries(tables.geography(spark, small_tables)).collect()}
    users = defaultdict(set)
    for r in tables.search_logs(spark, small_tables).where("userId IS NOT NULL").select("date", "userId", "device", "areaIDs").collect():
        try:
            day = date.fromisoformat((r.date or "")[:10])
        except ValueError:
            continue
        for country in {None, *(countries.get(a) for a in r.areaIDs or [])}:
            for device in {None, r.device}:
                users[day, country, device].add(r.userId)
    days = {day for day, _, _ in users}
    want = defaultdict(set)
    for (day, country, device), who in users.items():
        for span in (1, 7, 28):
            for later in range(span):
                if day + timedelta(later) in days:
                    want[day + timedelta(later), span, country, device] |= who
    found = {(r.day, r["days"], r.country, r.device): r.users for r in jobs.active_users_by_day(spark, small_tables).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[k] - len(who)) <= max(1, 0.05 * len(who)) for k, who in want.items())
