"""Hierarchy resolution against a plain parent walk, on hand-built and random forests."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from searchlake.operators.hierarchy import area_paths, resolve_hierarchy
from searchlake.tables import geography

SCHEMA = "geographyId bigint, parentId string, name string, areaType string"


def walk(nodes: dict[int, tuple[str | None, str]]):
    """Brute force: follow parents one step at a time, remembering visited ids."""
    parsed = {}
    for gid, (ptext, _) in nodes.items():
        text = None if ptext is None else ptext.strip(" ")
        ok = text is not None and text.split(".")[0].isdigit() and (
            "." not in text or set(text.split(".", 1)[1]) <= {"0"}
        ) and text.count(".") <= 1 and text.isascii()
        parsed[gid] = int(text.split(".")[0]) if ok and int(text.split(".")[0]) < 2**63 else None
    out = {}
    for gid in nodes:
        seen, cur, depth, path = {gid}, gid, 0, [gid]
        while True:
            pid = parsed[cur]
            if pid is None:
                out[gid] = (None, None, None, "bad_parent", None)
                break
            if pid == 0:
                out[gid] = (cur, depth, nodes[cur][1], None, list(reversed(path)))
                break
            if pid not in nodes:
                out[gid] = (None, None, None, "missing_parent", None)
                break
            if pid in seen:
                out[gid] = (None, None, None, "cycle", None)
                break
            seen.add(pid)
            path.append(pid)
            cur, depth = pid, depth + 1
    return out


def resolved(spark, nodes, **options):
    rows = [(gid, p, name, "area") for gid, (p, name) in nodes.items()]
    df = spark.createDataFrame(rows, SCHEMA)
    got = resolve_hierarchy(df, with_paths=True, **options).collect()
    return {r.geographyId: (r.rootId, r.depth, r.country, r.reason, r.path) for r in got}


def test_broken_chains_terminate_with_reasons(spark):
    nodes = {
        1: ("0", "Greece"), 2: ("0", "Cyprus"), 10: ("1", "Attica"), 20: ("2", "Nicosia"),
        100: ("10", "Athens"), 1000: ("100", "Plaka"), 30: ("99", "Orphan"), 50: (None, "NoParent"),
        40: ("41", "A"), 41: ("40", "B"), 60: ("60", "Self"), 0: ("2", "Zero"), 70: ("12.5", "Frac"),
        71: ("70", "BelowFrac"), 72: ("40", "BelowCycle"),
    }
    got = resolved(spark, nodes)
    assert got == walk(nodes)
    assert got[1000][2] == "Greece" and got[1000][1] == 3
    assert got[0][2] == "Cyprus"
    assert got[40][3] == got[60][3] == got[72][3] == "cycle"
    assert got[30][3] == "missing_parent"
    assert got[50][3] == got[71][3] == "bad_parent"


def test_duplicate_ids_are_rejected(spark):
    import pytest

    from searchlake.operators.hierarchy import DuplicateAreaIds

    rows = [(1, "0", "Greece", "country"), (20, "1", "A", "region"), (20, "1", "B", "region")]
    with pytest.raises(DuplicateAreaIds):
        resolve_hierarchy(spark.createDataFrame(rows, SCHEMA))


def test_deep_chain(spark):
    nodes = {1: ("0", "Root")}
    nodes.update({i: (str(i - 1), f"n{i}") for i in range(2, 60)})
    got = resolved(spark, nodes)
    assert got[59][1] == 58 and got[59][4] == list(range(1, 60))


parents = st.one_of(
    st.integers(min_value=0, max_value=25).map(str),
    st.sampled_from([None, "x", " 3 ", "4.0", "5.5", ""]),
)


@settings(max_examples=8, deadline=None)
@given(st.dictionaries(st.integers(min_value=1, max_value=20), parents, min_size=1, max_size=20))
def test_random_forests_match_parent_walk(spark, forest):
    nodes = {gid: (p, f"name{gid}") for gid, p in forest.items()}
    assert resolved(spark, nodes) == walk(nodes)


def test_salted_shuffle_path_matches_broadcast(spark, small_tables):
    geo = geography(spark, small_tables)
    fast = {(r.geographyId, r.depth, tuple(r.path)) for r in area_paths(geo).collect()}
    salted = {
        (r.geographyId, r.depth, tuple(r.path))
        for r in area_paths(geo, broadcast_max_rows=0, hot_fraction=0.01, salt_buckets=4).collect()
    }
    assert fast == salted


def test_enrich_salted_path_matches(spark, small_tables):
    from collections import Counter

    from searchlake import jobs
    from searchlake.operators.enrich import enrich_searches
    from searchlake.operators.hierarchy import area_countries

    clean = jobs.clean_search_data(spark, small_tables)
    lookup = area_countries(geography(spark, small_tables))
    plain = Counter(str(r) for r in enrich_searches(clean, lookup).collect())
    salted = Counter(
        str(r) for r in enrich_searches(clean, lookup, broadcast_max_rows=0, hot_fraction=0.01).collect()
    )
    assert plain == salted


def test_salted_join_spreads_a_key_holding_a_third_of_the_rows(spark):
    from pyspark.sql import functions as F

    from searchlake.operators.joins import lookup_join

    facts = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2).alias("k"), F.col("id")
    )
    lookup = spark.range(1, 1000).select(F.col("id").alias("key"), (F.col("id") * 10).alias("value"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)

    def largest_task(hot_fraction):
        joined = lookup_join(facts, lookup, "k", "key", "left", broadcast_max_rows=0,
                             hot_fraction=hot_fraction, salt_buckets=8)
        return max(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()), joined

    try:
        unsalted, _ = largest_task(1.0)
        salted, joined = largest_task(0.01)
        rows = joined.collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == 30000
    assert all(r.value == r.k * 10 for r in rows if r.k < 1000)
    assert unsalted >= 10000
    assert salted < 0.5 * unsalted, (salted, unsalted)
