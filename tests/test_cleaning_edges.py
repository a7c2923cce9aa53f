"""Hand-built search rows covering every cleaning and filling rule, under ANSI on and off."""

from __future__ import annotations

from collections import Counter


from searchlake.operators.cleaning import clean_searches, keep_empty_array_rows
from searchlake.operators.enrich import enrich_searches
from searchlake.operators.fill import fill_search_ranges
from searchlake.operators.hierarchy import area_countries
from searchlake.schemas import SEARCH_COLUMNS, SEARCH_SCHEMA
from searchlake.functions.columns import array_length

GEOGRAPHY = [
    (1, "0", "Greece", "country"),
    (2, "0", "Cyprus", "country"),
    (10, "1", "Attica", "region"),
    (20, "2", "Nicosia", "region"),
    (100, "10.0", "Athens", "municipality"),
    (1000, " 100 ", "Plaka", "neighbourhood"),
]


def search(date=None, listing=None, low=None, high=None, areas=None, broker=None, group=None):
    row = dict.fromkeys(SEARCH_COLUMNS)
    row.update(date=date, listingType=listing, priceLow=low, priceHigh=high, areaIDs=areas,
               brokerID=broker, brokerIDs=group)
    return tuple(row[c] for c in SEARCH_COLUMNS)


SEARCHES = [
    search("d1", "sale", areas=[1000], group=[]),
    search("d1", "sale", areas=[1000], group=[]),
    search("d1", "sale", areas=[1000], group=None),
    search("d2", "rent", areas=[20, 100], group=[]),
    search("d3", "rent", 300, 800, areas=[20, 20], group=[]),
    search("d4", "Sale", areas=[777], group=[]),
    search("d5", None, areas=[], group=[]),
    search("d6", "sale", 0, None, areas=None, group=[]),
    search("d7", "sale", areas=[1], broker=7, group=[]),
    search("d8", "sale", areas=[1], group=[7]),
    search("d9", "sale", areas=[1], group=[None]),
    search(),
    search(group=[]),
    search("d10", "sale", areas=[1, None], group=[]),
]


def test_clean_and_fill_rules(spark, ansi):
    df = spark.createDataFrame(SEARCHES, SEARCH_SCHEMA)
    clean = df.transform(clean_searches).transform(fill_search_ranges)
    rows = {(r.date, r.priceLow, r.priceHigh, r.livingAreaLow, r.livingAreaHigh) for r in clean.collect()}
    assert clean.count() == 9
    assert ("d1", 998, 99999999, 3, 99999999) in rows
    assert ("d2", 9, 999999, 3, 99999999) in rows
    assert ("d3", 300, 800, 3, 99999999) in rows
    assert ("d4", None, None, 3, 99999999) in rows
    assert ("d6", 0, 99999999, 3, 99999999) in rows
    assert (None, None, None, 3, 99999999) in rows
    assert not {r[0] for r in rows} & {"d7", "d8", "d9"}


def test_enriched_countries(spark, ansi):
    df = spark.createDataFrame(SEARCHES, SEARCH_SCHEMA)
    geo = spark.createDataFrame(GEOGRAPHY, "geographyId bigint, parentId string, name string, areaType string")
    clean = df.transform(clean_searches).transform(fill_search_ranges)
    enriched = enrich_searches(clean, area_countries(geo))
    assert Counter(r.country for r in enriched.collect()) == Counter({"Greece": 4, "Cyprus": 3, None: 2})


def test_broker_group_filter_keeps_null_arrays_in_both_modes(spark, ansi):
    df = spark.createDataFrame([([],), (None,), ([None],), ([1],)], "brokerIDs array<bigint>")
    kept = df.transform(keep_empty_array_rows, "brokerIDs").collect()
    assert sorted(str(r.brokerIDs) for r in kept) == ["None", "[]"]


def test_array_length_in_both_modes(spark, ansi):
    df = spark.createDataFrame([([],), (None,), ([None],), ([1, 1],)], "a array<bigint>")
    assert [r[0] for r in df.select(array_length("a")).collect()] == [0, -1, 1, 2]


def test_distinct_keeps_array_order_and_null_vs_empty(spark):
    rows = [search("d", areas=[1, 2], group=[]), search("d", areas=[2, 1], group=[]),
            search("d", areas=[1, 2], group=None), search("d", areas=[1, 2], group=[])]
    df = spark.createDataFrame(rows, SEARCH_SCHEMA)
    assert df.transform(clean_searches).count() == 3


def test_price_defaults_need_exact_listing_type(spark):
    rows = [search(listing=t, group=[]) for t in ["sale", "Sale", " sale", "RENT", "rent", "auction", None]]
    filled = spark.createDataFrame(rows, SEARCH_SCHEMA).transform(fill_search_ranges)
    got = {r.listingType: (r.priceLow, r.priceHigh) for r in filled.collect()}
    assert got["sale"] == (998, 99999999)
    assert got["rent"] == (9, 999999)
    for other in ["Sale", " sale", "RENT", "auction", None]:
        assert got[other] == (None, None)


def test_clean_plan_has_one_shuffle_and_no_python(spark, small_tables):
    from searchlake import tables
    from searchlake.plans.load import clean_search_data

    plan = clean_search_data(tables.search_logs(spark, small_tables))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan
    assert "PushedFilters" in plan or "Filter" in plan


def test_enrich_explode_drops_null_and_empty(spark):
    df = spark.createDataFrame([([1, None, 1],), (None,), ([],)], "areaIDs array<bigint>")
    lookup = spark.createDataFrame([(1, "X")], "geographyId bigint, country string")
    from searchlake.operators.enrich import explode_array, left_lookup_join

    out = left_lookup_join(explode_array(df), lookup).collect()
    assert Counter((r.areaID, r.country) for r in out) == Counter({(1, "X"): 2, (None, None): 1})


def test_integral_text_parsing(spark, ansi):
    from searchlake.functions.columns import integral_text_valid, parse_integral_text

    cases = {
        "12": (12, True), " 12 ": (12, True), "12.0": (12, True), "12.000": (12, True), "007": (7, True),
        "12.5": (None, False), "-1": (None, False), "+1": (None, False), "1e3": (None, False),
        "": (None, False), "   ": (None, False), "x": (None, False), "\t12": (None, False),
        "9223372036854775807": (9223372036854775807, True), "9223372036854775808": (None, False),
        None: (None, True),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: (r.v, r.ok) for r in df.select("t", parse_integral_text("t").alias("v"),
                                                integral_text_valid("t").alias("ok")).collect()}
    assert got == cases


def test_event_time_and_day_parsing(spark, ansi):
    import datetime

    from searchlake.functions.columns import date_prefix, event_time

    cases = {
        "2021-04-01 10:20:30": (datetime.datetime(2021, 4, 1, 10, 20, 30), datetime.date(2021, 4, 1)),
        "2021-02-30 10:20:30": (None, None),
        "2021-04-01T10:20:30": (None, datetime.date(2021, 4, 1)),
        "2021-04-01 25:00:00": (None, datetime.date(2021, 4, 1)),
        "2021-04-01": (None, datetime.date(2021, 4, 1)),
        "21-04-01 10:20:30": (None, None),
        "": (None, None),
        None: (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: (r.t, r.day) for r in df.select("d", event_time("d").alias("t"), date_prefix("d").alias("day")).collect()}
    assert got == cases
