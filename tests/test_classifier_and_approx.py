"""Held-out accuracy of the listing-type classifier and error bounds of the approximate reports."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from searchlake import jobs, tables
from searchlake.plans.classifier import classifier_records, label_listing_types, train_listing_type_model


def test_classifier_holds_out_a_fifth_and_stores_its_accuracy(spark, small_tables, scratch):
    records = classifier_records(tables.search_logs(spark, small_tables))
    trained = train_listing_type_model(records)
    labelled = records.where(F.col("listingType").isin("sale", "rent")).count()
    assert abs(trained.held_out_rows / labelled - 0.2) < 0.03
    assert trained.held_out_accuracy >= 0.9
    out = label_listing_types(records, scratch)
    accuracy = spark.read.parquet(f"{scratch}/accuracy").first()
    assert accuracy.held_out_accuracy >= 0.9 and accuracy.held_out_rows == trained.held_out_rows
    unknown = records.where(~F.col("listingType").isin("sale", "rent") | F.col("listingType").isNull())
    assert sorted(r.searchId for r in out.collect()) == sorted(r.searchId for r in unknown.collect())
    assert {r.predictedType for r in out.collect()} <= {"sale", "rent"}
    assert spark.read.parquet(f"{scratch}/records").count() == records.count()


def _exact_quantile(values, p):
    values = sorted(values)
    need = p * len(values)
    for i, v in enumerate(values):
        if i + 1 >= need:
            return v, i
    return values[-1], len(values) - 1


def test_price_percentiles_within_one_percent_of_rank(spark, small_tables):
    enriched = jobs.enrich_searches(spark, small_tables)
    groups = defaultdict(list)
    for r in enriched.where("country IS NOT NULL AND priceHigh IS NOT NULL AND listingType IN ('sale','rent')").collect():
        groups[(r.country, r.listingType)].append(r.priceHigh)
    got = {(r.country, r.listingType): r for r in jobs.price_percentiles_by_country(spark, small_tables).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        ordered = sorted(values)
        assert got[key].rows == len(values)
        for p, value in ((0.5, got[key].p50), (0.9, got[key].p90)):
            _, exact_rank = _exact_quantile(values, p)
            ranks = [i for i, v in enumerate(ordered) if v == value]
            assert ranks, "returned value must be an input value"
            assert min(abs(i - exact_rank) for i in ranks) <= math.ceil(0.01 * len(values))


def test_distinct_users_within_five_percent(spark, small_tables):
    lookup = {r.geographyId: r.country for r in jobs.area_countries(spark, small_tables).collect()}
    users = defaultdict(set)
    for r in tables.search_logs(spark, small_tables).where("userId IS NOT NULL").collect():
        for a in r.areaIDs or []:
            country = lookup.get(a)
            if country is not None:
                users[country].add(r.userId)
    got = {r.country: r.users for r in jobs.distinct_users_by_country(spark, small_tables).collect()}
    assert set(got) == set(users)
    for country, ids in users.items():
        assert abs(got[country] - len(ids)) <= 0.05 * len(ids)
