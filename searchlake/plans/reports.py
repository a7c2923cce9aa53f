"""Country-level reports over the clean and enriched datasets and the raw log.

Every report is a grouped aggregate whose partial (map-side) phase collapses
hot keys before the shuffle, so a country or area holding a large share of
the rows does not overload one task. Top-k reports use ``row_number`` with a
rank filter, which Spark plans with a partial window group limit below the
shuffle: each task forwards at most k rows per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlake.functions.columns import date_prefix, event_time
from searchlake.operators.cleaning import distinct_rows, drop_all_null_rows, select_fields
from searchlake.operators.enrich import explode_array, left_lookup_join
from searchlake.operators.joins import lookup_join
from searchlake.schemas import AMENITY_COLUMNS, SEARCH_COLUMNS

EXACT_TYPES = ("sale", "rent")


def _count(alias: str) -> F.Column:
    return F.count(F.lit(1)).alias(alias)


def area_searches_by_country(enriched: DataFrame) -> DataFrame:
    """Enriched rows per country value, NULL included."""
    return enriched.groupBy("country").agg(_count("searches"))


def searches_by_country_listing_type(clean: DataFrame, area_country: DataFrame, **join_options) -> DataFrame:
    """Area mentions and distinct searches per (country, listingType).

    Each clean row is one search occurrence; it counts once per country it
    names. The clean rows get a row id before the explode so equal clean
    rows stay separate searches.
    """
    keyed = clean.select(F.monotonically_increasing_id().alias("_search"), "listingType", "areaIDs")
    tagged = left_lookup_join(explode_array(keyed, "areaIDs", "areaID"), area_country, **join_options)
    per_search = tagged.groupBy("country", "listingType", "_search").agg(_count("_mentions"))
    return per_search.groupBy("country", "listingType").agg(
        F.sum("_mentions").cast("bigint").alias("areaMentions"), _count("searches")
    )


def _exact_priced(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("country").isNotNull() & F.col("listingType").isin(*EXACT_TYPES))


def price_bounds_by_country(enriched: DataFrame) -> DataFrame:
    """Rows, mean bounds, smallest lower and largest upper price per (country, sale/rent)."""
    return _exact_priced(enriched).groupBy("country", "listingType").agg(
        _count("rows"),
        F.avg("priceLow").alias("avgPriceLow"),
        F.avg("priceHigh").alias("avgPriceHigh"),
        F.min("priceLow").alias("minPriceLow"),
        F.max("priceHigh").alias("maxPriceHigh"),
    )


def price_demand_curve(enriched: DataFrame) -> DataFrame:
    """How many area searches a property matches at any price, per (country, sale/rent).

    A row matches every whole price from its lower to its upper bound. ``searches``
    holds from ``priceFrom`` up to the next one listed. Rows are first summed to
    one change per price, so the running total is over distinct prices only.
    """
    changes = _exact_priced(enriched).where(F.col("priceLow") <= F.col("priceHigh")).select(
        "country", "listingType",
        F.inline(F.array(
            F.struct(F.col("priceLow").alias("priceFrom"), F.lit(1).alias("_change")),
            F.struct((F.col("priceHigh") + 1).alias("priceFrom"), F.lit(-1).alias("_change")),
        )),
    )
    per_price = changes.groupBy("country", "listingType", "priceFrom").agg(F.sum("_change").alias("_change"))
    up_to = Window.partitionBy("country", "listingType").orderBy("priceFrom").rowsBetween(Window.unboundedPreceding, 0)
    return per_price.where(F.col("_change") != 0).select(
        "country", "listingType", "priceFrom", F.sum("_change").over(up_to).alias("searches")
    )


def price_percentiles_by_country(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of priceHigh per (country, sale/rent).

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    aggregate is partial per task; rank error is at most ``1/accuracy``.
    """
    priced = _exact_priced(enriched).where(F.col("priceHigh").isNotNull())
    return priced.groupBy("country", "listingType").agg(
        _count("rows"),
        F.percentile_approx("priceHigh", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "country", "listingType", "rows",
        F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"),
    )


def distinct_users_by_country(search_logs: DataFrame, area_country: DataFrame, **join_options) -> DataFrame:
    """Approximate distinct signed-in users per country (HyperLogLog++, about 1% error).

    Pairs of (user, area) are deduplicated before the lookup so that replays
    and repeated searches do not grow the join.
    """
    pairs = (
        search_logs.where(F.col("userId").isNotNull())
        .select("userId", F.explode("areaIDs").alias("areaID"))
        .where(F.col("areaID").isNotNull())
        .distinct()
    )
    tagged = left_lookup_join(pairs, area_country, **join_options).where(F.col("country").isNotNull())
    return tagged.groupBy("country").agg(F.approx_count_distinct("userId", 0.01).alias("users"))


def top_areas_per_country(enriched: DataFrame, geography: DataFrame, k: int = 10) -> DataFrame:
    """The k most mentioned areas per country, ties by smaller areaID, with the area's name."""
    counts = (
        enriched.where(F.col("country").isNotNull() & F.col("areaID").isNotNull())
        .groupBy("country", "areaID")
        .agg(_count("mentions"))
    )
    order = Window.partitionBy("country").orderBy(F.col("mentions").desc(), F.col("areaID").asc())
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = geography.select(F.col("geographyId"), F.col("name"))
    named = top.join(names, top["areaID"] == names["geographyId"], "left")
    return named.select("country", F.col("rank").cast("int").alias("rank"), "areaID", "name", "mentions")


def amenity_demand_by_country(enriched: DataFrame) -> DataFrame:
    """Per country and amenity flag: rows with the flag set and rows with it true.

    One pass: all nine flags are aggregated side by side, then unpivoted, so
    every flag appears for every country even when its counts are zero.
    """
    aggs = []
    for flag in AMENITY_COLUMNS:
        aggs.append(F.count(F.col(flag)).alias(f"{flag}__set"))
        aggs.append(F.count(F.when(F.col(flag), F.lit(1))).alias(f"{flag}__true"))
    wide = enriched.groupBy("country").agg(*aggs)
    stack = ", ".join(f"'{flag}', `{flag}__set`, `{flag}__true`" for flag in AMENITY_COLUMNS)
    return wide.selectExpr(
        "country", f"stack({len(AMENITY_COLUMNS)}, {stack}) AS (amenity, setRows, trueRows)"
    ).select("country", "amenity", F.col("setRows").cast("bigint"), F.col("trueRows").cast("bigint"))


def daily_searches_by_country(enriched: DataFrame) -> DataFrame:
    """Enriched rows per (day of the search date, country); unreadable dates give a NULL day."""
    return enriched.groupBy(date_prefix("date").alias("day"), "country").agg(_count("searches"))


def area_type_demand(enriched: DataFrame, geography: DataFrame) -> DataFrame:
    """Enriched rows per (country, areaType of the searched area)."""
    counts = enriched.groupBy("country", "areaID").agg(_count("_n"))
    types = geography.select("geographyId", "areaType")
    typed = counts.join(types, counts["areaID"] == types["geographyId"], "left")
    return typed.groupBy("country", "areaType").agg(F.sum("_n").cast("bigint").alias("searches"))


def unknown_search_areas(enriched: DataFrame, geography: DataFrame) -> DataFrame:
    """Searched ids with no country, their mentions, and whether the id exists in geography."""
    counts = (
        enriched.where(F.col("areaID").isNotNull() & F.col("country").isNull())
        .groupBy("areaID")
        .agg(_count("mentions"))
    )
    ids = geography.select(F.col("geographyId"), F.lit(True).alias("_known"))
    joined = counts.join(ids, counts["areaID"] == ids["geographyId"], "left")
    return joined.select("areaID", "mentions", F.coalesce("_known", F.lit(False)).alias("inGeography"))


def _deduplicated_rows(search_logs: DataFrame) -> DataFrame:
    return search_logs.transform(select_fields).transform(distinct_rows).transform(drop_all_null_rows)


def broker_search_activity(search_logs: DataFrame) -> DataFrame:
    """Searches removed as broker-made, per broker id: own searches and group searches.

    Every deduplicated row names its own broker and its group's brokers in one
    list, so the log is deduplicated once for both counts.
    """

    def named(broker: F.Column, own: int, group: int) -> F.Column:
        return F.struct(broker.alias("brokerID"), F.lit(own).alias("_own"), F.lit(group).alias("_group"))

    own = F.array(named(F.col("brokerID"), 1, 0))
    group = F.transform(F.array_distinct("brokerIDs"), lambda broker: named(broker, 0, 1))
    brokers = _deduplicated_rows(search_logs).select(F.inline(F.flatten(F.array_compact(F.array(own, group)))))
    return brokers.where(F.col("brokerID").isNotNull()).groupBy("brokerID").agg(
        F.sum("_own").alias("ownSearches"), F.sum("_group").alias("groupSearches")
    )


def category_mix_by_country(enriched: DataFrame) -> DataFrame:
    """Enriched rows per (country, category), exact values."""
    return enriched.groupBy("country", "category").agg(_count("searches"))


def rooms_demand_by_country(enriched: DataFrame) -> DataFrame:
    """Enriched rows per (country, roomsLow); NULL means no minimum was given."""
    return enriched.groupBy("country", "roomsLow").agg(_count("searches"))


def device_mix_by_country(search_logs: DataFrame, area_country: DataFrame, **join_options) -> DataFrame:
    """Distinct non-broker searches (by searchId) per (country, device).

    Replays carry the same searchId, so distinct (searchId, country, device)
    triples count each search once per country it names.
    """
    rows = search_logs.where(
        F.col("brokerID").isNull() & (F.coalesce(F.array_size("brokerIDs"), F.lit(0)) == 0)
    ).select("searchId", "device", F.explode(F.array_distinct("areaIDs")).alias("areaID"))
    tagged = left_lookup_join(rows, area_country, **join_options).where(F.col("country").isNotNull())
    triples = tagged.select("searchId", "country", "device").distinct()
    return triples.groupBy("country", "device").agg(_count("searches"))


def inverted_price_ranges(clean: DataFrame) -> DataFrame:
    """Clean rows whose filled lower price exceeds the upper one, per listingType."""
    return (
        clean.where(F.col("priceLow") > F.col("priceHigh"))
        .groupBy("listingType")
        .agg(_count("rows"))
    )


def duplicate_search_report(search_logs: DataFrame) -> DataFrame:
    """Rows, distinct records (searchId), replays, distinct 21-field searches and near copies.

    The two distinct counts are separate aggregates: in one, every row would be
    shuffled once per count with all its fields.
    """
    searches = search_logs.transform(select_fields).transform(distinct_rows).select(F.count(F.lit(1))).scalar()
    per_record = search_logs.groupBy("searchId").agg(_count("_rows"))
    totals = per_record.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rowsIn"), F.count("searchId").alias("records")
    ).withColumn("distinctSearches", searches)
    return totals.select(
        "rowsIn", "records",
        (F.col("rowsIn") - F.col("records")).alias("replays"),
        "distinctSearches",
        (F.col("records") - F.col("distinctSearches")).alias("nearCopies"),
    )


def top_users(search_logs: DataFrame, k: int = 100) -> DataFrame:
    """The k signed-in users with most distinct searchIds, ties by smaller userId."""
    per_user = (
        search_logs.where(F.col("userId").isNotNull())
        .select("userId", "searchId")
        .distinct()
        .groupBy("userId")
        .agg(_count("searches"))
    )
    order = Window.orderBy(F.col("searches").desc(), F.col("userId").asc())
    top = per_user.orderBy(F.col("searches").desc(), F.col("userId").asc()).limit(k)
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "userId", "searches")


def late_arrivals_by_day(search_logs: DataFrame, allowed_delay_hours: int = 1) -> DataFrame:
    """Records (one per searchId) per arrival day, and those arriving over an hour after the search."""
    records = search_logs.select("searchId", "loggedAt", "date").dropDuplicates(["searchId"])
    ran = event_time("date")
    late = F.coalesce(
        F.col("loggedAt") > ran + F.make_dt_interval(F.lit(0), F.lit(allowed_delay_hours)), F.lit(False)
    )
    return records.groupBy(F.to_date("loggedAt").alias("day")).agg(
        _count("records"), F.count(F.when(late, F.lit(1))).alias("lateRecords")
    )


def frequent_search_areas(enriched: DataFrame, support: float = 0.01) -> DataFrame:
    """Areas holding at least ``support`` of all enriched rows, with exact counts.

    Counting per area is a partial aggregate, so a hot area costs one row
    per task; the total row count is a scalar subquery.
    """
    counts = enriched.where(F.col("areaID").isNotNull()).groupBy("areaID").agg(_count("mentions"))
    total = enriched.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("mentions") >= F.lit(support) * total).select("areaID", "mentions")


def geography_depth_profile(resolved: DataFrame) -> DataFrame:
    """Nodes per (root, depth) with the root's name; unresolved nodes are left out."""
    return (
        resolved.where(F.col("rootId").isNotNull())
        .groupBy("rootId", "depth", "country")
        .agg(_count("nodes"))
        .select("rootId", F.col("depth").cast("int"), "country", "nodes")
    )


def area_rollup_counts(enriched: DataFrame, paths: DataFrame) -> DataFrame:
    """Mentions of each resolvable area itself and of its whole subtree.

    Mentions are first counted per area (bounded by the number of areas),
    then each count is added to every ancestor on the area's path, so the
    explode is over areas, never over searches.
    """
    self_counts = (
        enriched.where(F.col("areaID").isNotNull()).groupBy("areaID").agg(_count("selfMentions"))
    )
    with_path = paths.join(self_counts, paths["geographyId"] == self_counts["areaID"], "inner")
    subtree = (
        with_path.select(F.explode("path").alias("geographyId"), "selfMentions")
        .groupBy("geographyId")
        .agg(F.sum("selfMentions").cast("bigint").alias("subtreeMentions"))
    )
    nodes = paths.select("geographyId")
    out = nodes.join(self_counts, nodes["geographyId"] == self_counts["areaID"], "left").join(
        subtree, "geographyId", "left"
    )
    return out.select(
        "geographyId",
        F.coalesce("selfMentions", F.lit(0)).cast("bigint").alias("selfMentions"),
        F.coalesce("subtreeMentions", F.lit(0)).cast("bigint").alias("subtreeMentions"),
    )


def load_quality_report(search_logs: DataFrame, area_country: DataFrame, **join_options) -> DataFrame:
    """Row counts after each cleaning stage and of the enriched output.

    The log is read and deduplicated once. Each distinct row is spread over the
    areas it would be enriched with, or over one row without an area, and the
    first of these rows carries its counts. All counts are summed per area
    before the areas are looked up.
    """
    rows = search_logs.groupBy(*SEARCH_COLUMNS).agg(_count("_copies"))
    not_null = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in SEARCH_COLUMNS])
    no_broker = not_null & F.col("brokerID").isNull()
    no_group = no_broker & (F.coalesce(F.array_size("brokerIDs"), F.lit(0)) == 0)
    spread = rows.select(
        "_copies", not_null.alias("_notNull"), no_broker.alias("_noBroker"), no_group.alias("_noGroup"),
        F.posexplode_outer(F.when(no_group, F.col("areaIDs"))).alias("_at", "areaID"),
    )
    first = F.coalesce("_at", F.lit(0)) == 0
    per_area = spread.groupBy("areaID").agg(
        F.sum(F.when(first, F.col("_copies"))).alias("input"),
        F.count_if(first).alias("distinct"),
        F.count_if(first & F.col("_notNull")).alias("not_all_null"),
        F.count_if(first & F.col("_noBroker")).alias("no_broker"),
        F.count_if(first & F.col("_noGroup")).alias("no_broker_group"),
        F.count("_at").alias("enriched"),
    )
    tagged = left_lookup_join(per_area, area_country, **join_options).withColumn(
        "enriched_no_country", F.when(F.col("country").isNull(), F.col("enriched"))
    )
    stages = [
        "input", "distinct", "not_all_null", "no_broker", "no_broker_group", "enriched", "enriched_no_country",
    ]
    totals = tagged.agg(*[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in stages])
    return totals.unpivot([], stages, "stage", "rows")


def broker_area_focus(search_logs: DataFrame, area_country: DataFrame, **join_options) -> DataFrame:
    """Where the broker-made searches that the load removes point, per country.

    Input rows are the 21 search fields after deduplication and all-NULL
    removal; a row is broker-made when brokerID is set or brokerIDs has an
    element. Per country value (NULL included): brokerRows, the broker rows
    naming at least one area there, and areaMentions, their area entries.
    """
    rows = _deduplicated_rows(search_logs).where(
        F.col("brokerID").isNotNull() | (F.coalesce(F.array_size("brokerIDs"), F.lit(0)) > 0)
    )
    keyed = rows.select(F.monotonically_increasing_id().alias("_row"), "areaIDs")
    tagged = left_lookup_join(explode_array(keyed, "areaIDs", "areaID"), area_country, **join_options)
    per_row = tagged.groupBy("country", "_row").agg(_count("_mentions"))
    return per_row.groupBy("country").agg(
        _count("brokerRows"), F.sum("_mentions").cast("bigint").alias("areaMentions")
    )


def session_search_depth(search_logs: DataFrame) -> DataFrame:
    """How many distinct searches browsing sessions hold, per device.

    Per device value (NULL included): sessions (distinct sessionId seen with
    that device), searches (distinct searchId), multiSearchSessions
    (sessions with two or more searches) and maxSearches (the largest
    session). Replays share searchId and count once.
    """
    per_session = (
        search_logs.select("device", "sessionId", "searchId")
        .distinct()
        .groupBy("device", "sessionId")
        .agg(_count("_searches"))
    )
    return per_session.groupBy("device").agg(
        _count("sessions"),
        F.sum("_searches").cast("bigint").alias("searches"),
        F.count(F.when(F.col("_searches") >= 2, 1)).alias("multiSearchSessions"),
        F.max("_searches").alias("maxSearches"),
    )


def searches_by_region(enriched: DataFrame, levels: DataFrame, **join_options) -> DataFrame:
    """Area searches rolled up to each region and prefecture, with the share of the country's total.

    ``levels`` is ``area_levels`` output (nearest region and prefecture of
    every area, by id and name). One row per country, level (``region`` or
    ``prefecture``) and area id present: name, searches (enriched rows whose
    area lies at or below it) and share (of the country's enriched rows).
    Areas are kept apart by id, since different areas share names.
    """
    per_area = enriched.where(F.col("country").isNotNull()).groupBy("country", "areaID").agg(_count("_n"))
    lookup = levels.select("geographyId", "region", "regionId", "prefecture", "prefectureId")
    tagged = lookup_join(per_area, lookup, "areaID", "geographyId", "left", **join_options)
    rolled = tagged.select(
        "country", "_n",
        F.explode(F.array(
            F.struct(F.lit("region").alias("level"), F.col("regionId").alias("areaId"), F.col("region").alias("name")),
            F.struct(
                F.lit("prefecture").alias("level"), F.col("prefectureId").alias("areaId"),
                F.col("prefecture").alias("name"),
            ),
        )).alias("_lvl"),
    ).where(F.col("_lvl.areaId").isNotNull())
    counts = rolled.groupBy("country", F.col("_lvl.level").alias("level"), F.col("_lvl.areaId").alias("areaId"),
                            F.col("_lvl.name").alias("name")).agg(F.sum("_n").cast("bigint").alias("searches"))
    totals = per_area.groupBy("country").agg(F.sum("_n").alias("_total"))
    return counts.join(totals, "country").select(
        "country", "level", "areaId", "name", "searches", (F.col("searches") / F.col("_total")).alias("share")
    )
