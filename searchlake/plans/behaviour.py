"""How users move between searches and areas, and how they rate municipalities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlake.operators.enrich import left_lookup_join
from searchlake.operators.joins import lookup_join


def _areas(column: str) -> F.Column:
    return F.array_compact(F.coalesce(F.col(column), F.array().cast("array<bigint>")))


def repeat_search_sessions(searches: DataFrame, area_country: DataFrame, **join_options) -> DataFrame:
    """What changes between consecutive searches of a session, per country and listing type of the earlier one.

    Replayed records count once; searches of a session follow ``searchedAt``, then ``searchId``.
    A pair counts once in each country its earlier search names, and under NULL if it names
    none. Prices are compared only where both searches have the same listing type and the
    bound. For areas, order, repeats and NULL entries don't matter.
    """
    in_order = Window.partitionBy("sessionId").orderBy("searchedAt", "searchId")
    columns = ["listingType", "priceLow", "priceHigh", "areaIDs"]
    pairs = (
        searches.select("searchId", "sessionId", "searchedAt", *columns)
        .dropDuplicates(["searchId"])
        .withColumn("_next", F.lead(F.struct(*columns)).over(in_order))
        .where(F.col("_next").isNotNull())
    )
    same_type = F.col("listingType") == F.col("_next.listingType")
    changes = pairs.select(
        "searchId", "listingType",
        F.when(same_type, F.col("_next.priceLow") - F.col("priceLow")).alias("_low"),
        F.when(same_type, F.col("_next.priceHigh") - F.col("priceHigh")).alias("_high"),
        (F.size(F.array_except(_areas("_next.areaIDs"), _areas("areaIDs"))) > 0).alias("_added"),
        (F.size(F.array_except(_areas("areaIDs"), _areas("_next.areaIDs"))) > 0).alias("_dropped"),
        F.explode_outer(F.array_distinct("areaIDs")).alias("areaID"),
    )
    tagged = left_lookup_join(changes, area_country, **join_options).drop("areaID").dropDuplicates(["searchId", "country"])
    return tagged.groupBy("country", "listingType").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("_low") > 0).alias("lowRaised"),
        F.count_if(F.col("_low") < 0).alias("lowLowered"),
        F.count_if(F.col("_high") > 0).alias("highRaised"),
        F.count_if(F.col("_high") < 0).alias("highLowered"),
        F.avg("_low").alias("avgLowChange"),
        F.avg("_high").alias("avgHighChange"),
        F.count_if("_added").alias("areasAdded"),
        F.count_if("_dropped").alias("areasDropped"),
    )


def related_areas(clean: DataFrame, related: int = 10) -> DataFrame:
    """For each area, the ``related`` areas whose searches overlap most with its own (Jaccard), ties by smaller id.

    Searches naming the same set of areas are counted first, so a popular combination is
    paired up once. Each pair is counted in one direction and mirrored at the end.
    """
    named = F.array_sort(F.array_distinct(F.array_compact("areaIDs")))
    sets = clean.select(named.alias("_set")).where(F.size("_set") > 0).groupBy("_set").agg(F.count(F.lit(1)).alias("_n"))
    totals = sets.select(F.explode("_set").alias("_area"), "_n").groupBy("_area").agg(F.sum("_n").alias("_total"))
    firsts = sets.where(F.size("_set") > 1).select("_set", "_n", F.posexplode("_set").alias("_at", "areaID"))
    later = F.slice("_set", F.col("_at") + 2, F.size("_set"))
    pairs = (
        firsts.select("areaID", F.explode(later).alias("relatedID"), "_n")
        .groupBy("areaID", "relatedID")
        .agg(F.sum("_n").alias("searches"))
        .join(totals.select(F.col("_area").alias("areaID"), F.col("_total").alias("_first")), "areaID")
        .join(totals.select(F.col("_area").alias("relatedID"), F.col("_total").alias("_second")), "relatedID")
    )
    both_ways = pairs.select(
        F.inline(F.array(
            F.struct("areaID", "relatedID"),
            F.struct(F.col("relatedID").alias("areaID"), F.col("areaID").alias("relatedID")),
        )),
        "searches",
        (F.col("searches") / (F.col("_first") + F.col("_second") - F.col("searches"))).alias("overlap"),
    )
    best = Window.partitionBy("areaID").orderBy(F.desc("overlap"), "relatedID")
    ranked = both_ways.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= related)
    return ranked.select("areaID", "rank", "relatedID", "searches", "overlap")


def municipality_survey_summary(answers: DataFrame, levels: DataFrame, **join_options) -> DataFrame:
    """Users' ratings of each municipality and of each country as a whole, per question.

    ``levels`` is the resolved geography with the municipality of every area. An answer about a
    smaller area counts for its municipality. Of a user's answers to one question about one
    municipality the latest counts; answers without a user count each. Ratings outside 1 to 5,
    unnamed questions and places outside every municipality are left out. ``municipalityId`` is
    NULL in the rows of whole countries, where every answer weighs the same.
    """
    valid = answers.where(F.col("rating").between(1, 5) & F.col("question").isNotNull())
    lookup = levels.select("geographyId", "country", "municipalityId", "municipality")
    placed = lookup_join(valid, lookup, "geographyId", "geographyId", "left", **join_options)
    latest = (
        placed.where(F.col("municipalityId").isNotNull())
        .withColumn("_alone", F.when(F.col("userId").isNull(), F.col("answerId")))
        .groupBy("country", "municipalityId", "municipality", "question", "userId", "_alone")
        .agg(F.max_by("rating", F.struct("answeredAt", "answerId")).alias("rating"))
    )
    per_municipality = latest.groupBy("country", "question", "municipalityId", "municipality").agg(
        F.count(F.lit(1)).alias("answers"), F.sum("rating").alias("_sum"), F.count_if(F.col("rating") <= 2).alias("poor")
    )
    nobody = [F.lit(None).cast("bigint").alias("municipalityId"), F.lit(None).cast("string").alias("municipality")]
    either = F.explode(F.array(F.struct("municipalityId", "municipality"), F.struct(*nobody))).alias("_place")
    rolled = per_municipality.select("country", "question", either, "answers", "_sum", "poor")
    return rolled.groupBy("country", "_place", "question").agg(
        F.sum("answers").alias("answers"), (F.sum("_sum") / F.sum("answers")).alias("averageRating"),
        (F.sum("poor") / F.sum("answers")).alias("poorShare"),
    ).select("country", "_place.*", "question", "answers", "averageRating", "poorShare")
