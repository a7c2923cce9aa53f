"""Reports on how demand and users change from day to day, and features of users' past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlake.functions.columns import date_prefix
from searchlake.operators.history import with_history
from searchlake.operators.joins import lookup_join
from searchlake.session import new_work_dir

RISING_PER_COUNTRY = 10
SPANS = (1, 7, 28)
# 2**14 registers: a standard error of 0.8 %, however many users there are.
SKETCH_SIZE = 14


def search_history_features(searches: DataFrame, answers: DataFrame) -> DataFrame:
    """What a user had searched and answered before each search; nothing later than the search counts.

    ``searches`` can hold replays. Only answers with a rating from 1 to 5 count.
    """
    rated = answers.where("rating BETWEEN 1 AND 5").select(
        "userId", F.col("answeredAt").alias("at"), F.struct("answeredAt", "answerId", "rating", "geographyId").alias("answer")
    )
    once = searches.dropDuplicates(["searchId"]).select("searchId", "userId", F.col("searchedAt").alias("at"))
    is_search = F.col("searchId").isNotNull()
    events = with_history(
        once.unionByName(rated, allowMissingColumns=True), "userId", "at",
        counts={"earlierSearches": is_search, "answers": ~is_search},
        latest={"lastSearchAt": F.when(is_search, F.col("at")), "last": F.col("answer")},
    )
    return events.where("searchId IS NOT NULL").select(
        "searchId", "earlierSearches", "lastSearchAt", "answers", F.col("last.rating").alias("lastRating"),
        F.col("last.geographyId").alias("lastRatedID"), F.col("last.answeredAt").alias("lastRatedAt"),
    )


def rising_areas(enriched: DataFrame) -> DataFrame:
    """The areas of each country that gained most searches in seven days over the seven before, for every day.

    Days count from the first one on which two whole weeks have passed. The log is read once; each
    area's daily counts are then added to the 14 days whose weeks they belong to.
    """
    daily = enriched.where("country IS NOT NULL").groupBy(date_prefix("date").alias("searched"), "country", "areaID").agg(F.count("*").alias("n"))
    folder = new_work_dir(enriched.sparkSession, "daily-areas")
    daily.where("searched IS NOT NULL").write.parquet(folder)
    daily = enriched.sparkSession.read.parquet(folder)

    days = daily.select(F.col("searched").alias("day")).distinct()
    first = daily.agg(F.min("searched").alias("first"))
    days = days.join(F.broadcast(first), F.expr("day >= date_add(first, 13)")).select("day")
    weeks = daily.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(13)))).withColumn("day", F.expr("date_add(searched, later)"))
    rises = weeks.groupBy("day", "country", "areaID").agg(
        F.sum(F.when(F.col("later") < 7, F.col("n")).otherwise(0)).alias("searches"),
        F.sum(F.when(F.col("later") >= 7, F.col("n")).otherwise(0)).alias("searchesBefore"),
    ).where("searches > searchesBefore").join(days, "day", "left_semi")
    order = Window.partitionBy("day", "country").orderBy(F.desc(F.col("searches") - F.col("searchesBefore")), "areaID")
    ranked = rises.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= RISING_PER_COUNTRY)
    return ranked.select("day", "country", "rank", "areaID", "searches", "searchesBefore")


def summarize_users(search_logs: DataFrame, area_country: DataFrame, folder: str) -> None:
    """Write a mergeable summary of each day's users below ``folder``, by country and device; NULL stands for all."""
    rows = search_logs.where("userId IS NOT NULL").select(date_prefix("date").alias("day"), "userId", "device", "areaIDs").where("day IS NOT NULL")
    areas = rows.select("day", "userId", "device", F.explode(F.array_distinct("areaIDs")).alias("areaID"))
    tagged = lookup_join(areas, area_country.select("geographyId", "country"), "areaID", "geographyId", "inner").where("country IS NOT NULL")
    users = tagged.drop("areaID").unionByName(rows.drop("areaIDs").withColumn("country", F.lit(None).cast("string")))
    both = users.withColumn("device", F.explode(F.array_distinct(F.array("device", F.lit(None)))))
    both.groupBy("day", "country", "device").agg(F.hll_sketch_agg("userId", SKETCH_SIZE).alias("users")).write.partitionBy("day").parquet(folder)


def active_users(summaries: DataFrame) -> DataFrame:
    """About how many distinct users each span of days has, ending with every day, from the daily summaries alone."""
    days = summaries.select("day").distinct()
    spans = F.explode(F.array(*[F.struct(F.lit(n).alias("days"), F.sequence(F.lit(0), F.lit(n - 1)).alias("later")) for n in SPANS]))
    ends = summaries.withColumn("span", spans).withColumn("later", F.explode("span.later")).withColumn("day", F.expr("date_add(day, later)"))
    merged = ends.join(F.broadcast(days), "day", "left_semi").groupBy("day", F.col("span.days").alias("days"), "country", "device").agg(
        F.hll_union_agg("users").alias("users")
    )
    return merged.select("day", "days", "country", "device", F.hll_sketch_estimate("users").alias("users"))
