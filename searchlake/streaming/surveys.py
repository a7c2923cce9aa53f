"""Survey answers joined with the searches that came before them, while both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlake.operators.joins import lookup_join
from searchlake.streaming.logs import start_query


def searches_before_answers(
    searches: DataFrame,
    answers: DataFrame,
    paths: DataFrame,
    out: str,
    checkpoint: str,
    lookback: str = "7 days",
    lateness: str = "2 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Write each answer with every search its user made there in the ``lookback`` before it.

    ``searches`` and ``answers`` are streams in the order of ``searchedAt`` and ``answeredAt``;
    ``paths`` is a static table of each area's ids from its country down. A search was made there
    if it names the rated area or one below it. An area without a path stands for itself only.

    Records wait for partners in the checkpoint folder, a search with one row for each area it names.
    Searches are forgotten when no answer can reach back to them any more, and answers when no earlier
    search can still arrive. The slower stream sets the pace. A record may arrive up to ``lateness``
    behind the newest one of its stream. Every micro-batch reads and writes all that waits, so a few
    large ones cost less than many small ones.
    """
    named = searches.where("userId IS NOT NULL").select("searchId", "searchedAt", "userId", F.explode("areaIDs").alias("areaID"))
    above = lookup_join(named.where("areaID IS NOT NULL"), paths.select("geographyId", "path"), "areaID", "geographyId")
    lies_in = F.array_union(F.array("areaID"), F.coalesce("path", F.array().cast("array<bigint>")))
    made = above.select("userId", "searchId", "searchedAt", lies_in.alias("places"))
    given = answers.where("userId IS NOT NULL AND geographyId IS NOT NULL").select("userId", "answerId", "answeredAt", "geographyId")

    def write(batch: DataFrame, batch_id: int) -> None:
        waiting, oldest = _waiting_records(batch, batch_id, f"{checkpoint}/waiting", lookback, lateness)
        pairs = _new_pairs(waiting, batch_id, lookback)
        pairs.limit(0).write.mode("ignore").parquet(out)
        # Replayed searches and repeated micro-batches find pairs that are written already.
        written = batch.sparkSession.read.schema(pairs.schema).parquet(out)
        if oldest:
            written = written.where(f"answeredAt >= {oldest}")
        pairs.join(written, pairs.columns, "left_anti").write.mode("append").parquet(out)

    arriving = made.unionByName(given, allowMissingColumns=True)
    return start_query(arriving.writeStream.foreachBatch(write), checkpoint, available_now)


def _waiting_records(batch: DataFrame, batch_id: int, folder: str, lookback: str, lateness: str) -> tuple[DataFrame, str | None]:
    """Store a micro-batch with the earlier records that can still find partners.

    Returns them, with the micro-batch each came in, and the time before which nothing arrives any more.
    Two folders take turns, so that a repeated micro-batch finds what its predecessor left.
    """
    spark = batch.sparkSession
    records, oldest = batch.distinct().withColumn("arrivedIn", F.lit(batch_id).cast("long")), None
    if batch_id > 0:
        earlier = spark.read.schema(records.schema).parquet(f"{folder}/{(batch_id - 1) % 2}")
        newest = earlier.agg(F.max("searchedAt").alias("searched"), F.max("answeredAt").alias("answered"))
        pace = newest.where("searched IS NOT NULL AND answered IS NOT NULL").selectExpr(
            f"string(least(searched, answered) - INTERVAL {lateness})"
        ).first()
        if pace:
            oldest = f"TIMESTAMP_NTZ '{pace[0]}'"
            records = records.where(f"coalesce(searchedAt, answeredAt) >= {oldest}")
            earlier = earlier.where(f"searchedAt >= {oldest} - INTERVAL {lookback} OR answeredAt >= {oldest}")
        records = records.unionByName(earlier)
    records.write.mode("overwrite").parquet(f"{folder}/{batch_id % 2}")
    return spark.read.schema(records.schema).parquet(f"{folder}/{batch_id % 2}"), oldest


def _new_pairs(waiting: DataFrame, batch_id: int, lookback: str) -> DataFrame:
    """Each answer with the searches before it, where one of the two came in this micro-batch."""
    new = F.col("arrivedIn") == batch_id
    searches = waiting.where("places IS NOT NULL")
    answers = waiting.where("geographyId IS NOT NULL").select("userId", "geographyId", "answerId", "answeredAt", "arrivedIn")

    def matched(made: DataFrame, given: DataFrame) -> DataFrame:
        there = made.select("userId", F.explode("places").alias("geographyId"), "searchId", "searchedAt")
        return (
            there.join(given, ["userId", "geographyId"])
            .where(f"searchedAt <= answeredAt AND searchedAt >= answeredAt - INTERVAL {lookback}")
            .select("answerId", "answeredAt", "searchId", "searchedAt")
        )

    pairs = matched(searches.where(new), answers)
    if not answers.where(new).isEmpty():
        pairs = pairs.unionByName(matched(searches.where(~new), answers.where(new)))
    return pairs.distinct()
