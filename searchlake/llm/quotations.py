"""Rebuild conversations from messages that quote each other.

Replies in mail and forums repeat what they answer, line by line behind ``>``
signs. Each quoted passage is looked up among the passages that messages wrote
themselves; the latest earlier message that wrote it is what the reply answers.
The lines of a passage that was quoted in part are looked up one by one. All
steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.llm.components import stored, tree_roots

# "On Monday, Ann wrote:" just above a quotation belongs to the quotation, also where both are quoted. Other
# lines that end in a colon are the author's own. An attribution ends in one of these verbs, or has one and a date or address.
WROTE = "wrote|writes|said|schrieb|a \u00e9crit|escribi\u00f3|ha scritto|scrisse|escreveu"
ATTRIBUTION = rf"(?m)^((?:[ \t]*>)*)(?:[^>\n]*\b(?:{WROTE})|(?=[^\n]*[\d@])[^\n]*\b(?:{WROTE})\b[^\n]*)[ \t]*:[ \t]*\n(?=\1[ \t]*>)"


def quote_levels(text: Column) -> Column:
    """The lines of a text as (level, line): how many ``>`` signs stand before each, and what follows them."""
    lines = F.split(F.regexp_replace(F.coalesce(text, F.lit("")), ATTRIBUTION, ""), "\n")
    return F.transform(lines, lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, r"^((?:[ \t]*>)*)", 1), r"[ \t]", "")).alias("level"),
        F.regexp_replace(line, r"^(?:[ \t]*>)+[ \t]?", "").alias("line"),
    ))


def _with_passages(messages: DataFrame) -> DataFrame:
    """Turn ``lines`` into ``passages``: level, hash and hashes of the lines of each run of lines on one level.

    Empty lines, case and spacing make no difference.
    """
    normal = F.transform("lines", lambda x: F.struct(
        x["level"].alias("level"), F.lower(F.trim(F.regexp_replace(x["line"], r"\s+", " "))).alias("line")
    ))
    found = messages.withColumn("lines", F.filter(normal, lambda x: x["line"] != ""))
    levels = found.withColumn("levels", F.transform("lines", lambda x: x["level"]))
    starts = levels.withColumn("starts", F.filter(
        F.transform("levels", lambda level, i: F.when((i == 0) | (level != F.get("levels", i - 1)), i)), lambda i: i.isNotNull()
    ))
    runs = F.transform("starts", lambda start, i: F.struct(
        F.get("levels", start).alias("level"),
        F.slice("lines", start + 1, F.coalesce(F.get("starts", i + 1), F.size("lines")) - start)["line"].alias("lines"),
    ))
    # The line break at the end tells a passage of one line from the line.
    passages = F.transform(runs, lambda x: F.struct(
        x["level"].alias("level"), F.xxhash64(F.concat(F.array_join(x["lines"], "\n"), F.lit("\n"))).alias("hash"),
        F.array_distinct(F.transform(x["lines"], lambda line: F.xxhash64(line))).alias("lines"),
    ))
    return starts.withColumn("passages", passages).drop("lines", "levels", "starts")


def _with_writers(quoted: DataFrame, written: DataFrame) -> DataFrame:
    """Add to quoted hashes, as ``reply_to``, the latest message before ``message_id`` that wrote them, if any did.

    Rows are cut into pieces in the order of hash and message_id, so that the rows of a very
    common line are spread over several tasks. What earlier pieces wrote is carried over.
    """
    both = quoted.withColumn("writer", F.lit(None).cast("long")).unionByName(
        written.withColumn("writer", F.col("message_id")), allowMissingColumns=True
    )
    both = stored(both.repartitionByRange("hash", "message_id").withColumn("piece", F.spark_partition_id()), "passages")
    earlier_pieces = Window.partitionBy("hash").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("hash", "piece").agg(F.max("writer").alias("last")).select(
        "hash", "piece", F.max("last").over(earlier_pieces).alias("carried")
    ).where("carried IS NOT NULL")
    earlier = Window.partitionBy("hash", "piece").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("reply_to", F.max("writer").over(earlier)).where("writer IS NULL").join(carried, ["hash", "piece"], "left")
    return found.withColumn("reply_to", F.coalesce("reply_to", "carried")).select(*quoted.columns, "reply_to")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order from (message_id, text), where later messages have larger ids.

    Returns each message's conversation (its smallest message_id), position in it, the message
    it answers and its text without quotations. A reply answers the message that wrote most of
    the lines it quotes at the lowest level; of equals, the later one. A passage that several
    messages wrote belongs to the latest of them before the reply, and so does each line of a
    passage that none wrote as a whole. Messages that quote nothing known start a conversation,
    and so does a message without text. Rows without message_id stay, without a conversation.
    """
    parsed = stored(_with_passages(messages.select("message_id", quote_levels(F.col("text")).alias("lines")).withColumn(
        "text", F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    )), "messages")
    passages = parsed.where("message_id IS NOT NULL").select("message_id", F.posexplode("passages").alias("place", "passage"))
    passages = passages.select("message_id", "place", "passage.*")
    written = passages.where("level = 0").select("message_id", F.explode(F.concat(F.array("hash"), "lines")).alias("hash"))
    whole = F.array(F.struct(F.col("hash"), F.size("lines").alias("n")))
    single = F.transform("lines", lambda line: F.struct(line.alias("hash"), F.lit(0).alias("n")))
    quoted = passages.where("level > 0").select("message_id", "place", "level", F.explode(F.concat(whole, single)).alias("part"))
    found = _with_writers(quoted.select("message_id", "place", "level", "part.*"), written).where("reply_to IS NOT NULL")
    # A whole passage counts with all its lines; single lines count where the whole one is unknown.
    found = found.withColumn("whole", F.max("n").over(Window.partitionBy("message_id", "place"))).where("n = whole")
    answered = (
        found.groupBy("message_id", "level", "reply_to").agg(F.sum(F.greatest("n", F.lit(1))).alias("count"))
        .groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "count", "reply_to"))["reply_to"].alias("reply_to"))
    )
    answered = stored(answered, "replies")
    conversations = tree_roots(answered.select(F.col("message_id").alias("id"), F.col("reply_to").alias("parent")))
    joined = parsed.drop("passages").join(answered, "message_id", "left").join(
        conversations.withColumnRenamed("id", "message_id"), "message_id", "left"
    )
    joined = joined.withColumn("conversation_id", F.coalesce("component", "message_id"))
    position = F.row_number().over(Window.partitionBy("conversation_id").orderBy("message_id"))
    return joined.select(
        "conversation_id", F.when(F.col("conversation_id").isNotNull(), position).alias("position"), "message_id", "reply_to",
        F.trim(F.regexp_replace("text", r"\n{3,}", "\n\n")).alias("text"),
    )
