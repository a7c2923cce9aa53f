"""From raw documents to packed training sequences, in four stages.

Each stage works on all that the one before has kept and stored, so a stopped
run can go on with the last stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.llm import ngram_join, packing, quality_classifier, quality_rules
from searchlake.llm.components import stored
from searchlake.llm.jobs import vocabulary
from searchlake.tables import read_table


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier, fitted on the labels, accepts."""
    ensemble = quality_classifier.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality_classifier.classify(docs, ensemble).where("predicted = 1").select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the word and repetition rules and read like trusted text."""
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1")
    return quality_rules.judge(docs, quality_rules.fit_ratio(docs, trusted)).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, one without an id only if none has one.

    Near copies share at least 80 % of their five-word sequences. Texts without words are
    copies only if their ids are equal too, or missing. Rows are told apart by a number of
    their own, since ids can be missing or repeated.
    """
    rows = stored(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered-documents")
    similar = ngram_join.similar_documents(rows.select(F.col("row_number").alias("doc_id"), "text"), percent=80, size=5)
    similar = similar.withColumnRenamed("doc_id", "row_number")
    named = rows.select("row_number", "doc_id", F.xxhash64("text").alias("text_hash")).join(similar, "row_number")
    wordless = F.col("n_shingles") == 0
    first = named.groupBy(
        F.when(~wordless, F.col("component_id")), F.when(wordless, F.struct("doc_id", "text_hash"))
    ).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_number"))["row_number"].alias("row_number"))
    return rows.join(first.select("row_number"), "row_number", "left_semi").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack what is left into sequences of 4096 tokens."""
    return packing.pack(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("n-gram Jaccard join", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, sf_dir)
