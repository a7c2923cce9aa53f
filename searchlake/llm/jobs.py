"""Ready-to-run corpus jobs over a folder of input tables.

Each function takes a session and a folder holding ``documents`` (and, where
named, ``labels``, ``embeddings`` or ``conversations``) as Parquet, and covers
every row and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from searchlake.llm import alignment, byte_bpe, language_id, lattice, line_dedup, ngram_join, packing, quality_classifier, quality_rules, sharding, training_order
from searchlake.session import new_work_dir
from searchlake.tables import read_table


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside a held-out fold."""
    return language_id.document_languages(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labels outside a held-out fold."""
    return quality_classifier.document_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def quality_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document, and whether the quality rules keep it."""
    return quality_rules.judged_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def vocabulary(name: str) -> str:
    """Path of a tokenizer's vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 4096-token training sequences."""
    return packing.pack(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def tokenized_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token counts of every document, with digests of the ids and of the text decoded from them."""
    return byte_bpe.round_trip(read_table(spark, folder, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into 40 shuffled shards and list where each one stands."""
    return sharding.shard_slots(sharding.write_shards(read_table(spark, folder, "documents"), new_work_dir(spark, "shards")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 90 % similarity of their three-word n-grams."""
    return ngram_join.similar_documents(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return lattice.near_duplicates(read_table(spark, folder, "embeddings"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token sequences in a random training order and list them by slot."""
    docs = read_table(spark, folder, "documents")
    return training_order.write_training_order(docs, vocabulary("word_bpe_49k.json"), new_work_dir(spark, "training-order"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that at least ten of them share."""
    return line_dedup.common_line_report(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match in every document."""
    docs = read_table(spark, folder, "documents")
    return alignment.alignment_report(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
