"""Language identification, quality rules and the quality classifier."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from searchlake.llm import language_id, quality_classifier, quality_rules

WORD = re.compile("[^\x20\x09-\x0D]+")


def counts_by_loop(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    symbols = sum(text.count(s) for s in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(covered)


def test_held_out_languages_are_recognised(docs):
    found = {r.doc_id: r for r in language_id.document_languages(docs).collect()}
    truth = {r.doc_id: r.lang for r in docs.where("lang IS NOT NULL").collect()}
    held = [i for i in truth if found[i].held_out]
    assert held and all(found[i].lang_pred == truth[i] for i in held)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {1008, 1009, 1010, 1011, 1015}


def test_more_languages_than_bits_in_a_word(spark):
    """Made-up languages of one word each."""
    rows = [(i * 130 + n, f"{chr(97 + n % 26) * 3}{chr(97 + n // 26) * 3}ish " * 5, f"l{n:03}") for n in range(130) for i in range(8)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(texts, language_id.fit(texts)).collect()
    assert len(found) == len(rows) and all(r.lang_pred == r.lang for r in found)


def test_without_labels_no_language_is_guessed(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language_id.document_languages(unlabelled).collect()} == {"und"}


def test_text_counts_equal_a_plain_loop(docs, labels):
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in quality_rules.judged_documents(docs, labels).collect():
        assert tuple(row[c] for c in quality_rules.COUNTS) == counts_by_loop(texts[row.doc_id]), row.doc_id
        assert not (row.base_failed and row.kept)


def test_classifier_learns_symbol_litter(spark, docs):
    """Made-up litter behind every word marks the bad half."""
    plain = docs.where("doc_id < 120").withColumn("bad", F.col("doc_id") % 3 == 0)
    text = F.when(F.col("bad"), F.regexp_replace("text", " ", "### ")).otherwise(F.col("text"))
    littered = plain.withColumn("text", text)
    labels = plain.select("doc_id", (~F.col("bad")).cast("int").alias("quality"))
    found = quality_classifier.document_quality(littered, labels).where("held_out").join(labels, "doc_id").collect()
    assert found and all(r.predicted == r.quality for r in found)


def test_empty_tables(docs, no_docs, labels):
    assert language_id.document_languages(no_docs).count() == 0
    assert quality_rules.judged_documents(no_docs, labels).count() == 0
    assert quality_classifier.document_quality(no_docs, labels).count() == 0
    assert {r.score for r in quality_classifier.document_quality(docs, labels.where("false")).collect()} == {0.5}


def test_other_columns_stay_and_equal_names_are_replaced(docs):
    found = language_id.identify(docs, None)
    assert set(found.columns) == {"doc_id", "text", "lang", "source", "score", "lang_pred"}
    assert dict(found.dtypes)["score"] == "double"
