"""Quality classifier: a sparse ensemble of rules over text statistics.

A random forest proposes rules: each path from a root to a node is a
conjunction of threshold tests. A logistic regression with an L1 penalty then
weighs the rules and drops most of them. What remains is compiled into one
Spark column expression, so that scoring needs no model object.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.llm.language_id import bucket
from searchlake.llm.quality_rules import text_counts
from searchlake.llm.text_arrays import Block, segment_hashes, with_measures, words

STATISTICS = (
    "log_words", "word_length", "symbols_per_word", "marks_per_word", "digits_per_word", "upper_share",
    "repeated_lines", "repeated_windows", "doubled_words",
)
ACCEPT_SCORE = 0.3
# The fitted sample is a few megabytes and read some hundred times, so a few tasks do best.
FIT_TASKS = 4

Test = tuple[int, str, float]


def statistics(block: Block) -> dict[str, np.ndarray]:
    """Shares and averages that describe each text, all 0 for an empty one."""
    counts = text_counts(block)
    data = block.data
    upper = block.count((data >= 65) & (data <= 90))
    lower = block.count((data >= 97) & (data <= 122))
    digits = block.count((data >= 48) & (data <= 57))
    marks = block.count(((data >= 33) & (data <= 47)) | ((data >= 58) & (data <= 64)))
    starts, ends, rows = words(block)
    hashes = segment_hashes(data, starts, ends)
    doubled = np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])) + 1
    n = np.maximum(counts["n_words"], 1)
    return dict(zip(STATISTICS, (
        np.log1p(counts["n_words"]), counts["word_chars"] / n, counts["n_symbols"] / n, marks / n, digits / n,
        upper / np.maximum(upper + lower, 1), counts["n_dup_lines"] / n, counts["n_repeat_words"] / n,
        np.bincount(rows[doubled], minlength=len(n)) / n,
    )))


def measured(docs: DataFrame) -> DataFrame:
    """Documents with their statistics."""
    return with_measures(docs, statistics, ", ".join(f"{name} double" for name in STATISTICS))


def tree_paths(description: str) -> set[tuple[Test, ...]]:
    """Every path below a root in the text form of a fitted forest, as sorted threshold tests."""
    found: set[tuple[Test, ...]] = set()
    path: list[Test] = []
    for line in description.splitlines():
        test = re.match(r"( +)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line)
        if test:
            depth = len(test[1]) - 4
            path = [*path[:depth], (int(test[2]), test[3], float(test[4]))]
            found.add(tuple(sorted(set(path))))
    return found


def holds(rule: tuple[Test, ...]) -> Column:
    """The rule as a condition on the statistics columns."""
    condition = F.lit(True)
    for feature, sign, threshold in rule:
        value = F.col(STATISTICS[feature])
        condition = condition & (value <= threshold if sign == "<=" else value > threshold)
    return condition


@dataclass
class RuleEnsemble:
    """Weighted rules; without any, every text gets the share of good labels as its score."""

    intercept: float
    rules: list[tuple[tuple[Test, ...], float]]

    def score(self) -> Column:
        """Probability of good quality, from the statistics columns."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit(
    docs: DataFrame, labels: DataFrame, sample_limit: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.0005
) -> RuleEnsemble:
    """Learn from (doc_id, quality) labels of ``docs``.

    At most ``sample_limit`` labelled documents are used, chosen by a hash of the id.
    Labels other than 0 and 1 are ignored. With no label every score is 0.5; with one
    kind of label only, scores are near it.
    """
    chosen = (
        labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_limit)
    )
    sample = measured(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).drop("text").repartition(FIT_TASKS).persist()
    try:
        good, total = sample.agg(F.sum("label"), F.count("label")).first()
        if not total or good in (0, total):
            share = (good + 1) / (total + 2) if total else 0.5
            return RuleEnsemble(math.log(share / (1 - share)), [])
        features = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample)
        forest = RandomForestClassifier(
            labelCol="label", numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7
        ).fit(features)
        rules = sorted(tree_paths(forest.toDebugString))
        flags = sample.select("label", F.array(*[holds(r).cast("double") for r in rules]).alias("flags"))
        flags = flags.select("label", array_to_vector("flags").alias("features"))
        lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(flags)
        weights = lasso.coefficients.toArray()
        return RuleEnsemble(float(lasso.intercept), [(r, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-6])
    finally:
        sample.unpersist()


def classify(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Add ``score`` and ``predicted`` (1: good enough to keep) to documents; null texts count as empty."""
    scored = measured(docs).withColumn("score", ensemble.score()).drop(*STATISTICS)
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_SCORE).cast("int"))


def document_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Score all documents, learning only from labels outside the held-out fold."""
    fold = F.coalesce(bucket("doc_id", folds) == held_out, F.lit(False))
    ensemble = fit(docs, labels.where(~fold))
    return classify(docs.select("doc_id", "text"), ensemble).select("doc_id", fold.alias("held_out"), "score", "predicted")
