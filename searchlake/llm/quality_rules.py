"""Rule-based quality filtering: word and repetition counts, then a likelihood ratio against trusted text.

The ratio compares two multinomials over hashed byte n-grams, one estimated
from texts known to be good and one from the whole corpus. A document whose
n-grams are, on average, much likelier in the corpus than in good text is
rejected. The threshold is fixed, so the same document always gets the same
verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.llm.language_id import byte_grams
from searchlake.llm.text_arrays import IS_SPACE, Block, blocks, segment_hashes, segments, shingles, sums, with_measures, words

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
GRAM_BYTES = 4
BUCKET_BITS = 18
LEAST_RATIO = -0.3
PSEUDO_COUNT = 2.0

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def repeated(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each key in the order given, how many equal keys its row has before it; -1 for a key without equals."""
    order = np.lexsort((keys, rows))
    same = np.zeros(len(keys), bool)
    same[1:] = (keys[order][1:] == keys[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    heads = np.flatnonzero(~same)
    sizes = np.diff(np.append(heads, len(keys)))
    earlier = np.arange(len(keys)) - np.repeat(heads, sizes)
    result = np.empty(len(keys), np.int64)
    result[order] = np.where(np.repeat(sizes, sizes) > 1, earlier, -1)
    return result


def text_counts(block: Block) -> dict[str, np.ndarray]:
    """Words, their code points, symbols, repeated lines and words in repeated windows of each text."""
    count = len(block.starts)
    starts, ends, rows = words(block)
    hashes = segment_hashes(block.data, starts, ends)
    begins_char = (block.data & 0xC0) != 0x80
    spaces = IS_SPACE[block.data]

    line_starts, line_ends, line_rows = segments(block.data != 0x0A, block)
    worded = sums(~spaces, line_starts, line_ends) > 0
    line_starts, line_ends, line_rows = line_starts[worded], line_ends[worded], line_rows[worded]
    earlier = repeated(segment_hashes(block.data, line_starts, line_ends), line_rows)

    windows, at = shingles(hashes, rows, WINDOW)
    twice = at[repeated(windows, rows[at]) >= 0]
    covered = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + WINDOW, -1)
    return dict(zip(COUNTS, (
        np.bincount(rows, minlength=count),
        block.count(begins_char & ~spaces),
        block.count(_IS_SYMBOL[block.data]),
        np.bincount(line_rows[earlier > 0], minlength=count),
        np.bincount(rows[np.cumsum(covered[:-1]) > 0], minlength=count),
    )))


def _buckets(block: Block) -> np.ndarray:
    grams = byte_grams(block.data, GRAM_BYTES) * np.uint64(0x9E3779B97F4A7C15)
    return (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _within(block: Block, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The range of n-gram positions that lie wholly inside each text."""
    starts = np.minimum(block.starts, count)
    return starts, np.clip(block.ends - GRAM_BYTES + 1, starts, count)


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How often each hashed n-gram occurs in all texts; every task adds up its own before the shuffle."""

    def count(batches):
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for block in blocks(batches):
            buckets = _buckets(block)
            edges = np.zeros(len(buckets) + 1, np.int8)
            starts, ends = _within(block, len(buckets))
            full = ends > starts
            np.add.at(edges, starts[full], 1)
            np.add.at(edges, ends[full], -1)
            total += np.bincount(buckets[np.cumsum(edges[:-1], dtype=np.int8) > 0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch({"bucket": seen, "n": total[seen]})

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = rows.toArrow()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


@dataclass
class LikelihoodRatio:
    """Log ratio of each hashed n-gram's probability in trusted text and in the corpus."""

    weights: np.ndarray

    def score(self, block: Block) -> np.ndarray:
        """Mean log ratio over each text's n-grams; 0 for a text shorter than one n-gram."""
        values = self.weights[_buckets(block)]
        total = np.concatenate([[0.0], np.cumsum(values)])
        starts, ends = _within(block, len(values))
        return (total[ends] - total[starts]) / np.maximum(ends - starts, 1)


def fit_ratio(docs: DataFrame, trusted: DataFrame, trusted_limit: int = 20_000) -> LikelihoodRatio:
    """Estimate both multinomials: the corpus from every document, trusted text from labelled ones.

    ``trusted`` holds the doc_id of documents known to be good; at most ``trusted_limit``
    of them are read, chosen by a hash of the id. Without any, all ratios are 0.
    """
    chosen = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_limit)
    good = gram_counts(docs.join(F.broadcast(chosen), "doc_id", "left_semi"))
    corpus = gram_counts(docs)
    if not good.sum():
        return LikelihoodRatio(np.zeros(len(good)))
    # Pseudo-counts keep n-grams that are rare in the corpus, and so may be missing by chance, near a ratio of 1.
    expected = corpus * (good.sum() / corpus.sum())
    return LikelihoodRatio(np.log((good + PSEUDO_COUNT) / (expected + PSEUDO_COUNT)))


def judge(docs: DataFrame, ratio: LikelihoodRatio, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Counts, likelihood ratio and verdict of every document; a null text counts as empty.

    ``base_failed`` marks texts with under ten words, or with over a fifth of the words in
    repeated five-word windows. Others are kept if their ratio is at least ``least_ratio``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def measure(block: Block) -> dict:
        return text_counts(block) | {"log_ratio": shared.value.score(block)}

    measured = with_measures(docs, measure, ", ".join(f"{c} long" for c in COUNTS) + ", log_ratio double")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("log_ratio") >= least_ratio))


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge all documents against those labelled as good quality."""
    return judge(docs.select("doc_id", "text"), fit_ratio(docs, labels.where("quality = 1"))).drop("text")
