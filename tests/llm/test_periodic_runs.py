"""Runs of repeated passages, against looking at every place and period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from searchlake.llm.periodic_runs import SampledSuffixes, find_runs, run_report, with_runs
from tests.llm.test_filters import WORD


def runs_of(words):
    """(start, length, period) of every run, by extending each place for each period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words, runs):
    repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in repeats)


def texts_with_repeats(seed, count):
    draw = random.Random(seed)
    texts = []
    for _ in range(count):
        words = []
        for _ in range(draw.randint(0, 6)):
            passage = draw.choices("abcdefgh"[:draw.randint(1, 8)], k=draw.randint(1, 40))
            repeats = passage * draw.randint(1, 12)
            words += repeats[:len(repeats) - draw.randint(0, len(passage) - 1)]
        texts.append(words)
    return texts


def test_runs_equal_a_search_of_all_places():
    for seed in range(40):
        texts = texts_with_repeats(seed, 12)
        numbers = {word: i + 1 for i, word in enumerate("abcdefgh")}
        hashes = np.array([numbers[w] for words in texts for w in words], np.uint64)
        found = [[] for _ in texts]
        for owner, *run in zip(*find_runs(hashes, np.array([len(words) for words in texts]))):
            found[owner].append(tuple(map(int, run)))
        assert found == [runs_of(words) for words in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 2), min_size=2, max_size=120), st.data())
def test_agreement_of_any_two_places(words, data):
    text = np.array([*words, 99], np.uint64)
    left, right = data.draw(st.lists(st.integers(0, len(words)), min_size=2, max_size=2, unique=True))
    want = 0
    while max(left, right) + want < len(text) and text[left + want] == text[right + want]:
        want += 1
    assert SampledSuffixes(text).agreement(np.array([left]), np.array([right]))[0] == want


def test_report_of_odd_and_repeating_texts(spark, docs):
    long = [f"w{i % 9000}" for i in range(40_000)]
    texts = [" ".join(words) for words in texts_with_repeats(7, 60)] + [" \t".join(long), "a " * 30_000, "ß " * 24, "a " * 23]
    rows = [(i // 2, text) for i, text in enumerate(texts)] + [(None, texts[0]), (None, texts[0])]
    table = spark.createDataFrame(rows, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    want = []
    for r in table.collect():
        words = WORD.findall(r.text or "")
        if r.text == texts[-3]:
            runs = [(0, 30_000, 1)]
        else:
            runs = runs_of(words) if len(words) < 10_000 else [(0, 40_000, 9000)]
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=None)
        digests = ["".join(f"{s},{n},{p}\n" for s, n, p in runs), collapsed(words, runs)]
        want.append((r.doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                     *(hashlib.sha256(d.encode()).hexdigest() for d in digests)))
    key = lambda row: [(v is None, v or 0) for v in row[:3]] + [row[-1]]
    assert sorted(map(tuple, run_report(table).collect()), key=key) == sorted(want, key=key)
    assert sum(row[1] for row in want) > 50


def test_empty_tables_and_clashing_names(no_docs, spark):
    assert run_report(no_docs).count() == 0
    clashing = spark.createDataFrame([("x", "a b", 1.5)], "runs string, text string, start double")
    assert with_runs(clashing).collect() == [("a b", 1.5, [], "a b")]
