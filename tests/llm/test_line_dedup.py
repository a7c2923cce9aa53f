"""Common lines, against counting them in a plain loop, and stores that grow and shrink."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from searchlake.llm import cuckoo, line_dedup

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def cleaned(texts, least):
    """(lines, dropped lines, rest) of each text."""
    split = [(text or "").split("\n") for text in texts]
    common = {k for k, n in Counter(k for lines in split for k in {key(line) for line in lines}).items() if k and n >= least}
    kept = [[line for line in lines if key(line) not in common] for lines in split]
    return [(len(lines), len(lines) - len(rest), "\n".join(rest)) for lines, rest in zip(split, kept)]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    known = ["Share this", " share THIS\r", "Ä line", "ä line", "\x1c", "", "\t", "Imprint", "All rights reserved", "x" * 40_000]
    made = ["\n".join(draw.choice(known) if draw.random() < 0.4 else f"line {draw.randint(0, 900)}" for _ in range(draw.randint(1, 12))) for _ in range(300)]
    return made + [None, None, "", "\n\n", "Share this", "Share this\n", *["same\ntext"] * 12]


def test_common_lines_equal_a_plain_count(spark, texts):
    table = spark.createDataFrame([(i // 2 or None, text) for i, text in enumerate(texts)], "doc_id long, text string").repartition(5)
    want = Counter(
        (i // 2 or None, lines, dropped, hashlib.sha256(rest.encode()).hexdigest()) for i, (lines, dropped, rest) in enumerate(cleaned(texts, 10))
    )
    assert Counter(map(tuple, line_dedup.common_line_report(table).collect())) == want
    assert sum(n > 0 for _, n, _, _ in want) > 100


def test_store_follows_documents_that_come_and_go(spark, texts, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 100)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    old, new = table.where("doc_id % 3 > 0"), table.where("doc_id % 3 = 0")
    store = line_dedup.line_store(old, 6)
    grown = store.with_documents(new)
    shrunk = line_dedup.LineStore.read(spark, grown.folder).without_documents(new)
    counts = lambda s: Counter((r.line, r.documents) for r in s.counts.where("documents > 0").collect())
    assert counts(shrunk) == counts(store) != counts(grown)
    assert shrunk.shards > 1
    for documents, held in ((old, store), (table, grown), (old, shrunk)):
        ids = [r.doc_id for r in documents.select("doc_id").collect()]
        want = dict(zip(ids, cleaned([texts[i] for i in ids], 6)))
        for filter_bytes in (line_dedup.FILTER_BYTES, 400):
            found = line_dedup.drop_common_lines(documents, held, filter_bytes)
            assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found.collect()} == want
    with pytest.raises(Exception, match="never added"):
        store.without_documents(table)


def test_empty_tables_and_clashing_names(spark, no_docs):
    assert line_dedup.common_line_report(no_docs).count() == 0
    clashing = spark.createDataFrame([("a\nb", "x", 0.5)] * 3, "text string, n_lines string, line double")
    rows = line_dedup.drop_common_lines(clashing, line_dedup.line_store(clashing, 3)).collect()
    assert [(r.text, r.n_lines, r.n_dropped, r.line) for r in rows] == [("", 2, 2, 0.5)] * 3


def test_filter_claims_all_it_holds_and_forgets():
    draw = np.random.default_rng(2)
    keys = np.unique(draw.integers(0, 1 << 64, 40_000, dtype=np.uint64))
    keys[1::50] = keys[::50][:len(keys[1::50])] ^ np.uint64(1 << 40)  # same print and bucket as another key
    table = np.zeros((1 << 14, cuckoo.SLOTS), np.uint16)
    assert cuckoo.insert(table, keys[:30_000]) and cuckoo.insert(table, keys[30_000:])
    assert cuckoo.holds(table, keys).all()
    assert cuckoo.holds(table, draw.integers(0, 1 << 64, 100_000, dtype=np.uint64)).mean() < 0.001
    cuckoo.remove(table, keys[10_000:])
    assert cuckoo.holds(table, keys[:10_000]).all() and np.count_nonzero(table) == 10_000
    cuckoo.remove(table, keys[:10_000])
    assert not table.any()
    with pytest.raises(KeyError):
        cuckoo.remove(table, keys[:1])
    assert not cuckoo.insert(np.zeros((2, cuckoo.SLOTS), np.uint16), keys[:9])
