"""The n-gram join, lattice hashing and connected components, against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

import corpus_pipeline
from searchlake.llm import lattice, ngram_join
from searchlake.llm.components import connected_components, stored
from tests.llm.test_filters import WORD


def smallest_reachable(ids, linked):
    name = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_similar_documents_equal_all_pairs(docs, no_docs):
    sets = {}
    for r in docs.collect():
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in r.text or ""))
        sets[r.doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    ids = sorted(sets)
    linked = [
        (a, b) for a in ids for b in ids
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])
    ]
    name = smallest_reachable(ids, linked)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert found == {i: (len(sets[i]), name[i]) for i in ids}
    assert len(linked) > 5
    assert ngram_join.similar_documents(no_docs).count() == 0


def test_long_lists_are_linked_to_their_end(monkeypatch):
    """Sketches that are all far apart: only the list's length links its entries."""
    monkeypatch.setattr(ngram_join, "LIST_LIMIT", 4)
    ngrams = [1] * 8 + [2] * 3
    sketches = np.random.default_rng(1).integers(0, 1 << 62, (len(ngrams), 2)).tolist()
    entries = pa.table({
        "ngram": ngrams, "group_id": range(len(ngrams)), "n_shingles": [100] * len(ngrams), "radius": [0] * len(ngrams),
        "sketch": pa.array(sketches, pa.list_(pa.int64())),
    })
    for rows in (1, 2, 3, 5, 7, 11):
        found = pa.Table.from_batches(ngram_join._pairs_of_lists(90)(entries.to_batches(max_chunksize=rows)))
        name = smallest_reachable(range(len(ngrams)), list(zip(found["a"].to_pylist(), found["b"].to_pylist())))
        assert list(name.values()) == [0] * 8 + [8, 9, 10], rows


def test_sketches_tell_unrelated_texts_apart_at_four_fifths(spark):
    """Sets near the border of two sketch lengths, whose sketches are the shortest for their size."""
    draw = np.random.default_rng(4)
    texts = [(i, " ".join(f"w{w}" for w in draw.integers(0, 1 << 40, 134))) for i in range(40)]
    rows = ngram_join.signatures(spark.createDataFrame(texts, "doc_id long, text string"), percent=80, size=5).where("not main").collect()
    sketches = np.array([r.sketch for r in rows]).view(np.uint64)
    sizes = np.array([r.n_shingles for r in rows])
    near = [ngram_join._may_link(sketches, sketches[i], sizes, sizes[i], 0, 80).sum() for i in range(len(rows))]
    assert near == [1] * 40


def test_stored_results_leave_no_shuffle_files(spark):
    def shuffled() -> int:
        return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses().size()

    before = shuffled()
    numbers = stored(spark.range(1000).repartition(3, "id"), "numbers")
    assert shuffled() <= before
    assert numbers.count() == 1000


def test_pipeline_drops_copies_that_share_four_fifths_of_their_passages(spark):
    words = [f"w{i}" for i in range(55)]
    texts = [words, words[:30] + ["other"] + words[31:], words[:20] + ["new"] + words[21:40] + ["newer"] + words[41:]]
    near = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    # Of 51 five-word sequences, one changed word leaves 46 of 56 in common; two more changes leave fewer than 80 %.
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, near, "").collect()) == [0, 2]


def test_pipeline_keeps_one_row_of_copies_with_missing_or_repeated_ids(spark):
    rows = [
        (1, "one text of six words here"), (1, "one text of six words here"), (1, "another text under an id in use"),
        (None, "one text of six words here"), (None, "a text that never has an id"), (None, "a text that never has an id"),
        (7, ""), (7, ""), (8, ""), (None, None), (None, None),
    ]
    copies = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, copies, "").collect()]
    assert sorted(kept, key=str) == sorted(set(rows) - {rows[3]}, key=str)


def test_near_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((60, 16))
    values = np.concatenate([base, base[:20] + 0.05 * draw.standard_normal((20, 16)), base[:5] * 3])
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, [1.0, 2.0]), (906, [2.0, 4.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = {r.vec_id: r for r in lattice.near_duplicates(vectors).collect()}
    assert len(found) == len(rows)
    assert [found[i].n_links for i in range(len(values))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].n_links for i in range(900, 907)] == [0, 0, 0, 0, 0, 1, 1]
    assert found[906].component_id == 905 and found[905].kept and not found[906].kept


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    found = connected_components(chain.union(spark.createDataFrame([(1000, 999), (7, 7)], "a long, b long"))).collect()
    assert {r.id: r.component for r in found} == {**{i: 0 for i in range(201)}, 999: 999, 1000: 999}
