"""Join documents whose sets of word n-grams are similar (Jaccard), by grouped prefixes.

Under one fixed order of all n-grams, two sets of high similarity share an
n-gram among the first few of each: their prefixes. The join runs in steps.

1. Frequent n-grams are found and put last in the order, so that prefixes hold rare ones.
2. Documents with the same prefix and size form one group, which is looked up once.
3. Groups that share an n-gram are paired unless a lower bound on the difference of
   their sets rules them out. The bound compares small parity sketches.
4. Paired groups are expanded, and their members are compared exactly.

Only links that connect something new are passed on, so a group of thousands of
near copies costs about as many rows as it has members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlake.llm.components import connected_components, spanning_links, stored
from searchlake.llm.text_arrays import Block, blocks, mix, segment_hashes, shingles, utf8_bytes, words

SIMILARITY_PERCENT = 90
NGRAM_WORDS = 3
# An n-gram is frequent if a run of this many holds it so often; the most frequent ones are kept.
RUN_NGRAMS = 2_000_000
RUN_REPEATS = 8
FREQUENT_LIMIT = 500_000
# Longer lists are linked as a whole, so that memory stays bounded; the exact comparison decides later.
LIST_LIMIT = 4096
# N-grams of the members that one task compares with each other, or with as many others. A member counts as ROW_NGRAMS at least.
COMPARED_NGRAMS = 600_000
ROW_NGRAMS = 600


def ngram_sets(block: Block, size: int = NGRAM_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text and their offsets.

    A text with fewer words than ``size`` has them all as its only n-gram; without words, none.
    """
    data, offsets = utf8_bytes(pc.ascii_lower(pc.fill_null(block.rows.column("text"), "")))
    text = Block(block.rows, data, offsets[:-1], offsets[1:])
    starts, ends, rows = words(text)
    word_hashes = segment_hashes(data, starts, ends)
    hashes, at = shingles(word_hashes, rows, size)
    owner = rows[at]
    counts = np.bincount(rows, minlength=len(text.starts))
    for short in range(1, size):
        some = (counts == short)[rows]
        own, place = shingles(word_hashes[some], rows[some], short)
        hashes = np.concatenate([hashes, own + np.uint64(short)])
        owner = np.concatenate([owner, rows[some][place]])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    sizes = np.bincount(owner[new], minlength=len(text.starts))
    return hashes[new], np.concatenate([[0], np.cumsum(sizes)])


def frequent_ngrams(docs: DataFrame, size: int = NGRAM_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most frequent n-grams and how many documents hold them, about."""

    def repeats(runs):
        values, counts = np.unique(np.concatenate(runs), return_counts=True)
        often = counts >= RUN_REPEATS
        return pa.record_batch({"ngram": values[often].view(np.int64), "n": counts[often]})

    def count(batches):
        runs, held = [], 0
        for block in blocks(batches):
            runs.append(ngram_sets(block, size)[0])
            held += len(runs[-1])
            if held >= RUN_NGRAMS:
                yield repeats(runs)
                runs, held = [], 0
        if runs:
            yield repeats(runs)

    counted = docs.select("text").mapInArrow(count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    found = counted.orderBy(F.desc("n"), "ngram").limit(FREQUENT_LIMIT).toArrow()
    ngrams = found["ngram"].to_numpy().view(np.uint64)
    order = np.argsort(ngrams)
    return ngrams[order], found["n"].to_numpy()[order]


def signatures(docs: DataFrame, percent: int = SIMILARITY_PERCENT, size: int = NGRAM_WORDS) -> DataFrame:
    """Set size, set hash, prefix and sketch of each document.

    A sketch has one parity bit for each of some equal shares of all n-grams; as many
    bits differ, at most, as the sets differ in n-grams. Its length follows the set's
    size, and doubles where links may differ in twice as many n-grams, since unrelated
    sets would often look similar otherwise. Sets near the border of two lengths have a second row (not ``main``) with the
    other one, and prefix n-grams carry the length, so that only sketches of one length meet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_ngrams(docs, size))
    finer = ((99 - percent) // 10).bit_length()

    def describe(batches):
        common, counts = shared.value
        for block in blocks(batches):
            hashes, offsets = ngram_sets(block, size)
            sizes = np.diff(offsets)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            place = np.minimum(np.searchsorted(common, hashes), max(len(common) - 1, 0))
            weight = np.where(common[place] == hashes, counts[place], 0) if len(common) else np.zeros(len(hashes), np.int64)
            ordered = hashes[np.lexsort((hashes, weight, owner))]
            length = sizes - -(-sizes * percent // 100) + 1
            level = np.maximum(np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64), 7)
            rows = {name: [] for name in ("row", "main", "set_hash", "prefix_hash", "prefix", "sketch")}
            for i in np.flatnonzero(sizes):
                own = hashes[offsets[i]:offsets[i + 1]]
                whole = int(mix(own).sum(dtype=np.uint64))
                borders = sizes[i] * percent <= 100 << (level[i] - 1) and level[i] > 7
                for bits in {level[i] - 1, level[i] - 1 - borders}:
                    prefix = mix(ordered[offsets[i]:offsets[i] + length[i]] + np.uint64(bits))
                    width = 1 << bits + finer
                    parity = np.bincount((own & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
                    rows["row"].append(i)
                    rows["main"].append(bits == level[i] - 1)
                    rows["set_hash"].append(np.uint64(whole).view(np.int64))
                    rows["prefix_hash"].append(mix(prefix.sum(dtype=np.uint64, keepdims=True) + np.uint64(sizes[i])).view(np.int64)[0])
                    rows["prefix"].append(prefix.view(np.int64))
                    rows["sketch"].append(np.packbits(parity.astype(np.uint8)).view(np.int64))
            at = np.concatenate([np.array(rows["row"], np.int64), np.flatnonzero(sizes == 0)])
            none = [None] * int((sizes == 0).sum())
            yield pa.record_batch({
                "doc_id": block.rows.column("doc_id").take(pa.array(at)), "n_shingles": sizes[at],
                "main": pa.array([*map(bool, rows["main"]), *[True] * len(none)], pa.bool_()),
                "set_hash": pa.array([*rows["set_hash"], *none], pa.int64()),
                "prefix_hash": pa.array([*rows["prefix_hash"], *none], pa.int64()),
                "prefix": pa.array([*rows["prefix"], *none], pa.list_(pa.int64())),
                "sketch": pa.array([*rows["sketch"], *none], pa.list_(pa.int64())),
            })

    schema = "doc_id long, n_shingles long, main boolean, set_hash long, prefix_hash long, prefix array<long>, sketch array<long>"
    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def _pairs_of_lists(percent: int):
    """Pair the groups of each posting list; rows arrive sorted by n-gram."""

    def pairs(table: pa.Table, first_is_long: bool):
        group, size, radius = (table[c].to_numpy() for c in ("group_id", "n_shingles", "radius"))
        ngram = table["ngram"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], ngram[1:] != ngram[:-1]]))
        ends = np.append(starts[1:], len(ngram))
        sketches = table["sketch"].combine_chunks()
        bounds = sketches.offsets.to_numpy()
        words_ = sketches.values.to_numpy()[bounds[0]:].view(np.uint64)
        bounds = bounds - bounds[0]
        left, right = [], []
        for low, high in zip(starts, ends):
            if high - low < 2:
                continue
            n, own = size[low:high], words_[bounds[low]:bounds[high]].reshape(high - low, -1)
            if high - low > LIST_LIMIT or first_is_long and low == 0:
                a, b = np.arange(1, high - low), np.zeros(high - low - 1, np.int64)
            elif high - low == 2:
                near = _may_link(own[:1], own[1], n[:1], n[1], radius[low:low + 1] + radius[low + 1], percent)
                a, b = np.flatnonzero(near) + 1, np.flatnonzero(near)
            else:
                matrix = np.stack([_may_link(own, own[i], n, n[i], radius[low:high] + radius[low + i], percent) for i in range(high - low)])
                a, b = spanning_links(matrix)
            left.append(group[low + a])
            right.append(group[low + b])
        none = [np.zeros(0, np.int64)]
        return pa.record_batch({"a": np.concatenate(left or none), "b": np.concatenate(right or none)})

    def run(batches):
        held, long = None, False
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            ngram = table["ngram"].to_numpy()
            cut = int(np.searchsorted(ngram, ngram[-1])) if len(ngram) else 0
            if cut == 0 and len(ngram) > LIST_LIMIT:
                # One list fills all that is held: link it as a whole, and what follows of it to its first entry.
                yield pairs(table, long)
                held, long = table.slice(0, 1), True
                continue
            if cut:
                yield pairs(table.slice(0, cut), long)
                long = False
            held = table.slice(cut)
        if held is not None and len(held):
            yield pairs(held, long)

    return run


def _may_link(sketches, sketch, sizes, size, slack, percent) -> np.ndarray:
    """Whether sets can reach the similarity, by their sizes and the least number of n-grams they differ in."""
    differ = np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64) - slack
    fits = np.minimum(sizes, size) * 100 >= percent * np.maximum(sizes, size)
    return fits & (differ * (100 + percent) <= (100 - percent) * (sizes + size))


def _links_of_members(percent: int, size: int):
    """Compare the members of one group of candidates exactly."""

    def run(key, table):
        parts = [ngram_sets(block, size) for block in blocks(table.combine_chunks().to_batches())]
        hashes = np.concatenate([p[0] for p in parts])
        sizes = np.concatenate([np.diff(p[1]) for p in parts])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], owner[order]
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        counts = np.diff(np.append(starts, len(hashes)))
        column = np.repeat(np.cumsum(counts > 1) - 1, counts)
        several = np.repeat(counts > 1, counts)
        column, owner = column[several], owner[several]
        # Sums of ones are exact in single precision up to 2**24.
        common = np.zeros((len(sizes), len(sizes)), np.float32 if sizes.max(initial=0) < 1 << 24 else np.float64)
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            low, high = np.searchsorted(column, [first, first + 4096])
            held = np.zeros((len(sizes), 4096), np.float32)
            held[owner[low:high], column[low:high] - first] = 1
            common += held @ held.T
        linked = np.zeros(common.shape, bool)
        for row in range(len(sizes)):
            shared = common[row].astype(np.int64)
            linked[row] = 100 * shared >= percent * (sizes[row] + sizes - shared)
        a, b = spanning_links(linked)
        ids = table["doc_id"].to_numpy()
        return pa.table({"a": ids[a], "b": ids[b]})

    return run


def similar_documents(docs: DataFrame, percent: int = SIMILARITY_PERCENT, size: int = NGRAM_WORDS) -> DataFrame:
    """Set size and component of every document, over links of at least ``percent`` Jaccard similarity.

    A component is named after its smallest doc_id. Texts without words, null ones included,
    link with nothing and are components of their own; rows without doc_id have no component.
    """
    described = stored(signatures(docs, percent, size), "signatures")
    sets = described.where("doc_id IS NOT NULL AND set_hash IS NOT NULL")

    same_set = sets.where("main").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    groups = sets.groupBy("prefix_hash").agg(
        F.min("doc_id").alias("group_id"), F.first("n_shingles").alias("n_shingles"),
        F.min_by(F.struct("set_hash", "sketch", "prefix"), "doc_id").alias("own"),
    ).select("prefix_hash", "group_id", "n_shingles", "own.*")
    groups = stored(groups, "groups")

    # Members whose set is not that of their group's first one: how far their sketches are off.
    strays = sets.alias("s").join(groups.select("prefix_hash", "group_id", F.col("set_hash").alias("first_hash"), F.col("sketch").alias("first_sketch")), "prefix_hash")
    strays = strays.where("set_hash != first_hash").select(
        "doc_id", "group_id", "prefix_hash",
        F.aggregate(
            F.zip_with("sketch", "first_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x
        ).alias("differ"),
    )
    strays = stored(strays, "strays")
    radius = strays.groupBy("prefix_hash").agg(F.max("differ").cast("long").alias("radius"))

    entries = groups.select("prefix_hash", F.explode("prefix").alias("ngram"))
    by_ngram = Window.partitionBy("ngram")
    listed = entries.select(
        "prefix_hash", F.count("*").over(by_ngram).alias("listed"), F.bit_xor(F.xxhash64("prefix_hash")).over(by_ngram).alias("ngram")
    ).where("listed > 1")
    # Near copies share many n-grams. Of all lists with the same members one is enough.
    listed = listed.select("ngram", "prefix_hash").distinct()
    looked_up = listed.join(groups.select("prefix_hash", "group_id", "n_shingles", "sketch"), "prefix_hash").join(radius, "prefix_hash", "left")
    looked_up = looked_up.select("ngram", "group_id", "n_shingles", F.coalesce("radius", F.lit(0)).alias("radius"), "sketch")
    pairs = looked_up.repartition("ngram").sortWithinPartitions("ngram", "group_id").mapInArrow(_pairs_of_lists(percent), "a long, b long")
    candidates = connected_components(pairs.union(strays.select("doc_id", "group_id")))

    # One member for each distinct set; large groups are compared block by block.
    members = candidates.join(same_set.select(F.col("first_id").alias("id"), "n_shingles").distinct(), "id")
    by_group = Window.partitionBy("component")
    ngrams = F.sum(F.greatest("n_shingles", F.lit(ROW_NGRAMS))).over(by_group.orderBy("id"))
    members = members.withColumn("block", F.floor((ngrams - 1) / COMPARED_NGRAMS))
    members = members.withColumn("block", (F.dense_rank().over(by_group.orderBy("block")) - 1).cast("long")).withColumn("last", F.max("block").over(by_group))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
    members = members.where("last = 0 OR block != other").select(
        F.col("id").alias("doc_id"), "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    # Once stored, their size is known: Spark sends few members to the texts, and shuffles texts only for many.
    texts = docs.select("doc_id", "text").join(stored(members, "candidates"), "doc_id")
    links = texts.groupBy("component", "low", "high").applyInArrow(_links_of_members(percent, size), "a long, b long")
    linked = connected_components(links)

    names = same_set.join(linked, same_set.first_id == linked.id, "left").select(
        "set_hash", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )
    return described.where("main").select("doc_id", "n_shingles", "set_hash").join(names, ["set_hash", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
