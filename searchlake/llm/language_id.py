"""Language identification with Bloom filters that answer for all languages at once.

Every slot of the filter is a bit mask with one bit a language, in as many
64-bit words as the languages need. A byte n-gram
is looked up in a few slots whose masks are combined with AND: what is left
names all languages that contain it. A text is given to the language that
contains most of its n-grams, after taking off the share that the filter
would report for a language by chance.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.llm.text_arrays import Block, blocks, sums, utf8_bytes, with_measures

UNDETERMINED = "und"
_SPACE = 0x20
_HASHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)

# Letters stay, with every byte beyond ASCII; all else becomes a space.
_LETTERS = np.full(256, _SPACE, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def normalised(block: Block) -> Block:
    """Lower-cased letters with single spaces around each run of them."""
    texts = pc.fill_null(block.rows.column("text"), "")
    data, offsets = utf8_bytes(pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", ""))
    data = _LETTERS[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != _SPACE) | (data[:-1] != _SPACE)
    keep[offsets[:-1]] = True
    places = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return Block(block.rows, data[keep], places[:-1], places[1:])


def byte_grams(data: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes (at most 8) from every position on, packed into one integer."""
    count = max(0, len(data) - size + 1)
    packed = np.zeros(count, np.uint64)
    for i in range(size):
        packed = (packed << np.uint64(8)) | data[i:i + count]
    return packed


@dataclass
class LanguageFilter:
    """Bit-sliced Bloom filter over the n-grams of any number of languages, with one row of ``slots`` for each 64.

    ``common`` is the most frequent language, which decides texts without any known n-gram.
    """

    languages: list[str]
    gram_size: int
    common: str
    address_bits: int = 20
    slots: np.ndarray = field(init=False)
    chance: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.slots = np.zeros((-(-len(self.languages) // 64), 1 << self.address_bits), np.uint64)
        self.chance = np.zeros(len(self.languages))

    def _addresses(self, grams: np.ndarray):
        shift = np.uint64(64 - self.address_bits)
        return (((grams * h) ^ (grams >> np.uint64(7)) * h) >> shift for h in _HASHES)

    def add(self, language: str, grams: np.ndarray) -> None:
        index = self.languages.index(language)
        slots, bit = self.slots[index // 64], np.uint64(index % 64)
        for at in self._addresses(grams):
            slots[at] |= np.uint64(1) << bit
        filled = np.count_nonzero(slots >> bit & np.uint64(1)) / len(slots)
        self.chance[index] = filled ** len(_HASHES)

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram, the mask of the languages that contain it, with one row for each 64 languages."""
        found = np.full((len(self.slots), len(grams)), np.iinfo(np.uint64).max, np.uint64)
        for at in self._addresses(grams):
            for masks, slots in zip(found, self.slots):
                masks &= slots[at]
        return found

    def rates(self, block: Block) -> np.ndarray:
        """Share of each text's n-grams that each language contains, less what chance adds."""
        masks = self.containing(byte_grams(block.data, self.gram_size))
        ends = np.maximum(block.ends - self.gram_size + 1, block.starts)
        starts = np.minimum(block.starts, masks.shape[1])
        ends = np.minimum(ends, masks.shape[1])
        total = np.maximum(ends - starts, 1)
        hits = np.stack([
            sums((masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)).astype(np.uint8), starts, ends)
            for i in range(len(self.languages))
        ], axis=1) / total[:, None]
        return np.clip((hits - self.chance) / (1 - self.chance), 0, 1)


def fit(
    labelled: DataFrame,
    gram_size: int = 5,
    texts_per_language: int = 4000,
    grams_per_language: int = 50_000,
    least_count: int = 3,
    least_share: float = 0.2,
) -> LanguageFilter | None:
    """Learn which n-grams belong to which language from (doc_id, text, lang) rows.

    At most about ``texts_per_language`` texts of each language are read, picked by a
    hash of doc_id, and its ``grams_per_language`` most frequent n-grams kept. An
    n-gram belongs to a language if its rate there is at least ``least_share`` of its
    highest rate, so that a few wrong labels or quotations do no harm. None if no row
    has both a text and a language.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    common = min(counts, key=lambda lang: (-counts[lang], lang))
    chosen = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_per_language / n))])
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < chosen[F.col("lang")] * 1_000_000)

    def count(batches):
        for block in blocks(batches):
            text = normalised(block)
            grams = byte_grams(text.data, gram_size)
            languages = text.rows.column("lang").to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(languages)), text.ends - text.starts)[:len(grams)]
            within = np.arange(len(grams)) + gram_size <= text.ends[row]
            for language in set(languages):
                values, n = np.unique(grams[within & (languages == language)[row]], return_counts=True)
                yield pa.record_batch({"lang": pa.array([language] * len(values), pa.string()), "gram": values.view(np.int64), "n": n})

    grams = picked.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    grams = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    of_language = Window.partitionBy("lang")
    kept = (
        grams.withColumn("share", F.col("n") / F.sum("n").over(of_language))
        .where(F.col("n") >= least_count)
        .withColumn("place", F.row_number().over(of_language.orderBy(F.desc("n"), "gram")))
        .where(F.col("place") <= grams_per_language)
        .select("lang", "gram", "share")
        .toArrow()
        .to_pandas()
    )
    kept = kept[kept.share >= least_share * kept.groupby("gram").share.transform("max")]
    filters = LanguageFilter(sorted(counts), gram_size, common)
    for language, own in kept.groupby("lang"):
        filters.add(language, own.gram.to_numpy(np.int64).view(np.uint64))
    return filters


def identify(docs: DataFrame, filters: LanguageFilter | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to documents, reading whole texts.

    A null text or one without any letter is ``und`` with score 0, as is every text
    without a fitted filter. A text whose n-grams no language contains gets the most
    frequent language, also with score 0. The score is the winning rate as a share of
    all languages' rates. Equal rates go to the first language by name.
    """
    if filters is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(block: Block) -> dict:
        known = shared.value
        text = normalised(block)
        rates = known.rates(text)
        best = rates.argmax(axis=1)
        total = rates.sum(axis=1)
        top = rates[np.arange(len(rates)), best]
        names = np.array(known.languages, object)[best]
        names[top == 0] = known.common
        letters = text.count((text.data >= 97) & (text.data < 123)) > 0
        for i in np.flatnonzero(~letters):
            letters[i] = any(map(str.isalpha, block.rows.column("text")[i].as_py() or ""))
        names[~letters] = UNDETERMINED
        score = np.where(letters & (total > 0), top / np.where(total > 0, total, 1), 0.0)
        return {"lang_pred": pa.array(names, pa.string()), "score": score}

    return with_measures(docs, predict, "lang_pred string, score double")


def bucket(key: str, count: int) -> Column:
    """A row's fixed place among ``count`` folds, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % count


def document_languages(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Predict the language of all documents, learning from those outside the held-out fold."""
    fold = F.coalesce(bucket("doc_id", folds) == held_out, F.lit(False))
    filters = fit(docs.where(~fold).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", "text"), filters).select("doc_id", fold.alias("held_out"), "lang_pred", "score")
