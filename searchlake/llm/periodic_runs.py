"""Find passages that repeat themselves word by word, and keep only their first repetition.

A run is a stretch of words in which every word equals the one ``period`` words
earlier, at least three periods and 24 words long, and as long as possible. Runs
are found in four steps, each over whole blocks of texts at once.

1. A run of period p covers a point of any grid with a spacing of two periods, so
   only ``n / 2p`` places are looked at for each p: a harmonic sum over all periods.
2. At each of them a few words are compared in both directions. Texts in which
   nothing goes on longer are done.
3. In the others, the positions of a difference cover are sorted by what follows
   them. Any two positions reach two such samples after the same few words.
4. How far two samples agree is the least agreement between neighbours in sorted
   order, which a sparse table looks up. That gives the whole extent of each run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.llm.text_arrays import Block, joined_segments, mix, segment_hashes, with_measures, words

SHORTEST_RUN = 24
FEWEST_PERIODS = 3
# Every difference modulo 13 is one between two of these numbers.
MODULUS = 13
COVER = (0, 1, 3, 9)
# Grid points looked at in one go, which bounds memory on very long texts.
GRID_POINTS = 1 << 20


def _cover_steps() -> np.ndarray:
    """For positions i and j, by i and j - i modulo 13: after how many words both are in the cover."""
    steps = np.zeros((MODULUS, MODULUS), np.int64)
    for first in COVER:
        for second in COVER:
            for i in range(MODULUS):
                steps[i, (second - first) % MODULUS] = (first - i) % MODULUS
    steps[:, 0] = [min((c - i) % MODULUS for c in COVER) for i in range(MODULUS)]
    return steps


COVER_STEPS = _cover_steps()


def equal_words(text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int = MODULUS) -> np.ndarray:
    """How many words are equal from each ``left`` and ``right`` on, at most ``limit``."""
    count = np.zeros(len(left), np.int64)
    equal = np.arange(len(left))
    for k in range(limit):
        equal = equal[text[left[equal] + k] == text[right[equal] + k]]
        count[equal] += 1
    return count


class SampledSuffixes:
    """Answers how far any two places of one text agree, from sorting only the places of a difference cover.

    ``text`` holds word hashes; each text in it ends with a value that occurs once.
    """

    def __init__(self, text: np.ndarray) -> None:
        self._text = np.concatenate([text, np.zeros(MODULUS, np.uint64)])
        at = np.flatnonzero(np.isin(np.arange(len(text)) % MODULUS, COVER))
        self._sample = np.zeros(len(text), np.int64)
        self._sample[at] = np.arange(len(at))
        first = np.zeros(len(at), np.uint64)
        for k in range(MODULUS):
            first = mix(first + self._text[at + k])
        # Order by the first 13 words, then by twice as many in each round, until no two are equal.
        ranks = [np.unique(first, return_inverse=True)[1]]
        while ranks[-1].max() + 1 < len(at) and MODULUS << (len(ranks) - 1) < len(text):
            ahead = np.minimum(at + (MODULUS << (len(ranks) - 1)), at[-1])
            both = ranks[-1] * len(at) + ranks[-1][self._sample[ahead]]
            ranks.append(np.unique(both, return_inverse=True)[1])
        order = np.argsort(ranks[-1], kind="stable")
        self._rank = np.empty(len(at), np.int64)
        self._rank[order] = np.arange(len(at))
        self._least = self._sparse_table(at, order, ranks)

    def _sparse_table(self, at: np.ndarray, order: np.ndarray, ranks: list[np.ndarray]) -> list[np.ndarray]:
        """Row k holds the least agreement, in steps of 13 words, over 2**k neighbours in sorted order."""
        left, right = order[:-1], order[1:]
        agree = np.zeros(len(left), np.int32)
        for k in reversed(range(len(ranks))):
            same = np.flatnonzero(ranks[k][left] == ranks[k][right])
            agree[same] += 1 << k
            left, right = left.copy(), right.copy()
            for side in (left, right):
                side[same] = self._sample[np.minimum(at[side[same]] + (MODULUS << k), at[-1])]
        table = [agree]
        while 2 << (len(table) - 1) <= len(agree):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def agreement(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words are equal from each ``left`` and ``right`` on; the two must differ."""
        count = equal_words(self._text, left, right)
        deep = np.flatnonzero(count == MODULUS)
        left, right = left[deep], right[deep]
        steps = COVER_STEPS[left % MODULUS, (right - left) % MODULUS]
        ranks = self._rank[self._sample[np.stack([left, right]) + steps]]
        low, high = ranks.min(axis=0), ranks.max(axis=0)
        row = np.frexp((high - low).astype(np.float64))[1] - 1
        blocks = np.zeros(len(deep), np.int64)
        for k in np.unique(row):
            own = row == k
            blocks[own] = np.minimum(self._least[k][low[own]], self._least[k][high[own] - (1 << k)])
        steps = steps + blocks * MODULUS
        count[deep] = steps + equal_words(self._text, left + steps, right + steps)
        return count


def _grid(starts: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text number, place and period of all places to look at, in pieces of bounded size."""
    periods = np.where(counts >= SHORTEST_RUN, counts // FEWEST_PERIODS, 0)
    text = np.repeat(np.arange(len(counts)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    spacing = np.maximum((FEWEST_PERIODS - 1) * period, SHORTEST_RUN - period)
    points = -(-(counts[text] - period) // spacing)
    total = np.concatenate([[0], np.cumsum(points)])
    cuts = np.unique(np.append(np.searchsorted(total, np.arange(0, total[-1], GRID_POINTS)), len(text)))
    for low, high in zip(cuts[:-1], cuts[1:]):
        at = np.repeat(np.arange(low, high), points[low:high])
        number = np.arange(len(at)) + total[low] - total[at]
        yield text[at], starts[text[at]] + number * spacing[at], period[at]


def _enclosed(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts with a value of its own before and after each one, and where each text's words start."""
    starts = np.cumsum(counts) - counts + np.arange(len(counts)) + 1
    text = mix(np.arange(1, len(hashes) + len(counts) + 2, dtype=np.uint64))
    text[np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(len(hashes))] = hashes
    return text, starts


def find_runs(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, length and period of all runs, in this order.

    ``hashes`` are the words of all texts end to end, ``counts`` how many each text has.
    """
    text, starts = _enclosed(hashes, counts)
    padded = np.concatenate([text, np.zeros(MODULUS, np.uint64)])
    backwards = np.concatenate([text[::-1], np.zeros(MODULUS, np.uint64)])
    last = len(text) - 1
    found = []
    for owner, place, period in _grid(starts, counts):
        equal = padded[place] == padded[place + period]
        owner, place, period = owner[equal], place[equal], period[equal]
        after = equal_words(padded, place, place + period)
        before = equal_words(backwards, last - place + 1, last - place - period + 1)
        long = after + before + period >= np.maximum(SHORTEST_RUN, FEWEST_PERIODS * period)
        open_ended = np.maximum(after, before) == MODULUS
        found.append(np.stack([owner, place - starts[owner], period])[:, long | open_ended])
    owner, place, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    if not len(owner):
        return owner, owner, owner, owner

    # Only texts in which something goes on are sorted.
    chosen, owner = np.unique(owner, return_inverse=True)
    some = np.zeros(len(counts), bool)
    some[chosen] = True
    text, starts = _enclosed(hashes[np.repeat(some, counts)], counts[chosen])
    last = len(text) - 1
    place = place + starts[owner]
    after = SampledSuffixes(text).agreement(place, place + period)
    before = SampledSuffixes(text[::-1]).agreement(last - place + 1, last - place - period + 1)
    length = after + before + period
    long = length >= np.maximum(SHORTEST_RUN, FEWEST_PERIODS * period)
    owner, start, length, period = (a[long] for a in (owner, place - before - starts[owner], length, period))
    # A run is met at several points and for multiples of its period; the smallest period is its own.
    order = np.lexsort((period, length, start, owner))
    owner, start, length, period = (a[order] for a in (owner, start, length, period))
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    owner, start, length, period = (a[new] for a in (owner, start, length, period))
    order = np.lexsort((period, start, owner))
    return chosen[owner[order]], start[order], length[order], period[order]


def _measure(block: Block) -> dict:
    starts, ends, rows = words(block)
    counts = np.bincount(rows, minlength=len(block.starts))
    owner, start, length, period = find_runs(segment_hashes(block.data, starts, ends), counts)

    first = (np.cumsum(counts) - counts)[owner] + start
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, first + period, 1)
    np.add.at(change, first + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    text = joined_segments(block, starts[kept], ends[kept], rows[kept], " ")
    runs = pa.StructArray.from_arrays([pa.array(a) for a in (start, length, period)], ["start", "length", "period"])
    number = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(counts)))]).astype(np.int32)
    return {"runs": pa.ListArray.from_arrays(pa.array(number), runs), "collapsed": text}


def with_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` (start, length, period; in words, by start) and ``collapsed``, the text without repetitions.

    ``collapsed`` holds the words that no run contains after its first period, joined by one
    space. Null and empty texts have no runs and an empty ``collapsed``. Rows are judged one by
    one, so repeated rows and ids stay as they are; columns named ``runs`` or ``collapsed`` are replaced.
    """
    return with_measures(docs, _measure, "runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the one that repeats most often, and digests of runs and collapsed text.

    Of runs that repeat equally often the first one counts, then the one of the smaller period.
    """
    often = F.aggregate(
        "runs", F.expr("get(runs, 0)"),
        lambda best, run: F.when(run.length * best.period > best.length * run.period, run).otherwise(best),
    )
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return with_runs(docs).withColumn("often", often).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "often.*",
        F.expr("1000 * often.length div often.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
