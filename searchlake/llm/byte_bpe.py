"""Byte-level BPE encoding and decoding as relational queries.

Inside each task, DuckDB holds the tokens of words as (word, position, id)
rows. A recursive query joins neighbouring tokens with the table of merges and
contracts every word's pairs of lowest rank until no pair can be merged. An
ordered aggregation turns ids back into bytes. Spark spreads the texts over the
tasks; each distinct word is encoded once in a task.
"""

from __future__ import annotations

import base64
import hashlib
import re
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from searchlake.llm.text_arrays import Block, with_measures
from searchlake.llm.tokens import PIECES_KEPT, PieceEncoder

# The pattern that cuts a text into words, which never share a token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space. A word never reaches from other characters into the white space after them.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_STRETCH = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")

_LAST_STATE = """
SELECT word, id FROM tokens t JOIN (SELECT word, max(round) AS round FROM tokens GROUP BY word) USING (word, round)
ORDER BY word, position
"""

# In each round, the leftmost of a word's pairs of lowest rank merges. Positions take eight bits.
MERGE_QUERY = """
WITH RECURSIVE tokens(word, position, id, round) AS (
    SELECT word, position, id, 0 FROM letters
  UNION ALL
    SELECT word, position, CASE WHEN position = best & 255 THEN (best >> 8)::INTEGER ELSE id END, round + 1
    FROM (
        SELECT t.*, min(m.merged::BIGINT * 256 + position) OVER (PARTITION BY word) AS best
        FROM (
            SELECT *, lead(id) OVER by_place AS next_id, lag(position) OVER by_place AS before
            FROM tokens WINDOW by_place AS (PARTITION BY word ORDER BY position)
        ) t LEFT JOIN merge_table m ON m.first_id = t.id AND m.second_id = t.next_id
    )
    WHERE best IS NOT NULL AND before IS DISTINCT FROM best & 255
)
""" + _LAST_STATE
LONG_WORD = 255
# Bytes and ids that go into one query, and rows that a query over long words may keep of all its rounds.
MERGED_BYTES = 500_000
DECODED_IDS = 500_000
ROUND_ROWS = 2_000_000

# For longer words: all pairs of lowest rank merge in one round; of overlapping ones, every other, from the left.
# The query stops after some rounds and goes on from its own result, so that it never holds more than these.
LONG_MERGE_QUERY = """
WITH RECURSIVE tokens(word, position, id, round) AS (
    SELECT word, position, id, 0 FROM letters
  UNION ALL
    SELECT word, position, CASE WHEN merges THEN lowest ELSE id END, round + 1
    FROM (
        SELECT *, lag(merges, 1, false) OVER (PARTITION BY word ORDER BY position) AS absorbed
        FROM (
            SELECT *, merged = lowest AND (place - coalesce(max(CASE WHEN merged IS DISTINCT FROM lowest THEN place END)
                OVER (PARTITION BY word ORDER BY position), 0)) % 2 = 1 AS merges
            FROM (
                SELECT t.*, m.merged, min(m.merged) OVER (PARTITION BY word) AS lowest
                FROM (
                    SELECT *, lead(id) OVER by_place AS next_id, row_number() OVER by_place AS place
                    FROM tokens WHERE round < (SELECT last FROM rounds) WINDOW by_place AS (PARTITION BY word ORDER BY position)
                ) t LEFT JOIN merge_table m ON m.first_id = t.id AND m.second_id = t.next_id
            )
            WHERE lowest IS NOT NULL
        )
    )
    WHERE NOT absorbed
)
""" + _LAST_STATE

DECODE_QUERY = """
SELECT text, string_agg(characters, '' ORDER BY position) AS characters
FROM ids JOIN vocabulary USING (id) GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, path: str) -> None:
        ranks = read_ranks(path)
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._neighbours = np.zeros((256, 256), bool)
        for token in ranks:
            self._neighbours[[*token[:-1]], [*token[1:]]] = True
        self._database = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        merges = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items() for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self._keep("merge_table", dict(zip(("first_id", "second_id", "merged"), np.array(merges, np.int32).T)))
        self._keep("vocabulary", {"id": np.fromiter(ranks.values(), np.int32), "characters": [t.decode("latin-1") for t in ranks]})
        self._words = regex.compile(SPLIT_PATTERN)
        self._word_ids: dict[str, np.ndarray] = {}
        self._encoder = PieceEncoder(_STRETCH.findall, self._encode_stretches)

    def _keep(self, name: str, columns: dict) -> None:
        self._database.register("given", pa.table(columns))
        self._database.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self._database.unregister("given")

    def _query(self, sql: str, name: str, columns: dict) -> pa.Table:
        self._database.register(name, pa.table(columns))
        try:
            return self._database.sql(sql).to_arrow_table()
        finally:
            self._database.unregister(name)

    def _merge(self, words: list[bytes], query: str) -> list[np.ndarray]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        ids = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        while True:
            counts = np.bincount(word, minlength=len(words))
            position = np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts, counts)
            if query is LONG_MERGE_QUERY:
                self._database.execute("CREATE OR REPLACE TABLE rounds AS SELECT ?::INTEGER AS last", [max(1, ROUND_ROWS // len(ids))])
            found = self._query(query, "letters", {"word": word, "position": position.astype(np.int32), "id": ids})
            merged = len(found) < len(ids)
            word, ids = found["word"].to_numpy(), found["id"].to_numpy()
            if query is MERGE_QUERY or not merged:
                return np.split(ids, np.cumsum(np.bincount(word, minlength=len(words)))[:-1])

    def _learn_words(self, words: list[str]) -> None:
        """Encode words that the split pattern has cut, so many at once that a query's rows fit into memory.

        Long words are cut between two bytes that no token holds side by side, since no merge can join these.
        """
        encoded = [word.encode() for word in words]
        short = [word for word in encoded if len(word) <= LONG_WORD]
        ids = dict(zip(short, self._merge_in_parts(short, MERGE_QUERY)))
        long = [word for word in encoded if len(word) > LONG_WORD]
        cut = [self._cut(word) for word in long]
        pieces = list(dict.fromkeys(chain.from_iterable(cut)))
        small, large = ([p for p in pieces if (len(p) > LONG_WORD) is big] for big in (False, True))
        parts = dict(zip([*small, *large], self._merge_in_parts(small, MERGE_QUERY) + self._merge_in_parts(large, LONG_MERGE_QUERY)))
        ids.update((word, np.concatenate([parts[piece] for piece in own])) for word, own in zip(long, cut))
        self._word_ids.update(zip(words, map(ids.__getitem__, encoded)))

    def _merge_in_parts(self, words: list[bytes], query: str) -> list[np.ndarray]:
        number = np.cumsum([len(word) for word in words]) // MERGED_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(words)]
        return [*chain.from_iterable(self._merge(words[low:high], query) for low, high in zip(cuts, cuts[1:]) if high > low)]

    def _cut(self, word: bytes) -> list[bytes]:
        letters = np.frombuffer(word, np.uint8)
        cuts = [0, *(np.flatnonzero(~self._neighbours[letters[:-1], letters[1:]]) + 1).tolist(), len(word)]
        return [word[low:high] for low, high in zip(cuts, cuts[1:])]

    def _encode_stretches(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        cut = [self._words.findall(stretch) for stretch in stretches]
        words = set(chain.from_iterable(cut))
        if len(self._word_ids) > PIECES_KEPT:
            self._word_ids.clear()
        self._learn_words(sorted(words - self._word_ids.keys()))
        found = [self._word_ids[word] for word in chain.from_iterable(cut)]
        ends = np.cumsum([0, *map(len, found)])
        return np.concatenate([np.zeros(0, np.int32), *found]), np.diff(ends[np.cumsum([0, *map(len, cut)])])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end and the offsets of each text in them; a null text has none."""
        return self._encoder.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The bytes of each run of ids."""
        # Long texts are decoded in pieces, and few enough pieces at once.
        cuts = np.union1d(offsets, np.arange(0, len(ids), DECODED_IDS))
        characters = []
        for first in range(0, len(ids), DECODED_IDS):
            own = cuts[(cuts >= first) & (cuts <= first + DECODED_IDS)]
            sizes = np.diff(np.append(own, len(ids)) if own[-1] < first + DECODED_IDS else own)
            part = ids[first:first + DECODED_IDS].astype(np.int32)
            rows = {"text": np.repeat(np.arange(len(sizes)), sizes), "position": np.arange(len(part)), "id": part}
            found = self._query(DECODE_QUERY + " ORDER BY text", "ids", rows)
            characters += [text.encode("latin-1") for text in found["characters"].to_pylist()]
        places = np.searchsorted(cuts, offsets)
        return [b"".join(characters[low:high]) for low, high in zip(places, places[1:])]


@lru_cache(maxsize=1)
def byte_bpe(path: str) -> ByteBpe:
    """The encoder that all tasks of one Python worker share."""
    return ByteBpe(path)


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """Add ``ids``, the token ids of each text as little-endian 32-bit integers; null texts count as empty."""

    def run(block: Block) -> dict:
        ids, offsets = byte_bpe(ranks).encode(block.rows.column("text").to_pylist())
        return {"ids": pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())}

    return with_measures(docs, run, "ids binary")


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every text, decode the ids, and return the number of ids and SHA-256 digests of both."""

    def run(block: Block) -> dict:
        bpe = byte_bpe(ranks)
        ids, offsets = bpe.encode(block.rows.column("text").to_pylist())
        return {
            "n_tokens": np.diff(offsets),
            "ids_sha256": [hashlib.sha256(ids[a:b].astype("<u4").tobytes()).hexdigest() for a, b in zip(offsets, offsets[1:])],
            "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in bpe.decode(ids, offsets)],
        }

    return with_measures(docs.select("doc_id", "text"), run, "n_tokens long, ids_sha256 string, decoded_sha256 string").drop("text")
