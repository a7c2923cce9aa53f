"""Align the tokens of two tokenizers over the same text, and count which tokens meet across a corpus.

One vocabulary is a byte-level BPE of ``tokenizers``, the other a ``sentencepiece`` BPE
with byte fallback, which puts a space before the text. So both cut a space and the text
into tokens. Where both end a token, a group of matching tokens ends; two tokens are
linked if they share a byte.

The libraries say where a token starts and ends in the text. That is exact wherever a
token consists of whole characters. Tokens that hold part of a character are placed by
the bytes they decode to.

No token of either vocabulary reaches over a space that follows something visible. Texts
are cut there, and a task aligns each distinct word once.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain, compress, repeat
from operator import attrgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from searchlake.llm.components import stored
from searchlake.llm.text_arrays import blocks
from searchlake.operators.joins import lookup_join

WORDS_KEPT = 300_000
BLOCK_BYTES = 1 << 20
WORDS_JOINED = 2048
SPACE_SIGN = "▁"

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_LATER_SPACE = re.compile(r"(?<=\S) ")


def cut_words(text: str) -> list[str]:
    """The text cut at each space that follows something visible; the space belongs to what comes after it."""
    return _LATER_SPACE.split(text) if _SPACE_AFTER_SPACE.search(" " + text) else text.split(" ")


class TokenAligner:
    """Both tokenizers, with the bytes that each of their ids stands for."""

    def __init__(self, byte_vocabulary: str, piece_model: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(byte_vocabulary, encoding="utf-8") as file:
            parts = json.load(file)
        vocabulary = parts["model"]["vocab"]
        parts["added_tokens"] = []  # the names of special tokens in a text are ordinary text
        self._bytes_tokenizer = Tokenizer.from_str(json.dumps(parts))
        # Byte-level tokens are written with a printable character for each byte; others stand from 256 on, in order.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        self._a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if all(c in byte_of for c in token):
                self._a_bytes[i] = bytes(byte_of[c] for c in token)

        self._piece_tokenizer = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        pieces = [self._piece_tokenizer.id_to_piece(i) for i in range(self._piece_tokenizer.get_piece_size())]
        self._b_bytes = [
            bytes([int(piece[3:5], 16)]) if self._piece_tokenizer.is_byte(i) else piece.replace(SPACE_SIGN, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self._a_sizes = np.array([len(b) for b in self._a_bytes])
        self._b_sizes = np.array([len(b) for b in self._b_bytes])
        self._b_is_byte = np.array([self._piece_tokenizer.is_byte(i) for i in range(len(pieces))])
        # Every id as it is written inside and at the end of a group, first those of the byte-level vocabulary.
        self._written = [f"{i}{sign}" for of, end in ((self._a_bytes, "|"), (self._b_bytes, ";")) for sign in (",", end) for i in range(len(of))]

    def _byte_level(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and the byte at which each token ends."""
        encoded = self._bytes_tokenizer.encode(text, add_special_tokens=False)
        spans = np.fromiter(chain.from_iterable(encoded.offsets), np.int64, 2 * len(encoded)).reshape(-1, 2)
        ids = np.array(encoded.ids, np.int64)
        if text.isascii():
            return ids, spans[:, 1]
        characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        widths = 1 + (characters >= 0x80) + (characters >= 0x800) + (characters >= 0x10000)
        ends = np.concatenate([[0], np.cumsum(widths)])[spans[:, 1]]
        part = np.append(spans[1:, 0] < spans[:-1, 1], False)
        return ids, np.where(part, np.cumsum(self._a_sizes[ids]), ends)

    def _pieces(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids for a text that starts with a space, and the byte at which each token ends."""
        if text == " ":  # what is left would be empty, to which the library adds no space
            return np.array([self._piece_tokenizer.piece_to_id(SPACE_SIGN)]), np.array([1])
        pieces = list(self._piece_tokenizer.encode(text[1:], return_type="proto").pieces)
        ids, ends = (np.fromiter(map(attrgetter(field), pieces), np.int64, len(pieces)) for field in ("id", "end"))
        part = self._b_is_byte[ids]
        return ids, np.where(part, np.cumsum(self._b_sizes[ids]), ends + 1)

    def align(self, words: list[str]) -> tuple[np.ndarray, list[str | None], np.ndarray]:
        """Align words with a space before each one.

        Returns each word's numbers of tokens of both kinds, groups and links, its groups written out,
        and the links of all words end to end. Words that their tokens don't spell have None for the groups.
        """
        text = "".join(" " + word for word in words)
        a_ids, a_ends = self._byte_level(text)
        b_ids, b_ends = self._pieces(text)
        data = text.encode()
        if any(b"".join(map(of.__getitem__, ids.tolist())) != data for of, ids in ((self._a_bytes, a_ids), (self._b_bytes, b_ids))):
            if len(words) == 1:
                return np.zeros((1, 4), np.int64), [None], np.zeros(0, np.int64)
            sizes, groups, links = zip(*(self.align([word]) for word in words))
            return np.concatenate(sizes), [*chain.from_iterable(groups)], np.concatenate(links)

        # A link is a stretch between two places where either one ends a token.
        ended = np.zeros((2, len(data) + 1), bool)
        ended[0, a_ends], ended[1, b_ends] = True, True
        ends = np.flatnonzero(ended[0] | ended[1])
        links = (a_ids[np.searchsorted(a_ends, ends)] << 32) + b_ids[np.searchsorted(b_ends, ends)]
        groups = np.flatnonzero(ended[0] & ended[1])
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words]) if not text.isascii() else np.cumsum([len(word) + 1 for word in words])

        # Write the tokens of each group one after the other, those of the second kind behind the first.
        a_group, b_group = np.searchsorted(groups, a_ends), np.searchsorted(groups, b_ends)
        a_written = a_ids + (groups[a_group] == a_ends) * len(self._a_bytes)
        b_written = b_ids + (groups[b_group] == b_ends) * len(self._b_bytes) + 2 * len(self._a_bytes)
        order = np.argsort(np.concatenate([a_group, b_group]), kind="stable")
        written = [*map(self._written.__getitem__, np.concatenate([a_written, b_written])[order].tolist())]

        counts = np.stack([np.searchsorted(of, word_ends, side="right") for of in (a_ends, b_ends, groups, ends)], axis=1)
        tokens = (counts[:, 0] + counts[:, 1]).tolist()
        texts = ["".join(written[low:high])[:-1] for low, high in zip([0, *tokens], tokens)]
        return np.diff(counts, axis=0, prepend=0), texts, links


class _Words:
    """The alignments of the words that a task has met; past ``WORDS_KEPT`` words, those met only once are forgotten."""

    def __init__(self, aligner: TokenAligner) -> None:
        self._aligner = aligner
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._groups: list[str | None] = []
        self._sizes = np.zeros((0, 4), np.int64)
        self._links = np.zeros(0, np.int64)
        self._uses = np.zeros(0, np.int64)

    def _forget_rare(self) -> None:
        common = self._uses > 1
        if common.sum() > WORDS_KEPT // 2:
            self._forget()
            return
        self._places = dict(zip(compress(self._places, common), range(len(common))))
        self._groups = [*compress(self._groups, common)]
        self._links = self._links[np.repeat(common, self._sizes[:, 3])]
        self._sizes = self._sizes[common]
        self._uses = np.zeros(len(self._sizes), np.int64)

    def _learn(self, words: list[str]) -> None:
        # Behind these, another word could change the tokens.
        alone = {word for word in words if not word or word[-1].isspace() or SPACE_SIGN in word}
        joined = [word for word in words if word not in alone]
        parts = [joined[i:i + WORDS_JOINED] for i in range(0, len(joined), WORDS_JOINED)] + [[word] for word in alone]
        sizes, groups, links = zip(*map(self._aligner.align, parts))
        self._places.update(zip(chain.from_iterable(parts), range(len(self._groups), len(self._groups) + len(words))))
        self._groups += chain.from_iterable(groups)
        self._sizes = np.concatenate([self._sizes, *sizes])
        self._links = np.concatenate([self._links, *links])

    def align(self, texts: list[str | None]) -> dict:
        """The columns that ``with_alignment`` adds."""
        if len(self._places) > WORDS_KEPT:
            self._forget_rare()
        words = [cut_words(text) if text else [] for text in texts]
        flat = list(chain.from_iterable(words))
        places = np.fromiter(map(self._places.get, flat, repeat(-1)), np.int64, len(flat))
        missing = np.flatnonzero(places < 0).tolist()
        if missing:
            new = [flat[i] for i in missing]
            self._learn(list(dict.fromkeys(new)))
            places[missing] = np.fromiter(map(self._places.__getitem__, new), np.int64, len(new))
        self._uses = np.bincount(places, minlength=len(self._groups)) + np.pad(self._uses, (0, len(self._groups) - len(self._uses)))
        ends = np.cumsum([len(w) for w in words]).tolist()
        groups = []
        broken = np.zeros(len(texts), bool)
        for i, (low, high) in enumerate(zip([0, *ends], ends)):
            own = [self._groups[p] for p in places[low:high].tolist()]
            broken[i] = None in own
            groups.append("" if broken[i] else ";".join(own))
        kept = np.repeat(~broken, [len(w) for w in words])
        sizes = np.where(kept[:, None], self._sizes[places], 0)
        total = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(sizes, axis=0)])[[0, *ends]]
        first = (np.cumsum(self._sizes[:, 3]) - self._sizes[:, 3])[places]
        within = np.arange(total[-1, 3]) - np.repeat(np.cumsum(sizes[:, 3]) - sizes[:, 3], sizes[:, 3])
        links = self._links[np.repeat(first, sizes[:, 3]) + within]
        counts = np.diff(total, axis=0)
        return {
            "n_a": counts[:, 0], "n_b": counts[:, 1], "n_groups": counts[:, 2], "n_links": counts[:, 3], "groups": pa.array(groups, pa.string()),
            "links": pa.ListArray.from_arrays(pa.array(total[:, 3].astype(np.int32)), pa.array(links)),
        }


@lru_cache(maxsize=1)
def _aligner(byte_vocabulary: str, piece_model: str) -> TokenAligner:
    return TokenAligner(byte_vocabulary, piece_model)


def with_alignment(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Add how each text's tokens match, and leave all other columns and rows as they are.

    * ``n_a``, ``n_b``: tokens by the byte-level and by the piece vocabulary;
    * ``n_groups``, ``groups``: groups between two places where both end a token, written as ids
      ``a1,a2|b1;a3|b2,b3``;
    * ``n_links``, ``links``: pairs of tokens that share a byte, each as first id * 2**32 + second id.

    Null and empty texts, and those that the tokens don't spell exactly, have no tokens. Columns
    with these names are replaced.
    """
    added = StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>")
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c not in added.names])

    def run(batches):
        words = _Words(_aligner(byte_vocabulary, piece_model))
        for block in blocks(batches, block_bytes=BLOCK_BYTES):
            columns = dict(zip(block.rows.schema.names, block.rows.columns))
            yield pa.record_batch(columns | words.align(columns["text"].to_pylist()))

    return kept.mapInArrow(run, StructType(kept.schema.fields + added.fields))


def pair_documents(aligned: DataFrame) -> DataFrame:
    """How many rows hold each pair of linked ids (``documents``), and whether that is the most for its first id (``best``)."""
    counted = aligned.select(F.explode(F.array_distinct("links")).alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    same_first = Window.partitionBy(F.shiftright("pair", 32))
    return counted.withColumn("best", F.col("documents") == F.max("documents").over(same_first))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """Add ``n_best``, the links whose pair is the commonest of its first id, and ``count_sum``, the sum of all links' counts.

    The vocabularies bound the number of pairs, however many documents there are. Up to two million
    of them are sent to all tasks; each row's links are added up before they are shuffled.
    """
    rows = stored(aligned.withColumn("row_number", F.monotonically_increasing_id()), "aligned-tokens")
    pairs = stored(pair_documents(rows), "linked-pairs")
    links = rows.select("row_number", F.explode("links").alias("link"))
    sums = lookup_join(links, pairs, "link", "pair", "inner").groupBy("row_number").agg(
        F.count_if("best").alias("n_best"), F.sum("documents").alias("count_sum")
    )
    return rows.drop("links").join(sums, "row_number", "left").drop("row_number").fillna(0, ["n_best", "count_sum"])


def alignment_report(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Per document its tokens, groups and links, how common its links are in the corpus, and a digest of the groups."""
    aligned = with_alignment(docs.select("doc_id", "text"), byte_vocabulary, piece_model).withColumn(
        "groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    )
    return with_pair_counts(aligned.drop("text", "groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
