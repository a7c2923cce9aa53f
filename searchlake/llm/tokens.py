"""Token ids of whole texts from a ``tokenizers`` vocabulary file, with each distinct word encoded once.

The vocabularies meant here drop white space, so the ids of a text are those of
its words in order. A task keeps the ids of the words it has met; most words of
a corpus are repeats, for which encoding is one dictionary lookup.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, islice, repeat

import numpy as np
import regex
from tokenizers import Tokenizer, normalizers, pre_tokenizers

PIECES_KEPT = 600_000
# What a worker keeps for its next task, which is mostly the commonest words: about 25 MB.
PIECES_LEFT = 100_000
JOINED_PIECES = 256


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces.

    ``split`` cuts a text into pieces that can be encoded on their own, ``encode_new``
    returns the ids of pieces not met before, end to end, and how many each piece has. Past ``pieces_kept`` pieces, all are forgotten.
    """

    def __init__(
        self, split: Callable[[str], list[str]], encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], pieces_kept: int = PIECES_KEPT
    ) -> None:
        self._split = split
        self._encode_new = encode_new
        self._pieces_kept = pieces_kept
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._lengths = np.zeros(1024, np.int64)
        self._starts = np.zeros(1024, np.int64)
        self._ids = np.zeros(4096, np.uint32)
        self._used = 0

    def shrink(self) -> None:
        """Free the memory of all but the pieces met first; to be called at the end of a task."""
        count = min(PIECES_LEFT, len(self._places))
        self._places = dict(islice(self._places.items(), count))
        self._lengths, self._starts = self._lengths[:count].copy(), self._starts[:count].copy()
        self._used = int((self._starts + self._lengths).max(initial=0))
        self._ids = self._ids[:self._used].copy()

    def _learn(self, unknown: list[str]) -> None:
        ids, lengths = self._encode_new(unknown)
        first = len(self._places)
        self._places.update(zip(unknown, range(first, first + len(unknown))))
        self._lengths = _grown(self._lengths, first + len(unknown))
        self._starts = _grown(self._starts, first + len(unknown))
        self._ids = _grown(self._ids, self._used + len(ids))
        self._lengths[first:first + len(unknown)] = lengths
        self._starts[first:first + len(unknown)] = self._used + np.cumsum(lengths) - lengths
        self._ids[self._used:self._used + len(ids)] = ids
        self._used += len(ids)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the ``len + 1`` offsets of the texts in them."""
        if len(self._places) > self._pieces_kept:
            self._forget()
        pieces = [self._split(text or "") for text in texts]
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = list(chain.from_iterable(pieces))
        places = np.fromiter(map(self._places.get, flat, repeat(-1)), np.int64, len(flat))
        missing = np.flatnonzero(places < 0).tolist()
        if missing:
            unknown = [flat[i] for i in missing]
            self._learn(list(dict.fromkeys(unknown)))
            places[missing] = np.fromiter(map(self._places.__getitem__, unknown), np.int64, len(unknown))
        lengths = self._lengths[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        within = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths)
        ids = self._ids[np.repeat(self._starts[places], lengths) + within]
        return ids, ends[np.concatenate([[0], np.cumsum(counts)])]


def _grown(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> PieceEncoder:
    """Encodes as ``Tokenizer.encode(text, add_special_tokens=False)`` does; all tasks of a Python worker share it.

    Most of the tokenizer's time on a short word goes into preparing it. So texts are normalised
    as a whole and new words are cut here, by the pattern of the vocabulary file, and many are merged
    in one call. Tokens that end a piece carry a suffix, by which the ids are told apart again.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    pieces = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    suffix, vocabulary = parts["model"]["end_of_word_suffix"], parts["model"]["vocab"]
    ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_piece[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    tokenizer.normalizer = normalizers.Sequence([])
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )

    def split(text: str) -> list[str]:
        # Letters are lower-cased one by one; Python would turn a last capital sigma into another letter.
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        return text.replace("\n", " ").split(" ")

    def encode_new(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        cut = [[word] if word.isalpha() else pieces.findall(word) for word in words]
        flat = list(chain.from_iterable(cut))
        joined = [" ".join(flat[i:i + JOINED_PIECES]) for i in range(0, len(flat), JOINED_PIECES)]
        encoded = tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(e.ids, np.uint32) for e in encoded)])
        piece_ends = np.concatenate([[0], np.flatnonzero(ends_piece[ids]) + 1])
        return ids, np.diff(piece_ends[np.cumsum([0, *map(len, cut)])])

    return PieceEncoder(split, encode_new)
