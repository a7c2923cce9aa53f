"""Aligned tokens, against encoding whole texts and comparing all pairs of tokens."""

from __future__ import annotations

import hashlib
import json
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from searchlake.llm import alignment

# Made-up texts with white space, rare characters and names of special tokens in odd places.
ODD = [
    "a  b", " a", "a ", "  ", " ", "\n", "a\n b", "a\n  b\t c", "it's 12'34 ...!?", "é日本語🎉 ß", "🎉🎉 \U000E0041 x", "<|endoftext|> </s> <unk> <0x41>",
    "a▁b", "▁", "tab\there", "no break  wide", "\x1c \x1d a", "\x00 zero", "é ́", "x" * 3000, "one\r\ntwo  \n\n three ", "﻿bom",
]


@pytest.fixture(scope="module")
def files(tokenizers):
    return f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def texts(docs):
    return [r.text for r in docs.select("text").collect()] + ODD + ODD[:4]


def spans(ids, pieces):
    found, at = [], 0
    for i, piece in zip(ids, pieces):
        found.append((i, at, at + len(piece)))
        at += len(piece)
    return found


def aligned(text, byte_level, alphabet, pieces):
    """Groups written out, and all links of one text."""
    if not text:
        return "", []
    a_ids = byte_level.encode(" " + text, add_special_tokens=False).ids
    b_ids = pieces.encode(text)
    a = [bytes(alphabet[c] for c in byte_level.id_to_token(i)) for i in a_ids]
    b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not b"".join(a) == b"".join(b) == (" " + text).encode():
        return "", []
    a, b = spans(a_ids, a), spans(b_ids, b)
    cuts = sorted({end for _, _, end in a} & {end for _, _, end in b})
    groups, links = [], []
    for low, high in zip([0, *cuts], cuts):
        own = [[s for s in side if low <= s[1] < high] for side in (a, b)]
        groups.append("|".join(",".join(str(i) for i, _, _ in side) for side in own))
        links += [(x, y) for x, first, end in own[0] for y, start, stop in own[1] if first < stop and start < end]
    return ";".join(groups), links


def test_report_equals_whole_texts_and_all_pairs(spark, files, texts):
    byte_level, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte_level.encode_special_tokens = True
    # Which character stands for which byte, from the library's own decoder.
    characters = {c for token in byte_level.get_vocab() for c in token if token != "<|endoftext|>"}
    alphabet = {}
    for value in range(256):
        name = next(c for c in characters if len(c) == 1 and _byte(c) == value)
        alphabet[name] = value
    want = [aligned(text, byte_level, alphabet, pieces) for text in texts]
    held = Counter(pair for _, links in want for pair in set(links))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    rows = Counter()
    for i, (groups, links) in enumerate(want):
        sides = [side.count(",") + 1 for group in groups.split(";") if group for side in group.split("|")]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        rows[(
            i // 2 or None, sum(sides[::2]), sum(sides[1::2]), len(sides) // 2, len(links),
            sum(held[pair] == most[pair[0]] for pair in links), sum(held[pair] for pair in links), digest,
        )] += 1
    table = spark.createDataFrame([(i // 2 or None, text) for i, text in enumerate(texts)], "doc_id long, text string").repartition(3)
    assert Counter(map(tuple, alignment.alignment_report(table, *files).collect())) == rows
    assert sum(bool(groups) for groups, _ in want) > 130


def _byte(character):
    """The byte that a printable character of the byte-level alphabet stands for."""
    number = ord(character)
    shifted = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b)]
    return shifted[number - 256] if number >= 256 else number


def test_alphabet_is_that_of_the_library(files):
    model = json.load(open(files[0], encoding="utf-8"))["model"]
    for token in list(model["vocab"])[:256]:
        if _byte(token) < 128:
            assert ByteLevel().decode([token]) == chr(_byte(token))


def test_words_are_forgotten_past_a_limit(files, texts, monkeypatch):
    aligner = alignment.TokenAligner(*files)
    whole = alignment._Words(aligner).align(texts)
    monkeypatch.setattr(alignment, "WORDS_KEPT", 50)
    words = alignment._Words(aligner)
    for i, text in enumerate(texts):
        own = words.align([text])
        assert own["groups"][0] == whole["groups"][i] and own["links"][0] == whole["links"][i]


def test_empty_tables_and_clashing_names(spark, no_docs, files):
    assert alignment.alignment_report(no_docs, *files).count() == 0
    clashing = spark.createDataFrame([("a b", "x", 0.5)], "text string, links string, pair double")
    row = alignment.with_alignment(clashing, *files).first()
    assert (row.text, row.pair, row.n_links, len(row.links)) == ("a b", 0.5, 2, 2)
