"""Tokenising, packing, sharding, training order and quotation linking."""

from __future__ import annotations

import hashlib
import json
import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from searchlake.llm import byte_bpe, packing, quotations, sharding, training_order
from searchlake.llm.tokens import word_encoder


def test_byte_bpe_equals_the_library_and_decodes(docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in byte_bpe.round_trip(docs, path).collect():
        ids = np.array(library.encode_ordinary(texts[row.doc_id]), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_byte_bpe_of_very_long_words_and_texts(tokenizers):
    """Random letters, one letter over and over, a repeated passage, and many new words in one text."""
    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    draw = np.random.default_rng(1)
    letters = lambda count, alphabet: "".join(np.array(list(alphabet))[draw.integers(0, len(alphabet), count)])
    texts = [letters(300_000, "abcdefghijklmnopqrstuvwxyz"), "a" * 100_001, "interesting" * 5000, letters(3000, "ea"), letters(2_000_000, "etaoin  "), None, "end"]
    bpe = byte_bpe.ByteBpe(path)
    ids, offsets = bpe.encode(texts)
    for text, low, high in zip(texts, offsets, offsets[1:]):
        # The library needs the square of a word's length, so it gets long ones as far as they go together.
        if text and len(text) == 300_000:
            assert b"".join(map(library.decode_single_token_bytes, ids[low:high].tolist())) == text.encode()
        elif text != texts[1]:
            assert ids[low:high].tolist() == library.encode_ordinary(text or "")
    assert bpe.decode(ids, offsets) == [(text or "").encode() for text in texts]
    word = texts[0][:3000]
    assert bpe.encode([word])[0].tolist() == library.encode_ordinary(word)


def test_words_encoded_together_equal_whole_texts(tokenizers):
    """Made-up texts with letters that change under normalisation, marker names and rare white space."""
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = [
        "don't <|endoftext|> a</w> b</w>c", "\u0391\u03a3 \u03a3", "J\u030c T\u0308 \u0130stanbul e\u0301",
        "a\x1cb\x85c\u2009d\u3000e", None, "", " ", "x" * 100_000, "12,5 %  ok\r\n",
    ]
    ids, offsets = word_encoder(path).encode(texts)
    for text, low, high in zip(texts, offsets, offsets[1:]):
        assert ids[low:high].tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_hold_every_id_once(docs, no_docs, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    pieces = packing.pack(docs, path, window=256, open_windows=4).toPandas()
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT], np.uint32)
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length)]
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()
    used = placed.groupby("sequence_id").length.sum()
    assert used.max() <= 256
    assert sum(256 - n for n in used if n & (n - 1)) < 0.08 * used.sum()
    assert packing.pack(no_docs, path).count() == 0


def test_shards_hold_every_record_once_in_gapless_slots(docs, no_docs, scratch):
    written = sharding.write_shards(docs, f"{scratch}/shards", shards=5, bucket_bytes=3000)
    found = sharding.shard_slots(written, shards=5).toPandas()
    assert written.select("bucket").distinct().count() > 1
    assert sorted(found.doc_id) == sorted(r.doc_id for r in docs.collect())
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    moved = found[found.shard != found.grown_shard]
    assert len(moved) and set(moved.grown_shard) == {5}
    assert sharding.shard_slots(sharding.write_shards(no_docs, f"{scratch}/none")).count() == 0


def test_training_order_reads_back_from_any_slot(docs, tokenizers, scratch):
    for count in (1, 2, 5, 1000):
        assert sorted(training_order.permuted(np.arange(count), count, 9)) == list(range(count))
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = training_order.write_training_order(docs, path, f"{scratch}/order", length=64, slots_per_shard=16).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
    for first in (0, 5, 15, 16, len(rows) - 1):
        ids = training_order.read_slots(f"{scratch}/order", first, 20, length=64, slots_per_shard=16)
        assert len(ids) == min(20, len(rows) - first)
        assert [zlib.crc32(i[:r.n_tokens].tobytes()) for i, r in zip(ids, rows[first:])] == [r.ids_crc32 for r in rows[first:first + 20]]


def test_training_order_of_null_and_empty_texts(spark, tokenizers, scratch):
    texts = spark.createDataFrame([(None,), ("",)], "text string").coalesce(1)
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    training_order.write_training_order(texts, path, f"{scratch}/order", length=4).collect()
    assert training_order.read_slots(f"{scratch}/order", 0, 9, length=4).tolist() == [[2, 2, 2, 2]]


def test_ids_beyond_16_bits_are_refused(spark, tokenizers, scratch):
    with open(os.path.join(tokenizers, "word_bpe_49k.json"), encoding="utf-8") as file:
        parts = json.load(file)
    parts["added_tokens"] = []
    parts["model"]["vocab"] = {token: i + 70_000 for token, i in parts["model"]["vocab"].items()}
    with open(f"{scratch}/wide.json", "w", encoding="utf-8") as file:
        json.dump(parts, file)
    with pytest.raises(Exception, match="more than 16 bits"):
        training_order.sequences(spark.createDataFrame([("a word",)], "text string"), f"{scratch}/wide.json").collect()


def test_replies_follow_what_they_quote(spark):
    """Made-up mails."""
    mails = [
        (1, "Shall we meet?\nOn Friday?"),
        (2, "Yes.\n\nAnn wrote:\n> Shall we meet?\n> On Friday?"),
        (3, "Where?\n\n> yes.\n> > Shall   we meet?"),
        (4, "Something else"), (5, None), (6, "> never written"), (None, "lost"),
        (7, "My answer to this point is no, for this reason:\n> Where?\nOn 3 May 2021 Bob <b@c.example> wrote to us:\n> Where?"),
    ]
    found = quotations.link_quotations(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.position, r.reply_to, r.text) for r in found} == {
        1: (1, 1, None, "Shall we meet?\nOn Friday?"), 2: (1, 2, 1, "Yes.\n"), 3: (1, 3, 2, "Where?\n"),
        4: (4, 1, None, "Something else"), 5: (5, 1, None, ""), 6: (6, 1, None, ""), None: (None, None, None, "lost"),
        7: (1, 4, 3, "My answer to this point is no, for this reason:"),
    }


def test_repeated_passages_belong_to_the_latest_earlier_message(spark):
    """Made-up mails."""
    mails = [
        (1, "Lunch?\nAt noon?"), (2, "Thanks!\n\n> Lunch?\n> At noon?"), (3, "Welcome.\n\n> Thanks!\n>\n> Bob wrote:\n> > Lunch?\n> > At noon?"),
        (11, "Report attached.\nThanks!"), (12, "Thanks!\n\n> Report attached.\n> Thanks!"), (13, "Bye.\n> Thanks!"),
        (21, "Lunch?\nAt noon?"), (22, "No.\n> Lunch?\n> At noon?"), (23, "Why?\n> At noon?"), (24, "Thanks!"),
    ]
    table = spark.createDataFrame(mails, "message_id long, text string")
    found = {r.message_id: r.reply_to for r in quotations.link_quotations(table).collect()}
    assert found == {1: None, 2: 1, 3: 2, 11: None, 12: 11, 13: 12, 21: None, 22: 21, 23: 21, 24: None}


def test_a_common_line_spread_over_tasks_keeps_its_latest_writer(spark):
    """Made-up mails that all say and quote the same."""
    mails = spark.range(3000).selectExpr("id AS message_id", "IF(id % 3 = 0, 'Thanks!', '> Thanks!') AS text")
    found = quotations.link_quotations(mails).collect()
    assert {r.message_id: r.reply_to for r in found} == {i: i - i % 3 if i % 3 else None for i in range(3000)}
