from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents: two invented languages, near copies, repeats, and odd rows."""
    draw = random.Random(5)
    syllables = {"aa": ["ka", "lo", "mi", "tu", "ne"], "bb": ["sch", "ung", "ter", "bei", "ich"]}
    rows = []
    for i in range(120):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(draw.choices(syllables[lang], k=draw.randint(1, 3))) for _ in range(draw.randint(12, 90))]
        rows.append((i, " ".join(words), lang, "made-up", 0))
    long = " ".join(f"w{draw.randint(0, 10**6)}" for _ in range(400))
    odd = [
        long, long, long.replace("w", "W", 40), long + " end", long + " other end", "one", "ONE", "two words", None, "", " \n\t ",
        "...", "a" * 5000, "the the the the " * 30, "日本語 テキスト", "# " * 50, "x\r\ny  z\x1c!", "line of words here\n" * 9, "🎉 ok", long * 8,
    ]
    rows += [(1000 + i, text, None, None, None) for i, text in enumerate(odd)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long").repartition(3)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(120)] + [(None, 1), (3, None)], "doc_id long, quality int")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
