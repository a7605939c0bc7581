"""Small made-up corpora with awkward rows."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, fingerprint long, lines_removed int"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def corpus_rows():
    long = prose(1, 6000)
    texts = [prose(k, 150) for k in range(2, 30)]
    edited = texts[0].split()
    edited[75] = "changed"
    texts += [texts[0], " ".join(edited), texts[1], None, "", "   \n\t", "one", "x\n" * 50, "ab " * 900, long, long[:9000] + prose(99, 50), "é漢🙂 " * 200, "\x1c\x85   odd  spaces "]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None, "r", 7, 1) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], rows[31]]


@pytest.fixture(scope="session")
def corpus(spark, corpus_rows):
    return spark.createDataFrame(corpus_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
