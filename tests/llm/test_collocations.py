"""Phrase scores equal a plain count of all phrases."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from lacuna.llm.collocations import WORDS, _phrases, _window_kernel, collocations, frequent_bits, phrase_collocations


def plain(rows, least=30, top=2000):
    counts, total = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        held = {}
        for p, a in frequent.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    held[p[i : i + m]] = max(held.get(p[i : i + m], 0), a)
        rows = []
        for p, a in frequent.items():
            if 100 * held.get(p, 0) >= 80 * a:
                continue
            score, k = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def test_odd_pieces_and_missing_values(spark):
    # made-up phrases, some only across line breaks or marks, in mixed case
    texts = [
        ("en", "New York city Hall. new york\tCITY hall, new york!york new"), ("en", "new york city hall new york"), (None, "a a a a a"), ("und", "A a;a\na a"),
        ("fr", "é漢 è漢 é漢 è漢"), ("fr", None), ("en", ""), ("en", " \t.,\r\n"), ("de", "ab\x85cd ef\x1c gh ab\x85cd ef\x1c"), ("xx", "once only"),
    ]
    docs = spark.createDataFrame([(*t, 1, "x") for t in texts * 3], "lang string, text string, a long, phrase string").repartition(5)
    assert sorted(map(tuple, collocations(docs, least=5).collect())) == plain(texts * 3, 5)
    assert sorted(map(tuple, collocations(docs, least=5, top=2).collect())) == plain(texts * 3, 5, 2)


def test_query_over_all_documents(spark, small_dir):
    rows = [(r["lang"], r["text"]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("lang", "text").collect()]
    expected = plain(rows)
    assert len(expected) > 40 and sorted(map(tuple, phrase_collocations(spark, small_dir).collect())) == expected


def test_empty_table(nothing):
    assert collocations(nothing).count() == 0


def test_windows_end_where_a_phrase_is_rare():
    # made-up text: every word and pair is frequent, but hardly any phrase of three words
    words = [f"w{i}" for i in np.random.default_rng(1).integers(0, 25, 40_000)]
    ends = np.array([len(" ".join(words))])
    phrases = _phrases(np.frombuffer(" ".join(words).encode(), np.uint8), ends)[-1]
    for k, (key, whole) in enumerate(phrases, 1):
        assert whole.sum() == len(words) - k + 1
        assert len(np.unique(key[whole])) == len({tuple(words[i : i + k]) for i in range(len(words) - k + 1)})


def test_only_frequent_phrases_are_shuffled(spark):
    words = [f"w{i}" for i in np.random.default_rng(1).integers(0, 25, 40_000)]
    texts = spark.createDataFrame([("en", " ".join(words[i : i + 400])) for i in range(0, 40_000, 400)], "lang string, text string")
    shared = spark.sparkContext.broadcast(frequent_bits(texts, 30))
    windows = texts.mapInArrow(_window_kernel(shared), f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long")
    # three words occur 2.6 times on average, so windows are pairs
    assert windows.where("w3 <> ''").count() == 0 and windows.where("w2 <> ''").count() > 500
    assert windows.groupBy().sum("n").first()[0] == 40_000
