"""Cutting repeated passages equals a plain search of all word windows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from lacuna.llm.seed_extend import PASSAGE, remove_repeated_passages, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows):
    """(doc_id, text) to (doc_id, words, removed, kept text), by every window of every document."""
    first = {}
    split = [(float("inf") if i is None else i, WORD.findall(t or "")) for i, t in rows]
    for i, words in split:
        for s in range(len(words) - PASSAGE + 1):
            key = tuple(words[s : s + PASSAGE])
            first[key] = min(first.get(key, i), i)
    out = []
    for (i, words), (doc_id, _) in zip(split, rows):
        gone = {s + k for s in range(len(words) - PASSAGE + 1) if first[tuple(words[s : s + PASSAGE])] < i for k in range(PASSAGE)}
        out.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


def got(df):
    return sorted(((r["doc_id"], r["passage_cut"]["n_words"], r["passage_cut"]["n_removed"], r["text"]) for r in df.collect()), key=str)


def test_awkward_corpus_equals_plain_search(corpus, corpus_rows):
    out = remove_repeated_passages(corpus)
    assert out.columns == [*corpus.columns, "passage_cut"]
    assert got(out) == plain([r[:2] for r in corpus_rows])


def test_short_and_long_matches(spark):
    # made-up words; passages of 12 words stay, 13 go, also where three documents overlap differently
    a = [f"a{i}" for i in range(60)]
    texts = [
        a, a[5:17] + ["x"], a[5:18] + ["x"], ["y"] + a[10:30] + ["z"] + a[25:45], a[40:60] + a[40:60], ["q"] * 30, ["q"] * 14 + ["r"], a[8:22] + ["x", "z"] * 9,
        ["é漢"] * 3 + a[10:24] + ["\x85"], ["k", *a[:12]], [*a[:12], "k"],
    ]
    rows = [(i, "\n ".join(t)) for i, t in enumerate(texts)] + [(None, " ".join(a)), (3, " ".join(a[10:40])), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert got(remove_repeated_passages(docs)) == plain(rows)


def test_query_over_all_documents(spark, small_dir):
    import hashlib

    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    expected = [(i, n, m, hashlib.sha256(t.encode()).hexdigest()) for i, n, m, t in plain(rows)]
    assert sorted((tuple(r) for r in substring_dedup(spark, small_dir).collect()), key=str) == sorted(expected, key=str)


def test_empty_table(nothing):
    assert remove_repeated_passages(nothing).count() == 0
