"""Near duplicates, repeated passages and boilerplate against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

import corpus_pipeline
from lacuna.llm import components, line_spread, repeated_passages, simhash
from tests.llm.conftest import prose


def classes(nodes, links):
    name = {n: n for n in nodes}

    def find(x):
        while name[x] != x:
            x = name[x]
        return x

    for a, b in links:
        x, y = find(a), find(b)
        name[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == classes({x for link in links for x in link}, links)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicate_groups_match_all_pairs(corpus, corpus_rows, nothing):
    got = simhash.near_duplicate_groups(corpus).collect()
    assert len(got) == len(corpus_rows)
    prints = {r.fingerprint for r in got}
    links = [(a, b) for a, b in combinations(prints, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    name, least = classes(prints, links), defaultdict(lambda: 1 << 60)
    for r in got:
        least[name[r.fingerprint]] = min(least[name[r.fingerprint]], r.doc_id)
    assert all(r.component_id == least[name[r.fingerprint]] for r in got)
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark, nothing):
    a, b, c, d, e = (prose(k, 90) for k in range(60, 65))
    rows = [(2, a), (1, a), (None, a), (None, b), (None, c), (None, c), (5, d), (5, d), (5, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, got)) == Counter([(1, a), (None, b), (None, c), (5, d), (5, e)])
    assert corpus_pipeline.drop_near_duplicates(spark, nothing, "").count() == 0


def test_crowded_buckets_and_midpoints_link_the_same_classes(spark):
    rng = np.random.default_rng(3)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 3, replace=False)) for _ in range(150)], np.uint64)
    prints = np.unique(np.uint64(0x0123456789ABCDEF) ^ flips)
    links = [(i, j) for i, j in combinations(range(len(prints)), 2) if int(prints[i] ^ prints[j]).bit_count() <= 4]
    expected = classes(range(len(prints)), links)
    a, b = simhash.bucket_links(np.zeros(len(prints), int), np.ones(len(prints), bool), prints)
    assert classes(range(len(prints)), zip(a.tolist(), b.tolist())) == expected
    frame = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints.view(np.int64))], "fp long, node long")
    through = [(r.a, r.b) for r in simhash._midpoint_links(frame).collect()]
    assert classes(range(len(prints)), through) == expected


def test_repeated_bytes_match_a_count_of_all_windows(corpus, corpus_rows, nothing):
    texts = [(r[0], (r[1] or "").encode()) for r in corpus_rows]
    seen = Counter(t[i : i + 400] for _, t in texts for i in range(len(t) - 399))
    expected = Counter()
    for doc, t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if seen[t[i : i + 400]] > 1:
                gone[i : i + 400] = True
        expected[doc, bytes(np.frombuffer(t, np.uint8)[~gone]), int(np.sum(np.diff(np.r_[0, gone.astype(int)]) == 1))] += 1
    got = repeated_passages.remove_repeats(corpus).collect()
    assert Counter((r.doc_id, bytes(r.kept), len(r.removed)) for r in got) == expected
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_lines_of_many_sites_go_and_copies_stay(spark, corpus, corpus_rows, nothing):
    own = "a line of its own that is long enough to keep"
    rows = [(i, f"Shared footer\n{own} {i}\n\nonce {i}", f"s{i}") for i in range(12)]
    rows += [(20 + i, "Nine sites only\n" + own, f"s{i}") for i in range(9)] + [(40 + i, "whole copy\nof a page", f"s{i}") for i in range(12)]
    rows += [(60 + i, f"{'a long shared passage ' * 9}\nshort {i}\n", f"s{i}") for i in range(12)]
    got = {r.doc_id: r for r in line_spread.remove_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert got[3].text == f"{own} 3\n\nonce 3" and got[3].lines_removed == 1
    assert got[21].text == rows[13][1] and got[45].text == "whole copy\nof a page"
    assert got[62].text == "short 2\n" and got[62].lines_removed == 1
    same = line_spread.remove_boilerplate(corpus)
    assert same.columns == corpus.columns and Counter(r.text for r in same.collect()) == Counter(r[1] for r in corpus_rows)
    assert line_spread.remove_boilerplate(nothing).count() == 0


def test_lines_over_the_threshold_match_a_count_of_their_sites(spark):
    pick = random.Random(3)
    rows = [(f"line {n}.{k}", f"s{site}") for n in range(1, 41) for k in range(5) for site in pick.sample(range(60), n) for _ in range(1 + n % 3)]
    docs = spark.createDataFrame(rows, "text string, source string").repartition(5)
    found = line_spread.boilerplate_lines(docs)
    texts = docs.distinct().selectExpr("text", "xxhash64(text) AS line").distinct()
    sites = {r.text: r.sites for r in texts.join(found, "line").collect()}
    exact = {text: len({s for t, s in rows if t == text}) for text, _ in rows}
    assert set(sites) == {t for t, n in exact.items() if n >= 10} and len(sites) == found.count()
    assert all(abs(sites[t] - exact[t]) <= 0.3 * exact[t] for t in sites)
