"""Token counts, packing, shards, page text, leaks, quality and toxicity on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import tokenizers

from lacuna.llm import decontamination, packing, page_differences, quality, sharding, token_counts, toxicity
from tests.llm.conftest import prose


def test_token_counts_equal_the_library_and_the_cache_is_used(corpus, corpus_rows, nothing, tokenizer_dir, scratch):
    file = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    expected = Counter((r[0], len(model.encode(r[1] or ""))) for r in corpus_rows)
    for _ in range(2):
        got = token_counts.count_tokens(corpus, file, f"{scratch}/cache")
        assert Counter((r.doc_id, r.n_tokens) for r in got.collect()) == expected
    assert corpus.sparkSession.read.parquet(f"{scratch}/cache").count() == len({r[1] or "" for r in corpus_rows})
    assert token_counts.count_tokens(nothing, file, f"{scratch}/cache").count() == 0


def test_packed_pieces_give_back_every_document(corpus, corpus_rows, nothing, tokenizer_dir):
    file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    own = tokenizers.Tokenizer.from_file(file)
    texts = {r[0]: own.encode(r[1] or "", add_special_tokens=False).ids + [packing.END_ID] for r in corpus_rows}
    got = packing.pack(corpus, file, sequence=512).collect()
    assert sum(r.length for r in got) == sum(len(texts[r[0]]) for r in corpus_rows)
    sequences = defaultdict(list)
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == texts[r.doc_id][r.start : r.start + r.length]
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for number, pieces in sequences.items():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert ends[-1] == 512 or number == len(sequences) - 1
    assert packing.pack(nothing, file).count() == 0


def test_encoder_equals_the_library_on_odd_texts(tokenizer_dir):
    file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    own, ours = tokenizers.Tokenizer.from_file(file), packing.ByteEncoder(file)
    for text in ["a<|endoftext|> b", " x", "x ", "a  b \n c", "don't 'S", "中文 🙂🙂 é́", "\x1c a\x85 b", "1,000 kg.", "  a"]:
        assert np.frombuffer(ours(text), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids, text


def test_every_stretch_of_the_stream_holds_the_target_mixture(spark):
    rows = [(i, i, "big" if i % 4 else "small", 1, 100 + i % 50) for i in range(4000)]
    pieces = packing.schedule(spark.createDataFrame(rows, "doc_id long, text_hash long, source string, copies long, n long"), sequence=256).collect()
    total, small = sum(r[4] for r in rows), sum(r[4] for r in rows if r[2] == "small")
    sent = seen = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        sent, seen = sent + p.length, seen + p.length * (p.source == "small")
        assert abs(seen - sent * small / total) <= 2 * 256


def test_shards_are_even_and_gapless(corpus, corpus_rows, nothing):
    got = sharding.shard_records(corpus, 3).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sum(sizes.values()) == sum(len((r[1] or "").encode()) + 16 for r in corpus_rows)
    # no split can be more even than its largest record
    assert max(sizes.values()) - min(sizes.values()) <= max(r.size for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_records(nothing, 3).count() == 0


def test_page_text_keeps_the_article_and_drops_shared_lines(spark):
    article = "<nav>Menu</nav><div class='ad'>Buy</div><article><header><h1>T &amp; U</h1></header><p>one<br>two<p>three<div id=comments>me too</div></article><footer>f</footer><script>'</p>'</script>"
    plain = "<div>Site name</div><div>Body {0} text</div><div>More {0}</div><div>All rights</div>"
    rows = [(0, "http://a.com/x", article), (1, None, None), (2, "http://b.com/1", ""), (3, "http://[bad", "<p>p</p>")]
    rows += [(10 + k, f"https://www.c.com/{k}", plain.format(k)) for k in range(3)] + [(10, "https://www.c.com/0", plain.format(0))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = [(r.page_id, r.text) for r in page_differences.extract_text(pages).collect()]
    assert sorted(got) == sorted([
        (0, "T & U\n\none two\n\nthree"), (1, ""), (2, ""), (3, "p"), *((10 + k, f"Body {k} text\n\nMore {k}") for k in (0, 0, 1, 2)),
    ])
    assert page_differences.extract_text(pages.limit(0)).count() == 0


def test_a_short_article_in_a_large_frame_loses_the_frame(spark):
    menu = "".join(f"<div>Topic {k}</div>" for k in range(9))
    rows = [(k, f"https://d.com/{k}", f"{menu}<div>Story {k}</div>") for k in range(4)]
    # two pages that hold one article, and a site of two pages with a large footer element
    rows += [(10 + k, f"https://e.com/{k}", f"<div>Home</div><div>Tale {max(k, 1)}</div><div>End {max(k, 1)}</div>") for k in range(4)]
    rows += [(20 + k, f"https://f.com/{k}", f"<div>Start</div><div>News {k}</div><footer>{menu}</footer>") for k in range(2)]
    got = {r.page_id: r.text for r in page_differences.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[k] for k in range(4)] == [f"Story {k}" for k in range(4)]
    assert [got[10 + k] for k in range(4)] == [f"Tale {max(k, 1)}\n\nEnd {max(k, 1)}" for k in range(4)]
    assert [got[20 + k] for k in range(2)] == ["News 0", "News 1"]


def test_longest_common_subsequence():
    assert page_differences.shared_lines([1, 2, 3, 4, 5], [9, 2, 4, 3, 5]) in ({1, 2, 4}, {1, 3, 4})
    assert page_differences.shared_lines([], [1]) == set()


def test_leaks_are_found_with_other_parameters(spark, corpus, nothing):
    item = "In a small town near the river Anna walks 12 km to the market each day and buys 3 apples for Peter before she goes home again"
    changed = item.replace("Anna", "Maria").replace("12", "35").replace("3 a", "8 a")
    mixed = changed.replace("Peter", "Maria").replace("8", "35")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, item)], "item_id long, text string")
    rows = [(0, f"{prose(5, 40)}. {item} {prose(6, 40)}"), (1, f"{prose(7, 40)}. {changed}"), (2, prose(8, 90)), (3, None), (4, ""), (5, item[:60]), (1, f"{prose(7, 40)}. {changed}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in decontamination.remove_leaks(docs, bench).collect()) == [2, 3, 4, 5]
    assert decontamination.consistent_share(2, [(0, "anna", "maria"), (1, "peter", "maria")]) == 0.5
    assert mixed != changed and decontamination.find_leaks(nothing, bench).count() == 0
    assert decontamination.remove_leaks(corpus, bench.limit(0)).count() == corpus.count()


def test_leaks_are_found_with_other_names_at_the_start_of_sentences(spark):
    # a made-up exercise
    item = "Tom has 12 apples. Anna gives him 3. Peter takes 2 of them away. How many apples does Tom have now?"
    changed = item.replace("Tom", "Carl").replace("Anna", "Maria").replace("Peter", "Hugo").replace("12", "15")
    other = "Where is the capital of Spain?"
    bench = spark.createDataFrame([(1, item), (2, "What is the capital of France?")], "item_id long, text string")
    docs = spark.createDataFrame([(0, item), (1, changed), (2, f"{prose(5, 40)}: {changed}"), (3, other)], "doc_id long, text string")
    assert [r.doc_id for r in decontamination.remove_leaks(docs, bench).collect()] == [3]


def test_leaks_are_found_among_variants_of_one_item(spark):
    # a made-up worksheet
    item = "On Monday Tom buys 12 apples and Anna buys 3 pears so that Tom and Anna can share 15 fruits with Peter"
    parts = [("Tom", "Anna", "Peter", "12", "3", "15"), ("Hugo", "Maria", "Carl", "20", "7", "27"), ("Maria", "Hugo", "Lena", "7", "20", "31"), ("Lena", "Carl", "Hugo", "3", "12", "16")]
    variants = [" ".join(dict(zip(parts[0], p)).get(w, w) for w in item.split()) for p in parts[1:]]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(0, ". ".join(variants)), (1, ". ".join(variants[1:] * 3)), (2, prose(8, 90))], "doc_id long, text string")
    assert [r.share for r in decontamination.find_leaks(docs, bench).collect()] == [1.0, 1.0]


def test_quality_measures_and_verdicts(corpus, corpus_rows, nothing):
    got = quality.quality_verdicts(corpus).collect()
    texts = {r[0]: r[1] or "" for r in corpus_rows}
    assert len(got) == len(corpus_rows)
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [x for x in texts[r.doc_id].split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", texts[r.doc_id]))
        assert not (r.base_failed and r.kept)
    assert any(r.kept for r in got) and quality.quality_verdicts(nothing).count() == 0


def test_toxicity_learns_stems_and_scores_unseen_spellings(spark, corpus, corpus_rows):
    # made-up insults stand for toxic words
    pick, vocabulary = random.Random(11), prose(1, 400).split()
    texts = [" ".join([*pick.choices(vocabulary, k=120), *(f"zorgul{x}" for x in pick.sample("aeiou", 3 * (k % 2)))]) for k in range(200)]
    model = toxicity.fit(texts[:160], np.arange(160) % 2)
    frame = spark.createDataFrame(list(enumerate(texts[160:])) + [(99, prose(7, 50) + " zorguly"), (98, prose(7, 50))], "doc_id long, text string")
    score = {r.doc_id: r.s for r in frame.select("doc_id", toxicity.toxicity_of(spark, "text", model).alias("s")).collect()}
    assert np.mean([(score[i] >= 0.5) == (i % 2 == 1) for i in range(40)]) >= 0.9
    assert score[99] > score[98]
    scores = [r.s for r in corpus.select(toxicity.toxicity_of(spark, "text", model).alias("s")).collect()]
    assert len(scores) == len(corpus_rows) and all(0 <= s <= 1 for s in scores)
    assert toxicity.fit([], np.array([], int)).bias < 0


def test_packing_takes_long_white_space(tokenizer_dir):
    import numpy as np
    import tokenizers

    from lacuna.llm.packing import ByteEncoder

    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    encode, own = ByteEncoder(file), tokenizers.Tokenizer.from_file(file)
    for text in (" " * 1_000_000 + "end", "\n" * 1_000_000):
        assert np.frombuffer(encode(text), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids


def test_toxicity_never_learns_from_held_out_documents(spark):
    # made-up insults stand for toxic words; held-out labels are all wrong
    held = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(200)]
    docs = spark.createDataFrame([(i, prose(i, 80) + " zorgula zorgule" * (i % 2)) for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if not held[i] else 1 - i % 2) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit_on_tables(docs, labels)
    assert [r[0] for r in docs.select(toxicity.held_out("doc_id")).collect()] == held
    assert np.mean([(model.logit(r.text) >= 0) == (r.doc_id % 2 == 1) for r in docs.collect()]) >= 0.9


def test_character_grams_are_the_same_however_a_text_is_cut(monkeypatch):
    text = "Zorgula, the Éagle!  a bc 🙂🙂def " * 5
    whole = sorted(toxicity.gram_buckets(text))
    monkeypatch.setattr(toxicity, "STRETCH", 7)
    assert sorted(toxicity.gram_buckets(text)) == whole
    words = re.findall(r"\w+|🙂+\w+", text.lower())
    assert len(whole) == sum(max(0, len(w) + 3 - n) for w in words for n in (3, 4, 5))
    assert len(toxicity.gram_buckets(None)) == len(toxicity.gram_buckets(" \n")) == 0


def test_quality_bounds_follow_each_source(spark):
    rows = [("en", source, *(wide * (i % 10) / 10 for _ in range(4))) for source, wide in (("plain", 0.1), ("tables", 0.9)) for i in range(300)]
    measured = spark.createDataFrame(rows, ["_lang", "_source", *quality.MEASURES])
    bounds = {r["_source"]: r for r in quality.peer_bounds(measured).collect()}
    every = {m: sorted(r[2 + k] for r in rows) for k, m in enumerate(quality.MEASURES)}
    for k, (m, slack) in enumerate(quality.MEASURES.items()):
        for source in bounds:
            own = sorted(r[2 + k] for r in rows if r[1] == source)
            share = 300 / (300 + quality.LANGUAGE_WEIGHT)
            middle, high = (share * own[int(q * 300) - 1] + (1 - share) * every[m][int(q * 600) - 1] for q in (0.5, 0.8))
            # sketches may miss a rank by about 2%
            assert abs(bounds[source][f"{m}_to"] - (middle + quality.REACH * (high - middle + slack))) < 0.4
        assert bounds["plain"][f"{m}_to"] + 0.3 < bounds["tables"][f"{m}_to"]


def test_neighbours_decide_on_pages_with_an_article_too(spark):
    # pages made up for the test: a line outside the article element is frame only where neighbours repeat it
    rows = [
        (i, f"http://made-up.test/{i:03}", f"<div>Our motto</div><div>Lead {i}</div><article><p>Story {i}</p><p>Same words</p></article>") for i in range(600)
    ]
    got = {r.page_id: r.text for r in page_differences.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Lead {i}\n\nStory {i}\n\nSame words" for i in range(600)}
