"""Corpus operators against brute force and round trips, on small texts made up here."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from sitemigrate.llm import (language_model, mixing, near_duplicates, passages, quality, repeats,
                             tokenfiles, tokenscan, toxicity, urls)

# Null, empty and blank texts, repeated rows and ids, ties, a long text and odd characters.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "One"), (5, "One"), (None, "no id here"),
       (6, "a b " * 20_000), (7, "é ß 漢字 ́x İstanbul it's <|endoftext|> 3.5, end."),
       (8, "the cat sat on the mat " * 3), (9, "The cat sat on the mat " * 3)]
SCHEMA = "doc_id long, text string"


def frame(spark, rows, extra=True):
    """Rows with a language, a source and a column whose name operators might use."""
    df = spark.createDataFrame(rows, SCHEMA)
    return df.selectExpr("doc_id", "text", "IF(doc_id > 4, 'en', NULL) AS lang",
                         "IF(doc_id > 5, 'x', NULL) AS source", "doc_id AS block",
                         "text AS kept") if extra else df


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(5)
    base = [" ".join(rng.choice("ab cd ef gh ij kl é mn op".split()) for _ in range(rng.randint(0, 60)))
            for _ in range(30)]
    near = [b.replace("ab", "zz", 1) for b in base]
    return list(enumerate(base + near + base[:5]))


def test_repeats_match_brute_force(spark, prose):
    for rows, size in ((prose, 12), ([(i, t) for i, t in ODD if i != 6 and i is not None], 5)):
        texts = [(t or "").encode() for _, t in rows]
        seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
        want = Counter()
        for (name, _), t in zip(rows, texts):
            hit = bytearray(len(t))
            for i in range(len(t) - size + 1):
                if seen[t[i:i + size]] > 1:
                    hit[i:i + size] = b"\1" * size
            want[name, bytes(b for b, h in zip(t, hit) if not h)] += 1
        got = repeats.mark_repeats(frame(spark, rows), size).collect()
        assert Counter((r.doc_id, bytes(r.kept)) for r in got) == want


def test_near_duplicates_match_all_pairs(spark, prose):
    sets = []
    for _, text in prose:
        w = [x.lower() for x in words(text)]
        sets.append({tuple(w[i:i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = near_duplicates.group_near_duplicates(frame(spark, prose), words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(sets[i]), group[i]) for i in range(len(sets))}


def test_wanted_texts_are_found_without_a_shuffle_of_all(spark):
    """Every wanted row comes, repeated ones too, few others do, and only ids are shuffled."""
    docs = spark.range(-3000, 3000).selectExpr("id AS doc_id", "CAST(id AS string) AS text")
    docs = docs.unionByName(docs.where("doc_id = 7"))
    found = near_duplicates.likely_among(docs, docs.where("doc_id % 7 = 0").select("doc_id"))
    ids = [r.doc_id for r in found.collect()]
    want = [i for i in range(-3000, 3000) if i % 7 == 0] + [7]
    assert not Counter(want) - Counter(ids) and len(ids) < len(want) + 20
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan and found.columns == ["doc_id", "text"]


def test_near_duplicates_of_odd_rows(spark):
    got = near_duplicates.group_near_duplicates(frame(spark, ODD), words=2).collect()
    assert len(got) == len(ODD)
    assert {r.doc_id: r.component_id for r in got} == {
        1: 1, 2: 2, 3: 3, 4: 4, 5: 4, None: None, 6: 6, 7: 7, 8: 8, 9: 8}


def test_shingles_with_like_hashes_count_apart():
    # The hashes of the first and the last pair of words agree in their upper 40 bits.
    _, bounds = near_duplicates.shingle_sets([b"427284 427285 1513860 1513861"], 2)
    assert bounds.tolist() == [0, 3]


def test_one_copy_keeps_different_texts_of_one_id(spark):
    one, other, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(5, one), (5, one), (5, other), (5, other.upper()), (6, one), (6, third), (None, one)]
    kept = corpus_pipeline.keep_one_copy(spark, frame(spark, rows), "").collect()
    assert Counter((r.doc_id, r.text.lower()) for r in kept) == Counter(
        [(5, one), (5, other), (6, third), (None, one)])


def test_tile_links_match_pairs():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 30, 20)).astype(np.uint64) for _ in range(40)]
    want = {(i, j) for i in range(40) for j in range(i + 1, 40)
            if 100 * len(np.intersect1d(sets[i], sets[j])) >= 60 * len(np.union1d(sets[i], sets[j]))}
    assert set(near_duplicates.link_tile(np.arange(40), sets, 60)) == want


def test_a_full_tile_needs_little_memory():
    """Two groups of near copies that fill a pair of tiles, each with links to the other."""
    sets = [np.append(np.arange(50), 100 + i).astype(np.uint64) for i in range(3000)]
    tracemalloc.start()
    links = near_duplicates.link_tile(np.arange(3000) % 2, sets, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links == [(0, 1)]
    assert peak < 120e6


def test_language_model_base_and_gain(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(f"w{(rng.randint(0, 9) + k) % 12}" if k % 2 else f"w{k % 12}"
                         for k in range(40))) for i in range(300)] + [(900, None), (901, "New")]
    docs = frame(spark, rows)
    got = language_model.score_texts(docs, toxicity.fold(docs["doc_id"], 7) != 2)
    tokens = {i: [w.lower() for w in words(t)] + [None] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    held = [0.0, 0.0]
    for r in got.collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert r.base_score == pytest.approx(base) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[w] > 0 for w in own))
        if not r.learns:
            held[0] += r.base_score
            held[1] += r.score
    assert held[1] > held[0]


def test_language_model_uses_two_words_of_context(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        # Every third word follows from the two before it, and not from one alone.
        bits = [rng.randint(0, 1), rng.randint(0, 1)]
        while len(bits) < 40:
            bits.append(bits[-1] ^ bits[-2] if len(bits) % 3 == 2 else rng.randint(0, 1))
        rows.append((i, " ".join(f"{'xyz'[k % 3]}{b}" for k, b in enumerate(bits))))
    docs = frame(spark, rows)

    def held_out(**order):
        scored = language_model.score_texts(docs, toxicity.fold(docs["doc_id"], 7) != 2, **order)
        return [(r.score, r.n_tokens) for r in scored.where("NOT learns").collect()]

    def bits_a_token(scores):
        return -sum(s for s, _ in scores) / sum(n for _, n in scores) / math.log10(2)

    assert bits_a_token(held_out()) < bits_a_token(held_out(order=2)) - 0.25


def test_unlearned_buckets_take_near_weights():
    levels = language_model._LEVELS
    weights = {0: np.array([1.0, 0, 0, 0]), levels: np.array([0.5, 0.3, 0.2, 0]),
               levels + 1: np.array([0.1, 0.1, 0.1, 0.7])}
    got = language_model.weights_of(np.array([levels + 1, 2 * levels, 2 * levels + 1]), weights, 3)
    assert got == pytest.approx(np.stack([weights[levels + 1], weights[levels], weights[levels + 1]]))


def test_passages_match_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        vocabulary = ["a", "B", "c", "dé", "9"][:rng.randint(1, 5)]

        def text(n):
            return rng.choice([" ", ", ", "\n"]).join(
                rng.choice([*vocabulary, "zz"]) for _ in range(rng.randint(0, n))).encode()

        items = [(str(i), text(9)) for i in range(rng.randint(0, 4))]
        texts, size = [text(30) for _ in range(rng.randint(1, 6))], rng.randint(1, 5)
        bounds, hit, found = passages.find_in_shard(texts, passages.Phrases.of(items, size))
        for i, t in enumerate(texts):
            own, flags, ids = t.lower().translate(passages._FOLDED).split(), set(), set()
            for name, item in items:
                q = item.translate(passages._FOLDED).split()
                n = min(size, len(q))
                for a in range(len(own) - n + 1 if n else 0):
                    if any(own[a:a + n] == q[b:b + n] for b in range(len(q) - n + 1)):
                        flags.update(range(a, a + n))
                        ids.add(name)
            assert set(np.flatnonzero(hit[bounds[i]:bounds[i + 1]])) == flags and found[i] == ids


def test_cut_passages(spark):
    items = spark.createDataFrame([(1, "the cat sat on"), (None, None)], "item_id long, text string")
    got = passages.mark_passages(frame(spark, ODD), items, 4)
    rows = {r.doc_id: r for r in got.collect() if r.doc_id}
    assert rows[8]._cut == "the mat the mat the mat " and rows[8]._items == ["1"]
    assert rows[1]._cut is None and rows[7]._cut == rows[7].text


def test_id_blocks_round_trip():
    rng = np.random.default_rng(0)
    for n in (0, 1, 255, 256, 257, 3000):
        for ids in (rng.integers(0, 49408, n), rng.zipf(1.3, n) % 60000, np.full(n, 7),
                    rng.integers(0, 1 << 32, n)):
            data = tokenfiles.encode_ids(ids.astype(np.uint32))
            assert (tokenfiles.decode_ids(data) == ids).all()
            assert (tokenfiles.decode_ids(data, 1, 2) == ids[256:512]).all()


def test_token_files_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = Counter()
    for name, text in ODD:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want[-(1 << 63) if name is None else name, len(ids), zlib.crc32(ids.tobytes())] += 1
    got = sorted(tokenfiles.tokens_of(spark, frame(spark, ODD)).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    assert [r.doc_id for r in got] == sorted(r.doc_id for r in got)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]


def test_token_scan_stitches_files_and_blocks(spark, tmp_path):
    rng = np.random.default_rng(4)
    ids = np.where(rng.random(500) < 0.1, 9, 1).astype("<u2")
    ids[100:220] = 1
    for i, part in enumerate(np.split(ids, [0, 90, 97, 300])):
        (tmp_path / f"{i}.bin").write_bytes(part.tobytes())
    ends = np.flatnonzero(ids == 9)
    starts = [0, *(ends + 1)]
    want = [(i, a, b - a, b < 500) for i, (a, b) in enumerate(zip(starts, [*ends, 500]))
            if a < b or b < 500]
    got = tokenscan.token_counts(spark, str(tmp_path), 9, block_ids=16)
    assert sorted(map(tuple, got.collect())) == want


def test_token_scan_of_an_empty_folder(spark, tmp_path):
    assert tokenscan.token_counts(spark, str(tmp_path), 9).count() == 0


def test_columns_with_names_of_their_own(spark):
    names = ["_text", "_size", "_sources", "_cell", "_cut", "_rest", "_at", "_row", "_items"]
    plain = frame(spark, ODD)
    odd = plain.select("*", *(plain["text"].alias(n) for n in names))
    items = spark.createDataFrame([(1, "the cat sat on")], "item_id long, text string")
    for run, added in (
            (lambda d: passages.mark_passages(d, items, 4), ["_n_hit", "_items", "_cut"]),
            (lambda d: mixing.mix_sources(d, _source_list(), (5, 2, 1), 1.5),
             ["_size", "_sources", "_copies"])):
        got = run(odd)
        assert len(set(got.columns)) == len(got.columns)
        assert {"_text", "_rest", "_at", "_row"} <= set(got.columns)
        want = Counter(map(str, run(plain).select("doc_id", *added).collect()))
        assert Counter(map(str, got.select("doc_id", *added).collect())) == want


def test_mix_meets_targets(spark):
    assert mixing.share_out([10, 10, 0], [5, 1, 1], 30, 2) == [20, 10, 0]
    both, one = frozenset((0, 1)), frozenset((0,))
    # The shared words must go to source 1, which has no others.
    assert mixing.route_words([(one, 10), (both, 10)], [10, 10], 2) == [10, 10]
    rows = [(i, "w " * (1 + i % 7)) for i in range(2000)]
    got = mixing.mix_sources(frame(spark, rows), _source_list(), (5, 2, 1), 1.5)
    total = Counter()
    for r in got.collect():
        assert 0 <= r._copies <= 2
        total[r._targets[0]] += r._size * r._copies
    assert all(abs(target - taken) <= 7 for target, taken in total.items())


def _source_list():
    from pyspark.sql import functions as F
    return F.array(F.when(F.col("doc_id") % 3 == 0, "a").when(F.col("doc_id") % 3 == 1, "b"))


def test_toxicity_learns_word_stems(spark):
    rng = random.Random(3)

    def text(bad):
        own = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(30)]
        return " ".join([*own, "Zxqv" + rng.choice("abcdefgh")] if bad else own)

    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    model = toxicity.train(spark.createDataFrame(rows[:600], "text string, toxic int"))
    scores = model.scores([t.encode() for t, _ in rows[600:]] + [b""])
    right = [(s >= 0.5) == bool(y) for s, (_, y) in zip(scores, rows[600:])]
    assert np.mean(right) > 0.95 and 0 <= scores[-1] < 0.5


def test_toxicity_slots_do_not_depend_on_place():
    for text in (b"abcd", b"some words", "d\u00e9j\u00e0 vu".encode()):
        text_of, slots = toxicity.ngram_slots([text, b"more", text])
        assert len(slots[text_of == 0]) and (slots[text_of == 0] == slots[text_of == 2]).all()
        assert (toxicity.ngram_slots([text])[1] == slots[text_of == 0]).all()


def test_quality_counts_and_outliers(spark):
    text = "a b c d e f a b c d e\n# x\n# x\n \n"
    found = quality.measure_texts([text.encode(), b"", "é é".encode()])
    assert {k: v.tolist() for k, v in found.items()} == {
        "n_echo_words": [0, 0, 1], "n_words": [15, 0, 2], "word_chars": [15, 0, 2],
        "n_symbols": [2, 0, 0], "n_dup_lines": [1, 0, 0], "n_lines": [3, 0, 1],
        "n_repeat_words": [10, 0, 0]}
    rows = [(i, f"plain words of text number {i}") for i in range(300)] + [(999, "## | ## || ab")]
    kept = {r.doc_id: r.within_limits for r in quality.filter_by_quality(frame(spark, rows)).collect()}
    assert [i for i, ok in kept.items() if not ok] == [999]


def test_urls(spark):
    rows = [(None,), ("x",), ("http://A.org/es/1?q",), ("https://example.org/es/1",),
            ("http://example.org",), ("ftp://é.com/de/#x",)]
    rows += [(f"http://h.net/ad/{i}",) for i in range(50)]
    rules = [*urls.PAGE_RULES, urls.Rule("block", "h.net", "/ad/1")]
    pages = spark.createDataFrame(rows, "url string").selectExpr("monotonically_increasing_id() AS page_id", "url")
    got = {r.host + r.path: (r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert got["a.org/es/1"] == ("org/", "allow")
    assert got["example.org/es/1"] == ("example.org/es/", "block")
    assert got["example.org"][0] is None and got["é.com/de/"] == ("com/de/", "block")
    assert got["h.net/ad/30"] == (None, "block")


def test_url_templates_keep_fixed_segments_of_small_hosts(spark):
    rows = [(f"http://h{h}.net/{lang}/{h}{i}",) for h in range(12)
            for lang, n in (("en", 4), ("es", 2), ("de", 1)) for i in range(n)]
    # Names that no two pages share, on a host of its own and beside a fixed segment.
    rows += [(f"http://names.net/{a}{b}",) for a in "abcdefgh" for b in "qrstuvwx" if a + b != "es"]
    rows += [(f"http://names.net/tag/{i}",) for i in range(20)]
    rules = [urls.Rule(verdict, f"h{h}.net", path) for h in range(8)
             for verdict, path in (("allow", "/en/"), ("block", "/es/"), ("block", "/de/"))]
    pages = spark.createDataFrame(rows, "url string").selectExpr("url AS page_id", "url")
    found = []
    for table in (pages, pages.union(pages).union(pages)):
        got = urls.judge_urls(table, rules).select("page_id", "template", "verdict").distinct()
        found.append({r.page_id: (r.template, r.verdict) for r in got.collect()})
    assert found[0] == found[1]
    for url, (template, verdict) in found[0].items():
        first = url.split("/")[3]
        if "names" in url:
            assert template == ("/tag/#" if first == "tag" else "/*")
        else:
            assert template == f"/{first}/#" and verdict == ("allow" if first == "en" else "block")


@pytest.mark.parametrize("run", [
    repeats.mark_repeats, near_duplicates.group_near_duplicates, quality.filter_by_quality,
    lambda d: mixing.mix_sources(d, _source_list(), (5, 2, 1), 1.5),
    lambda d: language_model.score_texts(d, d["doc_id"] > 0),
    lambda d: tokenfiles.tokens_of(d.sparkSession, d),
    lambda d: toxicity.score_texts(d, toxicity.train(d.selectExpr("text", "1 AS toxic"))),
], ids=["repeats", "near", "quality", "mix", "model", "tokens", "toxicity"])
def test_empty_and_odd_tables(spark, run):
    assert run(frame(spark, [])).count() == 0
    assert run(frame(spark, ODD)).count() == len(ODD)
