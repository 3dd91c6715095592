"""Phrase mining against plain Python counting, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from sitemigrate.llm import phrases


def brute_force(rows, least, keep, inside=80, scale=2_000_000):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 5)
                          for i in range(len(words) - k + 1))
    often = {p: n for p, n in counts.items() if n >= least}
    covered = Counter()
    for p, n in often.items():
        for k in range(2, len(p) - 1):
            for i in range(1, len(p) - k + 1):
                inner = (p[0], *p[i:i + k])
                covered[inner] = max(covered[inner], n)
    best = {}
    for p, a in often.items():
        if len(p) > 2 and 100 * covered[p] < inside * a:
            score, _, left, right = min(
                (scale * a // (counts[p[:k]] + counts[p[0], *p[k:]]), k, counts[p[:k]],
                 counts[p[0], *p[k:]]) for k in range(2, len(p)))
            best.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return {(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
            for lang, found in best.items()
            for rank, (score, a, p, left, right) in enumerate(sorted(found)[:keep], 1)}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    vocabulary = [*"the of a in IN is é 漢 x$ ' <b> q1".split(), "word word"]
    marks = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r", "\v", "; "]
    out = []
    for _ in range(300):
        words = rng.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=rng.randint(0, 60))
        out.append((rng.choice(["en", "de", None, ""]), "".join(w + rng.choice(marks) for w in words)))
    # Null and blank texts, repeated rows, and one word alone many times.
    return out + [("en", None), ("en", " .\n"), (None, "a"), out[0], out[0], ("fr", "da " * 500)]


def test_collocations_match_brute_force(spark, rows):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows],
                               "lang string, text string, n long, phrase string").repartition(3)
    for least, keep, shard_words in ((5, 50, 200), (12, 5000, 1 << 20)):
        want = brute_force(rows, least, keep)
        got = phrases.collocations(df, least=least, keep=keep, shard_words=shard_words).collect()
        assert len(want) > 50 and {tuple(r) for r in got} == want and len(got) == len(want)
    assert phrases.collocations(df.where("false")).collect() == []


def test_long_texts_are_cut_without_losing_phrases(monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 40)
    rng = random.Random(4)
    text = "".join(rng.choice(["ab", "cd", "e"]) + rng.choice("      .\t") for _ in range(900))
    writer = phrases.ShardWriter(0, shard_words=50)
    shards = [*writer.write([text.encode()], ["en"]), writer.close()]
    assert len(shards) > 10
    found = Counter()
    for batch in shards:
        shard = phrases.Shard({c: batch.column(c)[0] for c in batch.schema.names}, [])
        for alive in shard.extend_to(4).phrases():
            found.update(dict(zip(alive.column("phrase").to_pylist(), alive.column("n").to_pylist())))
    want = Counter()
    for piece in text.split("."):
        words = piece.split()
        want.update(" ".join(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    assert found == want


@pytest.mark.parametrize("high", [5, 1 << 40, 1 << 62])
def test_stable_order_keeps_equal_numbers_in_place(high):
    values = np.random.default_rng(4).integers(0, 6, 1000) * (high // 5)
    assert phrases.stable_order(values).tolist() == np.argsort(values, kind="stable").tolist()
    assert phrases.stable_order(values[:0]).tolist() == []
