"""Hard negatives against all scores worked out one by one, on vectors made up for the test."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from sitemigrate.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<double>, block long, score string"


def brute_force(rows, scale=256, k=5, percent=80):
    usable = {}
    for i, label, vector in sorted((r for r in rows if None not in r and None not in r[2]
                                    and all(map(math.isfinite, r[2]))), reverse=True):
        usable[i] = (label, [math.floor(x * scale) for x in vector])
    out = set()
    for a, (label, anchor) in usable.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, own != label)
                        for i, (own, v) in usable.items() if i != a)
        for p, positive, _ in [s for s in scored if not s[2]][:k]:
            near = [(i, -s) for s, i, other in scored
                    if other and 100 * -s <= 100 * -p and percent * -p <= 100 * -s]
            out |= {(a, positive, n, i, -p, s) for n, (i, s) in enumerate(near[:k], 1)}
    return out


def found(spark, rows, **options):
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = hn.hard_negatives(df, F.col("vec_id") % 10 == 0, **options).collect()
    assert len(set(got)) == len(got)
    return {tuple(r) for r in got}


def test_matches_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    rng = random.Random(11)
    base = [[rng.uniform(-1, 1) for _ in range(19)] for _ in range(6)]
    rows = [(i, rng.randrange(3), [x + rng.choice((0, 0, 0.02)) for x in rng.choice(base)])
            for i in range(400)]
    rows += [(400, None, base[0]), (410, 1, None), (420, 1, [0.5, None]), (430, 1, [math.nan]),
             (440, 1, [math.inf, 1.0]), (450, 1, base[0][:5]), (460, 2, []), (None, 1, base[0]),
             (-10, 1, [3000.0, -70000.5]), rows[7], rows[10], (20, 5, base[1])]
    want = brute_force(rows)
    assert len(want) > 500
    assert found(spark, rows) == want
    assert found(spark, []) == set()
    assert found(spark, [(1, 1, base[0]), (10, None, base[0])]) == set()


def test_scores_from_subset_sums_are_exact():
    import numpy as np
    rng = np.random.default_rng(2)
    for top in (1, 300, 1 << 20):
        anchors, rows = (rng.integers(-top, top, size=(n, 24)) for n in (5, 40))
        low, _, bits = hn.to_planes(rows)
        got = hn.scores(hn.subset_sums(anchors), anchors.sum(axis=1) * low, bits)
        assert (got == rows @ anchors.T).all()
