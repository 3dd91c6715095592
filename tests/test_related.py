"""Related posts against the true nearest posts, found by comparing all pairs."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from sitemigrate.operators import packed
from sitemigrate.plans import related as plans
from sitemigrate.plans.related import related, related_posts_approx

from .conftest import duck, odd_dir, sf_dir


def true_nearest(sets: dict[int, frozenset], k: int = 5) -> dict[int, list[tuple[float, int]]]:
    holders = defaultdict(set)
    for post, words in sets.items():
        for word in words:
            holders[word].add(post)
    out = {}
    for post, words in sets.items():
        shared = defaultdict(int)
        for word in words:
            for other in holders[word]:
                shared[other] += 1
        shared.pop(post)
        out[post] = sorted((-n / (len(words) + len(sets[o]) - n), o) for o, n in shared.items())[:k]
    return out


@pytest.mark.parametrize("folder", [sf_dir(), odd_dir()])
def test_close_to_the_true_nearest_posts(spark, folder):
    rows = duck(folder).execute(
        "SELECT DISTINCT sid, word FROM search_index WHERE type = 'node' AND sid IN (SELECT n.nid "
        "FROM node n JOIN node_revisions r USING (vid) WHERE n.type = 'scholarship')").fetchall()
    sets = defaultdict(set)
    for post, word in rows:
        sets[post].add(word)
    want = true_nearest(sets)
    got = defaultdict(list)
    for r in related_posts_approx(spark, folder).collect():
        shared = len(sets[r.post_id] & sets[r.related_id])
        either = len(sets[r.post_id] | sets[r.related_id])
        assert r.similarity == shared / either > 0
        got[r.post_id].append((r.rank, -r.similarity, r.related_id))
    for post, found in got.items():
        found.sort()
        assert [f[0] for f in found] == list(range(1, len(found) + 1)) and len(found) <= 5
        assert [f[1:] for f in found] == sorted(f[1:] for f in found)
        assert post not in {f[2] for f in found} and len({f[2] for f in found}) == len(found)
    best = sum(-s for found in want.values() for s, _ in found)
    assert sum(-s for found in got.values() for _, s, _ in found) >= 0.95 * best


def test_few_words_and_many(spark):
    """Posts with one word, posts alone, and one with far more words than the others."""
    sets = {1: [7], 2: [7], 3: [8], 4: list(range(100, 5000)), 5: list(range(100, 4000)), 6: [7, 100]}
    df = spark.createDataFrame(list(sets.items()), "post_id long, words array<long>")
    got = {(r.post_id, r.related_id): r.similarity for r in related(df).collect()}
    assert got == {pair: s for (a, b), s in {
        (1, 2): 1.0, (1, 6): 0.5, (2, 6): 0.5, (4, 5): 3900 / 4900, (4, 6): 1 / 4901,
        (5, 6): 1 / 3901}.items() for pair in ((a, b), (b, a))}
    assert related(df.where("false")).collect() == []


def test_bytes_sent_for_a_post(spark):
    """Meetings, partners and their words take few bytes, and parts of any number agree."""
    draw = np.random.default_rng(5)
    sets = {int(i): sorted({int(w) << 40 for w in draw.zipf(1.3, 12) if w < 3000} | {1 << 39})
            for i in draw.choice(10 ** 6, 3000, replace=False)}
    table = pa.table({"post_id": list(sets), "words": pa.array(sets.values(), pa.list_(pa.int64()))})
    entries = plans._entries(spark.createDataFrame(table)).orderBy("run", "next", "post_id").toArrow()
    results = []
    for parts in (1, 3):
        part = packed.part_of(table["post_id"].to_numpy(), parts)
        owned = [table.filter(pa.array(part == p)) for p in range(parts)]

        def dealt(rows: pa.Table) -> list[pa.Table]:
            return [rows.filter(pc.equal(rows["part"], p)) for p in range(parts)]

        met = pa.Table.from_batches(plans._neighbours(parts)(entries.to_batches(max_chunksize=999)))
        picked = pa.concat_tables(map(plans._picks(parts), dealt(met), owned))
        scored = pa.concat_tables(map(plans._similarities(parts, 5), dealt(picked), owned))
        assert met.nbytes + picked.nbytes + scored.nbytes < 4000 * len(sets)
        results.append(pa.concat_tables(map(plans._best(5), dealt(scored))).sort_by(
            [("post_id", "ascending"), ("rank", "ascending")]).to_pylist())
    assert results[0] == results[1] and len(results[0]) == 5 * len(sets)
    for row in results[0][:500]:
        a, b = set(sets[row["post_id"]]), set(sets[row["related_id"]])
        assert row["similarity"] == len(a & b) / len(a | b)
