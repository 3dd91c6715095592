"""Post addresses against a plain walk through the numbers, on names made up for the test."""

from __future__ import annotations

import random
import tempfile

from sitemigrate.plans.addresses import assign_post_addresses, own_addresses
from sitemigrate.sources.publish import TargetStore

from .sites import GOLDEN, node, revision, write_site


def walked(names):
    old = {i: n or str(i) for i, n in names}
    had, next_free, out = {n.lower() for n in old.values()}, {}, {}
    for i, name in sorted(old.items()):
        key = name.lower()
        if key not in next_free:
            next_free[key], out[i] = 2, name
            continue
        while f"{key}-{next_free[key]}" in had:
            next_free[key] += 1
        out[i] = f"{name}-{next_free[key]}"
        next_free[key] += 1
    return {(i, old[i], new) for i, new in out.items()}


def test_names_match_a_plain_walk(spark):
    rng = random.Random(2)
    bits = ["a", "A", "a-2", "a-3", "A-5", "a-2-2", "a-02", "a-1", "", "7", "é", "É", "a-", "-2", "b\nc"]
    names = [(i, rng.choice(bits)) for i in range(1, 300)]
    df = spark.createDataFrame(names, "id long, post_name string")
    got = {tuple(r) for r in own_addresses(df).collect()}
    assert got == walked(names)
    assert len({n.lower() for _, _, n in got}) == len(names)


def test_posts_and_redirects_are_published(spark):
    tables = dict(GOLDEN)
    tables["node"] = GOLDEN["node"] + [node(4, 41, "D", 0, 0, "scholarship", 1)]
    tables["node_revisions"] = GOLDEN["node_revisions"] + [revision(41, 4, "d", "t4")]
    tables["url_alias"] = GOLDEN["url_alias"] + [(3, "node/4", "other/A"), (4, "node/4", "scholarship/a")]
    source, target = write_site(spark, tables), tempfile.mkdtemp(prefix="targets-")
    for _ in range(2):
        names = {tuple(r) for r in assign_post_addresses(spark, source, target).collect()}
        assert names == {(1, "a", "a"), (2, "b", "b"), (4, "A", "A-2")}
    store = TargetStore(spark, target)
    assert {(r.id, r.post_name) for r in store.read("posts").collect()} == {(1, "a"), (2, "b"), (4, "A-2")}
    assert {tuple(r) for r in store.read("redirects").collect()} == {
        ("scholarship/a", "a"), ("2017/09/29/b", "b"), ("other/A", "A-2")}
