"""Hierarchy and grouping jobs against brute-force Python over the same rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from sitemigrate.functions.text import title_key
from sitemigrate.plans import hierarchy
from sitemigrate.plans.site import plan

from .conftest import odd_dir


@pytest.fixture(scope="module", params=["sf", "odd"])
def where(request, location):
    return location if request.param == "sf" else odd_dir()


def categories(spark, where):
    p = plan(spark, where)
    rows = p.taxonomy_rows.where("taxonomy = 'category'").select("term_id", "parent", "slug").collect()
    return {r.term_id: (r.parent, r.slug) for r in rows}, p


def walk(cats, t):
    seen, chain = [], t
    while True:
        if chain in seen:
            return None, seen
        seen.append(chain)
        parent = cats[chain][0]
        if parent == 0 or parent not in cats:
            return seen, seen
        chain = parent


def test_category_paths(spark, where):
    cats, _ = categories(spark, where)
    got = {r.term_id: (r.depth, r.top_term_id, r.path, r.in_cycle)
           for r in hierarchy.category_paths(spark, where).collect()}
    want = {}
    for t in cats:
        chain, _ = walk(cats, t)
        if chain is None:
            want[t] = (None, None, None, True)
        else:
            want[t] = (len(chain) - 1, chain[-1], "/".join(cats[c][1] for c in reversed(chain)), False)
    assert got == want


def test_category_rollup_counts(spark, where):
    cats, p = categories(spark, where)
    tax = {r.term_taxonomy_id: r.term_id for r in p.taxonomy_rows.collect()}
    posts = defaultdict(set)
    for r in p.links.where("taxonomy = 'category'").collect():
        posts[tax[r.term_taxonomy_id]].add(r.object_id)
    roll = defaultdict(set)
    for t in cats:
        for member in walk(cats, t)[1]:
            roll[member] |= posts[t]
    got = {r.term_id: (r.direct_posts, r.rollup_posts)
           for r in hierarchy.category_rollup_counts(spark, where).collect()}
    assert got == {t: (len(posts[t]), len(roll[t])) for t in cats}


def test_hierarchy_cycles(spark, where):
    edges = defaultdict(set)
    for r in plan(spark, where).src.term_hierarchy.collect():
        if r.parent != 0:
            edges[r.tid].add(r.parent)
    terms = set(edges)

    def reach(t):
        out, todo = set(), list(edges[t])
        while todo:
            n = todo.pop()
            if n not in out:
                out.add(n)
                todo.extend(edges[n])
        return out

    reaches = {t: reach(t) for t in terms}
    want = {}
    for t in terms:
        if t in reaches[t]:
            group = {t} | {u for u in reaches[t] if t in reaches[u]}
            want[t] = (min(group), len(group))
    got = {r.tid: (r.cycle_id, r.members) for r in hierarchy.hierarchy_cycles(spark, where).collect()}
    assert got == want


def test_duplicate_post_groups(spark, where):
    posts = plan(spark, where).posts.select("id", title_key("post_title").alias("tk"), "post_name",
                                            "post_content").collect()
    parent = {r.id: r.id for r in posts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for key, skip in (("tk", None), ("post_name", ""), ("post_content", "")):
        first = {}
        for r in posts:
            k = getattr(r, key)
            if k is None or k == skip:
                continue
            if k in first:
                a, b = find(first[k]), find(r.id)
                parent[max(a, b)] = min(a, b)
            else:
                first[k] = r.id
    groups = defaultdict(list)
    for r in posts:
        groups[find(r.id)].append(r.id)
    want = {i: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for i in g}
    got = {r.post_id: (r.group_id, r.group_size)
           for r in hierarchy.duplicate_post_groups(spark, where).collect()}
    assert got == want
