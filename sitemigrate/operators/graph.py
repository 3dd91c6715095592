"""Iterative graph operators on DataFrames: parent-chain walks, reachability, components.

Each algorithm runs a few Spark jobs per round, and the driver checks only one count per
round. State is written to the shared folder between rounds, so lineage stays short and a
lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import materialize


def walk_to_root(parents: DataFrame, label_col: str = "label") -> DataFrame:
    """Follow parent links from every node to the top (parent 0), detecting cycles.

    ``parents`` has columns ``node``, ``parent`` (0 at the top) and ``label``. Returns
    ``node``, ``depth``, ``top``, ``labels`` (from the top down to the node) and
    ``in_cycle``; the first three are NULL when the chain revisits a node. One round per
    level of the deepest chain.
    """
    step = parents.select("node", "parent")
    labels = parents.select(F.col("node").alias("parent"), F.col(label_col).alias("_plabel"))
    step = step.join(labels, "parent", "left")
    state = parents.select("node", F.col("node").alias("head"),
                           F.array(F.col("node")).alias("ids"),
                           F.array(F.col(label_col)).alias("labels"))
    done = None
    while True:
        moved = state.join(step.withColumnRenamed("node", "head"), "head", "left")
        top = moved.where(F.col("parent") == 0).select(
            "node", (F.size("ids") - 1).alias("depth"), F.col("head").alias("top"),
            F.reverse("labels").alias("labels"), F.lit(False).alias("in_cycle"))
        loop = moved.where(F.col("parent").isNotNull() & (F.col("parent") != 0)
                           & F.array_contains("ids", F.col("parent")))
        # A parent that is not a node of the graph also ends the chain, as a top.
        dangling = moved.where(F.col("parent").isNull()).select(
            "node", (F.size("ids") - 1).alias("depth"), F.col("head").alias("top"),
            F.reverse("labels").alias("labels"), F.lit(False).alias("in_cycle"))
        cyc = loop.select("node", F.lit(None).cast("int").alias("depth"),
                          F.lit(None).cast("bigint").alias("top"),
                          F.lit(None).cast("array<string>").alias("labels"),
                          F.lit(True).alias("in_cycle"))
        finished = materialize(top.unionByName(dangling).unionByName(cyc), "walk-done")
        done = finished if done is None else done.unionByName(finished)
        state = materialize(
            moved.where(F.col("parent").isNotNull() & (F.col("parent") != 0)
                        & ~F.array_contains("ids", F.col("parent")))
            .select("node", F.col("parent").alias("head"),
                    F.concat("ids", F.array("parent")).alias("ids"),
                    F.concat("labels", F.array("_plabel")).alias("labels")),
            "walk-state")
        if state.limit(1).count() == 0:
            return done


def chain_members(parents: DataFrame) -> DataFrame:
    """Every (node, member) where member lies on node's parent chain, node included.

    A chain stops at the top (0), at a parent outside the graph, or where it would revisit
    a node, so members of a cycle reach one another.
    """
    step = parents.select("node", "parent")
    state = parents.select("node", F.col("node").alias("head"), F.array("node").alias("ids"))
    out = None
    while True:
        moved = state.join(step.withColumnRenamed("node", "head"), "head", "left")
        reached = moved.select("node", F.col("head").alias("member"))
        out = reached if out is None else out.unionByName(reached)
        state = materialize(
            moved.where(F.col("parent").isNotNull() & (F.col("parent") != 0)
                        & ~F.array_contains("ids", F.col("parent")))
            .select("node", F.col("parent").alias("head"),
                    F.concat("ids", F.array("parent")).alias("ids")),
            "chain-state")
        out = materialize(out, "chain-members")
        if state.limit(1).count() == 0:
            return out.distinct()


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All (src, dst) with a directed path of one or more edges, by repeated extension."""
    base = edges.select("src", "dst").distinct()
    reach = materialize(base, "closure")
    size = reach.count()
    while True:
        longer = (reach.join(base.withColumnsRenamed({"src": "mid", "dst": "next"}),
                             reach["dst"] == F.col("mid"))
                  .select("src", F.col("next").alias("dst")))
        grown = materialize(reach.unionByName(longer).distinct(), "closure")
        new_size = grown.count()
        if new_size == size:
            return grown
        reach, size = grown, new_size


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Label every node with the smallest node id of its undirected component.

    ``edges`` has columns ``a`` and ``b``. Each round hooks (a node adopts the smallest
    label among itself and its neighbours) and then shortcuts (a node adopts the label of
    the node its label names), which halves long chains. Labels only decrease and always
    name a node of the same component, so the rounds end at the component minimum.
    Returns ``node`` and ``component``.
    """
    und = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    und = materialize(und.where(F.col("a") != F.col("b")).distinct(), "cc-edges")
    ids = und.select(F.col("a").alias("node"))
    if nodes is not None:
        ids = ids.unionByName(nodes.select("node"))
    labels = materialize(ids.distinct().withColumn("component", F.col("node")), "cc-labels")
    while True:
        offered = (und.join(labels.select(F.col("node").alias("b"), F.col("component").alias("lb")), "b")
                   .groupBy(F.col("a").alias("node")).agg(F.min("lb").alias("offer")))
        hooked = (labels.join(offered, "node", "left")
                  .select("node", F.least("component", F.coalesce("offer", "component")).alias("component")))
        up = hooked.select(F.col("node").alias("component"), F.col("component").alias("up"))
        short = (hooked.join(up, "component", "left")
                 .select("node", F.least("component", F.coalesce("up", "component")).alias("component")))
        new_labels = materialize(short, "cc-labels")
        changed = (new_labels.join(labels.withColumnRenamed("component", "before"), "node")
                   .where(F.col("component") != F.col("before")).limit(1).count())
        labels = new_labels
        if changed == 0:
            return labels
