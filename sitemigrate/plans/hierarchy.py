"""Category hierarchy and grouping jobs: ancestor paths, rolled-up counts, cycles, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.text import title_key
from ..operators.graph import chain_members, connected_components, transitive_closure, walk_to_root
from ..sources.tables import Sources
from .site import plan


def _category_parents(p) -> DataFrame:
    cat = p.taxonomy_rows.where(F.col("taxonomy") == p.cfg.category_taxonomy)
    return cat.select(F.col("term_id").alias("node"), "parent", F.col("slug").alias("label"))


def category_paths(spark: SparkSession, location: str) -> DataFrame:
    """Ancestor path of every migrated category: depth, top term and slug path, or a cycle."""
    p = plan(spark, location)
    walked = walk_to_root(_category_parents(p))
    return walked.select(F.col("node").alias("term_id"), F.col("depth").cast("int").alias("depth"),
                         F.col("top").alias("top_term_id"),
                         F.concat_ws("/", "labels").alias("path"), "in_cycle").select(
        "term_id", "depth", "top_term_id",
        F.when(~F.col("in_cycle"), F.col("path")).alias("path"), "in_cycle")


def category_rollup_counts(spark: SparkSession, location: str) -> DataFrame:
    """Posts per category, directly and including every descendant category."""
    p = plan(spark, location)
    members = chain_members(_category_parents(p))
    cat_links = (p.links.where(F.col("taxonomy") == p.cfg.category_taxonomy)
                 .join(p.taxonomy_rows.select("term_taxonomy_id", "term_id"),
                       "term_taxonomy_id")
                 .select("object_id", "term_id").distinct())
    direct = cat_links.groupBy("term_id").agg(F.count("*").alias("direct_posts"))
    rolled = (cat_links.join(members.select(F.col("node").alias("term_id"), "member"), "term_id")
              .groupBy(F.col("member").alias("term_id"))
              .agg(F.countDistinct("object_id").alias("rollup_posts")))
    cats = _category_parents(p).select(F.col("node").alias("term_id"))
    return (cats.join(direct, "term_id", "left").join(rolled, "term_id", "left")
            .select("term_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                 for c in ("direct_posts", "rollup_posts")]))


def hierarchy_cycles(spark: SparkSession, location: str) -> DataFrame:
    """Source terms in parent cycles, with the cycle's smallest term id and size."""
    src = Sources(spark, location)
    edges = (src.term_hierarchy.where(F.col("parent") != 0)
             .select(F.col("tid").alias("src"), F.col("parent").alias("dst")))
    reach = transitive_closure(edges)
    back = reach.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = reach.join(back, ["src", "dst"], "left_semi")
    on_cycle = mutual.where(F.col("src") == F.col("dst")).select(F.col("src").alias("tid"))
    group = mutual.groupBy(F.col("src").alias("tid")).agg(
        F.min("dst").alias("_m"), F.countDistinct("dst").alias("_n"),
        F.max((F.col("src") == F.col("dst")).cast("int")).alias("_self"))
    return (group.join(on_cycle, "tid", "left_semi")
            .select("tid", F.least("tid", "_m").alias("cycle_id"),
                    (F.col("_n") + 1 - F.col("_self")).cast("bigint").alias("members")))


def duplicate_post_groups(spark: SparkSession, location: str) -> DataFrame:
    """Posts that are probably one scholarship entered several times, as linked groups.

    Posts sharing a title key, a non-empty name or a non-empty body are linked. Each shared
    value links its posts to the smallest of them (a star, never all pairs), and the
    components of these links are the groups.
    """
    p = plan(spark, location)
    posts = p.posts.select("id", title_key("post_title").alias("tk"), "post_name", "post_content")

    def stars(key: str, keep) -> DataFrame:
        rows = posts.where(keep).select("id", F.col(key).alias("k"))
        centre = rows.groupBy("k").agg(F.min("id").alias("c"), F.count("*").alias("n")).where("n > 1")
        return rows.join(centre, "k").where(F.col("id") != F.col("c")).select(
            F.col("id").alias("a"), F.col("c").alias("b"))

    edges = (stars("tk", F.col("tk").isNotNull())
             .unionByName(stars("post_name", F.col("post_name") != ""))
             .unionByName(stars("post_content", F.col("post_content") != "")))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("group_size"))
    return (comp.join(sizes, "component").where(F.col("group_size") >= 2)
            .select(F.col("node").alias("post_id"), F.col("component").alias("group_id"),
                    F.col("group_size").cast("bigint")))
