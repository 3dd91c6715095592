"""Terms, taxonomy rows and post-term links.

Source terms keep their ids; degree, class and major terms get new consecutive ids after
the largest source id. Taxonomy ids number all terms in term-id order. Links join posts to
taxonomy rows by tag (category), by degree word, and by decoded class and major labels,
each value matching only terms of its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..config import MigrationConfig
from ..functions.text import slugify
from ..operators.keys import assign_ids

# Term ids are numbered within buckets of this many consecutive ids.
ID_BUCKET_WIDTH = 1 << 16

TERM_COLUMNS = ("term_id", "name", "slug", "term_group", "taxonomy")
TAXONOMY_COLUMNS = ("term_taxonomy_id", "term_id", "taxonomy", "description", "parent", "count")
LINK_COLUMNS = ("object_id", "term_taxonomy_id", "taxonomy")


def used_terms(term_data: DataFrame, term_hierarchy: DataFrame, term_node: DataFrame
               ) -> DataFrame:
    """Source terms that have a hierarchy row and tag at least one item.

    The tag table is reduced to its distinct term ids first, so a term on a large share of
    the rows is collapsed map-side.
    """
    return (term_data.join(term_hierarchy.select("tid").distinct(), "tid", "left_semi")
            .join(term_node.select("tid").distinct(), "tid", "left_semi"))


def source_terms(term_data: DataFrame, term_hierarchy: DataFrame, term_node: DataFrame,
                 cfg: MigrationConfig) -> DataFrame:
    """Used source terms as site terms of the category group, with their description."""
    return used_terms(term_data, term_hierarchy, term_node).select(
        F.col("tid").alias("term_id"),
        F.coalesce("name", F.lit("")).alias("name"),
        slugify("name").alias("slug"),
        F.lit(0).cast("bigint").alias("term_group"),
        F.lit(cfg.category_taxonomy).alias("taxonomy"),
        F.coalesce("description", F.lit("")).alias("description"),
    )


def new_terms(spark: SparkSession, sources: DataFrame, class_meta: DataFrame,
              major_meta: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """Degree terms in their listed order, then class and major terms by name.

    Their number is bounded by the code lists, so they are numbered in one bucket.
    """
    degrees = spark.createDataFrame(
        [(0, i, name) for i, name in enumerate(cfg.degree_names)],
        "grp int, pos int, name string")
    classes = class_meta.select(F.lit(1).alias("grp"), F.lit(None).cast("int").alias("pos"),
                                F.col("label").alias("name")).distinct()
    majors = major_meta.select(F.lit(2).alias("grp"), F.lit(None).cast("int").alias("pos"),
                               F.col("label").alias("name")).distinct()
    groups = F.array(*[F.lit(t) for t in ("degree", "class", "major")])
    rows = degrees.unionByName(classes).unionByName(majors)
    start = sources.agg((F.coalesce(F.max("term_id"), F.lit(0)) + 1).alias("start"))
    numbered = assign_ids(rows, "term_id", ["grp", "pos", "name"], start_from=start)
    return numbered.select(
        "term_id", "name", slugify("name").alias("slug"),
        F.lit(0).cast("bigint").alias("term_group"),
        groups[F.col("grp")].alias("taxonomy"),
        F.lit("").alias("description"),
    )


def term_table(sources: DataFrame, added: DataFrame) -> DataFrame:
    return sources.unionByName(added)


def category_parents(term_hierarchy: DataFrame, sources: DataFrame) -> DataFrame:
    """Smallest parent per migrated source term; 0 when it is not 0 or a migrated term."""
    lowest = term_hierarchy.groupBy("tid").agg(F.min("parent").alias("parent"))
    known = sources.select(F.col("term_id").alias("parent"), F.lit(True).alias("_known"))
    return (lowest.join(known, "parent", "left")
            .select(F.col("tid").alias("term_id"),
                    F.when((F.col("parent") == 0) | F.col("_known"), F.col("parent"))
                     .otherwise(F.lit(0)).alias("parent")))


def taxonomy_rows(term_data: DataFrame, term_hierarchy: DataFrame, sources: DataFrame,
                  added: DataFrame) -> DataFrame:
    """Taxonomy rows without counts: ids follow term ids, sources first.

    Source rows are numbered in bucketed term-id order; new terms, whose ids run on
    consecutively after the largest source id, follow the number of source terms.
    """
    src = assign_ids(sources, "term_taxonomy_id", ["term_id"],
                     bucket=F.floor(F.col("term_id") / F.lit(ID_BUCKET_WIDTH)))
    src = (src.join(category_parents(term_hierarchy, sources), "term_id", "left")
              .withColumn("parent", F.coalesce("parent", F.lit(0)).cast("bigint")))
    stats = sources.agg(F.count("*").alias("n_src"),
                        F.coalesce(F.max("term_id"), F.lit(0)).alias("max_src"))
    new = (added.withColumn("_k", F.lit(0))
           .join(stats.withColumn("_k", F.lit(0)), "_k")
           .withColumn("term_taxonomy_id", F.col("term_id") - F.col("max_src") + F.col("n_src"))
           .withColumn("parent", F.lit(0).cast("bigint")))
    cols = ["term_taxonomy_id", "term_id", "taxonomy", "description", "parent", "name",
            "slug", "term_group"]
    return src.select(*cols).unionByName(new.select(*cols))


def links(term_node: DataFrame, ids: DataFrame, taxonomy: DataFrame, degree_meta: DataFrame,
          class_meta: DataFrame, major_meta: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """Distinct post-taxonomy links from tags, degree words and class and major labels."""
    posts = ids.select(F.col("id").alias("nid"))
    category = taxonomy.where(F.col("taxonomy") == cfg.category_taxonomy)
    tags = (term_node.select("nid", "tid").distinct()
            .join(posts, "nid", "left_semi")
            .join(category.select(F.col("term_id").alias("tid"), "term_taxonomy_id",
                                  "taxonomy"), "tid")
            .select(F.col("nid").alias("object_id"), "term_taxonomy_id", "taxonomy"))

    def by_label(values: DataFrame, label_col: str, group: str) -> DataFrame:
        rows = taxonomy.where(F.col("taxonomy") == group).select(
            F.col("name").alias(label_col), "term_taxonomy_id", "taxonomy")
        return values.join(rows, label_col).select(
            F.col("post_id").alias("object_id"), "term_taxonomy_id", "taxonomy")

    degrees = by_label(degree_meta.where(F.col("degree").isNotNull()), "degree", "degree")
    classes = by_label(class_meta, "label", "class")
    majors = by_label(major_meta, "label", "major")
    return tags.unionByName(degrees).unionByName(classes).unionByName(majors).distinct()


def with_counts(taxonomy: DataFrame, link_rows: DataFrame) -> DataFrame:
    """Taxonomy rows with the number of links to each, 0 when none."""
    counts = link_rows.groupBy("term_taxonomy_id").agg(F.count("object_id").alias("count"))
    return (taxonomy.join(counts, "term_taxonomy_id", "left")
            .withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
            .select(*TAXONOMY_COLUMNS))
