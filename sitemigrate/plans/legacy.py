"""The legacy script's migration, quirks included, for parity runs against an earlier load.

Statements are replayed as DataFrame steps in script order. Generated ids follow the
script's batches: each batch continues after the previous one; seed terms keep their
listed order, derived terms sort by name and taxonomy rows by (term_id, parent). Name
matching follows the source database's case- and trailing-space-insensitive collation.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..config import (CLASS_META_KEY, DEGREE_INDEX_TYPE, DEGREE_META_KEY, MAJOR_META_KEY,
                      MigrationConfig)
from ..functions.codes import decode_spliced
from ..functions.text import match_key, slugify_as_written
from ..operators.keys import number_rows, remap_keys
from ..operators.revisions import latest_rows
from ..session import materialize
from ..sources.tables import Sources
from . import meta as meta_plan
from . import posts as posts_plan

# Slugs the script classifies, as it spells them (the first class slug has a typo).
DEGREE_SLUGS = ("undergraduate", "professional", "graduate")
TAXONOMY_COLUMNS = ("term_taxonomy_id", "term_id", "taxonomy", "description", "parent")
CLASS_SLUGS = ("high_hchool_senior", "college_freshman", "college_sophomore", "college_junior",
               "college_senior", "graduate_student")


class LegacyMigration:
    """The legacy run's tables, each built when first asked for and from no more than it needs."""

    def __init__(self, sources: Sources, cfg: MigrationConfig | None = None):
        self.src = sources
        self.cfg = cfg or MigrationConfig()

    # -- terms ---------------------------------------------------------------------------
    @cached_property
    def _used(self) -> DataFrame:
        """Source terms that tag an item, once for each of their parents."""
        return (self.src.term_data.join(self.src.term_hierarchy, "tid")
                .join(self.src.term_node.select("tid").distinct(), "tid", "left_semi"))

    @cached_property
    def source_terms(self) -> DataFrame:
        return self._used.select(
            F.col("tid").alias("term_id"), F.coalesce("name", F.lit("")).alias("name"),
            slugify_as_written("name", strip_parens=True).alias("slug")).distinct()

    def _decoded(self, rows: DataFrame, value: str, key: str, labels, keep_unknown: bool) -> DataFrame:
        return meta_plan.latest_values(rows, value, None).select(
            F.col("nid").alias("post_id"), F.lit(key).alias("meta_key"),
            decode_spliced(value, labels, keep_unknown).alias("meta_value"))

    @cached_property
    def class_meta(self) -> DataFrame:
        """Class values of every item's latest revision; unknown ones are NULL."""
        return self._decoded(self.src.content_field_class, "field_class_value", CLASS_META_KEY,
                             self.cfg.class_labels, False)

    @cached_property
    def major_meta(self) -> DataFrame:
        """Major values of every item's latest revision; unknown ones stay as they are."""
        return self._decoded(self.src.content_field_fields, "field_fields_value", MAJOR_META_KEY,
                             self.cfg.major_labels, True)

    @cached_property
    def new_terms(self) -> DataFrame:
        """Degree terms as listed, then a term for each class and each major value by name.

        Values that the collation holds to be equal share a term.
        """
        def derived(values: DataFrame, batch: int) -> DataFrame:
            named = (values.select(F.coalesce("meta_value", F.lit("")).alias("v"))
                     .groupBy(match_key("v")).agg(F.min("v").alias("name")))
            return named.select(F.lit(batch).alias("batch"), F.lit(0).alias("pos"), "name")

        degrees = self.src.spark.createDataFrame(
            [(1, i, name) for i, name in enumerate(self.cfg.degree_names)],
            "batch int, pos int, name string")
        rows = degrees.unionByName(derived(self.class_meta, 2)).unionByName(derived(self.major_meta, 3))
        last = self._used.agg(F.max("tid")).first()[0] or 0
        return number_rows(rows, "term_id", ["batch", "pos", "name"], start=last + 1).select(
            "term_id", "name", slugify_as_written("name", strip_parens=False).alias("slug"), "batch")

    @cached_property
    def _terms(self) -> DataFrame:
        return materialize(self.source_terms.withColumn("batch", F.lit(0)).unionByName(self.new_terms),
                           "legacy-terms")

    @property
    def terms(self) -> DataFrame:
        return self._terms.select("term_id", "name", "slug", F.lit(0).cast("bigint").alias("term_group"))

    # -- taxonomy rows -------------------------------------------------------------------
    def _categories(self) -> DataFrame:
        return self._used.select(
            F.lit(0).alias("batch"), F.col("tid").alias("term_id"),
            F.lit(self.cfg.category_taxonomy).alias("taxonomy"),
            F.coalesce("description", F.lit("")).alias("description"), "parent").distinct()

    @cached_property
    def category_rows(self) -> DataFrame:
        return number_rows(self._categories(), "term_taxonomy_id", ["term_id", "parent"]).select(
            *TAXONOMY_COLUMNS)

    @cached_property
    def taxonomy(self) -> DataFrame:
        """Category rows, then the terms that the script files under degree, class and major."""
        terms = self._terms
        majors = self.major_meta.select(match_key("meta_value").alias("_k")).distinct()
        groups = {
            "degree": terms.where(F.col("slug").isin(*DEGREE_SLUGS) & (F.col("batch") <= 1)),
            "class": terms.where(F.col("slug").isin(*CLASS_SLUGS) & (F.col("batch") <= 2)),
            "major": terms.join(majors, match_key("name") == F.col("_k"), "left_semi")}
        rows = self._categories()
        for batch, (name, members) in enumerate(groups.items(), 1):
            rows = rows.unionByName(members.select(
                F.lit(batch).alias("batch"), "term_id", F.lit(name).alias("taxonomy"),
                F.lit("").alias("description"), F.lit(0).cast("bigint").alias("parent")))
        return number_rows(rows, "term_taxonomy_id", ["batch", "term_id", "parent"]).select(
            *TAXONOMY_COLUMNS)

    # -- links ---------------------------------------------------------------------------
    @cached_property
    def by_value_links(self) -> DataFrame:
        """Every staged value linked to each taxonomy row whose term has its name."""
        staged = _degree_meta(self.src).unionByName(self.class_meta).unionByName(self.major_meta)
        named = self.taxonomy.join(self._terms.select("term_id", match_key("name").alias("_k")), "term_id")
        return (staged.where(F.col("meta_value").isNotNull())
                .join(named, match_key("meta_value") == F.col("_k"))
                .select(F.col("post_id").alias("object_id"), "term_taxonomy_id"))

    @cached_property
    def links_before_remap(self) -> DataFrame:
        return materialize(self.by_value_links.unionByName(_direct_links(self.src)), "legacy-links")

    @cached_property
    def term_taxonomy(self) -> DataFrame:
        """Taxonomy rows with their counts, which are taken before the remap."""
        counts = self.links_before_remap.groupBy("term_taxonomy_id").agg(
            F.count("object_id").alias("count"))
        return (self.taxonomy.join(counts, "term_taxonomy_id", "left")
                .withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint")))

    @cached_property
    def remapped(self) -> DataFrame:
        mapping = self.taxonomy.select(F.col("term_id").alias("old"),
                                       F.col("term_taxonomy_id").alias("new"))
        return remap_keys(self.links_before_remap, "term_taxonomy_id", mapping,
                          ["object_id", "term_taxonomy_id"], on_miss="zero", keep_old="before")

    @property
    def term_relationships(self) -> DataFrame:
        return self.remapped.drop("before")

    # -- posts and meta ------------------------------------------------------------------
    @cached_property
    def postmeta(self) -> DataFrame:
        """Scalar meta alone: the script deletes the staged values once they are links."""
        return meta_plan.scalar_meta_as_written(self.src.content_type_scholarship)

    @cached_property
    def posts(self) -> DataFrame:
        return posts_plan.migrate_posts_as_written(self.src.node, self.src.node_revisions,
                                                   self.src.url_alias, self.cfg)

    @cached_property
    def post_names(self) -> DataFrame:
        """(id, post_name) of the posts, read without their texts."""
        blank = self.src.node_revisions.select("vid", F.lit("").alias("body"), F.lit("").alias("teaser"))
        return posts_plan.migrate_posts_as_written(self.src.node, blank, self.src.url_alias,
                                                   self.cfg).select("id", "post_name")


def migrate_site_as_written(spark: SparkSession, location: str) -> DataFrame:
    """Row counts of the legacy migration's five loaded targets and two emptied ones.

    The targets themselves are the attributes of ``LegacyMigration``; keys that would
    have failed in the site database are kept, and reported by ``key_violations``.
    """
    legacy = LegacyMigration(Sources(spark, location))
    parts = [(name, getattr(legacy, attr)) for name, attr in
             (("posts", "posts"), ("postmeta", "postmeta"), ("terms", "terms"),
              ("term_taxonomy", "term_taxonomy"), ("term_relationships", "term_relationships"))]
    counted = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("target"), "row_count")
               for name, df in parts]
    out = counted[0]
    for c in counted[1:]:
        out = out.unionByName(c)
    empty = spark.createDataFrame([("comments", 0), ("links", 0)], "target string, row_count bigint")
    return out.unionByName(empty)


def _legacy(spark: SparkSession, location: str) -> LegacyMigration:
    return LegacyMigration(Sources(spark, location))


def key_violations(spark: SparkSession, location: str) -> DataFrame:
    """Keys the legacy run would have written twice, per target: the rows a site database
    with its usual keys would have rejected."""
    from ..operators.tables import key_violations as dup
    legacy = _legacy(spark, location)
    checks = [("posts", legacy.posts, ["id"]),
              ("terms", legacy.terms, ["term_id"]),
              ("term_taxonomy", legacy.term_taxonomy, ["term_id", "taxonomy"]),
              ("term_relationships", legacy.term_relationships, ["object_id", "term_taxonomy_id"])]
    parts = [dup(df, cols).select(F.lit(name).alias("target"),
                                  F.to_json(F.struct(*cols)).alias("key"),
                                  F.col("count").alias("rows"))
             for name, df, cols in checks]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def legacy_link_audit(spark: SparkSession, location: str) -> DataFrame:
    """Each legacy link before and after the key remap, and what the remap did to it."""
    rows = _legacy(spark, location).remapped
    outcome = (F.when(F.col("term_taxonomy_id") == F.col("before"), F.lit("kept"))
               .when(F.col("term_taxonomy_id") == 0, F.lit("zeroed")).otherwise(F.lit("moved")))
    return rows.select("object_id", F.col("before").alias("before_id"),
                       F.col("term_taxonomy_id").alias("after_id"), outcome.alias("outcome"))


def latest_revision(spark: SparkSession, location: str) -> DataFrame:
    """Every class-field row at its item's largest revision, ties and NULLs kept."""
    return latest_rows(Sources(spark, location).content_field_class, "nid", "vid")


def used_terms(spark: SparkSession, location: str) -> DataFrame:
    """Source terms with a hierarchy row and at least one tagged item."""
    from .taxonomy import used_terms as used
    src = Sources(spark, location)
    return used(src.term_data, src.term_hierarchy, src.term_node).select("tid", "name")


def category_taxonomy(spark: SparkSession, location: str) -> DataFrame:
    """The legacy run's category rows: one per used term and parent."""
    return _legacy(spark, location).category_rows


def current_revision(spark: SparkSession, location: str) -> DataFrame:
    """Each item joined to the revision its vid points at; items without one drop out."""
    src = Sources(spark, location)
    shown = src.node_revisions.select("vid", "body", "teaser")
    return src.node.select("nid", "vid", "type").join(shown, "vid").distinct()


def attach_alias(spark: SparkSession, location: str) -> DataFrame:
    """Migrated items with every alias of theirs; no alias gives NULL, several fan out."""
    src = Sources(spark, location)
    cfg = MigrationConfig()
    nodes = (posts_plan.content_nodes(src.node, cfg).select("nid")
             .withColumn("src", posts_plan.alias_key("nid", cfg)))
    return nodes.join(src.url_alias.select("src", "dst"), "src", "left").select("nid", "dst")


def direct_links(spark: SparkSession, location: str) -> DataFrame:
    """Distinct (item, term id) tag pairs, as the legacy run links them."""
    return _direct_links(Sources(spark, location))


def index_to_meta(spark: SparkSession, location: str) -> DataFrame:
    """Degree words of the search index staged as meta rows, repeats and all items kept."""
    return _degree_meta(Sources(spark, location))


def _direct_links(src: Sources) -> DataFrame:
    return src.term_node.select(F.col("nid").alias("object_id"),
                                F.col("tid").alias("term_taxonomy_id")).distinct()


def _degree_meta(src: Sources) -> DataFrame:
    return (src.search_index.where(F.col("type") == DEGREE_INDEX_TYPE)
            .select(F.col("sid").alias("post_id"), F.lit(DEGREE_META_KEY).alias("meta_key"),
                    F.col("word").alias("meta_value")))


def multi_value_meta(spark: SparkSession, location: str) -> DataFrame:
    """Class and major values as stored at every item's latest revision, as meta rows."""
    src = Sources(spark, location)

    def staged(rows: DataFrame, value: str, key: str) -> DataFrame:
        return meta_plan.latest_values(rows, value, None).select(
            F.col("nid").alias("post_id"), F.lit(key).alias("meta_key"), F.col(value).alias("meta_value"))

    return staged(src.content_field_class, "field_class_value", CLASS_META_KEY).unionByName(
        staged(src.content_field_fields, "field_fields_value", MAJOR_META_KEY))


def derive_terms(spark: SparkSession, location: str) -> DataFrame:
    """Terms the legacy run derives from staged class and major values, with their ids."""
    return _legacy(spark, location).new_terms.where("batch > 1").drop("batch")


def classify_by_slug(spark: SparkSession, location: str) -> DataFrame:
    """Degree and class rows the legacy run assigns by slug list (class typo included)."""
    return _legacy(spark, location).taxonomy.where(F.col("taxonomy").isin("degree", "class"))


def classify_by_usage(spark: SparkSession, location: str) -> DataFrame:
    """Major rows the legacy run assigns to every term named like a staged major value."""
    return _legacy(spark, location).taxonomy.where(F.col("taxonomy") == "major")


def link_by_value(spark: SparkSession, location: str) -> DataFrame:
    """Legacy links from staged values to every term with an equal name, repeats kept."""
    return _legacy(spark, location).by_value_links


def remap_keys_job(spark: SparkSession, location: str) -> DataFrame:
    """The legacy links after the key remap."""
    return _legacy(spark, location).term_relationships


def refresh_counts(spark: SparkSession, location: str) -> DataFrame:
    """Legacy taxonomy rows with their link counts, taken before the remap."""
    return _legacy(spark, location).term_taxonomy


def migrate_terms_as_written(spark: SparkSession, location: str) -> DataFrame:
    """The term table as the legacy script writes it, slug faults and the empty term included."""
    return _legacy(spark, location).terms


def migrate_term_taxonomy_as_written(spark: SparkSession, location: str) -> DataFrame:
    """Taxonomy rows as the legacy script writes them, misfiled terms and early counts included."""
    return refresh_counts(spark, location)


def migrate_term_relationships_as_written(spark: SparkSession, location: str) -> DataFrame:
    """Post-term links as the legacy script leaves them after its key change."""
    return remap_keys_job(spark, location)


__all__ = ["LegacyMigration", "migrate_site_as_written", "key_violations", "legacy_link_audit"]
