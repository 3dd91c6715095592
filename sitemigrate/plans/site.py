"""The site migration as one object: every target built lazily from one read of the sources.

``SitePlan`` composes the posts, meta and taxonomy plans. Each property is a lazy
DataFrame, so a job that needs only posts reads only the three tables posts come from.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..config import MigrationConfig
from ..session import materialize
from ..sources.tables import Sources
from . import meta, posts, taxonomy


class SitePlan:
    def __init__(self, sources: Sources, cfg: MigrationConfig | None = None,
                 ids: DataFrame | None = None, major_labels: DataFrame | None = None):
        self.src = sources
        self.cfg = cfg or MigrationConfig()
        self._ids = ids
        self._major_labels = major_labels

    @property
    def spark(self) -> SparkSession:
        return self.src.spark

    @cached_property
    def post_ids(self) -> DataFrame:
        if self._ids is not None:
            return self._ids
        return posts.post_ids(self.src.node, self.src.node_revisions, self.cfg)

    @cached_property
    def posts(self) -> DataFrame:
        return posts.migrate_posts(self.src.node, self.src.node_revisions, self.src.url_alias,
                                   self.cfg)

    @cached_property
    def heads(self) -> DataFrame:
        """Posts without name and text."""
        return posts.post_heads(self.src.node, self.src.node_revisions, self.cfg)

    @cached_property
    def named_heads(self) -> DataFrame:
        """Posts without text."""
        return posts.post_heads(self.src.node, self.src.node_revisions, self.cfg,
                                self.src.url_alias)

    @cached_property
    def postmeta(self) -> DataFrame:
        return meta.scalar_meta(self.src.content_type_scholarship, self.post_ids)

    @cached_property
    def class_meta(self) -> DataFrame:
        return meta.class_meta(self.src.content_field_class, self.post_ids, self.cfg)

    @cached_property
    def major_meta(self) -> DataFrame:
        return meta.major_meta(self.src.content_field_fields, self.post_ids, self.cfg,
                               self._major_labels)

    @cached_property
    def degree_meta(self) -> DataFrame:
        return meta.degree_meta(self.src.search_index, self.post_ids, self.cfg)

    @cached_property
    def source_terms(self) -> DataFrame:
        return taxonomy.source_terms(self.src.term_data, self.src.term_hierarchy,
                                     self.src.term_node, self.cfg)

    @cached_property
    def new_terms(self) -> DataFrame:
        return taxonomy.new_terms(self.spark, self.source_terms, self.class_meta,
                                  self.major_meta, self.cfg)

    @cached_property
    def taxonomy_rows(self) -> DataFrame:
        """Terms with their taxonomy ids, names, slugs and parents, before counts.

        Their number is bounded by the source vocabulary plus the code lists, and every
        later table joins them, so they are computed once and written to the shared
        folder: later plans start from that small table instead of re-deriving it.
        """
        rows = taxonomy.taxonomy_rows(self.src.term_data, self.src.term_hierarchy,
                                      self.source_terms, self.new_terms)
        return materialize(rows, "taxonomy-rows")

    @cached_property
    def terms(self) -> DataFrame:
        return self.taxonomy_rows.select(*taxonomy.TERM_COLUMNS)

    @cached_property
    def links(self) -> DataFrame:
        return taxonomy.links(self.src.term_node, self.post_ids, self.taxonomy_rows,
                              self.degree_meta, self.class_meta, self.major_meta, self.cfg)

    @cached_property
    def term_taxonomy(self) -> DataFrame:
        return taxonomy.with_counts(self.taxonomy_rows, self.links)


def plan(spark: SparkSession, location: str, cfg: MigrationConfig | None = None) -> SitePlan:
    return SitePlan(Sources(spark, location), cfg)


# Jobs of the form (spark, location) -> DataFrame, one per migrated table or staging view.

def migrate_posts(spark: SparkSession, location: str) -> DataFrame:
    """Scholarship items as site posts: author, UTC dates, cleaned body, path-free name."""
    return plan(spark, location).posts


def migrate_posts_as_written(spark: SparkSession, location: str) -> DataFrame:
    """Posts as the legacy script writes them, alias fan-out and name cut included."""
    src = Sources(spark, location)
    return posts.migrate_posts_as_written(src.node, src.node_revisions, src.url_alias)


def migrate_postmeta(spark: SparkSession, location: str) -> DataFrame:
    """Scalar fields of each post's latest field revision as key/value meta rows."""
    return plan(spark, location).postmeta


def migrate_postmeta_as_written(spark: SparkSession, location: str) -> DataFrame:
    """Scalar meta as the legacy script writes it: every nid, repeats kept."""
    return meta.scalar_meta_as_written(Sources(spark, location).content_type_scholarship)


def latest_class_meta(spark: SparkSession, location: str) -> DataFrame:
    """Decoded class standings of each post's latest field revision."""
    return plan(spark, location).class_meta


def latest_major_meta(spark: SparkSession, location: str) -> DataFrame:
    """Decoded majors of each post's latest field revision, unknown codes as 'Others'."""
    return plan(spark, location).major_meta


def degree_meta(spark: SparkSession, location: str) -> DataFrame:
    """Degree words of posts from the search index, with the degree each one matches."""
    return plan(spark, location).degree_meta


def decode_codes_as_written(spark: SparkSession, location: str) -> DataFrame:
    """Class and major codes decoded as the legacy script does, for parity checks."""
    src = Sources(spark, location)
    return meta.decode_codes_as_written(src.content_field_class, src.content_field_fields,
                                        MigrationConfig())


def migrate_terms(spark: SparkSession, location: str) -> DataFrame:
    """Used source terms plus degree, class and major terms, with slugs and ids."""
    return plan(spark, location).terms


def migrate_term_taxonomy(spark: SparkSession, location: str) -> DataFrame:
    """One taxonomy row per term with description, parent and link count."""
    return plan(spark, location).term_taxonomy


def migrate_term_relationships(spark: SparkSession, location: str) -> DataFrame:
    """Distinct links between posts and taxonomy rows."""
    return plan(spark, location).links.select(*taxonomy.LINK_COLUMNS)


def term_slugs(spark: SparkSession, location: str) -> DataFrame:
    """The slug every source term would get, for review before the move."""
    from ..functions.text import slugify
    td = Sources(spark, location).term_data
    return td.select("tid", "name", slugify("name").alias("slug"))
