"""What to change on a site that the legacy script migrated, so that it is as it should be.

A site's state is a set of facts (object_id, part, value): each post's name, its meta values
and the terms it is linked to, by name. Two states are compared as sets, so it doesn't matter
that the two migrations number terms and taxonomy rows differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .legacy import LegacyMigration
from .site import SitePlan
from ..sources.tables import Sources


def site_state(names: DataFrame, postmeta: DataFrame, terms: DataFrame, taxonomy: DataFrame,
               links: DataFrame) -> DataFrame:
    """The facts of one site; repeated ones may occur.

    A link to a taxonomy row that doesn't exist is a fact of part 'broken link'.
    """
    named = taxonomy.select("term_taxonomy_id", "term_id", "taxonomy").join(
        terms.select("term_id", "name"), "term_id").drop("term_id")
    linked = links.select("object_id", "term_taxonomy_id").join(named, "term_taxonomy_id", "left")
    broken = F.col("taxonomy").isNull()
    return (names.select(F.col("id").alias("object_id"), F.lit("post_name").alias("part"),
                         F.col("post_name").alias("value"))
            .unionByName(postmeta.select(F.col("post_id").alias("object_id"),
                                         F.col("meta_key").alias("part"),
                                         F.col("meta_value").alias("value")))
            .unionByName(linked.select(
                "object_id", F.when(broken, "broken link").otherwise(F.col("taxonomy")).alias("part"),
                F.when(broken, F.col("term_taxonomy_id").cast("string")).otherwise(F.col("name"))
                .alias("value"))))


def state_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Facts to ``remove`` from the old state and to ``add`` to make it the new one.

    Both states are read once and grouped together; NULL values equal each other.
    """
    both = (old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
            .groupBy("object_id", "part", "value")
            .agg(F.min("_new").alias("_first"), F.max("_new").alias("_last")))
    return both.where(F.col("_first") == F.col("_last")).select(
        "object_id", "part", "value", F.when(F.col("_first"), "add").otherwise("remove").alias("action"))


def repair_legacy_site(spark: SparkSession, location: str) -> DataFrame:
    """All that a site migrated by the legacy script must lose and gain, without reading texts."""
    sources = Sources(spark, location)
    old, new = LegacyMigration(sources), SitePlan(sources)
    return state_difference(
        site_state(old.post_names, old.postmeta, old.terms, old.taxonomy, old.term_relationships),
        site_state(new.named_heads, new.postmeta, new.terms, new.taxonomy_rows, new.links))
