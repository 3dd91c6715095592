"""Bring later changes of the old site to a new site whose editors have changed posts too."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..config import MigrationConfig
from ..session import materialize
from ..sources.publish import TargetStore, source_fingerprint
from .site import plan

EDITED = ("post_title", "post_excerpt", "post_content")


def _version(df: DataFrame, name: str) -> DataFrame:
    return df.select("id", F.struct(*EDITED).alias(name))


def merge_versions(posts: DataFrame, base: DataFrame, site: DataFrame) -> DataFrame:
    """Three-way merge of every post: as first moved, as edited since, and as its source is now.

    ``posts`` is the source; ``base`` and ``site`` have ``id`` and the edited columns. A text that
    the site's editors left alone follows the source, any other stays as they have it. It is a
    conflict if the source changed too, and differently. A post that is missing from ``base``
    counts as just moved, one missing from ``site`` as not edited.

    Returns ``posts`` with merged texts, ``conflicts`` (names of columns in conflict, ascending)
    and the versions ``site`` and ``source``.
    """
    rows = posts.join(_version(base, "base"), "id", "left").join(_version(site, "site"), "id", "left")
    rows = (rows.withColumn("source", F.struct(*EDITED))
            .withColumn("base", F.coalesce("base", "source"))
            .withColumn("site", F.coalesce("site", "base")))

    def same(a: str, b: str, column: str) -> Column:
        return F.col(a)[column].eqNullSafe(F.col(b)[column])

    merged = {c: F.when(same("site", "base", c), F.col("source")[c]).otherwise(F.col("site")[c])
              for c in EDITED}
    clash = [F.when(~(same("site", "base", c) | same("base", "source", c) | same("site", "source", c)),
                    F.lit(c)) for c in sorted(EDITED)]
    return rows.withColumn("conflicts", F.array_compact(F.array(*clash))).withColumns(merged).drop("base")


def merge_site_edits(spark: SparkSession, location: str, base: DataFrame, site: DataFrame, target: str,
                     cfg: MigrationConfig | None = None) -> DataFrame:
    """Publish the merged posts at ``target``, and both versions of each conflict for the editors.

    Returns one row per post: its merged texts and the columns in conflict.
    """
    cfg = cfg or MigrationConfig()
    posts = plan(spark, location, cfg).posts
    merged = materialize(merge_versions(posts, base, site), "merged-edits")
    store = TargetStore(spark, target)
    run_id = store.start_run(source_fingerprint(spark, location, ("node", "node_revisions", "url_alias"),
                                                f"edits {cfg}"))

    def both(column: str) -> DataFrame:
        return merged.where(F.array_contains("conflicts", column)).select(
            F.col("id").alias("post_id"), F.lit(column).alias("column"),
            F.col("site")[column].alias("site_text"), F.col("source")[column].alias("source_text"))

    written = {**store.published(),
               "posts": store.write_target(run_id, "posts", merged.select(*posts.columns)),
               "post_conflicts": store.write_target(
                   run_id, "post_conflicts", reduce(DataFrame.unionByName, map(both, EDITED)))}
    store.publish(run_id, written)
    return merged.select(F.col("id").alias("post_id"), *EDITED, "conflicts")
