"""An address of its own for every post, and redirects from the old paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..config import MigrationConfig
from ..session import materialize
from ..sources.publish import TargetStore, source_fingerprint
from .audits import redirect_map
from .run import default_target, incremental_posts_merge, published_posts

# A name that ends in a whole number from 2 up, as given to posts that share a name.
NUMBERED = r"\A(?s:(.*))-([2-9]|[1-9][0-9]{1,17})\z"


def own_addresses(posts: DataFrame) -> DataFrame:
    """(post_id, old_name, new_name) for posts given by ``id`` and ``post_name``.

    A post without a name goes by its id. Names that differ in case only count as the same. The
    post with the smallest id keeps a shared name. The others get the next numbers from 2 up
    that make no name which any post had.
    """
    old = F.when(F.col("post_name") == "", F.col("id").cast("string")).otherwise(F.col("post_name"))
    named = materialize(posts.select(F.col("id").alias("post_id"), old.alias("old_name"))
                        .withColumn("key", F.lower("old_name")), "post-names")
    by_id = Window.partitionBy("key").orderBy("post_id")
    placed = named.withColumn("place", F.row_number().over(by_id) - 1)

    # How many free numbers lie below each number that is taken.
    taken = (named.select(F.regexp_extract("key", NUMBERED, 1).alias("base"),
                          F.regexp_extract("key", NUMBERED, 2).try_cast("bigint").alias("number"))
             .where(F.col("number").isNotNull()).distinct()
             .join(named.select(F.col("key").alias("base")).distinct(), "base", "left_semi"))
    by_number = Window.partitionBy("base").orderBy("number")
    gaps = taken.select(F.col("base").alias("key"),
                        (F.col("number") - 1 - F.row_number().over(by_number)).alias("place"))
    # The taken numbers that a post passes over are those with fewer free ones below than its place.
    rows = placed.withColumn("_taken", F.lit(0)).unionByName(
        gaps.withColumn("_taken", F.lit(1)), allowMissingColumns=True)
    passed = F.sum("_taken").over(Window.partitionBy("key").orderBy("place", "_taken").rowsBetween(
        Window.unboundedPreceding, 0))
    number = (F.col("place") + 1 + F.col("_passed")).cast("string")
    return (rows.withColumn("_passed", passed).where("_taken = 0").select(
        "post_id", "old_name", F.when(F.col("place") == 0, F.col("old_name"))
        .otherwise(F.concat("old_name", F.lit("-"), number)).alias("new_name")))


def assign_post_addresses(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Old and new name of every post; publishes the renamed posts and their redirects.

    Redirects lead each old path to the new name of its post, the one with the smallest id if
    several had that path. Without a publication, posts are published first. A merge gives
    changed posts their old names back, so assign addresses again after one.
    """
    cfg = MigrationConfig()
    store = TargetStore(spark, target or default_target(spark, location))
    # Publishes the posts if need be. Names come from the source, not from an earlier assignment.
    incremental_posts_merge(spark, location, store.location, cfg)
    posts, previous = published_posts(store, cfg), store.published()
    names = materialize(own_addresses(posts), "post-addresses")
    renamed = posts.drop("post_name").join(
        names.select(F.col("post_id").alias("id"), F.col("new_name").alias("post_name")), "id")
    paths = redirect_map(spark, location).groupBy("old_path").agg(F.min("post_id").alias("post_id"))
    redirects = paths.join(names, "post_id").select("old_path", "new_name")
    run_id = store.start_run(source_fingerprint(spark, location, ("node", "node_revisions", "url_alias"),
                                                f"addresses {cfg}"))
    written = {**previous, "posts": store.write_target(run_id, "posts", renamed.select(*posts.columns)),
               "redirects": store.write_target(run_id, "redirects", redirects)}
    store.publish(run_id, written)
    return names
