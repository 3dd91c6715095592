"""Near-duplicate bodies by MinHash and banding, with exact similarity for every candidate.

A post's shingles are its 5-word sequences after tags are removed and text lower-cased,
each hashed to 64 bits. Signatures take, per hash seed, the minimum over a post's shingles
inside one row expression; bands of the signature bucket the posts, and only posts sharing
a band bucket are compared. Every candidate's Jaccard similarity is then computed exactly
from the shingle sets, so the reported similarity is the true one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import materialize
from .site import plan

SHINGLE_WORDS = 5
BANDS = 20
ROWS_PER_BAND = 5


def shingle_sets(posts: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(post_id, shingles: array of distinct 64-bit shingle hashes) for posts with any."""
    text = F.lower(F.regexp_replace("post_content", r"<[^>]*>", ""))
    words = F.filter(F.split(F.trim(text), r"\s+"), lambda w: w != "")
    sh = F.transform(F.sequence(F.lit(1), F.size("w") - width + 1),
                     lambda i: F.xxhash64(F.concat_ws(" ", F.slice("w", i, width))))
    return (posts.select(F.col("id").alias("post_id"), words.alias("w"))
            .where(F.size("w") >= width)
            .select("post_id", F.array_distinct(sh).alias("shingles")))


def signatures(sets: DataFrame, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """(post_id, band, bucket): one bucket hash per band of the MinHash signature."""
    n = bands * rows
    sig = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                      lambda i: F.array_min(F.transform("shingles", lambda s: F.xxhash64(s, i))))
    banded = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                         lambda b: F.xxhash64(b, F.slice("sig", b * rows + 1, rows)))
    return (sets.select("post_id", sig.alias("sig"))
            .select("post_id", F.posexplode(banded).alias("band", "bucket")))


def near_duplicates(posts: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs (post_a < post_b) of bodies with Jaccard similarity at least ``threshold``."""
    sets = materialize(shingle_sets(posts), "post-shingles")
    # Signatures cost far more than what follows, and both sides of the join need them.
    buckets = materialize(signatures(sets), "post-buckets")
    left = buckets.withColumnRenamed("post_id", "post_a")
    right = buckets.withColumnRenamed("post_id", "post_b")
    candidates = (left.join(right, ["band", "bucket"]).where(F.col("post_a") < F.col("post_b"))
                  .select("post_a", "post_b").distinct())
    shared = F.size(F.array_intersect("a", "b"))
    scored = (candidates
              .join(sets.select(F.col("post_id").alias("post_a"), F.col("shingles").alias("a")), "post_a")
              .join(sets.select(F.col("post_id").alias("post_b"), F.col("shingles").alias("b")), "post_b")
              .select("post_a", "post_b", shared.alias("inter"), (F.size("a") + F.size("b")).alias("both"))
              .select("post_a", "post_b",
                      (F.col("inter") / (F.col("both") - F.col("inter"))).alias("similarity")))
    return scored.where(F.col("similarity") >= threshold)


def near_duplicate_posts(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of posts whose bodies are near copies, found across the whole site."""
    return near_duplicates(plan(spark, location).posts)
