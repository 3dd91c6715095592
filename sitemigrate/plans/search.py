"""The new site's search index, built from the text of the migrated posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.text import plain_text, words_of
from ..session import materialize, scratch_path
from .site import plan


def index_words(posts: DataFrame) -> DataFrame:
    """(word, post_id, hits, score) for every word of every post's title and body.

    ``score`` is hits x ln(all posts / posts holding the word): 0 for a word in every post.
    A post without words has no row, but counts among all posts.
    """
    text = F.concat_ws(" ", "post_title", "post_content")
    hits = materialize(
        posts.select(F.col("id").alias("post_id"), F.explode(words_of(plain_text(text))).alias("word"))
        .groupBy("word", "post_id").agg(F.count("*").alias("hits")), "word-hits")
    holders = hits.groupBy("word").agg(F.count("*").alias("holders"))
    weight = F.log(F.lit(posts.select("id").count()) / F.col("holders"))
    return hits.join(holders, "word").select("word", "post_id", "hits",
                                             (F.col("hits") * weight).alias("score"))


def write_search_index(posts: DataFrame, path: str) -> DataFrame:
    """Write the index of ``posts`` to a new folder, sorted by word, and read it back.

    Each file holds a range of words, so looking one up reads few files.
    """
    (index_words(posts).repartitionByRange("word", "post_id")
     .sortWithinPartitions("word", "post_id").write.parquet(path))
    return posts.sparkSession.read.parquet(path)


def rebuild_search_index(spark: SparkSession, location: str, path: str | None = None) -> DataFrame:
    """The search index of the migrated posts, written to ``path`` or the shared folder."""
    return write_search_index(plan(spark, location).posts, path or scratch_path(spark, "search-index"))
