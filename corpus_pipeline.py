"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and write token files.

Each stage takes (spark, docs, location) and returns a DataFrame. ``run`` writes each result to
the shared folder and hands what it reads back to the next stage. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sitemigrate.llm import mixing, near_duplicates, passages, tokenfiles, toxicity
from sitemigrate.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = spark.read.parquet(f"{location}/labels.parquet")
    model = toxicity.train_on_documents(docs, labels)
    return toxicity.score_texts(docs, model).where("_toxicity < 0.5").drop("_toxicity")


def keep_one_copy(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    groups = near_duplicates.group_near_duplicates(docs)
    # Rows may share an id and hold different texts, each with a group of its own.
    kept = (groups.where("doc_id = component_id")
            .groupBy("doc_id", F.coalesce("group_id", "text_hash"))
            .agg(F.min("text_hash").alias("_text_hash")).select("doc_id", "_text_hash").distinct())
    named = (docs.where("doc_id IS NOT NULL").withColumn("_text_hash", F.xxhash64("text"))
             .join(kept, ["doc_id", "_text_hash"], "left_semi")
             .dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns))
    return named.unionByName(docs.where("doc_id IS NULL"))


def cut_benchmark(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without the passages that they share with benchmark items.

    A document of which nothing but such passages is left goes.
    """
    items = spark.read.parquet(f"{location}/benchmark.parquet")
    marked = passages.mark_passages(docs, items)
    changed = F.col("_n_hit") > 0
    return marked.where("_n_hit = 0 OR _n_hit < _n_words").select(*(
        F.when(changed, F.col("_cut")).otherwise(F.col("text")).alias("text") if c == "text" else
        F.when(changed, F.char_length("_cut").cast("long")).otherwise(F.col(c)).alias(c)
        if c == "n_chars" else F.col(c) for c in docs.columns))


def mix_by_weight(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix_sources(docs, F.array("source"), mixing.MIX_WEIGHTS, mixing.MIX_SHARE)
    return (mixed.where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(*docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token files of the mix, as read back: a row for each document in them."""
    return tokenfiles.tokens_of(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", cut_benchmark),
    ("source mix", mix_by_weight),
    ("token files", write_tokens),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
