"""Toxicity without labels to learn from: the pipeline keeps every document."""

from __future__ import annotations

import tempfile

import pytest

import corpus_pipeline
from sitemigrate.llm import toxicity


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (3, 1)], [(1, None), (99, 1)]])
def test_without_both_labels_nothing_is_rejected(spark, labels):
    folder = tempfile.mkdtemp(prefix="labels-")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame([(1, "a", "x"), (2, None, "y"), (3, "", None)],
                                 "doc_id long, text string, _text string")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
    model = toxicity.train_on_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    assert {r._toxicity for r in toxicity.score_texts(docs, model).collect()} == {0.0}
