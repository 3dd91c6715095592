"""Streaming jobs fed out of order in several files, with a restart, end equal to batch."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sitemigrate.catalog import JOBS
from sitemigrate.sources.schemas import SOURCE_SCHEMAS
from sitemigrate.streaming import jobs

PAIRS = [
    ("stream_posts_upsert", "migrate_posts"),
    ("stream_postmeta_latest", "migrate_postmeta"),
    ("stream_unknown_codes", "unknown_code_values"),
    ("stream_term_links", "migrate_term_relationships"),
    ("stream_facet_counts", "published_facet_counts"),
    ("stream_word_frequency", "word_document_frequency"),
]


def split_tables(spark, source, target, parts, seed):
    """Deal each table's rows into ``parts`` files in shuffled order, newest rows included
    anywhere, so revisions may arrive before their node and late rows at any point."""
    for name, ddl in SOURCE_SCHEMAS.items():
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        tagged = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
        for i in range(parts):
            tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
                os.path.join(target, f"{name}.parquet", f"arrival-{i}"))


@pytest.fixture(scope="module")
def arrivals(spark):
    """Two waves of files: the first half, and the second added after a restart."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    staged = tempfile.mkdtemp(prefix="arrivals-")
    split_tables(spark, src, staged, 4, seed=7)
    return src, staged


def move_wave(staged, live, wave):
    for name in SOURCE_SCHEMAS:
        os.makedirs(os.path.join(live, f"{name}.parquet"), exist_ok=True)
        for i in wave:
            part = os.path.join(staged, f"{name}.parquet", f"arrival-{i}")
            for f in os.listdir(part):
                if f.endswith(".parquet"):
                    os.link(os.path.join(part, f),
                            os.path.join(live, f"{name}.parquet", f"{i}-{f}"))


@pytest.mark.parametrize("stream, batch", PAIRS)
def test_stream_with_restart_equals_batch(spark, arrivals, stream, batch):
    src, staged = arrivals
    live = tempfile.mkdtemp(prefix="live-")
    state = tempfile.mkdtemp(prefix="state-")
    move_wave(staged, live, [2, 0])
    getattr(jobs, stream)(spark, live, state_dir=state, files_per_batch=1)
    move_wave(staged, live, [3, 1])
    got = getattr(jobs, stream)(spark, live, state_dir=state, files_per_batch=1)
    want = JOBS[batch](spark, src).select(*got.columns)
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
