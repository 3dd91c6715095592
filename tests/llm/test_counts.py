"""Corpus counts beyond 32 bits, and language models of very few texts."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sitemigrate.llm import exchange, language_model, repeats


def test_totals_beyond_32_bits_are_exact(spark):
    keys = np.array([3, 8, 1 << 63], dtype=np.uint64)
    counts = np.array([(1 << 31) * 3, 1, 5])
    rows = [tuple(row.values()) for block in (1, 2)
            for row in exchange.send_keys(block, keys, counts, 2).to_pylist()]
    totals = exchange.add_up(spark.createDataFrame(rows, exchange.KEYS), exchange.sum_counts)
    for block in (1, 2):
        found = exchange.answers(totals.where(F.col("block") == block).toArrow())
        assert found[:, 0].tolist() == [2 * n for n in counts.tolist()]


def test_few_texts_still_use_their_counts(spark):
    docs = spark.range(3).select(F.col("id").alias("doc_id"), F.lit("one two one two").alias("text"))
    for row in language_model.score_texts(docs, F.lit(True)).collect():
        # Three distinct tokens, the end included, share the uniform probability with unseen ones.
        assert row.score > row.n_tokens * np.log10(1 / 4)
        assert row.score > row.base_score


def test_weights_learned_in_tasks_equal_those_learned_at_once(spark):
    rng = np.random.default_rng(3)
    rows = np.column_stack((rng.integers(0, 5, 200), rng.integers(1, 9, 200), rng.integers(0, 162, (200, 4))))
    cells = spark.createDataFrame(rows.tolist(), "bucket long, n long, e0 long, e1 long, e2 long, e3 long")
    found = language_model.gathered_weights(cells)
    wanted = language_model.learn_weights(
        np.column_stack((rows[:, :2], language_model._uncell(rows[:, 2:]))))
    assert found.keys() == wanted.keys()
    for bucket, weights in wanted.items():
        np.testing.assert_allclose(found[bucket], weights, rtol=1e-9)


def test_keys_of_repeats_spread_over_all_parts():
    """No part of the key range, and so no task, gets much more than its share of the keys."""
    rng = np.random.default_rng(11)
    texts = [rng.integers(97, 123, 4000, dtype=np.uint8).tobytes() for _ in range(50)]
    block = exchange.Block(1, np.arange(50), np.zeros(50, dtype=np.uint8), texts)
    keys = np.concatenate(repeats._digits(block, 200))
    share = np.bincount((keys >> np.uint64(60)).astype(int), minlength=16) / len(keys)
    assert share.max() < 2 / 16


def test_scores_of_a_block_take_little_memory():
    """Arrays of a block with half a million tokens, beside its text and totals."""
    draw = np.random.default_rng(3)
    texts = [b" ".join(b"%d" % w for w in draw.integers(0, 50000, 1000)) for _ in range(500)]
    block = exchange.Block(1, np.arange(500), np.ones(500, np.uint8), texts)
    tokens, bounds = language_model.token_hashes(block.pieces())
    keys = language_model.number_keys(language_model.grams(tokens, bounds, 3), len(texts))[0]
    totals = pa.table({"part": [0], "totals": [
        bytes([2]) + exchange.planes(np.ones(len(keys))) + exchange.planes(np.zeros(len(keys)))]})
    score = language_model._scores(3, len(tokens), 50001, {0: np.full(4, 0.25)})
    table = pa.Table.from_batches([block.row(False)])
    tracemalloc.start()
    rows = score(table, totals)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows.num_rows == 500 and peak < 190 * len(tokens), peak / len(tokens)
