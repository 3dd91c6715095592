"""Language-model scores by deleted interpolation of word n-grams.

The probability of a word mixes maximum-likelihood estimates given the two words before it,
the one before it, and nothing, with a uniform share. How far each is trusted depends on how
often the context was seen: contexts fall into buckets by frequency, and each bucket has its
own mixture weights, learned by expectation-maximisation on counts held out of the estimates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import materialize
from . import exchange as ex
from . import textarrays as ta
from .toxicity import fold

# Words of context at most, plus one.
ORDER = 3
# Of the training documents, one in this many gives the held-out counts.
HELD_OUT = 12
# Held-out estimates are gathered in cells this many to a factor of two, from 2**-40 to 1.
_STEPS, _OCTAVES = 4, 40

_START = np.uint64(0x5851F42D4C957F2D)
_END = np.uint64(0x14057B7EF767814F)

# Tokens whose estimates are mixed at once.
_MIXED = 1 << 16

# Marks the numbers of blocks that hold held-out documents.
_APART = 1 << 62
SCORES = ("doc_id long, learns boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def token_hashes(pieces: Iterable[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token of some texts, each text closed by an end token, and their bounds."""
    parts, sizes = [], []
    for texts in pieces:
        words = ta.Words(texts)
        parts.append(np.insert(words.hashes, words.bounds[1:], _END))
        sizes.append(words.counts + 1)
    empty = np.zeros(0, dtype=np.int64)
    return (np.concatenate(parts) if parts else empty.astype(np.uint64),
            np.concatenate(([0], np.cumsum(np.concatenate(sizes) if sizes else empty))))


def grams(tokens: np.ndarray, bounds: np.ndarray, order: int) -> list[np.ndarray]:
    """Keys of the n-grams that end at each token, shortest first. Start marks precede a text."""
    place = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
    keys, context = [tokens], None
    for back in range(1, order):
        before = np.full(len(tokens), _START, dtype=np.uint64)
        inside = np.flatnonzero(place >= back)
        before[inside] = tokens[inside - back]
        context = before if context is None else ta.join_hashes(before, context)
        keys.append(ta.join_hashes(context, tokens + np.uint64(back)))
    # Only the keys of single words are odd, which lets their distinct number be counted.
    one = np.uint64(1)
    return [keys[0] | one, *(k & ~one for k in keys[1:])]


def number_keys(columns: list[np.ndarray], n_texts: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the place of each n-gram among them, and that of each text's start."""
    starts = np.full(n_texts, _START & ~np.uint64(1))
    keys, place = ex.places(np.concatenate([*columns, starts]))
    n = len(place) - n_texts
    return keys, place[:n].reshape(len(columns), -1), place[n:]


# A token's bucket joins those of its contexts, each below this number.
_LEVELS = 65


def _bucket(context_counts: np.ndarray) -> np.ndarray:
    """Bucket of a context by the magnitude of its count; 0: never seen."""
    return np.where(context_counts > 0, np.log2(np.maximum(context_counts, 1)) // 1 + 1, 0
                    ).astype(np.int64)


def _estimates(counts: list[np.ndarray], n_tokens: float, n_words: float, scale: float = 1.0
               ) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each token's context, and its estimates from uniform to the longest context.

    Buckets go by the counts of contexts times ``scale``.
    """
    order = (len(counts) + 1) // 2
    own, context = counts[:order], counts[order:]
    parts = [np.full(len(own[0]), 1 / (n_words + 1)), own[0] / max(1.0, n_tokens)]
    for key, seen in zip(own[1:], context):
        parts.append(key / np.maximum(seen, 1))
    bucket = np.zeros(len(own[0]), dtype=np.int64)
    for seen in context:
        bucket = _LEVELS * bucket + _bucket(seen * scale)
    return bucket, np.stack(parts)


def learn_weights(cells: np.ndarray, rounds: int = 60) -> dict[int, np.ndarray]:
    """Mixture weights of each bucket by expectation-maximisation.

    Rows of ``cells`` hold a bucket, a number of held-out tokens and their estimates.
    """
    weights = {}
    for bucket in np.unique(cells[:, 0]):
        rows = cells[cells[:, 0] == bucket]
        times, estimates = rows[:, 1], rows[:, 2:]
        mix = np.full(estimates.shape[1], 1 / estimates.shape[1])
        for _ in range(rounds):
            shares = estimates * mix
            shares /= shares.sum(axis=1, keepdims=True)
            # One more token for the uniform share keeps unseen words possible.
            mix = times @ shares
            mix[0] += 1
            mix /= mix.sum()
        weights[int(bucket)] = mix
    return weights


def gathered_weights(cells: DataFrame) -> dict[int, np.ndarray]:
    """Mixture weights of each bucket, from rows of a bucket, a number of tokens and their cells.

    Each bucket is learned in a task. The grid of estimates bounds its rows, and only its
    weights leave the task.
    """
    def learn(table: pa.Table) -> pa.Table:
        rows = np.column_stack([c.to_numpy() for c in table.columns]).astype(float)
        found = learn_weights(np.column_stack((rows[:, :2], _uncell(rows[:, 2:]))))
        return pa.table({"bucket": pa.array(list(found), pa.int64()),
                         "weights": pa.array([w.tolist() for w in found.values()],
                                             pa.list_(pa.float64()))})

    learned = cells.groupBy("bucket").applyInArrow(learn, "bucket long, weights array<double>")
    return {r.bucket: np.array(r.weights) for r in learned.collect()}


def weights_of(buckets: np.ndarray, weights: dict[int, np.ndarray], order: int) -> np.ndarray:
    """Mixture weights of each bucket (buckets x estimates).

    A bucket without weights takes those of the nearest one whose contexts are no more frequent,
    going by the longest context first. Contexts never seen have no say.
    """
    if not weights:
        return np.repeat(np.eye(1, order + 1), len(buckets), axis=0)
    known = np.array(sorted(weights), dtype=np.int64)
    # Of each bucket, the levels of its contexts, longest context first.
    scale = _LEVELS ** np.arange(order - 1)
    own, others = (b[:, None] // scale % _LEVELS for b in (buckets, known))
    fits = (others[None] <= own[:, None]).all(axis=2)
    nearest = np.where(fits, others @ scale[::-1], -1).argmax(axis=1)
    mixes = np.stack([weights[int(b)] for b in known])[nearest]
    mixes[:, 2:] *= own[:, ::-1] > 0
    return mixes / mixes.sum(axis=1, keepdims=True)


def _cell(estimates: np.ndarray) -> np.ndarray:
    """Estimates on a grid of powers of two; zero has a cell of its own."""
    steps = np.round(-np.log2(np.maximum(estimates, 2.0 ** -_OCTAVES)) * _STEPS)
    return np.where(estimates > 0, steps, _OCTAVES * _STEPS + 1).astype(np.int64)


def _uncell(cells: np.ndarray) -> np.ndarray:
    return np.where(cells <= _OCTAVES * _STEPS, 2.0 ** (-cells / _STEPS), 0.0)


def _held_apart(group: np.ndarray, counts: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Count of each key in all training texts, and in the held-out ones.

    Only blocks of held-out texts are told the second; others get zeros, which take no room.
    """
    held = (blocks & _APART) != 0
    apart = np.bincount(group, weights=np.where(held, counts, 0))[group]
    return np.stack([np.bincount(group, weights=counts)[group], np.where(held, apart, 0)], axis=1)


def score_texts(docs: DataFrame, learns: Column, order: int = ORDER) -> DataFrame:
    """Score ``text`` of every row by a model of the rows where ``learns`` is true.

    Returns ``doc_id``, ``learns``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability under add-one
    unigrams) and ``score`` (that under the model). A null text is empty. Repeated rows count
    each. If nothing is learned from, every token has the uniform probability. If too few texts
    are learned from for any to be held out, all estimates weigh the same.
    """
    held = learns & (F.pmod(F.xxhash64(F.lit("held"), "doc_id"), F.lit(HELD_OUT)) == 0)
    blocks = ex.write_blocks(docs, learns, held)
    blocks = blocks.withColumn("block", F.col("block").bitwiseOR(
        F.when(F.col("apart"), F.lit(_APART)).otherwise(F.lit(0).cast("long"))))
    # A token takes about 6 bytes of text. It makes about one distinct key in its block for each
    # word of context.
    parts = ex.part_count(ex.text_bytes(blocks) * max(1, order - 1) // 6)

    def counted(block: ex.Block) -> pa.RecordBatch:
        tokens, bounds = token_hashes(block.pieces())
        keys, place, starts = number_keys(grams(tokens, bounds, order), len(block.texts))
        learned = np.repeat(block.flags, np.diff(bounds))
        counts = np.bincount(starts, weights=block.flags, minlength=len(keys))
        for own in place:
            counts += np.bincount(own, weights=learned, minlength=len(keys))
        return ex.send_keys(block.number, keys, counts, parts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.record_batches(batches):
            for row in range(batch.num_rows):
                yield counted(ex.Block.of(batch, row))
                ta.release_memory()

    totals = materialize(ex.add_up(blocks.mapInArrow(send, ex.KEYS), _held_apart), "gram-totals")

    n_words, n_train = (x or 0 for x in totals.agg(
        F.sum("odd_keys"), F.sum("odd_total")).first())

    cells = ["bucket", "n", *(f"e{i}" for i in range(order + 1))]
    apart = totals.where(F.col("block").bitwiseAND(F.lit(_APART)) != 0)
    gathered = (_with_totals(blocks.where("apart"), apart, _held_out_cells(order, n_train, n_words),
                             ", ".join(f"{c} long" for c in cells))
                .groupBy(*(c for c in cells if c != "n")).agg(F.sum("n").alias("n"))
                .select(cells))
    weights = gathered_weights(gathered)
    if not weights and n_train:
        weights = {0: np.full(order + 1, 1 / (order + 1))}
    return _with_totals(blocks, totals, _scores(order, n_train, n_words, weights), SCORES)


def _with_totals(blocks: DataFrame, totals: DataFrame,
                 function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    def apply(table: pa.Table, totals: pa.Table) -> pa.Table:
        found = function(table, totals)
        ta.release_memory()
        return found

    return (blocks.groupBy("block").cogroup(totals.groupBy("block"))
            .applyInArrow(apply, schema))


def _looked_up(table: pa.Table, totals: np.ndarray, order: int
               ) -> tuple[ex.Block, np.ndarray, np.ndarray]:
    """A block, its text bounds, and the totals of each token's n-grams and their contexts.

    ``totals`` has one for each key of the block. Each word is followed by a token, so a context is as frequent as the n-gram before.
    """
    block = ex.Block.of(table)
    tokens, bounds = token_hashes(block.pieces())
    _, place, starts = number_keys(grams(tokens, bounds, order), len(block.texts))
    counts = totals[place]
    contexts = np.roll(counts[:-1], 1, axis=1)
    contexts[:, bounds[:-1]] = totals[starts]
    return block, bounds, np.concatenate((counts, contexts))


def _held_out_cells(order: int, n_train: int, n_words: int
                    ) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Tokens of a held-out block by bucket and estimates, counted without held-out texts."""
    names = ["bucket", *(f"e{i}" for i in range(order + 1)), "n"]

    def gather(table: pa.Table, totals: pa.Table) -> pa.Table:
        every, apart = ex.answers(totals).astype(np.int64).T
        _, _, counts = _looked_up(table, every - apart, order)
        kept = n_train * (1 - 1 / HELD_OUT)
        bucket, estimates = _estimates(list(counts), kept, n_words)
        rows, times = np.unique(np.vstack((bucket, _cell(estimates))), axis=1, return_counts=True)
        found = dict(zip(names, [*rows, times]))
        return pa.table({c: pa.array(found[c].astype(np.int64))
                         for c in ["bucket", "n", *names[1:-1]]})

    return gather


def _scores(order: int, n_train: int, n_words: int, weights: dict[int, np.ndarray]
            ) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Rows of SCORES for a block."""
    def mixed(counts: np.ndarray) -> np.ndarray:
        # Weights were learned on the counts that remain without the held-out texts.
        bucket, estimates = _estimates(list(counts), n_train, n_words, 1 - 1 / HELD_OUT)
        buckets, own = np.unique(bucket, return_inverse=True)
        mix = weights_of(buckets, weights, order)[own]
        return np.log10((mix * estimates.T).sum(axis=1))

    def score(table: pa.Table, totals: pa.Table) -> pa.Table:
        block, bounds, counts = _looked_up(
            table, ex.answers(totals)[:, 0].astype(np.int64), order)
        logs = np.concatenate([mixed(counts[:, i:i + _MIXED])
                               for i in range(0, counts.shape[1], _MIXED)])
        text_of = np.repeat(np.arange(len(block.texts)), np.diff(bounds))

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_of, weights=values, minlength=len(block.texts))

        base = np.log10((counts[0] + 1) / (n_train + n_words + 1))
        return pa.table({
            "doc_id": block.id_array(), "learns": pa.array(block.flags.astype(bool)),
            "n_tokens": pa.array(np.diff(bounds)),
            "n_known": pa.array(per_text(counts[0] > 0).astype(np.int64)),
            "train_tokens": pa.array([n_train] * len(block.texts), pa.int64()),
            "base_score": pa.array(per_text(base)),
            "score": pa.array(per_text(logs))})

    return score


def documents_language_score(spark: SparkSession, location: str) -> DataFrame:
    """Score every document by a model of six sevenths of them, chosen by id."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    scored = score_texts(docs, fold(F.col("doc_id"), 7) != 2)
    return scored.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
