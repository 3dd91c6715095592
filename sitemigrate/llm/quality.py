"""Quality rules whose limits follow the data: quantile sketches per language and source.

Fixed limits suit one kind of text. Here each text gets a few measures of junk, every
(language, source) group sketches the distribution of each measure, and a document is
rejected where it lies far outside what its own group holds. Sketches merge, so groups too
small to judge by themselves take the limits of their whole language, and languages too
small take those of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import materialize
from . import textarrays as ta

# Characters that prose rarely holds.
SYMBOLS = "#*$%&|<>"
# Measures that must stay under a limit, each a share between 0 and 1 or a mean.
MEASURES = ("symbol_share", "dup_line_share", "repeat_share", "echo_share", "word_length")
WINDOW_WORDS = 5

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True
_LINE_BREAK = np.zeros(256, dtype=bool)
_LINE_BREAK[0x0A] = True


def _totals(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of set flags between consecutive bounds."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])


def _repeats(text_of: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once in its own text."""
    keys = ta.join_hashes(ta.mix(text_of.astype(np.uint64)), hashes)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def measure_texts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Counts per text: words, their characters, symbols, repeated lines and words.

    Echo words equal the word just before them.
    """
    words = ta.Words(texts, lower=False)
    data, offsets, text_of = words.data, words.offsets, words.text_of
    bounds = np.minimum(offsets, len(data))
    in_word = ~ta.SPACE[data]
    starts, ends = ta.word_spans(data, _LINE_BREAK)
    filled = np.concatenate(([0], np.cumsum(in_word)))
    with_word = filled[ends] > filled[starts]
    starts, ends = starts[with_word], ends[with_word]
    line_text = np.searchsorted(offsets, starts, side="right") - 1
    lines = ta.RollingHash(data).spans(starts, ends)
    _, line_bounds = ta.distinct_per_text(line_text, lines, len(texts))

    repeated = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    n = len(words.hashes) - WINDOW_WORDS + 1
    if n > 0:
        whole = np.flatnonzero(text_of[:n] == text_of[WINDOW_WORDS - 1:])
        windows = ta.join_hashes(*(words.hashes[i:i + n] for i in range(WINDOW_WORDS)))[whole]
        again = whole[_repeats(text_of[whole], windows)]
        np.add.at(repeated, again, 1)
        np.add.at(repeated, again + WINDOW_WORDS, -1)
    echo = np.zeros(len(words.hashes), dtype=bool)
    echo[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text_of[1:] == text_of[:-1])
    return {
        "n_echo_words": _totals(echo, words.bounds),
        "n_words": words.counts,
        "word_chars": _totals(in_word & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": _totals(_IS_SYMBOL[data], bounds),
        "n_dup_lines": np.bincount(line_text, minlength=len(texts)) - np.diff(line_bounds),
        "n_lines": np.bincount(line_text, minlength=len(texts)),
        "n_repeat_words": _totals(np.cumsum(repeated)[:-1] > 0, words.bounds),
    }


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_echo_words")


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of COUNTS for each text (null: none)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.record_batches(batches):
            for first, texts in ta.chunked(batch.column("text")):
                own = batch.slice(first, len(texts))
                found = measure_texts(texts)
                yield pa.RecordBatch.from_arrays(
                    [own.column(c) for c in ("doc_id", "lang", "source")]
                    + [pa.array(found[c].astype(np.int64)) for c in COUNTS],
                    names=["doc_id", "lang", "source", *COUNTS])

    return (docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"),
                        F.col("source").cast("string"), F.col("text").cast("string"))
            .mapInArrow(count, "doc_id long, lang string, source string, "
                        + ", ".join(f"{c} long" for c in COUNTS)))


def _measures() -> dict[str, Column]:
    def share(top: str, bottom: str) -> Column:
        return F.coalesce(F.try_divide(F.col(top), F.col(bottom)), F.lit(0.0))

    return {"symbol_share": share("n_symbols", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
            "echo_share": share("n_echo_words", "n_words"),
            "word_length": share("word_chars", "n_words")}


def group_limits(counts: DataFrame, quantile: float, reach: float, least: int) -> DataFrame:
    """Upper limit of each measure for each (lang, source) group.

    The limit lies ``reach`` times as far above the median as the ``quantile`` does. A group
    with fewer than ``least`` documents takes its language's limits, and a language with
    fewer than that takes the corpus's, from merged sketches. Null languages and sources are
    groups like any other.
    """
    measured = counts.where("n_words > 0").select(
        "lang", "source", *(m.alias(n) for n, m in _measures().items()))
    sketches = materialize(measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)),
        "quality-sketches")

    def merged(*keys: str, prefix: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("n").alias(f"{prefix}_n"),
            *(F.kll_merge_agg_double(m).alias(f"{prefix}_{m}") for m in MEASURES))

    by_lang = merged("lang", prefix="lang").withColumnRenamed("lang", "_lang")
    both = (sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))
            .join(merged(prefix="all"), F.lit(True)))

    def limit(name: str) -> Column:
        sketch = (F.when(F.col("n") >= least, F.col(name))
                  .when(F.col("lang_n") >= least, F.col(f"lang_{name}"))
                  .otherwise(F.col(f"all_{name}")))
        middle = F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))
        upper = F.kll_sketch_get_quantile_double(sketch, F.lit(quantile))
        return (middle + reach * (upper - middle)).alias(f"max_{name}")

    return both.select("lang", "source", *(limit(m) for m in MEASURES))


def filter_by_quality(docs: DataFrame, quantile: float = 0.75, reach: float = 6.0,
                      least: int = 100, floors: dict[str, float] | None = None) -> DataFrame:
    """Counts and the verdict ``within_limits`` for each document.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored.
    A text without words is outside the limits. Repeated rows are judged each by itself. No
    limit is set below its floor, so groups of uniform clean text reject nothing over small
    differences. An empty table gives an empty result.
    """
    floors = {"symbol_share": 0.02, "dup_line_share": 0.4, "repeat_share": 0.2,
              "echo_share": 0.1, "word_length": 12.0} | (floors or {})
    counts = materialize(text_counts(docs), "quality-counts")
    limits = group_limits(counts, quantile, reach, least)
    limits = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                           *(f"max_{m}" for m in MEASURES))
    within = F.lit(True)
    for name, value in _measures().items():
        within = within & (value <= F.greatest(F.col(f"max_{name}"), F.lit(floors[name])))
    return (counts.join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                        & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(*counts.columns, *(f"max_{m}" for m in MEASURES),
                    ((F.col("n_words") > 0) & F.coalesce(within, F.lit(False)))
                    .alias("within_limits")))


def documents_by_quality(spark: SparkSession, location: str) -> DataFrame:
    """Every document's counts, whether it fails the fixed rules, and whether it is kept."""
    judged = filter_by_quality(spark.read.parquet(f"{location}/documents.parquet"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("within_limits")).alias("kept"))
