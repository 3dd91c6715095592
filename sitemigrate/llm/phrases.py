"""Phrases that occur far more often than chance, counted by word indexes over shards of text.

A shard of text becomes word numbers, sorted by what follows them, with the word before each
(its Burrows-Wheeler transform). The rows that begin with a phrase are one interval. Extending
all phrases to the left by every word that precedes them gives the intervals of the phrases one
word longer, and with them each phrase's count and its two parents, the phrases without its
first and without its last word.

Shards exchange counts in three passes. The first two add up short hashes of phrases over all
shards and tell each shard which of its phrases may be frequent; longer phrases take part only
if all word pairs in them may be. A collision can only let a rare phrase through. The third
pass counts the remaining phrases as text, so all counts are exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..session import materialize
from . import exchange as ex, textarrays as ta

# Words in a shard, words of context that it repeats, text cut at once, and keys added up at once.
SHARD_WORDS = 1 << 20
LONGEST = 4
SLICE_BYTES = 1 << 19
PART_KEYS = 1 << 21
HASH_BITS = 40

PIECE_END = np.zeros(256, dtype=bool)
PIECE_END[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
SPACE = PIECE_END.copy()
SPACE[[0x20, 0x09]] = True
CUT = re.compile(rb"[ \t.,;:!?\n-\r]")

SHARDS = ("shard long, words long, context int, symbols binary, vocabulary binary, "
          "lang_of binary, langs array<string>, lang_words array<long>")
KEYS = "part long, shard long, keys binary, counts binary"
MARKS = "shard long, part long, marks binary"
PHRASES = "lang string, phrase string, n long"


@cache
def hash_text(text: str) -> int:
    data = np.frombuffer(text.encode(), np.uint8)
    return int(ta.RollingHash(data).spans(np.array([0]), np.array([len(data)]))[0])


def stable_order(values: np.ndarray) -> np.ndarray:
    """Places of whole numbers from 0 in ascending order, equal ones as they stand.

    Sorting each number together with its place is several times as fast as a stable argsort.
    """
    bits = len(values).bit_length()
    if not len(values) or int(values.max()) >> (63 - bits):
        return np.argsort(values, kind="stable")
    both = (values.astype(np.int64) << bits) | np.arange(len(values))
    both.sort()
    return both & ((1 << bits) - 1)


class ShardWriter:
    """Collects words and packs them into shards that together count every phrase once."""

    def __init__(self, number: int, shard_words: int):
        self.number, self.shard_words = number, shard_words
        self._begin(np.zeros(0, dtype=np.uint64), {})

    def _begin(self, context: np.ndarray, found: dict[int, tuple[bytes, str]]) -> None:
        self.runs, self.context, self.found = [context], len(context), found
        self.held = 0
        self.counts: dict[str, int] = {}

    def write(self, texts: list[bytes], langs: list[str]) -> Iterator[pa.RecordBatch]:
        """Add some texts, a long one in parts that are cut between words."""
        if len(texts) > 1 or len(texts[0]) <= SLICE_BYTES:
            self._add(texts, langs)
        else:
            at = 0
            while at < len(texts[0]):
                cut = CUT.search(texts[0], at + SLICE_BYTES)
                end = cut.start() if cut else len(texts[0])
                self._add([texts[0][at:end]], langs, goes_on=cut is not None)
                at = end
                if self.held >= self.shard_words:
                    yield self.close()
        if self.held >= self.shard_words:
            yield self.close()

    def _add(self, texts: list[bytes], langs: list[str], goes_on: bool = False) -> None:
        data, offsets = ta.joined([t.lower() for t in texts])
        starts, ends = ta.word_spans(data, SPACE)
        text_of = np.searchsorted(offsets, starts, side="right") - 1
        salts = np.array([hash_text(lang) for lang in langs], dtype=np.uint64)
        # Odd, so that no word is 0, which stands wherever a piece ends.
        words = ta.join_hashes(salts[text_of], ta.RollingHash(data).spans(starts, ends))
        words |= np.uint64(1)
        for lang, n in zip(langs, np.bincount(text_of, minlength=len(texts)).tolist()):
            self.counts[lang] = self.counts.get(lang, 0) + n
        order = np.argsort(words)
        some = order[np.diff(words[order], prepend=np.uint64(0)) != 0]
        for word, i in zip(words[some].tolist(), some.tolist()):
            if word not in self.found:
                self.found[word] = (data[starts[i]:ends[i]].tobytes(), langs[text_of[i]])
        ended = np.concatenate(([0], np.cumsum(PIECE_END[data])))
        pieces = np.concatenate(([0], ended[starts]))
        self.runs.append(np.insert(words, np.flatnonzero(np.diff(pieces)), np.uint64(0)))
        if not goes_on or ended[-1] > pieces[-1]:
            self.runs.append(np.zeros(1, dtype=np.uint64))
        self.held += len(words)

    def close(self) -> pa.RecordBatch:
        """The shard so far. The next begins with the last words of an unfinished piece."""
        self.number += 1
        words = np.concatenate(self.runs)
        distinct, symbols = np.unique(np.append(words, np.uint64(0)), return_inverse=True)
        known = [self.found[h] for h in distinct[1:].tolist()]
        langs = sorted({lang for _, lang in known} | set(self.counts))
        place = {lang: i for i, lang in enumerate(langs)}
        packed = [pack(np.asarray(x)) for x in (
            symbols[:-1].astype("<u4"), np.frombuffer(b" ".join(w for w, _ in known), np.uint8),
            np.array([place[lang] for _, lang in known], dtype="<u4"))]
        row = pa.RecordBatch.from_arrays(
            [pa.array([self.number]), pa.array([self.held]), pa.array([self.context], pa.int32()),
             *(pa.array([p], pa.binary()) for p in packed), pa.array([langs], pa.list_(pa.string())),
             pa.array([[self.counts.get(lang, 0) for lang in langs]], pa.list_(pa.int64()))],
            names=["shard", "words", "context", "symbols", "vocabulary", "lang_of", "langs",
                   "lang_words"])
        tail = words[-(LONGEST - 1):]
        tail = tail[np.flatnonzero(np.append(0, tail) == 0)[-1]:]
        self._begin(tail, {word: self.found[word] for word in tail.tolist()})
        return row


def pack(values: np.ndarray) -> bytes:
    """An array's bytes, plane by plane, compressed."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, dtype: str) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(dtype)[:, 0]


def write_shards(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Pack ``lang`` and ``text`` of every row into a written table of SHARDS."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = ShardWriter(TaskContext.get().partitionId() << 32, shard_words)
        for batch in ta.record_batches(batches):
            langs = batch.column("lang").to_pylist()
            for first, texts in ta.chunked(batch.column("text")):
                yield from shard.write(texts, langs[first:first + len(texts)])
        if shard.held:
            yield shard.close()

    rows = docs.select(F.col("lang").cast("string").alias("lang"),
                       F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    return materialize(rows.mapInArrow(write, SHARDS), "phrase-shards")


class PhraseIndex:
    """Intervals of all phrases of up to four words of a shard, level by level.

    ``groups[k]`` numbers the phrase of ``k + 1`` words at the start of every index row.
    """

    def __init__(self, symbols: np.ndarray, context: int):
        text = np.concatenate((symbols, [0])).astype(np.int64)
        size = int(text.max()) + 1
        # Rows in the order of the next four words, by two rounds of doubling.
        pairs = text * size + np.roll(text, -1)
        by_pair = stable_order(pairs)
        rank = np.empty(len(text), dtype=np.int64)
        rank[by_pair] = np.cumsum(np.diff(pairs[by_pair], prepend=-1) != 0) - 1
        self.order = stable_order(rank * (int(rank.max()) + 1) + np.roll(rank, -2))
        self.context = context
        before = text[self.order - 1]
        # The row of the suffix without its first word, for each row.
        self.next = stable_order(before)
        first = text[self.order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = first[1:] != first[:-1]
        self.starts = [np.flatnonzero(new)]
        self.groups = [np.cumsum(new) - 1]
        self.first = first
        self.real = [first[self.starts[0]] > 0]

    def extend(self) -> None:
        """Put every preceding word before the phrases of the last level."""
        rest = self.groups[-1][self.next]
        new = np.ones(len(rest), dtype=bool)
        new[1:] = (rest[1:] != rest[:-1]) | (self.first[1:] != self.first[:-1])
        starts = np.flatnonzero(new)
        self.starts.append(starts)
        self.groups.append(np.cumsum(new) - 1)
        self.real.append((self.first[starts] > 0) & self.real[-1][rest[starts]])

    def parents(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """For every phrase: that without its last word, and that without its first."""
        at = self.starts[level]
        return self.groups[level - 1][at], self.groups[level - 1][self.next[at]]

    def counts(self, level: int) -> np.ndarray:
        """Occurrences of every phrase that end after the context."""
        sizes = np.diff(np.append(self.starts[level], len(self.order)))
        if self.context > level:
            told = self.order < self.context - level
            sizes = sizes - np.bincount(self.groups[level][told], minlength=len(sizes))
        return sizes


class Shard:
    """A shard's phrases, their hashes, and which of them may be frequent in all shards."""

    def __init__(self, row: dict[str, pa.Scalar], marks: list[np.ndarray]):
        self.words = unpack(row["vocabulary"].as_py(), "u1").tobytes()
        self.langs = row["langs"].as_py()
        self.lang_of = unpack(row["lang_of"].as_py(), "<u4")
        data = np.frombuffer(self.words, np.uint8)
        self.word_starts, self.word_ends = ta.word_spans(data, SPACE)
        salts = np.array([hash_text(lang) for lang in self.langs], dtype=np.uint64)
        own = ta.join_hashes(salts[self.lang_of],
                             ta.RollingHash(data).spans(self.word_starts, self.word_ends))
        self.index = index = PhraseIndex(unpack(row["symbols"].as_py(), "<u4"),
                                         row["context"].as_py())
        symbol = index.first[index.starts[0]]
        self.hashes = [np.append(own, np.uint64(0))[symbol - 1]]
        self.alive = [index.real[0] & (index.counts(0) > 0)]
        for levels, found in zip(((0, 1), (2, 3)), marks):
            self.extend_to(levels[1] + 1)
            self._mark(levels, found)
        self.extend_to(LONGEST if marks else 2)

    def extend_to(self, words: int) -> Shard:
        """Find the phrases of up to so many words whose parents are live."""
        index = self.index
        for level in range(len(index.starts), words):
            index.extend()
            left, right = index.parents(level)
            word = index.groups[0][index.starts[level]]
            self.hashes.append(ta.join_hashes(self.hashes[0][word], self.hashes[level - 1][right]))
            live = index.real[level] & (index.counts(level) > 0)
            # Within its context a shard has phrases that it doesn't count.
            told = index.counts(level - 1) == 0
            self.alive.append(live & (self.alive[level - 1] | told)[left]
                              & (self.alive[level - 1] | told)[right])
        return self

    def keys(self, levels: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Short hashes of the live phrases of two levels, ascending, their counts and order."""
        keys, counts = (np.concatenate(x) for x in zip(*(
            (self.hashes[k][self.alive[k]] >> np.uint64(64 - HASH_BITS),
             self.index.counts(k)[self.alive[k]]) for k in levels)))
        order = stable_order(keys)
        return keys[order], counts[order], order

    def _mark(self, levels: tuple[int, int], marks: np.ndarray) -> None:
        order = self.keys(levels)[2]
        frequent = np.empty(len(order), dtype=bool)
        frequent[order] = marks[:len(order)]
        at = 0
        for k in levels:
            own = np.flatnonzero(self.alive[k])
            self.alive[k][own] = frequent[at:at + len(own)]
            at += len(own)

    def phrases(self) -> Iterator[pa.RecordBatch]:
        """The live phrases as text, with their counts in this shard."""
        index = self.index
        spans = list(zip(self.word_starts.tolist(), self.word_ends.tolist()))
        text = [self.words[a:b].decode() for a, b in spans]
        lang_of = np.append(self.lang_of, 0)
        for level, alive in enumerate(self.alive):
            rows = index.starts[level][alive]
            langs = pa.array(lang_of[index.first[rows] - 1], pa.int32())
            parts = []
            for _ in range(level + 1):
                parts.append([text[s] for s in (index.first[rows] - 1).tolist()])
                rows = index.next[rows]
            yield pa.RecordBatch.from_arrays(
                [pa.DictionaryArray.from_arrays(langs, pa.array(self.langs, pa.string()))
                 .cast(pa.string()), pa.array(map(" ".join, zip(*parts)), pa.string()),
                 pa.array(index.counts(level)[alive])], names=["lang", "phrase", "n"])


def _read_marks(column: pa.Scalar) -> np.ndarray:
    """Marks of a shard's keys, in the order of the keys."""
    found = sorted((m["part"], m["marks"]) for m in column.as_py() or ())
    return np.concatenate([np.unpackbits(np.frombuffer(m[8:], np.uint8),
                                         count=int.from_bytes(m[:8], "little"))
                           for _, m in found] or [np.zeros(0, np.uint8)]).astype(bool)


def _marked(shards: DataFrame, marks: list[DataFrame]) -> DataFrame:
    for i, df in enumerate(marks):
        own = df.groupBy("shard").agg(F.collect_list(F.struct("part", "marks")).alias(f"marks{i}"))
        shards = shards.join(own, "shard", "left")
    return shards


def _shards_of(batches: Iterator[pa.RecordBatch], passes: int) -> Iterator[tuple[int, Shard]]:
    for batch in ta.record_batches(batches):
        for i in range(batch.num_rows):
            row = {c: batch.column(c)[i] for c in batch.schema.names}
            yield row["shard"].as_py(), Shard(row, [_read_marks(row[f"marks{p}"])
                                                    for p in range(passes)])
            ta.release_memory()


def _frequent(shards: DataFrame, marks: list[DataFrame], levels: tuple[int, int], least: int,
              parts: int) -> DataFrame:
    """Marks for every shard's phrases of two lengths: whether all shards hold enough of them."""
    passes = len(marks)
    width = (1 << HASH_BITS) // parts + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, shard in _shards_of(batches, passes):
            keys, counts, _ = shard.keys(levels)
            cuts = np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) * np.uint64(width))
            full = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(full), pa.array([name] * len(full), pa.int64()),
                 pa.array([ex.squeeze(keys[cuts[p]:cuts[p + 1]]) for p in full], pa.binary()),
                 pa.array([counts[cuts[p]:cuts[p + 1]].astype("<u4").tobytes() for p in full],
                          pa.binary())], names=["part", "shard", "keys", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        ta.release_memory()
        every = [ex.unsqueeze(k.as_py()) for k in table.column("keys")]
        counts = np.concatenate([np.frombuffer(c.as_py(), "<u4") for c in table.column("counts")])
        place = ex.places(np.concatenate(every))[1]
        enough = np.bincount(place, weights=counts)[place] >= least
        ends = np.cumsum([len(k) for k in every])
        marks = [len(k).to_bytes(8, "little") + np.packbits(enough[e - len(k):e]).tobytes()
                 for k, e in zip(every, ends)]
        return pa.table({"shard": table.column("shard"), "part": table.column("part"),
                         "marks": pa.array(marks, pa.binary())})

    sent = _marked(shards, marks).mapInArrow(send, KEYS)
    return materialize(sent.groupBy("part").applyInArrow(add_up, MARKS), "phrase-marks")


def count_phrases(docs: DataFrame, least: int, shard_words: int = SHARD_WORDS
                  ) -> tuple[DataFrame, DataFrame]:
    """Exact counts of the phrases of one to four words with at least ``least`` occurrences.

    Returns (``lang``, ``phrase``, ``n``) and, for all words of each language, (``lang``, ``n``).
    """
    shards = write_shards(docs, shard_words)
    words = shards.agg(F.sum("words")).first()[0] or 0
    parts = max(1, -(-words // PART_KEYS))
    pairs = _frequent(shards, [], (0, 1), least, parts)
    longer = _frequent(shards, [pairs], (2, 3), least, parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in _shards_of(batches, 2):
            yield from shard.phrases()

    counts = (_marked(shards, [pairs, longer]).mapInArrow(count, PHRASES)
              .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    totals = (shards.select(F.explode(F.arrays_zip("langs", "lang_words")).alias("_l"))
              .groupBy(F.col("_l.langs").alias("lang")).agg(F.sum("_l.lang_words").alias("n")))
    return materialize(counts, "phrase-counts"), totals


def collocations(docs: DataFrame, least: int = 30, keep: int = 2000, inside: int = 80,
                 scale: int = 2_000_000, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``keep`` best phrases of two to four words of every language.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty). A to Z are lower-cased, and
    punctuation and line ends part a text into pieces that no phrase crosses. A phrase occurring
    ``a`` times, cut into parts that occur ``l`` and ``r`` times, scores floor(scale * a / (l + r)),
    by the cut with the lowest score (then the earliest). A phrase is dropped if a longer one
    that contains it has at least ``inside`` percent of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language)
    and ``score``; ties go to the more frequent phrase, then to the first by its bytes. Repeated
    rows count each time. Empty texts and tables add nothing.
    """
    named = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts, totals = count_phrases(named, least, shard_words)
    size = F.size(F.split("phrase", " "))
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), size.alias("size"))

    def part(name: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))

    words = F.split("phrase", " ")
    cuts = (phrases.where("size > 1")
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("l_part", F.array_join(F.slice(words, 1, F.col("k")), " "))
            .withColumn("r_part", F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " "))
            .join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]))
    # Decimals, as the product may pass 64 bits.
    score = F.expr(f"(CAST(a AS DECIMAL(20,0)) * {scale}) DIV (CAST(l AS DECIMAL(20,0)) + r)")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))
              .select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1),
        lambda i: F.array_join(F.slice(words, i, n), " "))))
    around = (phrases.where("size > 2").select("lang", "a", F.explode(spans).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.col("_longer").isNull() | (100 * F.col("_longer") < inside * F.col("a"))))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = kept.withColumn("_n", F.row_number().over(some)).where(F.col("_n") <= keep)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return (best.withColumn("rank", rank).where(F.col("rank") <= keep).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def documents_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{location}/documents.parquet"))
