"""Related posts: for each post, the posts that share the largest part of its search words.

Nearly all posts share some common word, so comparing all posts that share one is out of
reach. Instead each post is listed under every word it has, next to posts that also have the
words that follow. The words of a post are put on a ring, in an order drawn from their hashes,
and each entry holds a word and the next three on the ring. Posts that share many words share
many such runs. All entries are sorted, and only neighbours under the same word are compared.
So a word in every post costs no more than any other, and the work grows with the index.

Meetings of posts far outnumber the index, so they travel as packed numbers. Each part of the
posts counts whom its posts met, picks partners, and sends its posts' words to the partners'
parts, once for all partners there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..operators import packed
from ..session import materialize
from .site import plan

# Rings per post, words in an entry, and neighbours compared on each side of an entry.
RINGS = 4
RUN_WORDS = 4
NEIGHBOURS = 5
# Partners of a post whose similarity is worked out, those met most often for their size first.
PARTNERS = 80

# Entries or pairs compared at once, and records that a part of the posts handles (about 100
# bytes each).
CHUNK_ENTRIES = 1 << 18
CHUNK_PAIRS = 1 << 20
PART_RECORDS = 1 << 22
LEAST_PARTS = 16

ENTRY = "run long, next long, post_id long, size int"
MET = ("post", "other", "total")
PICKED = ("other", "which", "post", "size", "names", "words")
SCORED = ("post", "other", "shared", "total")


def word_sets(search_index: DataFrame, ids: DataFrame) -> DataFrame:
    """(post_id, words): the distinct words of each post, as 64-bit hashes."""
    rows = search_index.where(F.col("type") == "node").select(
        F.col("sid").alias("post_id"), F.xxhash64("word").alias("word"))
    return (rows.join(ids.select(F.col("id").alias("post_id")), "post_id", "left_semi")
            .groupBy("post_id").agg(F.collect_set("word").alias("words")))


def _halves(high: Column, low: Column) -> Column:
    """One number that sorts by the upper halves of two (null first)."""
    high, low = (F.coalesce(c, F.lit(-1 << 63)) for c in (high, low))
    return high.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(F.shiftright(low, 32) + F.lit(1 << 31))


def _entries(sets: DataFrame) -> DataFrame:
    """One row per post, ring and word: the word and those after it on the ring.

    ``run`` holds the word's place on the ring, which tells word and ring, and the next word;
    ``next`` the two after these. Half a hash of each is enough to bring posts together.
    """
    ring = F.array_sort(F.transform("words", lambda w: F.struct(
        F.xxhash64(w, F.col("ring")).alias("at"), w.alias("word"))))
    closed = F.concat("sorted", F.slice("sorted", 1, RUN_WORDS - 1))
    runs = F.transform(F.sequence(F.lit(0), F.col("size") - 1), lambda i: F.struct(
        _halves(F.get("closed", i).at, F.get("closed", i + 1).word).alias("run"),
        _halves(F.get("closed", i + 2).word, F.get("closed", i + 3).word).alias("next")))
    return (sets.withColumn("ring", F.explode(F.array(*map(F.lit, range(RINGS)))))
            .select("post_id", F.size("words").alias("size"), ring.alias("sorted"))
            .select("post_id", "size", closed.alias("closed"))
            .select("post_id", "size", F.explode(runs).alias("run"))
            .select("run.*", "post_id", "size"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += batch.num_rows
        if held >= CHUNK_ENTRIES:
            yield pa.Table.from_batches(waiting)
            waiting, held = [], 0
    if held:
        yield pa.Table.from_batches(waiting)


def _neighbours(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Posts at most ``NEIGHBOURS`` sorted entries apart under the same word, told to both."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = [np.zeros(0, dtype=np.int64)] * 3
        for table in _chunks(batches):
            seen = len(last[0])
            run, post, size = (np.concatenate((old, table.column(c).to_numpy()))
                               for old, c in zip(last, ("run", "post_id", "size")))
            last = [c[-NEIGHBOURS:] for c in (run, post, size)]
            word = run >> 32
            pairs = []
            for step in range(1, NEIGHBOURS + 1):
                right = np.arange(max(seen, step), len(post))
                left = right - step
                same = (word[left] == word[right]) & (post[left] != post[right])
                pairs.append(np.stack((left[same], right[same])))
            left, right = np.concatenate(pairs, axis=1)
            own, other = np.concatenate((left, right)), np.concatenate((right, left))
            yield packed.deal("post", parts, post=post[own], other=post[other],
                              total=size[own] + size[other])

    return meet


def _first(n: int, post: np.ndarray, score: np.ndarray, other: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """Places and ranks of each post's ``n`` highest scores, ties by smaller ``other``."""
    order = np.lexsort((other, -score, post))
    post = post[order]
    rank = np.arange(len(post)) - np.searchsorted(post, post)
    return order[rank < n], rank[rank < n] + 1


def _distinct(post: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of one record of each pair, and how many records it has."""
    order = np.lexsort((other, post))
    post, other = post[order], other[order]
    new = np.ones(len(post), dtype=bool)
    new[1:] = (post[1:] != post[:-1]) | (other[1:] != other[:-1])
    starts = np.flatnonzero(new)
    return order[starts], np.diff(starts, append=len(post))


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places in runs of the given starts and sizes, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class _Sets:
    """Word sets of a part's posts, by ascending post."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("post_id").combine_chunks()
        lists = table.column("words")
        self.posts = table.column("post_id").to_numpy()
        self.sizes = lists.combine_chunks().value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words = lists.combine_chunks().flatten().to_numpy()


def _picks(parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The partners of a part's posts, with the posts' words, for the parts of the partners."""
    def pick(met: pa.Table, table: pa.Table) -> pa.Table:
        post, other, total = packed.received(met, *MET)
        pairs, times = _distinct(post, other)
        post, other, promise = post[pairs], other[pairs], times / total[pairs]
        kept, _ = _first(PARTNERS, post, promise, other)
        post, other = post[kept], other[kept]
        sets = _Sets(table)
        places = packed.by_part(other, parts)
        sent: dict[str, list[np.ndarray]] = {c: [] for c in PICKED}
        for at in places.values():
            own, which = np.unique(post[at], return_inverse=True)
            row = np.searchsorted(sets.posts, own)
            names, words = np.unique(sets.words[_runs(sets.starts[row], sets.sizes[row])],
                                     return_inverse=True)
            for c, values in zip(PICKED, (other[at], which, own, sets.sizes[row], names, words)):
                sent[c].append(values)
        return pa.Table.from_batches([packed.rows(list(places), sent)])

    return pick


def _similarities(parts: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Shared words of a part's posts and the posts that picked them; each post's best go on."""
    def compare(picked: pa.Table, table: pa.Table) -> pa.Table:
        sets = _Sets(table)
        known, words = np.unique(sets.words, return_inverse=True)
        held = np.sort(np.repeat(np.arange(len(sets.posts)), sets.sizes) * len(known) + words)
        found: list[np.ndarray] = []
        sent = [packed.deal("post", parts, **dict.fromkeys(SCORED, np.zeros(0, dtype=np.int64)))]

        def close() -> None:
            post, other, shared, total = np.concatenate(found, axis=1)
            found.clear()
            similarity = shared / (total - shared)
            one, two = _first(k, post, similarity, other)[0], _first(k, other, similarity, post)[0]
            both = np.concatenate((one, two))
            sent.append(packed.deal(
                "post", parts, post=np.concatenate((post[one], other[two])),
                other=np.concatenate((other[one], post[two])), shared=shared[both],
                total=total[both]))

        for row in range(picked.num_rows):
            other, which, post, size, names, words = packed.received(picked.slice(row, 1), *PICKED)
            # Words of the senders by their number here; -1: no post of this part has it.
            number = np.minimum(np.searchsorted(known, names), len(known) - 1)
            words = np.where(known[number] == names, number, -1)[words]
            own = np.searchsorted(sets.posts, other)
            pair = np.repeat(np.arange(len(other)), size[which])
            words = words[_runs((np.cumsum(size) - size)[which], size[which])]
            pair, words = pair[words >= 0], words[words >= 0]
            wanted = own[pair] * len(known) + words
            place = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
            shared = np.bincount(pair[held[place] == wanted], minlength=len(other))
            found.append(np.stack((post[which], other, shared, size[which] + sets.sizes[own])))
            if sum(f.shape[1] for f in found) >= CHUNK_PAIRS:
                close()
        if found:
            close()
        return pa.Table.from_batches(sent)

    return compare


def _best(k: int) -> Callable[[pa.Table], pa.Table]:
    def best(scored: pa.Table) -> pa.Table:
        post, other, shared, total = packed.received(scored, *SCORED)
        pairs, _ = _distinct(post, other)
        post, other = post[pairs], other[pairs]
        similarity = shared[pairs] / (total - shared)[pairs]
        kept, rank = _first(k, post, similarity, other)
        return pa.table({"post_id": post[kept], "rank": rank.astype(np.int32),
                         "related_id": other[kept], "similarity": similarity[kept]})

    return best


def _part_count(records: int) -> int:
    return max(LEAST_PARTS, -(-records // PART_RECORDS))


def _placed(sets: DataFrame, parts: int) -> DataFrame:
    """Word sets with the part that looks after each post."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = packed.part_of(batch.column("post_id").to_numpy(), parts)
            yield batch.append_column("part", pa.array(part))

    return (sets.select("post_id", "words")
            .mapInArrow(place, "post_id long, words array<long>, part long"))


def related(sets: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` related posts of every post in ``sets``, by exact similarity.

    Close posts may be missed, but no similarity is estimated: each is the number of shared
    words divided by the number of words in either. Ties go to the smaller id.
    """
    n_posts, n_words = sets.agg(F.count("*"), F.sum(F.size("words"))).first()
    n_words = n_words or 0
    meeting = _part_count(n_words * RINGS * 2 * NEIGHBOURS)
    # Fewer parts compare, so that a post's words travel to fewer. Eight words count as a record.
    comparing = _part_count(max(n_posts, n_words // 8) * PARTNERS)
    order = ["run", "next", "post_id"]
    met = (_entries(sets).repartitionByRange(*order).sortWithinPartitions(*order)
           .mapInArrow(_neighbours(meeting), packed.schema(*MET)))
    picked = (met.groupBy("part").cogroup(_placed(sets, meeting).groupBy("part"))
              .applyInArrow(_picks(comparing), packed.schema(*PICKED)))
    scored = (picked.groupBy("part").cogroup(_placed(sets, comparing).groupBy("part"))
              .applyInArrow(_similarities(comparing, k), packed.schema(*SCORED)))
    return scored.groupBy("part").applyInArrow(
        _best(k), "post_id long, rank int, related_id long, similarity double")


def related_posts_approx(spark: SparkSession, location: str) -> DataFrame:
    """Up to five posts per post that share a large part of its search words."""
    site = plan(spark, location)
    return related(materialize(word_sets(site.src.search_index, site.post_ids), "post-words"))
