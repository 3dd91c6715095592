"""Mix documents from overlapping sources towards target amounts of words.

Documents are grouped by the set of sources they belong to. Each group can give its words
to any of its sources, and give them again at a rising cost. A minimum-cost flow over these
groups says how much each one gives. Documents are then chosen in a seeded order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# The flow runs over groups of documents on the driver. More groups than this are an error.
MAX_GROUPS = 100_000
# Cells of the seeded order that are summed up before the exact cut is looked for in one.
_CELL_BITS = 16


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float,
              repeats: int) -> list[float]:
    """Split ``total`` by weight, none above ``repeats`` times its size.

    What a full source cannot take is split again among the others.
    """
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    while open_:
        share = max(total, 0.0) / sum(weights[i] for i in open_)
        full = [i for i in open_ if share * weights[i] > repeats * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = share * weights[i]
            break
        for i in full:
            targets[i] = float(repeats * sizes[i])
            total -= targets[i]
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def route_words(groups: Sequence[tuple[frozenset[int], int]], quotas: Sequence[int],
                repeats: int) -> list[int]:
    """Words each group gives, so that quotas fill with as little repetition as possible.

    ``groups`` has the sources and words of each group. Every use of a group's words costs
    more than the one before, whatever the group. The cheapest flow therefore first routes
    all it can with one use of everything, then adds a second use, and so on.
    """
    members: list[list[int]] = [[] for _ in quotas]
    for group, (sources, _) in enumerate(groups):
        for source in sources:
            members[source].append(group)
    sent: list[dict[int, int]] = [{} for _ in groups]
    spare = [0] * len(groups)
    missing = list(quotas)
    for _ in range(repeats):
        for group, (_, words) in enumerate(groups):
            spare[group] += words
        for target in range(len(quotas)):
            while missing[target] > 0 and _augment(target, groups, members, sent, spare, missing):
                pass
    return [sum(x.values()) for x in sent]


def _augment(target: int, groups, members, sent, spare: list[int], missing: list[int]) -> bool:
    """Send more words to one source, moving others between sources where that frees some."""
    came: dict[int, tuple[int, int] | None] = {target: None}
    queue = deque([target])
    while queue:
        source = queue.popleft()
        for group in members[source]:
            if spare[group] > 0:
                path, amount, at = [(group, source)], min(spare[group], missing[target]), source
                while came[at]:
                    via, nxt = came[at]
                    amount = min(amount, sent[via][at])
                    path.append((via, at, nxt))
                    at = nxt
                spare[group] -= amount
                missing[target] -= amount
                sent[group][source] = sent[group].get(source, 0) + amount
                for via, old, new in path[1:]:
                    sent[via][old] -= amount
                    sent[via][new] = sent[via].get(new, 0) + amount
                return True
            for other, amount in sent[group].items():
                if amount > 0 and other not in came:
                    came[other] = (group, source)
                    queue.append(other)
    return False


def _order(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("_id"))


def mix_sources(docs: DataFrame, sources: Column, weights: Sequence[float], share: float,
                repeats: int = 2, seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` with its part in the mix.

    ``sources`` is an array of the sources a document belongs to; a null in it is a source
    that sorts last, and a null or empty array means the same source. Sources in code point
    order take ``weights`` in turn, over and over. Together they aim at ``share`` times the
    words of all documents, each at no more than ``repeats`` times its own words.

    Adds ``_size`` (words of the text), ``_sources``, ``_source_sizes`` and ``_targets``
    (arrays in the order of the document's sources) and ``_copies`` (times the document is
    taken, 0 to ``repeats``). Columns that already have one of these names are replaced. Rows
    with one id share their place in the order, so repeated rows are taken alike. An empty
    table gives an empty result.
    """
    keys = F.array_sort(F.array_distinct(F.transform(
        F.when(F.size(sources) > 0, sources).otherwise(F.array(F.lit(None).cast("string"))),
        lambda s: F.coalesce(F.concat(F.lit("s"), s), F.lit("t")))))
    sized = docs.select(F.col(id_col).cast("string").alias("_id"), keys.alias("_sources"),
                        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0))
                        .cast("long").alias("_size"))
    sized = materialize(sized.select("_sources", "_size", _order(seed).alias("_at")), "mix-sizes")

    groups = (sized.groupBy("_sources").agg(F.sum("_size").alias("words"))
              .limit(MAX_GROUPS + 1).collect())
    if len(groups) > MAX_GROUPS:
        raise ValueError(f"more than {MAX_GROUPS} different sets of sources")
    names = sorted({s for g in groups for s in g["_sources"]}, key=lambda s: s.encode())
    number = {name: i for i, name in enumerate(names)}
    held = [(frozenset(number[s] for s in g["_sources"]), g["words"]) for g in groups]
    sizes = [0] * len(names)
    for members, words in held:
        for i in members:
            sizes[i] += words
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(names))],
                        share * sum(words for _, words in held), repeats)
    given = route_words(held, [round(t) for t in targets], repeats)

    plan = docs.sparkSession.createDataFrame(
        [(g["_sources"], [sizes[number[s]] for s in g["_sources"]],
          [targets[number[s]] for s in g["_sources"]],
          *(divmod(words, g["words"]) if g["words"] else (0, 0)))
         for g, words in zip(groups, given)],
        "_sources array<string>, _source_sizes array<long>, _targets array<double>, "
        "_whole long, _rest long")
    plan = materialize(_with_cut(sized, plan), "mix-plan")

    at = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    cell = F.shiftrightunsigned("_at", 64 - _CELL_BITS)
    extra = (cell < F.col("_cell")) | ((cell == F.col("_cell")) & (F.col("_at") <= F.col("_cut")))
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    added = ("_size", "_sources", "_source_sizes", "_targets", "_copies")
    # In a struct, the columns of docs can't be taken for those of the plan.
    row = F.struct(*(docs[c] for c in docs.columns if c not in added))
    return (docs.select(row.alias("_row"), keys.alias("_sources"), size.alias("_size"),
                        at.alias("_at"))
            .join(F.broadcast(plan), "_sources")
            .select("_row.*", "_size", "_sources", "_source_sizes", "_targets",
                    F.least(F.col("_whole") + F.when(extra, 1).otherwise(0), F.lit(repeats))
                    .alias("_copies")))


def _with_cut(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Where in the seeded order each group's last, partial use ends.

    The order is cut into cells. Sums over cells find the one that holds the end, and only
    that cell's documents are put in order. The last document is taken if at least half of it
    fits.
    """
    cell = F.shiftrightunsigned("_at", 64 - _CELL_BITS)
    rest = F.broadcast(plan.select("_sources", "_rest"))
    cells = sized.groupBy("_sources", cell.alias("_cell")).agg(F.sum("_size").alias("_words"))
    running = Window.partitionBy("_sources").orderBy("_cell")
    ends = (cells.withColumn("_upto", F.sum("_words").over(running)).join(rest, "_sources")
            .where((F.col("_upto") > F.col("_rest"))
                   & (F.col("_upto") - F.col("_words") <= F.col("_rest")))
            .select("_sources", "_cell", (F.col("_rest") - F.col("_upto") + F.col("_words"))
                    .alias("_left")))
    within = (sized.withColumn("_cell", cell).join(F.broadcast(ends), ["_sources", "_cell"])
              .groupBy("_sources", "_cell", "_at", "_left").agg(F.sum("_size").alias("_words"))
              .withColumn("_upto", F.sum("_words").over(
                  Window.partitionBy("_sources").orderBy("_at")))
              .groupBy("_sources", "_cell")
              .agg(F.max(F.when(F.col("_upto") - F.col("_words") / 2 <= F.col("_left"),
                                F.col("_at"))).alias("_cut")))
    return plan.join(within, "_sources", "left").select(
        *plan.columns, F.coalesce("_cell", F.lit(0)).alias("_cell"),
        F.coalesce("_cut", F.lit(-(1 << 63))).alias("_cut"))


# Shares of neighbouring sources in the documents mix, and its size against all words.
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5


def documents_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text", "source")
    mixed = mix_sources(docs, F.array("source"), MIX_WEIGHTS, MIX_SHARE)
    return mixed.select("doc_id", F.col("_size").alias("size"),
                        F.col("_source_sizes")[0].alias("source_size"),
                        F.col("_targets")[0].alias("target"),
                        (F.col("_size") * F.col("_copies")).alias("taken"))
