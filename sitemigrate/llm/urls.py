"""URL filter: explicit rules first, then path templates learned from what the rules decide.

Pages are judged by the longest rule that fits. Every other page is judged by its place in
a tree of path templates: within a host, path segments that vary become wildcards, branches
that behave like their siblings are merged, and a template is rejected when the smoothed
share of blocked pages among those that rules decided is high. All of it is DataFrame
expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """Verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL, both empty when it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), _UPPER, _UPPER.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, or nulls."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (((host == rule.host) | F.endswith(host, F.lit("." + rule.host)))
                & F.startswith(path, F.lit(rule.path)))
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _shape(path: Column) -> Column:
    """The path with each run of digits as ``#``: ids and dates are variable anywhere."""
    return F.regexp_replace(path, "[0-9]+", "#")


def path_templates(paths: DataFrame, levels: int, spread: float, common: float) -> DataFrame:
    """``template`` for each row of ``paths`` (host, shape, pages, ruled, blocked).

    Goes down the tree level by level. Where segments vary, a parent has many distinct ones for
    its pages. A segment stays as it is when it recurs, on at least the share ``common`` of its
    parent's pages and on ``spread`` pages for each distinct segment there. This may hold on
    its own host or over all hosts that have it, so small hosts profit from others. Other
    segments become ``*``. Segments below ``levels`` become one ``**``.
    """
    def fixed(pages: str, kinds: str, parent: str) -> Column:
        return ((F.col(pages) >= 2) & (F.col(pages) >= spread * F.col(kinds))
                & (F.col(pages) >= common * F.col(parent)))

    state = paths.withColumn("_parts", F.split(F.regexp_replace("shape", "^/", ""), "/")
                             ).withColumn("template", F.lit(""))
    for level in range(levels):
        state = state.withColumn("_part", F.get("_parts", F.lit(level)))
        parts = state.where("_part IS NOT NULL").groupBy("host", "template", "_part").agg(
            F.sum("pages").alias("_n"))
        parents = parts.groupBy("host", "template").agg(F.sum("_n").alias("_all"),
                                                        F.count("*").alias("_kinds"))
        parts = parts.join(parents, ["host", "template"])
        anywhere = parts.groupBy("template", "_part").agg(
            F.sum("_n").alias("_any_n"), F.sum("_all").alias("_any_all"),
            F.avg("_kinds").alias("_any_kinds"))
        kept = (parts.join(anywhere, ["template", "_part"])
                .where(fixed("_n", "_kinds", "_all") | fixed("_any_n", "_any_kinds", "_any_all"))
                .select("host", "template", "_part", F.lit(True).alias("_kept")))
        step = (F.when(F.col("_part").isNull(), "")
                .when(F.col("_kept"), F.concat(F.lit("/"), "_part")).otherwise("/*"))
        state = materialize(
            state.join(kept, ["host", "template", "_part"], "left")
            .withColumn("template", F.concat("template", step)).drop("_part", "_kept"),
            "url-level")
    deeper = F.when(F.size("_parts") > levels, "/**").otherwise("")
    return state.withColumn("template", F.concat("template", deeper)).drop("_parts")


def judge_templates(templates: DataFrame, prior: float, z: float, reject: float) -> DataFrame:
    """``rejected`` for each (host, template) of rows with pages, ruled and blocked counts.

    A branch whose share of blocked pages is within ``z`` standard errors of its host's is
    merged with the other such branches of the host. Each share is smoothed by ``prior``
    pages of the level above: the branch by its host, the host by the same template on all
    hosts, and that by the whole table.
    """
    def counts(frame: DataFrame, *keys: str, name: str) -> DataFrame:
        return frame.groupBy(*keys).agg(F.sum("ruled").alias(f"{name}_ruled"),
                                        F.sum("blocked").alias(f"{name}_blocked"))

    def smoothed(name: str, above: Column) -> Column:
        return ((F.col(f"{name}_blocked") + prior * above) / (F.col(f"{name}_ruled") + prior))

    own = counts(templates, "host", "template", name="own")
    hosts = counts(templates, "host", name="host")
    anywhere = counts(templates, "template", name="any")
    joined = (own.join(hosts, "host").join(anywhere, "template")
              .join(F.broadcast(counts(templates, name="all")), F.lit(True))
              .withColumn("_any", smoothed("any", smoothed("all", F.lit(0.5))))
              .withColumn("_host", smoothed("host", F.col("_any"))))
    error = F.sqrt(F.col("_host") * (1 - F.col("_host")) / F.col("own_ruled"))
    alike = F.coalesce(F.abs(F.try_divide("own_blocked", "own_ruled") - F.col("_host"))
                       <= z * error, F.lit(True))
    branches = joined.withColumn("branch", F.when(alike & (F.col("own_ruled") > 0), "(merged)")
                                 .otherwise(F.col("template")))
    pooled = branches.groupBy("host", "branch").agg(
        F.sum("own_ruled").alias("branch_ruled"), F.sum("own_blocked").alias("branch_blocked"))
    # A host without any ruled page is judged by how the template fares on other hosts.
    above = F.when(F.col("host_ruled") > 0, F.col("_host")).otherwise(F.col("_any"))
    return (branches.join(pooled, ["host", "branch"])
            .select("host", "template", "branch",
                    (smoothed("branch", above) >= reject).alias("rejected")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id",
               url_col: str = "url", levels: int = 5, spread: float = 0.2, common: float = 0.01,
               prior: float = 5.0, z: float = 2.0, reject: float = 0.5) -> DataFrame:
    """Host, path, fitting rule and verdict (``allow`` or ``block``) of every page.

    Null and broken URLs have an empty host and path, and are judged like any other host.
    Repeated rows are judged alike. Without a page that a rule decides, the smoothed share
    is a half everywhere, and pages are blocked only if ``reject`` is 0.5 or less.
    """
    host, path = split_url(F.col(url_col))
    split = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"),
                         F.xxhash64(url_col).alias("_url"))
    name, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = split.withColumns({"rule": name, "_ruled": verdict, "shape": _shape(F.col("path"))})
    # Repeated rows are one page, so they add no evidence.
    once = ruled.select("host", "shape", "_url", "_ruled").distinct()
    paths = materialize(once.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("_ruled").alias("ruled"),
        F.count_if(F.col("_ruled") == "block").alias("blocked")), "url-shapes")
    templates = path_templates(paths, levels, spread, common)
    verdicts = templates.select("host", "shape", "template").join(
        judge_templates(templates, prior, z, reject), ["host", "template"])
    return (ruled.join(verdicts, ["host", "shape"], "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("_ruled", F.when(F.col("rejected"), "block").otherwise("allow"))
                    .alias("verdict"), "template"))


PAGE_RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"),
              Rule("block", "example.org", "/en/1"), Rule("allow", "com", "/fr/"),
              Rule("block", "com", "/de/"))


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(f"{location}/pages.parquet"), PAGE_RULES)
