"""Posts: scholarship items with their shown revision, public name and cleaned body."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..config import MigrationConfig
from ..functions.text import flag_label, path_basename, strip_fixed_prefix, strip_fragments
from ..functions.times import epoch_to_datetime
from ..operators.keys import number_rows

POST_COLUMNS = ("id", "post_author", "post_date", "post_content", "post_title",
                "post_excerpt", "post_name", "post_modified", "post_type", "post_status")
REVISION_COLUMNS = ("id", "post_parent", *POST_COLUMNS[1:])


def content_nodes(node: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """Nodes of the migrated content types (exact, case-sensitive match)."""
    return node.where(F.col("type").isin(list(cfg.content_types)))


def post_ids(node: DataFrame, revisions: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """Ids of the items that become posts: the right type and a shown revision that exists.

    Only the revision ids are shuffled, never the bodies.
    """
    return (content_nodes(node, cfg).select("nid", "vid")
            .join(revisions.select("vid"), "vid", "left_semi")
            .select(F.col("nid").alias("id")))


def alias_key(nid: str, cfg: MigrationConfig):
    return F.concat(F.lit(cfg.alias_prefix), F.col(nid).cast("string"))


def primary_aliases(url_alias: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """The smallest public path per internal path, for item paths only."""
    return (url_alias.where(F.col("src").startswith(cfg.alias_prefix))
            .groupBy("src").agg(F.min("dst").alias("dst")))


def post_heads(node: DataFrame, revisions: DataFrame, cfg: MigrationConfig,
               url_alias: DataFrame | None = None) -> DataFrame:
    """Id, title, date and status of every post, with its name if ``url_alias`` is given.

    For reports that need no text: of the revisions, only the ids are read.
    """
    nodes = (content_nodes(node, cfg).select("nid", "vid", "title", "created", "status")
             .join(revisions.select("vid"), "vid", "left_semi"))
    columns = [F.col("nid").alias("id"), F.col("title").alias("post_title"),
               epoch_to_datetime("created").alias("post_date"),
               flag_label("status").alias("post_status")]
    if url_alias is not None:
        nodes = (nodes.withColumn("src", alias_key("nid", cfg))
                 .join(primary_aliases(url_alias, cfg), "src", "left"))
        columns.append(post_name("dst").alias("post_name"))
    return nodes.select(*columns).distinct()


def post_name(alias: str):
    return F.coalesce(path_basename(strip_fixed_prefix(alias)), F.lit(""))


def migrate_posts(node: DataFrame, revisions: DataFrame, url_alias: DataFrame,
                  cfg: MigrationConfig | None = None) -> DataFrame:
    """One post per migrated item: its shown revision's body and teaser, its public name.

    The node side is joined to its alias first (small rows), then to the revisions by
    revision id. Repeated revision rows are exact copies, so the finished post rows are
    de-duplicated with a hash aggregate: only shown revisions move, and no body is sorted.
    The revision id stays until then, so the rows are already where the aggregate needs them.
    """
    cfg = cfg or MigrationConfig()
    nodes = (content_nodes(node, cfg)
             .select("nid", "vid", "uid", "title", "created", "changed", "status")
             .withColumn("src", alias_key("nid", cfg)))
    named = nodes.join(primary_aliases(url_alias, cfg), "src", "left")
    rows = named.join(revisions.select("vid", "body", "teaser"), "vid")
    return rows.select(
        "vid",
        F.col("nid").alias("id"),
        F.col("uid").alias("post_author"),
        epoch_to_datetime("created").alias("post_date"),
        strip_fragments("body", cfg.fragments).alias("post_content"),
        F.col("title").alias("post_title"),
        F.col("teaser").alias("post_excerpt"),
        post_name("dst").alias("post_name"),
        epoch_to_datetime("changed").alias("post_modified"),
        F.lit(cfg.post_type).alias("post_type"),
        flag_label("status").alias("post_status"),
    ).distinct().drop("vid")


def saved_revisions(posts: DataFrame, node: DataFrame, revisions: DataFrame,
                    cfg: MigrationConfig) -> DataFrame:
    """Every saved revision of ``posts`` but the one shown, newer drafts and older ones alike.

    Ids follow the largest post id in the order of the revision ids. They are given out before
    the texts are looked up, so each text moves once.
    """
    shown = node.select("nid", F.col("vid").alias("shown")).join(
        posts.select(F.col("id").alias("nid")), "nid", "left_semi")
    wanted = (revisions.select("vid", "nid").distinct().join(shown, "nid")
              .where(F.col("vid") != F.col("shown")).select("vid", "nid"))
    last = posts.agg(F.max("id")).first()[0] or 0
    numbered = number_rows(wanted, "id", ["vid"], start=last + 1)
    texts = revisions.select("vid", "uid", "timestamp", "title", "teaser", "body")
    saved = epoch_to_datetime("timestamp")
    return numbered.join(texts, "vid").select(
        "vid", "id", F.col("nid").alias("post_parent"), F.col("uid").alias("post_author"),
        saved.alias("post_date"), strip_fragments("body", cfg.fragments).alias("post_content"),
        F.col("title").alias("post_title"), F.col("teaser").alias("post_excerpt"),
        F.concat(F.col("nid").cast("string"), F.lit("-revision-v1")).alias("post_name"),
        saved.alias("post_modified"), F.lit("revision").alias("post_type"),
        F.lit("inherit").alias("post_status")).distinct().drop("vid")


def migrate_posts_as_written(node: DataFrame, revisions: DataFrame, url_alias: DataFrame,
                             cfg: MigrationConfig | None = None) -> DataFrame:
    """Posts as the legacy script writes them, for parity checks.

    Every alias fans out, repeated rows are removed before the body clean-up and the name
    cut, and a name with no '/' left becomes ''.
    """
    cfg = cfg or MigrationConfig()
    nodes = (content_nodes(node, cfg)
             .select("nid", "vid", "uid", "title", "created", "changed", "status")
             .withColumn("src", alias_key("nid", cfg)))
    aliases = url_alias.where(F.col("src").startswith(cfg.alias_prefix)).select("src", "dst")
    rows = (nodes.join(aliases, "src", "left")
            .join(revisions.select("vid", "body", "teaser"), "vid"))
    staged = rows.select(
        F.col("nid").alias("id"),
        F.col("uid").alias("post_author"),
        epoch_to_datetime("created").alias("post_date"),
        F.col("body").alias("post_content"),
        F.col("title").alias("post_title"),
        F.col("teaser").alias("post_excerpt"),
        strip_fixed_prefix("dst").alias("post_name"),
        epoch_to_datetime("changed").alias("post_modified"),
        F.lit(cfg.post_type).alias("post_type"),
        flag_label("status").alias("post_status"),
    ).distinct()
    return staged.withColumns({
        "post_content": strip_fragments("post_content", cfg.fragments),
        "post_name": F.coalesce(path_basename("post_name", blank_if_flat=True), F.lit("")),
    }).select(*POST_COLUMNS)
