"""Audits of a migration: what is left behind, what is dirty, what would collide.

Every job here is a function of (spark, source location) and reads only the tables its
result depends on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..config import MigrationConfig
from ..functions.codes import code_number, code_of, decode
from ..functions.text import count_occurrences, match_key, title_key
from ..functions.times import calendar_date, epoch_to_datetime
from ..operators.revisions import latest_rows
from ..sources.schemas import ITEM_COLUMN
from ..sources.tables import Sources
from . import posts as posts_plan
from .site import SitePlan, plan

SCALAR_COLUMNS = ("field_need_value", "field_uf_value", "field_gpa_value",
                  "field_deadline_value", "field_value_value", "field_expire_value")


def unmigrated_items(spark: SparkSession, location: str) -> DataFrame:
    """Items the migration leaves behind: wrong type, or a shown revision that is missing."""
    p = plan(spark, location)
    left = p.src.node.join(p.post_ids.withColumnRenamed("id", "nid"), "nid", "left_anti")
    reason = F.when(F.col("type").isin(list(p.cfg.content_types)), F.lit("missing_revision")
                    ).otherwise(F.lit("type"))
    return left.select("nid", "type", "title", reason.alias("reason"))


def term_migration_status(spark: SparkSession, location: str) -> DataFrame:
    """Per source term: hierarchy row present, items and posts tagged, migrated or not."""
    p = plan(spark, location)
    has_parent = (p.src.term_hierarchy.select("tid").distinct()
                  .withColumn("has_parent_row", F.lit(True)))
    tags = (p.src.term_node.select("nid", "tid").distinct()
            .join(p.post_ids.select(F.col("id").alias("nid"), F.lit(1).alias("_post")),
                  "nid", "left")
            .groupBy("tid").agg(F.count("*").alias("items"), F.count("_post").alias("posts")))
    return (p.src.term_data.select("tid", "name")
            .join(has_parent, "tid", "left").join(tags, "tid", "left")
            .select("tid", "name",
                    F.coalesce("has_parent_row", F.lit(False)).alias("has_parent_row"),
                    F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                    F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))
            .withColumn("migrated", F.col("has_parent_row") & (F.col("items") > 0)))


def body_cleanup_audit(spark: SparkSession, location: str) -> DataFrame:
    """Per post: empty paragraphs removed from the body, and look-alikes left in it."""
    src = Sources(spark, location)
    cfg = MigrationConfig()
    plain, italic = cfg.fragments
    nodes = posts_plan.content_nodes(src.node, cfg).select("nid", "vid")
    bodies = (nodes.join(src.node_revisions.select("vid", "body"), "vid")
              .select(F.col("nid").alias("post_id"), "body").distinct())
    step1 = F.replace(F.col("body"), F.lit(plain), F.lit(""))
    step2 = F.replace(step1, F.lit(italic), F.lit(""))
    lookalike = "(?i)" + "|".join(frag for frag in (plain, italic))
    audit = bodies.select(
        "post_id",
        count_occurrences("body", plain).alias("removed_plain"),
        count_occurrences(step1, italic).alias("removed_italic"),
        F.regexp_count(step2, F.lit(lookalike)).cast("bigint").alias("left_lookalikes"))
    return audit.where((F.col("removed_plain") > 0) | (F.col("removed_italic") > 0)
                       | (F.col("left_lookalikes") > 0))


def meta_value_profile(spark: SparkSession, location: str) -> DataFrame:
    """Per meta key: rows, NULLs, distinct values, numeric-looking and date-looking values."""
    meta = plan(spark, location).postmeta
    v = F.col("meta_value")
    numeric = F.trim(v).rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z")
    return meta.groupBy("meta_key").agg(
        F.count("*").alias("rows"),
        F.count(F.when(v.isNull(), 1)).alias("null_values"),
        F.countDistinct(v).alias("distinct_values"),
        F.count(F.when(v.isNotNull() & numeric, 1)).alias("numeric_values"),
        F.count(F.when(calendar_date(v).isNotNull(), 1)).alias("date_values"))


def field_change_history(spark: SparkSession, location: str) -> DataFrame:
    """How often each scalar field of each post changed across its saved revisions."""
    p = plan(spark, location)
    rows = (p.src.content_type_scholarship
            .join(p.post_ids.withColumnRenamed("id", "nid"), "nid", "left_semi").distinct())
    long = rows.unpivot(["nid", "vid"], list(SCALAR_COLUMNS), "field", "value")
    w = Window.partitionBy("nid", "field").orderBy("vid")
    prev = F.lag("value").over(w)
    first_row = F.row_number().over(w) == 1
    steps = long.withColumn("_changed", (~first_row & ~F.col("value").eqNullSafe(prev)).cast("int"))
    return (steps.groupBy("nid", "field")
            .agg(F.sum("_changed").cast("bigint").alias("changes"),
                 F.min_by("value", "vid").alias("first_value"),
                 F.max_by("value", "vid").alias("last_value"))
            .where("changes > 0")
            .select(F.col("nid").alias("post_id"), "field", "changes", "first_value",
                    "last_value"))


def posts_as_of(spark: SparkSession, location: str, at: int = 1262304000) -> DataFrame:
    """Each scholarship item as it stood at epoch second ``at``: its newest revision then."""
    src = Sources(spark, location)
    saved = (src.node_revisions.where(F.col("timestamp") <= at)
             .groupBy("nid")
             .agg(F.max(F.struct("timestamp", "vid", "title", "teaser")).alias("r")))
    items = posts_plan.content_nodes(src.node, MigrationConfig()).select("nid")
    return (saved.join(items, "nid", "left_semi")
            .select("nid", F.col("r.vid").alias("vid"), F.col("r.title").alias("title"),
                    F.col("r.teaser").alias("teaser"),
                    epoch_to_datetime("r.timestamp").alias("saved")))


def _latest_code_rows(p: SitePlan) -> DataFrame:
    """Latest class and major field rows of posts, exact repeats once, with their field."""
    ids = p.post_ids.withColumnRenamed("id", "nid")

    def side(df, col, field):
        rows = latest_rows(df.join(ids, "nid", "left_semi"), "nid", "vid")
        return rows.select("nid", "vid", "delta", F.lit(field).alias("field"),
                           F.col(col).alias("value")).distinct()

    return (side(p.src.content_field_class, "field_class_value", "class")
            .unionByName(side(p.src.content_field_fields, "field_fields_value", "major")))


def unknown_code_values(spark: SparkSession, location: str) -> DataFrame:
    """Class and major values matching no code, with rows and posts in latest revisions."""
    p = plan(spark, location)
    n_codes = F.when(F.col("field") == "class", F.lit(len(p.cfg.class_labels))
                     ).otherwise(F.lit(len(p.cfg.major_labels)))
    d = code_number("value")
    known = (d == F.floor(d)) & (d >= 1) & (d <= n_codes)
    rows = _latest_code_rows(p).where(F.col("value").isNotNull() & ~F.coalesce(known, F.lit(False)))
    return rows.groupBy("field", "value").agg(
        F.countDistinct("vid", "delta").alias("rows"), F.countDistinct("nid").alias("posts"))


def name_clash_terms(spark: SparkSession, location: str) -> DataFrame:
    """Term names (case and trailing spaces ignored) held by terms of several groups."""
    terms = plan(spark, location).terms
    return (terms.groupBy(match_key("name").alias("name_key"))
            .agg(F.sort_array(F.collect_set("taxonomy")).alias("taxonomies"),
                 F.count("*").alias("terms"))
            .where(F.size("taxonomies") >= 2))


def orphan_rows(spark: SparkSession, location: str) -> DataFrame:
    """Source rows naming items or terms the migration does not carry, by table and reason."""
    p = plan(spark, location)
    items = (p.src.node.select("nid")
             .join(p.post_ids.select(F.col("id").alias("nid"), F.lit(True).alias("_post")),
                   "nid", "left")
             .select("nid", F.lit(True).alias("_node"), "_post"))

    def item_side(name, item_col):
        df = p.src.table(name)
        if name == "url_alias":
            n = F.regexp_extract("src", r"^node/([0-9]+)$", 1)
            df = df.where(F.col("src").rlike(r"\Anode/[0-9]+\z")).select(
                n.try_cast("bigint").alias("nid"), "src")
            # A src like 'node/007' does not name item 7, so it names no item at all.
            df = df.withColumn("nid", F.when(F.concat(F.lit("node/"), F.col("nid").cast("string"))
                                             == F.col("src"), F.col("nid")))
        else:
            df = df.select(F.col(item_col).alias("nid"))
        hit = df.join(items, "nid", "left")
        counts = hit.agg(F.count(F.when(F.col("_node").isNull(), 1)).alias("no_item"),
                         F.count(F.when(F.col("_node") & F.col("_post").isNull(), 1)
                                 ).alias("not_post"))
        return counts.unpivot([], ["no_item", "not_post"], "reason", "rows").select(
            F.lit(name).alias("table_name"), "reason", "rows")

    tables = dict(ITEM_COLUMN, url_alias="src")
    parts = [item_side(name, col) for name, col in tables.items()]
    terms = p.src.term_data.select("tid").distinct().withColumn("_t", F.lit(True))
    tn = (p.src.term_node.select("tid").join(terms, "tid", "left")
          .agg(F.count(F.when(F.col("_t").isNull(), 1)).alias("rows"))
          .select(F.lit("term_node").alias("table_name"), F.lit("no_term").alias("reason"),
                  "rows"))
    th = (p.src.term_hierarchy
          .join(terms, "tid", "left")
          .join(terms.withColumnsRenamed({"tid": "parent", "_t": "_p"}), "parent", "left")
          .agg(F.count(F.when(F.col("_t").isNull()
                              | ((F.col("parent") != 0) & F.col("_p").isNull()), 1)).alias("rows"))
          .select(F.lit("term_hierarchy").alias("table_name"), F.lit("no_term").alias("reason"),
                  "rows"))
    out = parts[0]
    for part in parts[1:] + [tn, th]:
        out = out.unionByName(part)
    return out.where(F.col("rows") > 0).withColumn("rows", F.col("rows").cast("bigint"))


def revision_drift(spark: SparkSession, location: str) -> DataFrame:
    """Posts whose field rows come from a newer revision than the one whose body is shown."""
    p = plan(spark, location)
    shown = (p.src.node.select("nid", F.col("vid").alias("shown_vid"))
             .join(p.post_ids.withColumnRenamed("id", "nid"), "nid", "left_semi"))
    names = ("content_field_class", "content_field_fields", "content_type_scholarship")
    out = shown
    for name in names:
        newest = p.src.table(name).groupBy("nid").agg(F.max("vid").alias(name))
        out = out.join(newest, "nid", "left")
    newer = [F.when(F.col(n) > F.col("shown_vid"), F.lit(n)) for n in names]
    tables = F.filter(F.array(*newer), lambda x: x.isNotNull())
    return (out.select(F.col("nid").alias("post_id"), "shown_vid",
                       F.greatest(*[F.col(n) for n in names]).alias("field_vid"),
                       tables.alias("tables"))
            .where(F.size("tables") > 0))


def slug_collisions(spark: SparkSession, location: str) -> DataFrame:
    """Slugs held by two or more migrated terms of one group."""
    terms = plan(spark, location).terms
    return (terms.groupBy("taxonomy", "slug")
            .agg(F.count("*").alias("terms"), F.sort_array(F.collect_list("term_id")).alias("term_ids"))
            .where("terms >= 2"))


def post_name_collisions(spark: SparkSession, location: str) -> DataFrame:
    """Post names, '' included, shared by several posts."""
    posts = plan(spark, location).named_heads
    return (posts.groupBy("post_name")
            .agg(F.count("*").alias("posts"), F.sort_array(F.collect_list("id")).alias("post_ids"))
            .where("posts >= 2"))


def degree_word_variants(spark: SparkSession, location: str) -> DataFrame:
    """Degree words not spelled exactly as a degree, and the degree they still match."""
    cfg = MigrationConfig()
    idx = Sources(spark, location).search_index.where(F.col("type") == "field_15")
    exact = [n.lower() for n in cfg.degree_names]
    degree = F.lit(None).cast("string")
    for name in reversed(cfg.degree_names):
        degree = F.when(match_key("word") == name.lower(), F.lit(name)).otherwise(degree)
    return (idx.where(~F.col("word").isin(exact))
            .groupBy("word")
            .agg(F.count("*").alias("rows"), F.countDistinct("sid").alias("items"))
            .select("word", degree.alias("matched_degree"), "rows", "items"))


def duplicate_titles(spark: SparkSession, location: str) -> DataFrame:
    """Scholarship items whose titles are equal after normalising case and white space."""
    nodes = posts_plan.content_nodes(Sources(spark, location).node, MigrationConfig())
    return (nodes.groupBy(title_key("title").alias("title_key"))
            .agg(F.count("*").alias("items"), F.sort_array(F.collect_list("nid")).alias("nids"))
            .where("items >= 2"))


def _post_aliases(p: SitePlan) -> DataFrame:
    ids = p.post_ids.withColumn("src", F.concat(F.lit(p.cfg.alias_prefix), F.col("id").cast("string")))
    return (p.src.url_alias.where(F.col("src").startswith(p.cfg.alias_prefix))
            .select("src", "dst").join(ids, "src"))


def multi_alias_posts(spark: SparkSession, location: str) -> DataFrame:
    """Posts with several aliases: their count, the one used for the name, and the rest."""
    p = plan(spark, location)
    grouped = (_post_aliases(p).groupBy("id")
               .agg(F.count("*").alias("aliases"), F.sort_array(F.collect_list("dst")).alias("_all"))
               .where("aliases >= 2"))
    return grouped.select(F.col("id").alias("post_id"), "aliases",
                          F.col("_all")[0].alias("chosen"),
                          F.slice("_all", 2, F.size("_all") - 1).alias("others"))


def multi_parent_terms(spark: SparkSession, location: str) -> DataFrame:
    """Migrated source terms with several parents, and the parent the migration keeps."""
    p = plan(spark, location)
    cat = p.taxonomy_rows.where(F.col("taxonomy") == p.cfg.category_taxonomy)
    parents = (p.src.term_hierarchy.groupBy("tid")
               .agg(F.sort_array(F.collect_set("parent")).alias("parents"))
               .where(F.size("parents") >= 2))
    return parents.join(cat.select(F.col("term_id").alias("tid"), F.col("parent").alias("kept")),
                        "tid")


def redirect_map(spark: SparkSession, location: str) -> DataFrame:
    """Old public paths of posts mapped to their new names, the naming alias marked."""
    p = plan(spark, location)
    aliases = _post_aliases(p).select("dst", "id").distinct()
    first = aliases.groupBy("id").agg(F.min("dst").alias("_primary"))
    names = p.named_heads.select("id", "post_name")
    return (aliases.join(first, "id").join(names, "id")
            .select(F.col("dst").alias("old_path"), F.col("id").alias("post_id"),
                    F.col("post_name").alias("new_name"),
                    (F.col("dst") == F.col("_primary")).alias("is_primary")))


def shared_label_codes(spark: SparkSession, location: str) -> DataFrame:
    """Posts whose latest majors hold two distinct codes with one label."""
    p = plan(spark, location)
    labels = p.cfg.major_labels
    rows = (_latest_code_rows(p).where(F.col("field") == "major")
            .select("nid", code_of("value", len(labels)).alias("code"))
            .where(F.col("code").isNotNull())
            .withColumn("label", decode(F.col("code").cast("string"), labels)))
    return (rows.groupBy(F.col("nid").alias("post_id"), "label")
            .agg(F.sort_array(F.collect_set("code")).alias("codes"))
            .where(F.size("codes") >= 2))

