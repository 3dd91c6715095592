"""Reports over the migrated site: facets, calendars, awards, search and word statistics."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.codes import code_number
from ..functions.times import calendar_date, epoch_to_datetime
from ..sources.tables import Sources
from .site import SitePlan, plan


def _published(p: SitePlan) -> DataFrame:
    return p.heads.where(F.col("post_status") == "publish").select("id")


def _meta_wide(p: SitePlan) -> DataFrame:
    """One row per post holding meta, one column per scalar key (each key occurs once)."""
    keys = {"need": "field_need_value", "uf": "field_uf_value", "gpa": "field_gpa_value",
            "deadline": "field_deadline_value", "value": "field_value_value",
            "expire": "field_expire_value"}
    return p.postmeta.groupBy(F.col("post_id").alias("id")).agg(
        *[F.max(F.when(F.col("meta_key") == key, F.col("meta_value"))).alias(name)
          for name, key in keys.items()])


def _named_links(p: SitePlan) -> DataFrame:
    """Links with the linked term's name and slug."""
    names = p.taxonomy_rows.select("term_taxonomy_id", "name", "slug")
    return p.links.join(names, "term_taxonomy_id")


def award_amount(col: str) -> F.Column:
    """An award text read as a number: digits with an optional '.' and digits, trimmed."""
    text = F.trim(F.col(col))
    return F.when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def published_facet_counts(spark: SparkSession, location: str) -> DataFrame:
    """Published posts per taxonomy row, for the search page's facets."""
    p = plan(spark, location)
    counts = (p.links.join(_published(p).withColumnRenamed("id", "object_id"), "object_id",
                           "left_semi")
              .groupBy("term_taxonomy_id").agg(F.countDistinct("object_id").alias("published")))
    return (p.taxonomy_rows.join(counts, "term_taxonomy_id", "left")
            .select("term_taxonomy_id", "taxonomy", "name", "slug",
                    F.coalesce("published", F.lit(0)).cast("bigint").alias("published")))


def degree_class_cube(spark: SparkSession, location: str) -> DataFrame:
    """Published posts by degree and class standing, with subtotals and a grand total.

    A post pairs each of its degree links with each of its class links; both are bounded
    by the code lists.
    """
    p = plan(spark, location)
    named = _named_links(p).join(_published(p).withColumnRenamed("id", "object_id"),
                                 "object_id", "left_semi")
    deg = named.where(F.col("taxonomy") == "degree").select("object_id", F.col("name").alias("degree"))
    cls = named.where(F.col("taxonomy") == "class").select("object_id",
                                                          F.col("name").alias("class_standing"))
    triples = deg.join(cls, "object_id")
    return (triples.cube("degree", "class_standing")
            .agg(F.countDistinct("object_id").alias("posts")))


def award_amount_by_major(spark: SparkSession, location: str) -> DataFrame:
    """Award amounts per major over published scholarships."""
    p = plan(spark, location)
    amounts = (p.postmeta.where(F.col("meta_key") == "field_value_value")
               .select(F.col("post_id").alias("object_id"), award_amount("meta_value").alias("amount")))
    majors = (_named_links(p).where(F.col("taxonomy") == "major")
              .join(_published(p).withColumnRenamed("id", "object_id"), "object_id", "left_semi")
              .select("object_id", F.col("name").alias("major")).distinct())
    rows = majors.join(amounts, "object_id", "left")
    return rows.groupBy("major").agg(
        F.countDistinct("object_id").alias("posts"),
        F.count("amount").alias("with_amount"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"))


def gpa_requirement_counts(spark: SparkSession, location: str) -> DataFrame:
    """Published scholarships per minimum GPA; posts without a usable GPA under NULL."""
    p = plan(spark, location)
    gpa = (p.postmeta.where(F.col("meta_key") == "field_gpa_value")
           .select(F.col("post_id").alias("id"),
                   code_number("meta_value").alias("g"))
           .select("id", F.when((F.col("g") >= 0) & (F.col("g") <= 5), F.col("g")).alias("min_gpa")))
    rows = p.heads.select("id", "post_status").join(gpa, "id", "left")
    return rows.groupBy("min_gpa").agg(
        F.count(F.when(F.col("post_status") == "publish", 1)).alias("posts"))


def deadline_calendar(spark: SparkSession, location: str) -> DataFrame:
    """Deadlines per month: posts with a valid deadline date, and the published ones."""
    p = plan(spark, location)
    deadlines = (p.postmeta.where(F.col("meta_key") == "field_deadline_value")
                 .select(F.col("post_id").alias("id"), calendar_date("meta_value").alias("d"))
                 .where(F.col("d").isNotNull()))
    rows = deadlines.join(p.heads.select("id", "post_status"), "id")
    return (rows.groupBy(F.date_format("d", "yyyy-MM").alias("month"))
            .agg(F.countDistinct("id").alias("posts"),
                 F.countDistinct(F.when(F.col("post_status") == "publish", F.col("id"))).alias("published")))


def expire_posts(spark: SparkSession, location: str,
                 as_of: datetime.date = datetime.date(2017, 11, 1)) -> DataFrame:
    """Posts whose expiry date is on or before ``as_of``."""
    p = plan(spark, location)
    expiry = (p.postmeta.where(F.col("meta_key") == "field_expire_value")
              .select(F.col("post_id"), calendar_date("meta_value").alias("expire_date"))
              .where(F.col("expire_date") <= F.lit(as_of)))
    return expiry.join(p.heads.select(F.col("id").alias("post_id"), "post_status"), "post_id")


def open_posts(p: SitePlan, as_of: datetime.date = datetime.date(2017, 11, 1)) -> DataFrame:
    """Published posts whose deadline has not passed and which have not expired on a day."""
    day = F.lit(as_of)
    wide = _meta_wide(p)
    rows = (p.heads.where(F.col("post_status") == "publish").select("id", "post_title")
            .join(wide, "id", "left")
            .select("id", "post_title", calendar_date("deadline").alias("deadline"),
                    calendar_date("expire").alias("expiry"), "value"))
    keep = ((F.col("deadline").isNull() | (F.col("deadline") >= day))
            & (F.col("expiry").isNull() | (F.col("expiry") > day)))
    return rows.where(keep).select(F.col("id").alias("post_id"), "post_title", "deadline", "value")


def open_scholarships(spark: SparkSession, location: str,
                      as_of: datetime.date = datetime.date(2017, 11, 1)) -> DataFrame:
    """Published scholarships still open on ``as_of``: deadline not passed, not expired."""
    return open_posts(plan(spark, location), as_of)


def approx_award_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate deciles and quartiles of published award amounts (mergeable sketch)."""
    p = plan(spark, location)
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    amounts = (p.postmeta.where(F.col("meta_key") == "field_value_value")
               .join(_published(p).withColumnRenamed("id", "post_id"), "post_id", "left_semi")
               .select(award_amount("meta_value").alias("amount"))
               .where(F.col("amount").isNotNull()))
    q = amounts.agg(F.percentile_approx("amount", probs, 10000).alias("q"))
    return q.select(F.posexplode("q").alias("i", "amount")).select(
        F.array(*[F.lit(x) for x in probs])[F.col("i")].alias("p"), "amount")


def posts_per_major_year(spark: SparkSession, location: str) -> DataFrame:
    """Scholarships per major and creation year, all and published."""
    p = plan(spark, location)
    majors = (_named_links(p).where(F.col("taxonomy") == "major")
              .select(F.col("object_id").alias("id"), F.col("name").alias("major")))
    rows = majors.join(p.heads.select("id", "post_date", "post_status"), "id")
    return (rows.groupBy("major", F.year("post_date").alias("year"))
            .agg(F.countDistinct("id").alias("posts"),
                 F.countDistinct(F.when(F.col("post_status") == "publish", F.col("id"))).alias("published")))


def post_documents(spark: SparkSession, location: str) -> DataFrame:
    """One wide search document per published post: fields and term names per group."""
    p = plan(spark, location)
    names = _named_links(p)

    def group(tax):
        return F.sort_array(F.collect_set(F.when(F.col("taxonomy") == tax, F.col("name"))))

    terms = names.groupBy(F.col("object_id").alias("id")).agg(
        group("category").alias("categories"), group("degree").alias("degrees"),
        group("class").alias("classes"), group("major").alias("majors"))
    empty = F.array().cast("array<string>")
    docs = (p.named_heads.where(F.col("post_status") == "publish")
            .select("id", F.col("post_title").alias("title"), F.col("post_name").alias("name"))
            .join(_meta_wide(p), "id", "left").join(terms, "id", "left"))
    return docs.select(F.col("id").alias("post_id"), "title", "name", "need", "uf", "gpa",
                       "deadline", "value", "expire",
                       *[F.coalesce(c, empty).alias(c)
                         for c in ("categories", "degrees", "classes", "majors")])


def write_post_documents(df: DataFrame, path: str) -> None:
    """Write the documents as JSON lines, one per post, for a search service to load."""
    df.write.mode("errorifexists").json(path)


def term_cooccurrence(spark: SparkSession, location: str, min_shared: int = 2) -> DataFrame:
    """Pairs of taxonomy rows tagging common posts, with lift over independence.

    Pairs are formed within each post's own links, whose number is bounded by the tags and
    code lists a post can carry.
    """
    p = plan(spark, location)
    links = p.links.select("object_id", "term_taxonomy_id").distinct()
    per_row = links.groupBy("term_taxonomy_id").agg(F.count("*").alias("n"))
    total = links.agg(F.countDistinct("object_id").alias("P"))
    a = links.withColumnRenamed("term_taxonomy_id", "term_taxonomy_id_a")
    b = links.withColumnRenamed("term_taxonomy_id", "term_taxonomy_id_b")
    pairs = (a.join(b, "object_id")
             .where(F.col("term_taxonomy_id_a") < F.col("term_taxonomy_id_b"))
             .groupBy("term_taxonomy_id_a", "term_taxonomy_id_b")
             .agg(F.count("*").alias("shared"))
             .where(F.col("shared") >= min_shared))
    na = per_row.select(F.col("term_taxonomy_id").alias("term_taxonomy_id_a"), F.col("n").alias("na"))
    nb = per_row.select(F.col("term_taxonomy_id").alias("term_taxonomy_id_b"), F.col("n").alias("nb"))
    return (pairs.join(na, "term_taxonomy_id_a").join(nb, "term_taxonomy_id_b")
            .withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k")
            .select("term_taxonomy_id_a", "term_taxonomy_id_b", "shared",
                    (F.col("shared") * F.col("P") / (F.col("na") * F.col("nb"))).alias("lift")))


def keyword_search(spark: SparkSession, location: str, query: str = "nursing award",
                   k: int = 20) -> DataFrame:
    """Published posts holding every query word, best index score first; top ``k``."""
    p = plan(spark, location)
    words = list(dict.fromkeys(w.lower() for w in query.split(" ") if w))
    if not words:
        return spark.createDataFrame([], "rank int, post_id bigint, post_title string, score double")
    hits = (p.src.search_index.where(F.col("type") == "node")
            .withColumn("w", F.lower("word")).where(F.col("w").isin(words))
            .groupBy("sid", "w").agg(F.max("score").alias("best")))
    matched = (hits.groupBy("sid").agg(F.count("*").alias("n"), F.sum("best").alias("score"))
               .where(F.col("n") == len(words)))
    ranked = (matched.join(p.heads.where(F.col("post_status") == "publish")
                           .select(F.col("id").alias("sid"), "post_title"), "sid")
              .orderBy(F.desc("score"), F.asc("sid")).limit(k))
    w = Window.orderBy(F.desc("score"), F.asc("sid"))
    return ranked.select(F.row_number().over(w).alias("rank"), F.col("sid").alias("post_id"),
                         "post_title", "score")


def word_document_frequency(spark: SparkSession, location: str) -> DataFrame:
    """Items and rows per (word, type) over the whole index, repeats pre-aggregated."""
    idx = Sources(spark, location).search_index
    per_item = idx.groupBy("word", "type", "sid").agg(F.count("*").alias("n"))
    return per_item.groupBy("word", "type").agg(F.count("*").alias("items"),
                                                F.sum("n").alias("rows"))


def top_words_per_major(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The ``k`` words found in the most posts of each major."""
    p = plan(spark, location)
    majors = (_named_links(p).where(F.col("taxonomy") == "major")
              .select(F.col("object_id").alias("sid"), F.col("name").alias("major")).distinct())
    words = (p.src.search_index.where(F.col("type") == "node").select("sid", "word").distinct())
    counts = (words.join(majors, "sid").groupBy("major", "word")
              .agg(F.count("*").alias("posts")))
    w = Window.partitionBy("major").orderBy(F.desc("posts"), F.asc("word"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("major", "rank", "word", "posts"))


def approx_distinct_words(spark: SparkSession, location: str) -> DataFrame:
    """HyperLogLog estimates of distinct words per index type and overall."""
    idx = Sources(spark, location).search_index
    return (idx.rollup("type")
            .agg(F.approx_count_distinct("word", 0.005).cast("double").alias("distinct_words")))


def approx_top_words(spark: SparkSession, location: str, share: float = 0.0045) -> DataFrame:
    """Words holding at least ``share`` of all index rows, with their row counts.

    One pass over the index keeps a frequent-items sketch of fixed size, whose counts may be
    slightly off; the threshold sits between the must-return and must-not-return shares.
    """
    idx = Sources(spark, location).search_index
    most = int(1 / share) + 1
    sketched = idx.agg(F.count("*").alias("total_rows"),
                       F.expr(f"approx_top_k(word, {most}, 100000)").alias("top"))
    return (sketched.select("total_rows", F.inline("top"))
            .where(F.col("count") >= F.col("total_rows") * share)
            .select(F.col("item").alias("word"), F.col("count").cast("double").alias("est_rows")))


def author_activity(spark: SparkSession, location: str) -> DataFrame:
    """Per author: items, scholarships, published items, revisions, first and last activity."""
    src = Sources(spark, location)
    nodes = src.node.groupBy("uid").agg(
        F.count("*").alias("nodes"),
        F.count(F.when(F.col("type") == "scholarship", 1)).alias("scholarships"),
        F.count(F.when(F.col("status") == 1, 1)).alias("published"),
        F.min("created").alias("n_first"), F.max("created").alias("n_last"))
    revs = src.node_revisions.groupBy("uid").agg(
        F.countDistinct("vid").alias("revisions"),
        F.min("timestamp").alias("r_first"), F.max("timestamp").alias("r_last"))
    rows = nodes.join(revs, "uid", "full")
    return rows.select(
        "uid",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("nodes", "scholarships", "published", "revisions")],
        epoch_to_datetime(F.least("n_first", "r_first")).alias("first_activity"),
        epoch_to_datetime(F.greatest("n_last", "r_last")).alias("last_activity"))


def revision_history(spark: SparkSession, location: str) -> DataFrame:
    """Per scholarship item: revisions, first/last/current ids, newer drafts, save times."""
    src = Sources(spark, location)
    nodes = src.node.where(F.col("type") == "scholarship").select("nid", F.col("vid").alias("current_vid"))
    revs = src.node_revisions.select("nid", "vid", "timestamp").distinct()
    per = (revs.join(nodes, "nid")
           .groupBy("nid").agg(
               F.countDistinct("vid").alias("revisions"), F.min("vid").alias("first_vid"),
               F.max("vid").alias("last_vid"),
               F.countDistinct(F.when(F.col("vid") > F.col("current_vid"), F.col("vid"))).alias("newer_drafts"),
               F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")))
    exists = src.node_revisions.select(F.col("vid").alias("current_vid")).distinct().withColumn("_e", F.lit(True))
    return (nodes.join(per, "nid", "left").join(exists, "current_vid", "left")
            .select("nid", F.coalesce("revisions", F.lit(0)).cast("bigint").alias("revisions"),
                    "first_vid", "last_vid", "current_vid",
                    F.coalesce("_e", F.lit(False)).alias("current_exists"),
                    F.coalesce("newer_drafts", F.lit(0)).cast("bigint").alias("newer_drafts"),
                    epoch_to_datetime("t0").alias("first_saved"),
                    epoch_to_datetime("t1").alias("last_saved")))


def monthly_edit_activity(spark: SparkSession, location: str) -> DataFrame:
    """Revisions saved per UTC month and content type: count, items and editors."""
    src = Sources(spark, location)
    revs = src.node_revisions.select("vid", "nid", "uid", "timestamp").distinct()
    rows = revs.join(src.node.select("nid", "type"), "nid")
    return (rows.groupBy(F.date_format(epoch_to_datetime("timestamp"), "yyyy-MM").alias("month"), "type")
            .agg(F.count("*").alias("revisions"), F.countDistinct("nid").alias("items"),
                 F.countDistinct("uid").alias("editors")))
