"""Streaming versions of the migration: posts, meta, term links, facets, codes, words.

Each job reads its source tables as streams of appended rows (new files under
``<location>/<table>.parquet*``), keeps its result current batch by batch, and returns the
result as it stands once every available file is processed. The state folder (default: a
new folder under the session's shared folder) holds the stream checkpoint, the
accumulated rows and the change logs, so a restarted job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..config import MigrationConfig
from ..functions.codes import code_number
from ..plans import meta as meta_plan
from ..plans import posts as posts_plan
from ..plans import taxonomy
from ..plans.audits import _latest_code_rows
from ..plans.site import SitePlan
from ..session import materialize, scratch_path
from ..sources.publish import TargetStore
from ..sources.schemas import SOURCE_SCHEMAS, TARGET_SCHEMAS
from .runner import run_item_stream
from .state import AccumulatedSources, StreamState

POST_TABLES = ["node", "node_revisions", "url_alias"]
META_TABLES = ["content_type_scholarship", "node", "node_revisions"]
CODE_TABLES = ["content_field_class", "content_field_fields", "node", "node_revisions"]
LINK_TABLES = ["node", "node_revisions", "term_data", "term_hierarchy", "term_node",
               "search_index", "content_field_class", "content_field_fields"]

CODE_ROWS = "nid bigint, vid bigint, delta int, field string, value string"
LINK_ROWS = "object_id bigint, kind string, tid bigint, label string"


def _touched_ids(src, touched: DataFrame) -> DataFrame:
    """Ids of the touched items that are posts, written once: each derived table joins them."""
    nodes = src.node.join(touched, "nid", "left_semi")
    return materialize(posts_plan.post_ids(nodes, src.node_revisions, MigrationConfig()),
                       "touched-posts")


def stream_posts_upsert(spark: SparkSession, location: str, state_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Posts kept current by id while node, revision and alias rows arrive."""
    def derive(src, touched):
        nodes = src.node.join(touched, "nid", "left_semi")
        posts = posts_plan.migrate_posts(nodes, src.node_revisions, src.url_alias)
        return {"posts": posts.withColumn("_key", F.col("id"))}

    state = run_item_stream(spark, location, state_dir or scratch_path(spark, "stream-posts"),
                            POST_TABLES, derive, {"posts": TARGET_SCHEMAS["posts"]},
                            files_per_batch)
    return state.current("posts", TARGET_SCHEMAS["posts"])


def stream_postmeta_latest(spark: SparkSession, location: str, state_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Post meta kept current as field revisions arrive; the newest revision wins."""
    def derive(src, touched):
        ids = _touched_ids(src, touched)
        rows = src.content_type_scholarship.join(touched, "nid", "left_semi")
        meta = meta_plan.scalar_meta(rows, ids)
        return {"postmeta": meta.withColumn("_key", F.col("post_id"))}

    state = run_item_stream(spark, location, state_dir or scratch_path(spark, "stream-meta"),
                            META_TABLES, derive, {"postmeta": TARGET_SCHEMAS["postmeta"]},
                            files_per_batch)
    return state.current("postmeta", TARGET_SCHEMAS["postmeta"])


def stream_unknown_codes(spark: SparkSession, location: str, state_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Class and major values matching no code, counted over posts' latest rows as they
    arrive; a newer revision of an item replaces its earlier rows."""
    cfg = MigrationConfig()

    def derive(src, touched):
        site = SitePlan(src, cfg, ids=_touched_ids(src, touched))
        rows = _latest_code_rows(site)
        n = F.when(F.col("field") == "class", F.lit(len(cfg.class_labels))
                   ).otherwise(F.lit(len(cfg.major_labels)))
        d = code_number("value")
        known = F.coalesce((d == F.floor(d)) & (d >= 1) & (d <= n), F.lit(False))
        unknown = rows.where(F.col("value").isNotNull() & ~known)
        return {"codes": unknown.withColumn("_key", F.col("nid"))}

    state = run_item_stream(spark, location, state_dir or scratch_path(spark, "stream-codes"),
                            CODE_TABLES, derive, {"codes": CODE_ROWS}, files_per_batch)
    rows = state.current("codes", CODE_ROWS)
    return rows.groupBy("field", "value").agg(F.countDistinct("vid", "delta").alias("rows"),
                                              F.countDistinct("nid").alias("posts"))


def _link_derive(cfg: MigrationConfig):
    def derive(src, touched):
        ids = _touched_ids(src, touched)
        posts = ids.select(F.col("id").alias("nid"))
        tags = (src.term_node.join(touched, "nid", "left_semi").join(posts, "nid", "left_semi")
                .select(F.col("nid").alias("object_id"), F.lit("category").alias("kind"),
                        "tid", F.lit(None).cast("string").alias("label")))
        deg = (meta_plan.degree_meta(src.search_index.join(touched.withColumnRenamed("nid", "sid"),
                                                             "sid", "left_semi"), ids, cfg)
               .where(F.col("degree").isNotNull())
               .select(F.col("post_id").alias("object_id"), F.lit("degree").alias("kind"),
                       F.lit(None).cast("bigint").alias("tid"), F.col("degree").alias("label")))

        def labels(df, kind):
            return df.select(F.col("post_id").alias("object_id"), F.lit(kind).alias("kind"),
                             F.lit(None).cast("bigint").alias("tid"), "label")

        cls = labels(meta_plan.class_meta(src.content_field_class.join(touched, "nid", "left_semi"),
                                          ids, cfg), "class")
        maj = labels(meta_plan.major_meta(src.content_field_fields.join(touched, "nid", "left_semi"),
                                          ids, cfg), "major")
        status = (src.node.join(posts, "nid", "left_semi")
                  .select(F.col("nid").alias("object_id"), F.lit("status").alias("kind"),
                          F.lit(None).cast("bigint").alias("tid"),
                          F.when(F.col("status") == 1, "publish").otherwise("private").alias("label")))
        rows = tags.unionByName(deg).unionByName(cls).unionByName(maj).unionByName(status).distinct()
        return {"links": rows.withColumn("_key", F.col("object_id"))}

    return derive


def _current_links(state: StreamState, cfg: MigrationConfig) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Resolve the current per-post link rows against taxonomy rows built from all the
    terms and labels seen so far, so late labels still get the batch ids."""
    rows = state.current("links", LINK_ROWS)
    src = AccumulatedSources(state)
    sources = taxonomy.source_terms(src.term_data, src.term_hierarchy, src.term_node, cfg)
    class_labels = rows.where(F.col("kind") == "class").select(F.col("object_id").alias("post_id"), "label")
    major_labels = rows.where(F.col("kind") == "major").select(F.col("object_id").alias("post_id"), "label")
    added = taxonomy.new_terms(state.spark, sources, class_labels, major_labels, cfg)
    tax = materialize(taxonomy.taxonomy_rows(src.term_data, src.term_hierarchy, sources, added),
                      "taxonomy-rows")
    named = tax.select("term_taxonomy_id", "term_id", "taxonomy", "name")
    cat = (rows.where(F.col("kind") == "category")
           .join(named.where(F.col("taxonomy") == cfg.category_taxonomy)
                 .select(F.col("term_id").alias("tid"), "term_taxonomy_id", "taxonomy"), "tid")
           .select("object_id", "term_taxonomy_id", "taxonomy"))
    by_name = (rows.where(F.col("kind").isin("degree", "class", "major"))
               .join(named.select(F.col("taxonomy").alias("kind"), F.col("name").alias("label"),
                                  "term_taxonomy_id", "taxonomy"), ["kind", "label"])
               .select("object_id", "term_taxonomy_id", "taxonomy"))
    links = cat.unionByName(by_name).distinct()
    status = rows.where(F.col("kind") == "status").select("object_id", F.col("label").alias("post_status"))
    return links, status, tax


def stream_term_links(spark: SparkSession, location: str, state_dir: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Post-term links kept current as tags, degree words and field values arrive."""
    cfg = MigrationConfig()
    state = run_item_stream(spark, location, state_dir or scratch_path(spark, "stream-links"),
                            LINK_TABLES, _link_derive(cfg), {"links": LINK_ROWS}, files_per_batch)
    return _current_links(state, cfg)[0]


def stream_facet_counts(spark: SparkSession, location: str, state_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Published posts per taxonomy row, kept current while sources arrive."""
    cfg = MigrationConfig()
    state = run_item_stream(spark, location, state_dir or scratch_path(spark, "stream-facets"),
                            LINK_TABLES, _link_derive(cfg), {"links": LINK_ROWS}, files_per_batch)
    links, status, tax = _current_links(state, cfg)
    published = status.where(F.col("post_status") == "publish").select("object_id")
    counts = (links.join(published, "object_id", "left_semi")
              .groupBy("term_taxonomy_id").agg(F.countDistinct("object_id").alias("published")))
    return (tax.join(counts, "term_taxonomy_id", "left")
            .select("term_taxonomy_id", "taxonomy", "name", "slug",
                    F.coalesce("published", F.lit(0)).cast("bigint").alias("published")))


def stream_word_frequency(spark: SparkSession, location: str, state_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Items and rows per (word, type) kept current while the index arrives.

    Two stateful streaming aggregations run over the same files: row counts, and item
    counts over rows de-duplicated by (word, type, sid). Each writes its updated groups to
    a change log; the result joins their newest values.
    """
    state_dir = (state_dir or scratch_path(spark, "stream-words")).rstrip("/")
    store = TargetStore(spark, state_dir)

    def run(name, agg):
        reader = spark.readStream.schema(SOURCE_SCHEMAS["search_index"])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream = reader.parquet(f"{location.rstrip('/')}/search_index.parquet*")
        done = {e.run_id for e in store.events() if e.event == "written" and e.target == name}

        def handle(batch, epoch):
            tag = f"{name}-{epoch}"
            if tag in done:
                return
            store.write_target(tag, name, batch.withColumn("_epoch", F.lit(epoch).cast("bigint")))

        (agg(stream).writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", f"{state_dir}/_checkpoint_{name}")
         .trigger(availableNow=True).start().awaitTermination())

    run("rows", lambda s: s.groupBy("word", "type").agg(F.count("*").alias("rows")))
    run("items", lambda s: s.dropDuplicates(["word", "type", "sid"])
        .groupBy("word", "type").agg(F.count("*").alias("items")))

    def newest(name, col):
        paths = [e.path for e in store.events() if e.event == "written" and e.target == name]
        if not paths:
            return spark.createDataFrame([], f"word string, type string, {col} bigint")
        df = spark.read.parquet(*paths)
        top = df.groupBy("word", "type").agg(F.max("_epoch").alias("_epoch"))
        return df.join(top, ["word", "type", "_epoch"], "left_semi").select("word", "type", col)

    return newest("items", "items").join(newest("rows", "rows"), ["word", "type"])


__all__ = ["stream_posts_upsert", "stream_postmeta_latest", "stream_unknown_codes",
           "stream_term_links", "stream_facet_counts", "stream_word_frequency"]
