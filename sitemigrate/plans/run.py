"""Whole-site runs: build, check and publish all targets; resume; merge changed posts.

A run validates the sources, writes each target once (posts first, so later targets read
the written post ids instead of re-deriving them), checks the target laws on what was
written, and only then publishes all seven targets in one event.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..config import MigrationConfig
from ..operators.keys import assign_ids
from ..operators.tables import append
from ..session import materialize, shared_dir
from ..sources.publish import TargetStore, Written, empty_like, source_fingerprint
from ..sources.schemas import SOURCE_SCHEMAS, TARGET_ORDER, TARGET_SCHEMAS
from ..sources.tables import Sources
from ..sources.validate import ValidationFailed, blocking_violations, validate_sources
from . import taxonomy
from .posts import POST_COLUMNS, REVISION_COLUMNS, saved_revisions
from .site import SitePlan


class TargetCheckFailed(RuntimeError):
    """Built targets break a law of the published site; nothing was published."""


class SourcesChanged(RuntimeError):
    """Source files were replaced while a run was reading them; nothing was published."""


class StopRequested(RuntimeError):
    """Raised by ``stop_after`` to halt a run part-way, as a crash would."""


def default_target(spark: SparkSession, location: str) -> str:
    """The folder under the shared one that holds the migration of ``location``."""
    name = uuid.uuid5(uuid.NAMESPACE_URL, location.rstrip("/")).hex
    return f"{shared_dir(spark)}/site-{name}"


def _site_fingerprint(spark: SparkSession, location: str, cfg: MigrationConfig,
                      major_labels: DataFrame | None = None) -> str:
    purpose = f"site {cfg}"
    if major_labels is not None:
        total = F.sum(F.xxhash64("code", "label").cast("decimal(20,0)"))
        purpose += f" labels {major_labels.agg(total).first()[0]}"
    return source_fingerprint(spark, location, SOURCE_SCHEMAS, purpose)


def check_sources(sources: Sources) -> None:
    sources.check_all()
    bad = blocking_violations(validate_sources(sources))
    if bad:
        raise ValidationFailed(f"source checks failed: {bad}")


def _violations(spark: SparkSession, written: dict[str, Written]) -> list[str]:
    read = {name: spark.read.parquet(w.path) for name, w in written.items()}
    posts, meta, terms = read["posts"], read["postmeta"], read["terms"]
    tax, links = read["term_taxonomy"], read["term_relationships"]
    problems = []

    def dup(df, keys, label):
        if df.groupBy(*keys).count().where("count > 1").limit(1).count():
            problems.append(f"repeated {label}")

    def orphan(df, col, parent, pcol, label):
        if df.join(parent.select(F.col(pcol).alias(col)), col, "left_anti").limit(1).count():
            problems.append(f"orphan {label}")

    dup(posts, ["id"], "post id")
    dup(terms, ["term_id"], "term id")
    dup(tax, ["term_id", "taxonomy"], "(term_id, taxonomy)")
    dup(tax, ["term_taxonomy_id"], "taxonomy id")
    dup(links, ["object_id", "term_taxonomy_id"], "link")
    dup(meta, ["post_id", "meta_key"], "meta key of a post")
    orphan(links, "object_id", posts, "id", "link post")
    orphan(links, "term_taxonomy_id", tax, "term_taxonomy_id", "link taxonomy row")
    orphan(meta, "post_id", posts, "id", "meta post")
    total = tax.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    if total != written["term_relationships"].row_count:
        problems.append(f"counts sum to {total}, links are {written['term_relationships'].row_count}")
    return problems


def build_targets(store: TargetStore, run_id: str, sources: Sources, cfg: MigrationConfig,
                  done: dict[str, Written] | None = None, stop_after: int | None = None,
                  major_labels: DataFrame | None = None) -> dict[str, Written]:
    """Write every target not already in ``done``; ``stop_after`` halts after that many."""
    spark = sources.spark
    written = dict(done or {})
    fresh = 0

    def put(name, make):
        nonlocal fresh
        if name in written:
            return
        if stop_after is not None and fresh >= stop_after:
            raise StopRequested(f"stopped before {name}")
        written[name] = store.write_target(run_id, name, make())
        fresh += 1

    put("posts", lambda: SitePlan(sources, cfg).posts)
    ids = spark.read.parquet(written["posts"].path).select("id")
    site = SitePlan(sources, cfg, ids=ids, major_labels=major_labels)
    put("postmeta", lambda: site.postmeta)
    put("terms", lambda: site.terms)
    put("term_relationships", lambda: site.links.select(*taxonomy.LINK_COLUMNS))
    links = spark.read.parquet(written["term_relationships"].path)
    put("term_taxonomy", lambda: taxonomy.with_counts(site.taxonomy_rows, links))
    put("comments", lambda: empty_like(spark, TARGET_SCHEMAS["comments"]))
    put("links", lambda: empty_like(spark, TARGET_SCHEMAS["links"]))
    return written


def _require_valid(spark: SparkSession, written: dict[str, Written]) -> None:
    problems = _violations(spark, written)
    if problems:
        raise TargetCheckFailed("; ".join(problems))


def _write_links(store: TargetStore, run_id: str, written: dict[str, Written],
                 links: DataFrame, taxonomy_rows: DataFrame) -> None:
    """Write the links, then the taxonomy rows with the number of links written for each."""
    written["term_relationships"] = store.write_target(run_id, "term_relationships", links)
    links = store.spark.read.parquet(written["term_relationships"].path)
    written["term_taxonomy"] = store.write_target(
        run_id, "term_taxonomy", taxonomy.with_counts(taxonomy_rows, links))


def _build_and_publish(store: TargetStore, location: str, cfg: MigrationConfig,
                       major_labels: DataFrame | None, fingerprint: str,
                       pending: tuple[str, dict[str, Written]] | None,
                       stop_after: int | None = None) -> DataFrame:
    """Build what a run lacks from one listing of the source files, and publish all targets.

    The files are compared again before publishing, so a site never mixes two exports.
    """
    sources = Sources(store.spark, location)
    check_sources(sources)
    run_id, done = pending or (store.start_run(fingerprint), {})
    written = build_targets(store, run_id, sources, cfg, done, stop_after, major_labels)
    _require_valid(store.spark, written)
    if _site_fingerprint(store.spark, location, cfg, major_labels) != fingerprint:
        raise SourcesChanged(f"files under {location} changed during run {run_id}")
    store.publish(run_id, written)
    return store.counts_frame(written, TARGET_ORDER)


def migrate_site(spark: SparkSession, location: str, target: str | None = None,
                 cfg: MigrationConfig | None = None, stop_after: int | None = None,
                 major_labels: DataFrame | None = None) -> DataFrame:
    """Migrate the whole site from ``location`` and publish it at ``target``.

    ``major_labels`` is the site's own list of majors, a table of ``code`` and ``label``.
    Returns one row per target with the number of rows written.
    """
    cfg = cfg or MigrationConfig()
    store = TargetStore(spark, target or default_target(spark, location))
    fingerprint = _site_fingerprint(spark, location, cfg, major_labels)
    return _build_and_publish(store, location, cfg, major_labels, fingerprint, None, stop_after)


def resume_site_migration(spark: SparkSession, location: str, target: str | None = None,
                          cfg: MigrationConfig | None = None,
                          major_labels: DataFrame | None = None) -> DataFrame:
    """Complete a stopped run on these sources, keeping the targets it finished.

    After a successful run on the same sources it changes nothing and returns the
    published counts.
    """
    cfg = cfg or MigrationConfig()
    store = TargetStore(spark, target or default_target(spark, location))
    fingerprint = _site_fingerprint(spark, location, cfg, major_labels)
    pending = store.open_run(fingerprint)
    if pending is None and store.fingerprint_of_published() == fingerprint:
        return store.counts_frame(store.published(), TARGET_ORDER)
    return _build_and_publish(store, location, cfg, major_labels, fingerprint, pending)


def linked_terms(store: TargetStore, group: str) -> DataFrame:
    """The published terms of one group: ``name``, ``slug`` and the number of linked ``posts``."""
    counts = store.read("term_taxonomy").where(F.col("taxonomy") == group)
    return (store.read("terms").where(F.col("taxonomy") == group).select("term_id", "name", "slug")
            .join(counts.select("term_id", F.col("count").alias("posts")), "term_id").drop("term_id"))


def published_posts(store: TargetStore, cfg: MigrationConfig) -> DataFrame:
    """The published posts, without the saved revisions that may stand beside them."""
    return store.read("posts").where(F.col("post_type") == cfg.post_type).select(*POST_COLUMNS)


def add_revisions(spark: SparkSession, location: str, target: str | None = None,
                  cfg: MigrationConfig | None = None) -> DataFrame:
    """Add the saved revisions of the published posts to the posts target; returns them.

    Published posts stay as they are. Without a publication, posts and their meta are
    published first. Merges publish posts alone, so add the revisions again after one: their
    ids follow the posts', and nothing refers to them.
    """
    cfg = cfg or MigrationConfig()
    store = TargetStore(spark, target or default_target(spark, location))
    if "posts" not in store.published():
        incremental_posts_merge(spark, location, store.location, cfg)
    posts, previous = published_posts(store, cfg), store.published()
    sources = Sources(spark, location)
    added = materialize(saved_revisions(posts, sources.node, sources.node_revisions, cfg),
                        "revisions")
    parents = posts.withColumn("post_parent", F.lit(0).cast("bigint"))
    run_id = store.start_run(source_fingerprint(spark, location, ("node", "node_revisions"),
                                                f"revisions {cfg}"))
    written = {**previous, "posts": store.write_target(run_id, "posts", append(parents, added))}
    if "terms" in previous:
        _require_valid(spark, written)
    store.publish(run_id, written)
    return added


def _row_hash(df: DataFrame, key: str) -> DataFrame:
    cols = [c for c in df.columns if c != key]
    return df.select(key, F.xxhash64(*[F.col(c) for c in cols]).alias("_h"))


def _set_hash(meta: DataFrame) -> DataFrame:
    """An order-free fingerprint of each post's meta rows, without collecting them."""
    return (meta.groupBy("post_id")
            .agg(F.sum(F.xxhash64("meta_key", "meta_value").cast("decimal(20,0)")).alias("_s"),
                 F.count("*").alias("_c"))
            .select(F.col("post_id").alias("id"), "_s", "_c"))


def incremental_posts_merge(spark: SparkSession, location: str, target: str | None = None,
                            cfg: MigrationConfig | None = None) -> DataFrame:
    """Upsert changed posts and their meta into the published targets; drop items that left.

    A post is replaced, with its meta, when its row or its meta rows differ from the
    published ones; posts whose item is gone or no longer qualifies are removed, with their
    links. New posts get their links from the next taxonomy merge. Without source changes
    nothing is written.
    """
    cfg = cfg or MigrationConfig()
    store = TargetStore(spark, target or default_target(spark, location))
    sources = Sources(spark, location)
    check_sources(sources)
    fresh_posts = materialize(SitePlan(sources, cfg).posts, "merge-posts")
    fresh_meta = materialize(SitePlan(sources, cfg, ids=fresh_posts.select("id")).postmeta,
                             "merge-meta")
    previous = store.published()
    if "posts" in previous:
        old_posts, old_meta = published_posts(store, cfg), store.read("postmeta")
    else:
        old_posts = empty_like(spark, TARGET_SCHEMAS["posts"])
        old_meta = empty_like(spark, TARGET_SCHEMAS["postmeta"])

    new_h, old_h = _row_hash(fresh_posts, "id"), _row_hash(old_posts, "id")
    post_changes = (new_h.join(old_h.withColumnRenamed("_h", "_old"), "id", "left")
                    .where(F.col("_old").isNull() | (F.col("_h") != F.col("_old")))
                    .select("id"))
    meta_changes = (_set_hash(fresh_meta).join(new_h.select("id"), "id", "left_semi")
                    .join(_set_hash(old_meta).withColumnsRenamed({"_s": "_os", "_c": "_oc"}),
                          "id", "full")
                    .where(~F.col("_s").eqNullSafe(F.col("_os"))
                           | ~F.col("_c").eqNullSafe(F.col("_oc")))
                    .join(new_h.select("id"), "id", "left_semi").select("id"))
    changed = materialize(post_changes.unionByName(meta_changes).distinct(), "merge-changed")
    removed = materialize(old_h.select("id").join(new_h.select("id"), "id", "left_anti"),
                          "merge-removed")
    n_changed, n_removed = changed.count(), removed.count()
    if "posts" in previous and n_changed == 0 and n_removed == 0:
        return old_posts
    touched = changed.unionByName(removed)
    posts = (old_posts.join(touched, "id", "left_anti")
             .unionByName(fresh_posts.join(changed, "id", "left_semi")))
    meta = (old_meta.join(touched.withColumnRenamed("id", "post_id"), "post_id", "left_anti")
            .unionByName(fresh_meta.join(changed.withColumnRenamed("id", "post_id"),
                                         "post_id", "left_semi")))
    run_id = store.start_run(source_fingerprint(spark, location, ("node", "node_revisions",
                                                                  "url_alias",
                                                                  "content_type_scholarship"),
                                                f"posts merge {cfg}"))
    written = dict(previous)
    written["posts"] = store.write_target(run_id, "posts", posts)
    written["postmeta"] = store.write_target(run_id, "postmeta", meta)
    if "terms" in previous:
        if n_removed:
            links = store.read("term_relationships").join(
                removed.withColumnRenamed("id", "object_id"), "object_id", "left_anti")
            _write_links(store, run_id, written, links.select(*taxonomy.LINK_COLUMNS),
                         store.read("term_taxonomy").drop("count"))
        _require_valid(spark, written)
    store.publish(run_id, written, detail={"merge": {"changed": n_changed,
                                                     "removed": n_removed}})
    return spark.read.parquet(written["posts"].path)


def migrate_revisions(spark: SparkSession, location: str) -> DataFrame:
    """Saved revisions of the posts, added to the posts published under the shared folder."""
    return add_revisions(spark, location).select(*REVISION_COLUMNS)


def migrate_site_job(spark: SparkSession, location: str) -> DataFrame:
    """The whole migration, published under the session's shared folder."""
    return migrate_site(spark, location)


def resume_site_migration_job(spark: SparkSession, location: str) -> DataFrame:
    """Finish (or confirm) the migration published under the session's shared folder."""
    return resume_site_migration(spark, location)


def incremental_posts_merge_job(spark: SparkSession, location: str) -> DataFrame:
    """Merge changed posts into the migration published under the shared folder."""
    return incremental_posts_merge(spark, location)


def incremental_taxonomy_merge(spark: SparkSession, location: str, target: str | None = None,
                               cfg: MigrationConfig | None = None) -> DataFrame:
    """Add new terms, taxonomy rows and links from current sources, keeping published ids.

    Published terms keep their ids: source terms are matched by source id, the others by
    group and name. A new term gets the next free id; a source id already taken by another
    published term also gets the next free id. Taxonomy rows keep their ids likewise, and
    links of published posts are rebuilt from the current sources onto the stable ids, with
    counts taken last. The published id of every source term is stored with the targets, so
    later merges find it again.
    Published terms no longer in use stay, with a count of 0. Returns the taxonomy rows.
    """
    cfg = cfg or MigrationConfig()
    store = TargetStore(spark, target or default_target(spark, location))
    previous = store.published()
    if "terms" not in previous:
        return _first_taxonomy(spark, location, target, cfg)
    sources = Sources(spark, location)
    check_sources(sources)
    site = SitePlan(sources, cfg, ids=published_posts(store, cfg).select("id"))
    fresh = site.taxonomy_rows
    old_terms = store.read("terms")
    old_tax = store.read("term_taxonomy")
    is_cat = F.col("taxonomy") == cfg.category_taxonomy
    ident = F.when(is_cat, F.col("term_id").cast("string")).otherwise(F.col("name"))
    # Until a merge has to renumber one, every published source term has its source id.
    source_ids = (store.read("source_terms") if "source_terms" in previous else
                  old_terms.where(is_cat).select(F.col("term_id").alias("source_id"), "term_id"))
    old_keys = (old_terms.where(~is_cat)
                .select("taxonomy", F.col("name").alias("_ident"), F.col("term_id").alias("_old_id"))
                .unionByName(source_ids.select(
                    F.lit(cfg.category_taxonomy).alias("taxonomy"),
                    F.col("source_id").cast("string").alias("_ident"),
                    F.col("term_id").alias("_old_id"))))
    keyed = fresh.withColumn("_ident", ident).join(old_keys, ["taxonomy", "_ident"], "left")
    taken = old_terms.select(F.col("term_id").alias("_taken"))
    wanted = keyed.where(F.col("_old_id").isNull())
    # A new source term keeps its source id unless that id is already published.
    keeps_own = (wanted.where(is_cat).join(taken, F.col("term_id") == F.col("_taken"), "left_anti")
                 .withColumn("_new_id", F.col("term_id")))
    needs_id = wanted.join(keeps_own.select("taxonomy", "_ident"), ["taxonomy", "_ident"], "left_anti")
    top = (old_terms.select("term_id").unionByName(keeps_own.select(F.col("_new_id").alias("term_id")))
           .agg((F.coalesce(F.max("term_id"), F.lit(0)) + 1).alias("start")))
    numbered = assign_ids(needs_id, "_new_id", ["term_id"], start_from=top,
                          bucket=F.floor(F.col("term_id") / taxonomy.ID_BUCKET_WIDTH))
    new_terms = keeps_own.unionByName(numbered.select(*keeps_own.columns))
    stable = (keyed.where(F.col("_old_id").isNotNull()).withColumn("_new_id", F.col("_old_id"))
              .unionByName(new_terms.select(*keyed.columns, "_new_id")))
    id_map = stable.select(F.col("term_taxonomy_id").alias("_fresh_tt"), F.col("_new_id"), "taxonomy",
                           "name", "slug", "description", "parent", "term_id")
    old_tt = old_tax.select(F.col("term_id").alias("_new_id"), "taxonomy",
                            F.col("term_taxonomy_id").alias("_old_tt"))
    with_tt = id_map.join(old_tt, ["_new_id", "taxonomy"], "left")
    tt_top = old_tax.agg((F.coalesce(F.max("term_taxonomy_id"), F.lit(0)) + 1).alias("start"))
    new_tt = assign_ids(with_tt.where(F.col("_old_tt").isNull()), "_tt", ["_new_id"], start_from=tt_top,
                        bucket=F.floor(F.col("_new_id") / taxonomy.ID_BUCKET_WIDTH))
    resolved = (with_tt.where(F.col("_old_tt").isNotNull()).withColumn("_tt", F.col("_old_tt"))
                .unionByName(new_tt.select(*with_tt.columns, "_tt")))
    resolved = materialize(resolved, "merge-taxonomy")
    # Parents name term ids, so they follow their terms onto the stable ids.
    parent_map = resolved.where(is_cat).select(F.col("term_id").alias("parent"),
                                               F.col("_new_id").alias("_stable_parent"))
    rows = (resolved.join(parent_map, "parent", "left")
            .withColumn("parent", F.when(F.col("parent") == 0, F.lit(0))
                        .otherwise(F.coalesce("_stable_parent", F.lit(0))).cast("bigint")))
    links = (site.links.join(rows.select(F.col("_fresh_tt").alias("term_taxonomy_id"), "_tt"),
                             "term_taxonomy_id")
             .select("object_id", F.col("_tt").alias("term_taxonomy_id"), "taxonomy").distinct())
    merged_terms = (old_terms.join(rows.select(F.col("_new_id").alias("term_id"), "taxonomy"),
                                   ["term_id", "taxonomy"], "left_anti")
                    .unionByName(rows.select(F.col("_new_id").alias("term_id"), "name", "slug",
                                             F.lit(0).cast("bigint").alias("term_group"), "taxonomy")))
    current = rows.select(F.col("_tt").alias("term_taxonomy_id"), F.col("_new_id").alias("term_id"),
                          "taxonomy", "description", "parent")
    kept = (old_tax.drop("count")
            .join(current.select("term_taxonomy_id"), "term_taxonomy_id", "left_anti"))
    mapped = rows.where(is_cat).select(F.col("term_id").alias("source_id"),
                                       F.col("_new_id").alias("term_id"))
    mapped = mapped.unionByName(source_ids.join(mapped.select("source_id"), "source_id", "left_anti"))
    run_id = store.start_run(source_fingerprint(spark, location, SOURCE_SCHEMAS,
                                                f"taxonomy merge {cfg}"))
    written = dict(previous)
    written["terms"] = store.write_target(run_id, "terms", merged_terms)
    written["source_terms"] = store.write_target(run_id, "source_terms", mapped)
    _write_links(store, run_id, written, links, current.unionByName(kept))
    _require_valid(spark, written)
    store.publish(run_id, written, detail={"merge": "taxonomy"})
    return spark.read.parquet(written["term_taxonomy"].path)


def _first_taxonomy(spark, location, target, cfg) -> DataFrame:
    migrate_site(spark, location, target, cfg)
    return TargetStore(spark, target or default_target(spark, location)).read("term_taxonomy")


def incremental_taxonomy_merge_job(spark: SparkSession, location: str) -> DataFrame:
    """Merge new terms and links into the migration published under the shared folder."""
    return incremental_taxonomy_merge(spark, location)
