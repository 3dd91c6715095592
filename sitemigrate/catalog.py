"""Every job of the library by name, each a function of (spark, source location).

The command line and the tests look jobs up here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import (addresses, audits, hierarchy, learn, legacy, loading, related, repair, reports,
                    run, search, similarity, site, timeline)
from .sources import validate
from .streaming import jobs as streams, latest

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # the migration and its staging views
    "migrate_posts": site.migrate_posts,
    "migrate_posts_as_written": site.migrate_posts_as_written,
    "migrate_postmeta": site.migrate_postmeta,
    "migrate_postmeta_as_written": site.migrate_postmeta_as_written,
    "latest_class_meta": site.latest_class_meta,
    "latest_major_meta": site.latest_major_meta,
    "degree_meta": site.degree_meta,
    "decode_codes_as_written": site.decode_codes_as_written,
    "migrate_terms": site.migrate_terms,
    "migrate_term_taxonomy": site.migrate_term_taxonomy,
    "migrate_term_relationships": site.migrate_term_relationships,
    "term_slugs": site.term_slugs,
    # whole-site runs
    "migrate_site": run.migrate_site_job,
    "resume_site_migration": run.resume_site_migration_job,
    "incremental_posts_merge": run.incremental_posts_merge_job,
    "incremental_taxonomy_merge": run.incremental_taxonomy_merge_job,
    "assign_post_addresses": addresses.assign_post_addresses,
    "write_load_files": loading.write_load_files,
    "migrate_revisions": run.migrate_revisions,
    "rebuild_search_index": search.rebuild_search_index,
    "validate_sources": validate.validate_sources_job,
    "migrate_site_as_written": legacy.migrate_site_as_written,
    # steps of the legacy parity run
    "migrate_terms_as_written": legacy.migrate_terms_as_written,
    "migrate_term_taxonomy_as_written": legacy.migrate_term_taxonomy_as_written,
    "migrate_term_relationships_as_written": legacy.migrate_term_relationships_as_written,
    "repair_legacy_site": repair.repair_legacy_site,
    "key_violations": legacy.key_violations,
    "legacy_link_audit": legacy.legacy_link_audit,
    "latest_revision": legacy.latest_revision,
    "used_terms": legacy.used_terms,
    "category_taxonomy": legacy.category_taxonomy,
    "current_revision": legacy.current_revision,
    "attach_alias": legacy.attach_alias,
    "direct_links": legacy.direct_links,
    "index_to_meta": legacy.index_to_meta,
    "multi_value_meta": legacy.multi_value_meta,
    "derive_terms": legacy.derive_terms,
    "classify_by_slug": legacy.classify_by_slug,
    "classify_by_usage": legacy.classify_by_usage,
    "link_by_value": legacy.link_by_value,
    "remap_keys": legacy.remap_keys_job,
    "refresh_counts": legacy.refresh_counts,
    # audits
    "unmigrated_items": audits.unmigrated_items,
    "term_migration_status": audits.term_migration_status,
    "body_cleanup_audit": audits.body_cleanup_audit,
    "meta_value_profile": audits.meta_value_profile,
    "field_change_history": audits.field_change_history,
    "posts_as_of": audits.posts_as_of,
    "scholarship_timeline": timeline.scholarship_timeline,
    "unknown_code_values": audits.unknown_code_values,
    "name_clash_terms": audits.name_clash_terms,
    "orphan_rows": audits.orphan_rows,
    "revision_drift": audits.revision_drift,
    "slug_collisions": audits.slug_collisions,
    "post_name_collisions": audits.post_name_collisions,
    "degree_word_variants": audits.degree_word_variants,
    "duplicate_titles": audits.duplicate_titles,
    "multi_alias_posts": audits.multi_alias_posts,
    "multi_parent_terms": audits.multi_parent_terms,
    "redirect_map": audits.redirect_map,
    "shared_label_codes": audits.shared_label_codes,
    # reports
    "published_facet_counts": reports.published_facet_counts,
    "degree_class_cube": reports.degree_class_cube,
    "award_amount_by_major": reports.award_amount_by_major,
    "gpa_requirement_counts": reports.gpa_requirement_counts,
    "deadline_calendar": reports.deadline_calendar,
    "expire_posts": reports.expire_posts,
    "open_scholarships": reports.open_scholarships,
    "approx_award_quantiles": reports.approx_award_quantiles,
    "posts_per_major_year": reports.posts_per_major_year,
    "post_documents": reports.post_documents,
    "term_cooccurrence": reports.term_cooccurrence,
    "keyword_search": reports.keyword_search,
    "word_document_frequency": reports.word_document_frequency,
    "top_words_per_major": reports.top_words_per_major,
    "approx_distinct_words": reports.approx_distinct_words,
    "approx_top_words": reports.approx_top_words,
    "author_activity": reports.author_activity,
    "revision_history": reports.revision_history,
    "monthly_edit_activity": reports.monthly_edit_activity,
    # hierarchy and grouping
    "category_paths": hierarchy.category_paths,
    "category_rollup_counts": hierarchy.category_rollup_counts,
    "hierarchy_cycles": hierarchy.hierarchy_cycles,
    "duplicate_post_groups": hierarchy.duplicate_post_groups,
    # similarity and learning
    "near_duplicate_posts": similarity.near_duplicate_posts,
    "related_posts_approx": related.related_posts_approx,
    "predict_missing_majors": learn.predict_missing_majors,
    "topic_clusters": learn.topic_clusters,
    # streaming
    "stream_latest_revision": latest.stream_latest_revision,
    "stream_posts_upsert": streams.stream_posts_upsert,
    "stream_postmeta_latest": streams.stream_postmeta_latest,
    "stream_unknown_codes": streams.stream_unknown_codes,
    "stream_term_links": streams.stream_term_links,
    "stream_facet_counts": streams.stream_facet_counts,
    "stream_word_frequency": streams.stream_word_frequency,
}
