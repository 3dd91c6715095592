"""Declared schemas of the ten source tables and the seven target tables."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Source tables as the content store dumps them. Integers are bigint unless noted.
SOURCE_SCHEMAS: dict[str, str] = {
    "node": "nid bigint, vid bigint, type string, title string, uid bigint, status int, "
            "created bigint, changed bigint, promote int, sticky int",
    "node_revisions": "vid bigint, nid bigint, uid bigint, title string, body string, "
                      "teaser string, log string, timestamp bigint, format int",
    "url_alias": "pid bigint, src string, dst string",
    "term_data": "tid bigint, vid bigint, name string, description string, weight int",
    "term_hierarchy": "tid bigint, parent bigint",
    "term_node": "nid bigint, tid bigint",
    "search_index": "word string, sid bigint, type string, score double",
    "content_field_class": "vid bigint, delta int, nid bigint, field_class_value string",
    "content_field_fields": "vid bigint, delta int, nid bigint, field_fields_value string",
    "content_type_scholarship": "vid bigint, nid bigint, field_need_value string, "
                                "field_uf_value string, field_gpa_value string, "
                                "field_deadline_value string, field_value_value string, "
                                "field_expire_value string",
}

# Identifying columns of each source table, used by validation and de-duplication.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "node": ("nid",),
    "node_revisions": ("vid",),
    "url_alias": ("pid",),
    "term_data": ("tid",),
    "term_hierarchy": ("tid", "parent"),
    "term_node": ("nid", "tid"),
    "search_index": ("sid", "word", "type"),
    "content_field_class": ("vid", "delta"),
    "content_field_fields": ("vid", "delta"),
    "content_type_scholarship": ("vid",),
}

# Column naming the item a source row belongs to, for tables that point at items.
ITEM_COLUMN: dict[str, str] = {
    "node_revisions": "nid",
    "term_node": "nid",
    "search_index": "sid",
    "content_field_class": "nid",
    "content_field_fields": "nid",
    "content_type_scholarship": "nid",
}

TARGET_SCHEMAS: dict[str, str] = {
    "posts": "id bigint, post_author bigint, post_date timestamp_ntz, post_content string, "
             "post_title string, post_excerpt string, post_name string, "
             "post_modified timestamp_ntz, post_type string, post_status string",
    "postmeta": "post_id bigint, meta_key string, meta_value string",
    "terms": "term_id bigint, name string, slug string, term_group bigint, taxonomy string",
    "term_taxonomy": "term_taxonomy_id bigint, term_id bigint, taxonomy string, "
                     "description string, parent bigint, count bigint",
    "term_relationships": "object_id bigint, term_taxonomy_id bigint, taxonomy string",
    "comments": "comment_id bigint, comment_post_id bigint, comment_author string, "
                "comment_date timestamp_ntz, comment_content string",
    "links": "link_id bigint, link_url string, link_name string",
}

TARGET_KEYS: dict[str, tuple[str, ...]] = {
    "posts": ("id",),
    "postmeta": ("post_id", "meta_key"),
    "terms": ("term_id",),
    "term_taxonomy": ("term_taxonomy_id",),
    "term_relationships": ("object_id", "term_taxonomy_id"),
}

TARGET_ORDER = ("posts", "postmeta", "terms", "term_taxonomy", "term_relationships",
                "comments", "links")


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)
