"""Small sites written as Parquet source tables, for tests that need exact inputs."""

from __future__ import annotations

import os
import tempfile

from sitemigrate.sources.schemas import SOURCE_SCHEMAS


def write_site(spark, tables: dict[str, list[tuple]], folder: str | None = None) -> str:
    """Write each table (rows in declared column order) and return the folder.

    Tables left out are written empty, so every job can read all ten.
    """
    folder = folder or tempfile.mkdtemp(prefix="site-")
    for name, ddl in SOURCE_SCHEMAS.items():
        df = spark.createDataFrame(tables.get(name, []), ddl)
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def node(nid, vid, title, created, changed, type_, status, uid=7):
    return (nid, vid, type_, title, uid, status, created, changed, 0, 0)


def revision(vid, nid, body, teaser, timestamp=0, uid=7, title="t"):
    return (vid, nid, uid, title, body, teaser, "", timestamp, 1)


# A three-item site with hand-derived results. Item 3 is a page and does not migrate;
# term 30 tags nothing; major code 48 carries a label with a parenthetical.
GOLDEN = {
    "term_data": [(10, 1, "Law (JD)", "d10", 0), (20, 1, "Arts & Sciences", "d20", 0),
                  (30, 1, "Unused", "d30", 0)],
    "term_hierarchy": [(10, 0), (20, 10), (30, 0)],
    "term_node": [(1, 10), (2, 20), (3, 20)],
    "node": [node(1, 11, "A", 0, 86400, "scholarship", 1),
             node(2, 21, "B", 86400, 86400, "scholarship", 0),
             node(3, 31, "C", 0, 0, "page", 1)],
    "node_revisions": [revision(10, 1, "old", "t0"), revision(11, 1, "x<p>&nbsp;</p>y", "t1"),
                       revision(21, 2, '<p class="italic">&nbsp;</p>z', "t2"),
                       revision(31, 3, "p", "t3")],
    "url_alias": [(1, "node/1", "scholarship/a"), (2, "node/2", "2017/09/29/b")],
    "search_index": [("graduate", 1, "field_15", 1.0), ("noise", 1, "node", 1.0)],
    "content_field_class": [(10, 0, 1, "5"), (11, 0, 1, "1"), (11, 1, 1, "2")],
    "content_field_fields": [(21, 0, 2, "48"), (21, 1, 2, "999")],
    "content_type_scholarship": [(10, 1, "0", "0", "2.0", None, "100", None),
                                 (11, 1, "1", None, None, "2018-03-01T00:00:00", "500", None)],
}
