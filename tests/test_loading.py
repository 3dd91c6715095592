"""Load files hold the site's rows as SQL, and empty the tables first."""

from __future__ import annotations

import glob
import tempfile

import pytest

from sitemigrate.plans import sql
from sitemigrate.plans.loading import LEFT_OUT, inserts, write_load_files
from sitemigrate.sources.schemas import TARGET_SCHEMAS, struct


def expected(con, target: str) -> list[str]:
    fields = [f for f in struct(TARGET_SCHEMAS[target]).fields if f.name != LEFT_OUT.get(target)]
    names = ", ".join(f.name for f in fields)
    out = []
    for row in con.execute(f"SELECT {names} FROM ({sql.load('migrate_' + target)})").fetchall():
        values = []
        for value in row:
            if isinstance(value, str):
                value = "".join({"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r", "\0": "\\0"}.get(c, c)
                                for c in value)
            values.append("NULL" if value is None else str(value) if isinstance(value, int) else f"'{value}'")
        out.append(f"INSERT INTO x_{target} ({names}) VALUES ({', '.join(values)});")
    return out


def test_texts_are_escaped(spark):
    """A made-up text of all characters that need it."""
    rows = spark.createDataFrame([(1, "k", "\\'\n\r\0\t\"é;"), (2, "k", None)], TARGET_SCHEMAS["postmeta"])
    head = "INSERT INTO postmeta (post_id, meta_key, meta_value) VALUES "
    assert sorted(r.statement for r in inserts(rows, "postmeta").collect()) == [
        head + "(1, 'k', '\\\\\\'\\n\\r\\0\t\"é;');", head + "(2, 'k', NULL);"]
