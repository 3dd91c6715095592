"""Expected-result SQL (DuckDB dialect) stating what each query returns, used by the tests.

Each file is one SELECT over the source tables registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


# Jobs whose result, once all input is processed, equals another job's result.
SAME_RESULT = {
    "stream_posts_upsert": "migrate_posts",
    "stream_postmeta_latest": "migrate_postmeta",
    "stream_unknown_codes": "unknown_code_values",
    "stream_term_links": "migrate_term_relationships",
    "stream_facet_counts": "published_facet_counts",
    "stream_word_frequency": "word_document_frequency",
    "incremental_posts_merge": "migrate_posts",
    "resume_site_migration": "migrate_site",
}


def load(name: str) -> str:
    return (_HERE / f"{SAME_RESULT.get(name, name)}.sql").read_text()


def available() -> list[str]:
    return sorted({p.stem for p in _HERE.glob("*.sql")} | set(SAME_RESULT))
