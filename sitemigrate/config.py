"""Migration settings: content types, field keys and code lists.

The short lists are plain Python data. ``synthetic_major_labels`` names majors by their code;
a site passes its own list of majors as a table (see ``plans.run.migrate_site``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Class standings, code 1 to 6, in code order.
CLASS_LABELS = (
    "High School Senior",
    "College Freshman",
    "College Sophomore",
    "College Junior",
    "College Senior",
    "Graduate Student",
)

# Degree-level terms, in the order they are created.
DEGREE_NAMES = ("Undergraduate", "Graduate", "Professional")

# Codes that share another code's label.
SHARED_MAJOR_CODES = {18: 16, 30: 29, 108: 28}

OTHER_MAJOR_LABEL = "Others"

# Empty paragraphs removed from post bodies, in the order they are removed.
EMPTY_PARAGRAPHS = ('<p>&nbsp;</p>', '<p class="italic">&nbsp;</p>')

# Scalar fields of the scholarship content type that become post meta, and whether a NULL
# value still yields a meta row.
SCALAR_FIELDS = (
    ("field_need_value", True),
    ("field_uf_value", True),
    ("field_gpa_value", False),
    ("field_deadline_value", False),
    ("field_value_value", False),
    ("field_expire_value", False),
)

DEGREE_META_KEY = "field_degrees_value"
CLASS_META_KEY = "field_class_value"
MAJOR_META_KEY = "field_majors_value"
DEGREE_INDEX_TYPE = "field_15"


def synthetic_major_labels(n: int = 114) -> tuple[str, ...]:
    """Synthetic major list: code k is 'Major k', except shared codes reuse their partner's."""
    labels = [f"Major {k}" for k in range(1, n + 1)]
    for code, partner in SHARED_MAJOR_CODES.items():
        if code <= n:
            labels[code - 1] = labels[partner - 1]
    return tuple(labels)


@dataclass(frozen=True)
class MigrationConfig:
    """Everything a migration run can vary."""

    content_types: tuple[str, ...] = ("scholarship",)
    post_type: str = "post"
    category_taxonomy: str = "category"
    class_labels: tuple[str, ...] = CLASS_LABELS
    major_labels: tuple[str, ...] = field(default_factory=synthetic_major_labels)
    other_major_label: str = OTHER_MAJOR_LABEL
    degree_names: tuple[str, ...] = DEGREE_NAMES
    fragments: tuple[str, ...] = EMPTY_PARAGRAPHS
    alias_prefix: str = "node/"
