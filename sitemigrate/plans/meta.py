"""Post meta: scalar fields, and the class, major and degree values staged for terms.

Every value is taken from an item's latest field revision (largest vid per nid), which
need not be the revision whose body the post shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..config import (DEGREE_INDEX_TYPE, DEGREE_META_KEY,
                      SCALAR_FIELDS, MigrationConfig)
from ..functions.codes import code_number, decode, decode_spliced
from ..functions.text import match_key
from ..functions.times import date_prefix
from ..operators.reshape import unpivot_fields
from ..operators.revisions import latest_row, latest_rows

META_COLUMNS = ("post_id", "meta_key", "meta_value")


def _of_posts(df: DataFrame, ids: DataFrame, col: str = "nid") -> DataFrame:
    return df.join(ids.select(F.col("id").alias(col)), col, "left_semi")


def _cut_deadline(meta: DataFrame) -> DataFrame:
    cut = F.when(F.col("meta_key") == "field_deadline_value", date_prefix("meta_value"))
    return meta.withColumn("meta_value", F.coalesce(cut, F.col("meta_value")))


def scalar_meta(fields: DataFrame, ids: DataFrame) -> DataFrame:
    """Meta rows of each post's latest scholarship-field row.

    'need' and 'uf' always give a row, NULL kept; the other four only when not NULL. The
    deadline keeps its first 10 characters; nothing else is trimmed.
    """
    latest = latest_row(_of_posts(fields, ids), "nid", "vid")
    return _cut_deadline(unpivot_fields(latest, "nid", SCALAR_FIELDS)).select(*META_COLUMNS)


def scalar_meta_as_written(fields: DataFrame) -> DataFrame:
    """Scalar meta as the legacy script writes it: every nid, repeated latest rows repeated."""
    latest = latest_rows(fields, "nid", "vid")
    return _cut_deadline(unpivot_fields(latest, "nid", SCALAR_FIELDS)).select(*META_COLUMNS)


def latest_values(field_rows: DataFrame, value_col: str, ids: DataFrame | None) -> DataFrame:
    """Non-NULL values of each item's latest revision of a multi-valued field."""
    rows = field_rows if ids is None else _of_posts(field_rows, ids)
    return latest_rows(rows, "nid", "vid").where(F.col(value_col).isNotNull())


def class_meta(field_class: DataFrame, ids: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """Decoded class standings per post; values matching no code are left out."""
    rows = latest_values(field_class, "field_class_value", ids)
    label = decode("field_class_value", cfg.class_labels, on_miss="null")
    return (rows.select(F.col("nid").alias("post_id"), label.alias("label"))
            .where(F.col("label").isNotNull()).distinct())


def major_meta(field_fields: DataFrame, ids: DataFrame, cfg: MigrationConfig,
               labels: DataFrame | None = None) -> DataFrame:
    """Decoded majors per post; a non-NULL value matching no code becomes 'Others'.

    ``labels``, a table of ``code`` and ``label``, replaces the configured list. A code whose
    label is missing or blank gives 'Others'; of several labels of a code the smallest counts.
    """
    rows = latest_values(field_fields, "field_fields_value", ids)
    if labels is not None:
        listed = (labels.where(F.trim("label") != "")
                  .groupBy(F.col("code").cast("double").alias("_code"))
                  .agg(F.min("label").alias("_label")))
        named = rows.select("nid", code_number("field_fields_value").alias("_code")).join(
            listed, "_code", "left")
        return named.select(F.col("nid").alias("post_id"), F.coalesce(
            "_label", F.lit(cfg.other_major_label)).alias("label")).distinct()
    label = decode("field_fields_value", cfg.major_labels, on_miss="default",
                   default=cfg.other_major_label)
    return rows.select(F.col("nid").alias("post_id"), label.alias("label")).distinct()


def degree_meta(search_index: DataFrame, ids: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """Degree words of posts from the index's degree field, with the degree each matches.

    A word matches a degree when, lower-cased with trailing spaces removed, it equals the
    degree's lower-cased name.
    """
    rows = _of_posts(search_index.where(F.col("type") == DEGREE_INDEX_TYPE), ids, "sid")
    words = rows.select(F.col("sid").alias("post_id"), F.col("word").alias("meta_value")
                        ).distinct()
    degree = F.lit(None).cast("string")
    for name in reversed(cfg.degree_names):
        degree = F.when(match_key("meta_value") == name.lower(), F.lit(name)).otherwise(degree)
    return words.select("post_id", F.lit(DEGREE_META_KEY).alias("meta_key"), "meta_value",
                        degree.alias("degree"))


def decode_codes_as_written(field_class: DataFrame, field_fields: DataFrame,
                            cfg: MigrationConfig) -> DataFrame:
    """Class and major codes decoded as the legacy script does, quirks included.

    The code's digits inside the stored text become the label ('01' gives '0' and the
    label); unknown classes become NULL and unknown majors stay as they are.
    """
    def side(rows: DataFrame, value_col: str, field: str, labels, keep_unknown: bool):
        latest = latest_values(rows, value_col, None)
        return latest.select("nid", "vid", "delta", F.lit(field).alias("field"),
                             F.col(value_col).alias("value"),
                             decode_spliced(value_col, labels, keep_unknown).alias("decoded"))

    return (side(field_class, "field_class_value", "class", cfg.class_labels, False)
            .unionByName(side(field_fields, "field_fields_value", "major",
                              cfg.major_labels, True)))

