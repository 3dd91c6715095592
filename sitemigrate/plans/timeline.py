"""The dated history of every scholarship: one period for each state it was saved in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..functions.codes import decode
from ..functions.times import epoch_to_datetime
from .site import SitePlan, plan

FIELDS = ("need", "uf", "gpa", "deadline", "value", "expire")


def _labels(rows: DataFrame, label: Column, name: str) -> DataFrame:
    """Distinct labels of each saved revision, in order."""
    return (rows.select("vid", "nid", label.alias("label")).groupBy("vid", "nid")
            .agg(F.sort_array(F.collect_set("label")).alias(name)))


def revision_states(site: SitePlan) -> DataFrame:
    """Title, fields, class standings and majors as each revision of a post saved them.

    Of revisions saved in the same second only the last one counts.
    """
    src, cfg = site.src, site.cfg
    last = F.max(F.struct("vid", "title")).alias("_last")
    saved = (src.node_revisions.select("nid", "vid", "timestamp", "title")
             .join(site.post_ids.select(F.col("id").alias("nid")), "nid", "left_semi")
             .groupBy("nid", "timestamp").agg(last).select("nid", "timestamp", "_last.*"))
    fields = src.content_type_scholarship.select(
        "vid", "nid", *(F.col(f"field_{name}_value").alias(name) for name in FIELDS)).distinct()
    classes = _labels(src.content_field_class, decode("field_class_value", cfg.class_labels), "classes")
    majors = _labels(src.content_field_fields, decode(
        "field_fields_value", cfg.major_labels, "default", cfg.other_major_label), "majors")
    none = F.array().cast("array<string>")
    return (saved.join(fields, ["vid", "nid"], "left").join(classes, ["vid", "nid"], "left")
            .join(majors, ["vid", "nid"], "left")
            .withColumns({"classes": F.coalesce("classes", none), "majors": F.coalesce("majors", none)}))


def scholarship_timeline(spark: SparkSession, location: str) -> DataFrame:
    """One period per state of each scholarship: when it began and when the next one did."""
    state = F.struct("title", *FIELDS, "classes", "majors")
    by_time = Window.partitionBy("nid").orderBy("timestamp")
    changes = (revision_states(plan(spark, location)).withColumn("_state", state)
               .withColumn("_new", ~F.col("_state").eqNullSafe(F.lag("_state").over(by_time)))
               .where("_new"))
    return changes.select(
        F.col("nid").alias("post_id"), epoch_to_datetime("timestamp").alias("valid_from"),
        epoch_to_datetime(F.lead("timestamp").over(by_time)).alias("valid_to"), "_state.*")
