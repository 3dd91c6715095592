"""The largest scholarships that each student can apply for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.codes import code_number
from .reports import _meta_wide, award_amount, open_posts
from .site import SitePlan

ANY = ""


def requirements(site: SitePlan) -> DataFrame:
    """Open scholarships by the class and major that they ask for (``ANY``: none).

    A scholarship has a row for each pair of its classes and majors; the code lists bound both.
    """
    gpa = code_number("gpa")
    terms = _meta_wide(site).select("id", award_amount("value").alias("amount"),
                                    F.when((gpa >= 0) & (gpa <= 5), gpa).alias("min_gpa"))
    posts = open_posts(site).select(F.col("post_id").alias("id")).join(terms, "id", "left")

    def asked(labels: DataFrame, name: str) -> DataFrame:
        return labels.select(F.col("post_id").alias("id"), F.col("label").alias(name))

    return (posts.join(asked(site.class_meta, "class_standing"), "id", "left")
            .join(asked(site.major_meta, "major"), "id", "left")
            .select(F.col("id").alias("post_id"), "amount", F.coalesce("min_gpa", F.lit(0.0)).alias("min_gpa"),
                    F.coalesce("class_standing", F.lit(ANY)).alias("class_standing"),
                    F.coalesce("major", F.lit(ANY)).alias("major")))


def match(students: DataFrame, asked: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest scholarships for each student (student_id, class_standing, major, gpa).

    Only the first ``k`` scholarships of each set of requirements can be among a student's, and
    students with the same standing, major and GPA share their result. So neither table meets
    the other row by row. Scholarships without an amount come last, ties by the smaller id.
    """
    best = [F.desc_nulls_last("amount"), F.asc("post_id")]
    same = Window.partitionBy("class_standing", "major", "min_gpa").orderBy(*best)
    short = asked.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k).drop("_n")
    profile = ["class_standing", "major", "gpa"]
    wanted = students.select(*profile).distinct().select(
        F.struct(*profile).alias("profile"), "gpa",
        F.explode(F.array("class_standing", F.lit(ANY))).alias("class_standing"), "major").select(
        "profile", "gpa", "class_standing", F.explode(F.array("major", F.lit(ANY))).alias("major"))
    top = Window.partitionBy("profile").orderBy(*best)
    found = (wanted.join(short, ["class_standing", "major"]).where(F.col("min_gpa") <= F.col("gpa"))
             .withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k)
             .select("profile.*", "rank", "post_id", "amount"))
    return students.join(found, profile).select("student_id", "rank", "post_id", "amount")
