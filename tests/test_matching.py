"""Scholarship matching against comparing every student with every scholarship."""

from __future__ import annotations

import random

from sitemigrate.plans.matching import match


def test_matches_brute_force(spark):
    rng = random.Random(9)
    posts = [(p, rng.choice([None, 100.0, 250.0, 250.0, 900.0]), rng.choice([0.0, 2.5, 3.0]),
              sorted(rng.sample(["x", "y", "z"], rng.randint(0, 2))) or [""],
              sorted(rng.sample(["m", "n", "o"], rng.randint(0, 2))) or [""]) for p in range(200)]
    students = [(s, rng.choice("xyz"), rng.choice("mnop"), rng.choice([2.0, 2.5, 3.5])) for s in range(90)]
    want = set()
    for s, standing, major, gpa in students:
        fits = sorted((-(a or 0), p, a) for p, a, g, classes, majors in posts if g <= gpa
                      and {standing, ""} & set(classes) and {major, ""} & set(majors))
        want |= {(s, n, p, a) for n, (_, p, a) in enumerate(fits[:4], 1)}
    asked = spark.createDataFrame([(p, a, g, c, m) for p, a, g, cs, ms in posts for c in cs for m in ms],
                                  "post_id long, amount double, min_gpa double, class_standing string, major string")
    found = match(spark.createDataFrame(students, "student_id long, class_standing string, major string, gpa double"),
                  asked, k=4).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
