"""Column functions on small made-up values, odd ones included."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from sitemigrate.config import CLASS_LABELS, synthetic_major_labels
from sitemigrate.functions import codes, text, times


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("name, slug", [
    ("Law (JD)", "law"), ("a (b) c (d) e", "a__e"), ("a (b", "a"), ("a) b (c", "a)_b_(c"),
    ("Arts, Media", "arts_and_media"), ("Arts & Sciences", "arts_and_sciences"),
    ("é (x)yz", "é_yz"), ("  Dentistry", "dentistry"), ("Pharmacy Practice ", "pharmacy_practice"),
    (None, ""), ("", ""), ("(archived)", ""), ("tab\there", "tab\there"),
])
def test_slugify(spark, name, slug):
    assert one(spark, text.slugify, name) == slug


@pytest.mark.parametrize("name, slug", [
    ("Law (JD)", "law_"), ("a (b) c (d) e", "a__e"), ("a (b", "a_"), ("a) b (c", "a)_b_(c"),
    ("é (x)yz", "é_z"), ("Arts, Media", "arts_and_media"),
])
def test_legacy_source_slugs(spark, name, slug):
    assert one(spark, lambda c: text.slugify_as_written(c, strip_parens=True), name) == slug


@pytest.mark.parametrize("dst, name", [
    ("scholarship/award-1", "award-1"), ("2017/09/29/award-2", "award-2"), ("award-3", "award-3"),
    ("a/b/award-4", "award-4"), ("2017/09/29", "2017/09/29".split("/")[-1]),
    ("scholarship/x/", ""), (None, None),
])
def test_post_name(spark, dst, name):
    expr = lambda c: text.path_basename(text.strip_fixed_prefix(c))
    assert one(spark, expr, dst) == name


def test_flat_name_blanked_when_asked(spark):
    expr = lambda c: text.path_basename(text.strip_fixed_prefix(c), blank_if_flat=True)
    assert one(spark, expr, "award") == ""
    assert one(spark, expr, "2017/09/29/b") == ""
    assert one(spark, expr, "x/award") == "award"


def test_strip_fragments_is_literal_and_single_pass(spark):
    body = 'a<p>&nbsp;</p>b<P>&nbsp;</P><p class="italic">&nbsp;</p><p><p>&nbsp;</p>&nbsp;</p>'
    assert one(spark, text.strip_fragments, body) == "ab<P>&nbsp;</P><p>&nbsp;</p>"


def test_count_occurrences(spark):
    assert one(spark, lambda c: text.count_occurrences(c, "aa"), "aaaaa") == 2
    assert one(spark, lambda c: text.count_occurrences(c, "<p>", ignore_case=True), "<P><p>") == 2


def test_title_key(spark):
    assert one(spark, text.title_key, "  Award\t for  ALL ") == "award for all"


def test_epoch_to_datetime_ignores_session_zone(spark):
    assert one(spark, times.epoch_to_datetime, 86400, "v bigint") == datetime.datetime(1970, 1, 2)
    assert one(spark, times.epoch_to_datetime, -1, "v bigint") == datetime.datetime(1969, 12, 31, 23, 59, 59)


@pytest.mark.parametrize("value, date", [
    ("2018-03-01T00:00:00", datetime.date(2018, 3, 1)), ("2018-03-01", datetime.date(2018, 3, 1)),
    ("0000-00-00T00:00:00", None), ("2017-02-30", None), ("varies", None), (None, None),
    ("2018-3-01", None),
])
def test_calendar_date(spark, value, date):
    assert one(spark, times.calendar_date, value) == date


@pytest.mark.parametrize("value, label", [
    ("1", "High School Senior"), ("01", "High School Senior"), (" 3", "College Sophomore"),
    ("5.0", "College Senior"), ("7", None), ("0", None), ("", None), ("senior", None),
    (None, None), ("1abc", None), ("5d", None), ("0x5p0", None), ("NaN", None),
])
def test_decode_class(spark, value, label):
    assert one(spark, lambda c: codes.decode(c, CLASS_LABELS), value) == label


@pytest.mark.parametrize("value, label", [
    ("18", "Major 16"), ("30", "Major 29"), ("108", "Major 28"), ("007", "Major 7"),
    ("12.0", "Major 12"), ("115", "Others"), ("n/a", "Others"), ("", "Others"), (None, None),
])
def test_decode_major(spark, value, label):
    expr = lambda c: codes.decode(c, synthetic_major_labels(), on_miss="default", default="Others")
    assert one(spark, expr, value) == label


@pytest.mark.parametrize("value, decoded", [
    ("01", "0High School Senior"), ("5.0", "College Senior.0"), (" 3", " College Sophomore"),
    ("7", None),
])
def test_legacy_class_decoding(spark, value, decoded):
    assert one(spark, lambda c: codes.decode_spliced(c, CLASS_LABELS, keep_unknown=False), value) == decoded


def test_legacy_major_keeps_unknown(spark):
    expr = lambda c: codes.decode_spliced(c, synthetic_major_labels(), keep_unknown=True)
    assert one(spark, expr, "999") == "999"
    assert one(spark, expr, "01") == "0Major 1"


def test_flag_label(spark):
    assert one(spark, text.flag_label, None, "v int") == "private"
    assert one(spark, text.flag_label, 1, "v int") == "publish"
