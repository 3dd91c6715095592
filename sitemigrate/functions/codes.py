"""Decoding coded field values (class standings, majors) into labels.

A value matches code k when, read as a number after trimming blanks, it equals k. Labels
come from a literal map, so decoding is a constant-folded expression and needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A plain decimal number. Casts alone also take suffixes and hexadecimals such as 5d and 0x5p0.
NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def code_number(c: Column | str) -> Column:
    """The value trimmed and read as a double; NULL when it is not a decimal number."""
    text = F.trim(_c(c))
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def code_of(c: Column | str, n_codes: int) -> Column:
    """The integer code 1..n_codes the value reads as, else NULL."""
    d = code_number(c)
    return F.when((d == F.floor(d)) & (d >= 1) & (d <= n_codes), d.cast("int"))


def label_map(labels: tuple[str, ...]) -> Column:
    pairs = []
    for k, label in enumerate(labels, start=1):
        pairs += [F.lit(k), F.lit(label)]
    return F.create_map(*pairs)


def decode(c: Column | str, labels: tuple[str, ...], on_miss: str = "null",
           default: str | None = None) -> Column:
    """Label of the code a value reads as.

    ``on_miss`` says what a non-NULL value matching no code becomes: ``"null"``, ``"keep"``
    (the value itself) or ``"default"`` (``default``). NULL values stay NULL.
    """
    c = _c(c)
    label = F.try_element_at(label_map(labels), code_of(c, len(labels)))
    if on_miss == "keep":
        return F.coalesce(label, c)
    if on_miss == "default":
        return F.when(c.isNotNull(), F.coalesce(label, F.lit(default)))
    return label


def decode_spliced(c: Column | str, labels: tuple[str, ...], keep_unknown: bool) -> Column:
    """The legacy decoding: the code's digits inside the stored text become the label.

    '01' gives '0' plus the label and '5.0' the label plus '.0'. A value matching no code
    stays as it is when ``keep_unknown``, else becomes NULL.
    """
    c = _c(c)
    k = code_of(c, len(labels))
    label = F.try_element_at(label_map(labels), k)
    spliced = F.replace(c, k.cast("string"), label)
    return F.when(k.isNotNull(), spliced).otherwise(c if keep_unknown else F.lit(None))
