"""Time and date column expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def epoch_to_datetime(c: Column | str) -> Column:
    """Epoch seconds as a UTC wall-clock TIMESTAMP_NTZ."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_add("SECOND", c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def date_prefix(c: Column | str, width: int = 10) -> Column:
    """The first ``width`` characters of a date held as text."""
    c = F.col(c) if isinstance(c, str) else c
    return c.substr(1, width)


def calendar_date(c: Column | str) -> Column:
    """The first 10 characters read as a valid yyyy-mm-dd calendar date, else NULL.

    '0000-00-00', '2017-02-30' and text that is not a date give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    head = c.substr(1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(head, "yyyy-MM-dd"))


def year_month(c: Column | str) -> Column:
    """'yyyy-mm' text of a date or timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM")
