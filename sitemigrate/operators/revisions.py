"""Latest-revision selection for versioned rows.

Both operators drop rows whose key or version is NULL and never let an older version show
through: value filters belong after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def latest_rows(df: DataFrame, key: str = "nid", version: str = "vid") -> DataFrame:
    """All rows at the largest version of their key (multi-valued fields keep every value).

    A partially aggregated max per key is semi-joined back on (key, version), so a key
    holding a large share of the rows is collapsed map-side and only its latest rows meet
    in one task.
    """
    newest = df.groupBy(key).agg(F.max(version).alias(version))
    return df.join(newest, [key, version], "left_semi")


def latest_row(df: DataFrame, key: str = "nid", version: str = "vid") -> DataFrame:
    """One row per key: the row at the largest version.

    For tables where a version identifies one row up to exact copies: the latest rows are
    found as in ``latest_rows`` and their copies collapse in a hash aggregate, so no wide
    row is sorted.
    """
    return latest_rows(df, key, version).distinct()
