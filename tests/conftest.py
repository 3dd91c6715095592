"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest

from sitemigrate.session import build_session
from sitemigrate.sources.schemas import SOURCE_SCHEMAS

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(DATA_ROOT, f"sf{sf}")


def odd_dir() -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    if not os.environ.get("SPARK_CHECKPOINT_DIR"):
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="sitemigrate-tests-")
    else:
        conf["spark.checkpoint.dir"] = os.environ["SPARK_CHECKPOINT_DIR"]
    session = build_session("sitemigrate-tests", master="local[*]", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def location():
    return sf_dir("0.01")


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = os.path.join(location, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(df, con, sql):
    """Multiset equality of a Spark result and a DuckDB query, column order as selected."""
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"missing {missing}; unexpected {extra}")
