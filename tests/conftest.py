"""Shared fixtures: one local Spark session and DuckDB views over the input tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "bulk_ratings", "bulk_users", "bulk_movies", "listing_pages", "comment_pages",
    "rating_csv_lines", "user_factors", "item_factors",
    "page_requests", "title_lookups",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cinerank-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cinerank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="cinerank-out-")


def duck(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 4)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(df, data_dir: str, sql: str):
    got = normalized(df.collect())
    want = normalized(duck(data_dir, sql))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
