"""Shared fixtures: a local Spark session, the test-data folder and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest

TABLES = ["forum_comments", "symbol_listings", "tone_words", "valence_words", "polarity_words", "daily_prices"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from tickertone.session import build_session

    scratch = tempfile.mkdtemp(prefix="tickertone-test-")
    session = build_session(
        app_name="tickertone-tests",
        master="local[4]",
        shuffle_partitions=8,
        conf={"spark.default.parallelism": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_views(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return ",".join(str(v) for v in value)
    return value


def as_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, sql: str, data_dir: str, digits: int = 9) -> None:
    """The Spark result and the DuckDB reference query hold the same rows (as multisets)."""
    con = duck_views(data_dir)
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    exp_set, got_set = as_multiset(expected, digits), as_multiset(got, digits)
    missing = exp_set - got_set
    extra = got_set - exp_set
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
