import math
import os
import tempfile
import datetime as dt

import duckdb
import pytest

from greenwatch.session import build_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[4]",
        app_name="greenwatch-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.greenwatch.outputRoot": f"{scratch}/out",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def small_broadcasts(spark):
    """A join fails if it broadcasts more than 8 megabytes."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "8m")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def assert_rows_equal(actual, expected):
    """Multiset equality of row tuples, doubles compared with a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb) and all(_close(x, y) for x, y in zip(ra, rb)), f"{ra} != {rb}"


@pytest.fixture(scope="session")
def duck():
    """One DuckDB connection per data folder, with the input tables as views."""
    cons = {}

    def connect(folder):
        if folder not in cons:
            con = duckdb.connect()
            for t in ("observations", "catalog_pages", "existing_files", "download_log", "tile_layout"):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
            cons[folder] = con
        return cons[folder]

    return connect


def assert_matches_sql(df, con, sql):
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    expected = cur.fetchall()
    assert df.columns == cols
    assert_rows_equal(df.collect(), expected)
