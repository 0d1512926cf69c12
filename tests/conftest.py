"""Shared fixtures: one local Spark session, the test-data folders and a
helper that compares a job's rows with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from caseflow.runtime import build_session

PROJECT_TABLES = ("case_reports", "indicators", "mobility", "series_export")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="caseflow-tests-")
    session = build_session(
        master="local[8]", app_name="caseflow-tests",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.driver.memory": "8g",
              "spark.checkpoint.dir": f"{scratch}/checkpoints",
              "spark.caseflow.output.dir": f"{scratch}/output"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def assert_same_rows(df, sql: str, base_dir: str, digits: int = 6) -> None:
    """The DataFrame and the SQL give the same column names and the same
    multiset of rows (doubles compared after rounding)."""
    cols, expected = duck_rows(sql, base_dir)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    want = [tuple(_norm(v, digits) for v in r) for r in expected]
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())[:5]
    extra = list((cg - cw).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} ({len(got)} vs {len(want)})"
