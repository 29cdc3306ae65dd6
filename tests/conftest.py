"""Shared fixtures: one local Spark session and helpers to compare jobs with SQL."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from riskweave.session import build_session
from riskweave.sources.schemas import TABLES

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="riskweave-tests-")
    session = build_session(master="local[4]", app="riskweave-tests", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": checkpoints,
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table of a folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.copy()
    for col in frame.columns:
        frame[col] = frame[col].astype(object).where(frame[col].notna(), None)
    return frame


def _same(a, b, rel=1e-6, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    try:
        return a == b or int(a) == int(b)
    except (TypeError, ValueError):
        return str(a) == str(b)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str] | None = None):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    sort_by = keys or list(got.columns)
    got = _normal(got).sort_values(sort_by, key=lambda s: s.map(repr)).reset_index(drop=True)
    want = _normal(want).sort_values(sort_by, key=lambda s: s.map(repr)).reset_index(drop=True)
    for i in range(len(got)):
        for col in got.columns:
            a, b = got.at[i, col], want.at[i, col]
            assert _same(a, b), f"row {i} column {col}: {a!r} != {b!r}\n{got.iloc[i]}\n{want.iloc[i]}"


def check_against_sql(spark, job, sql: str, scale: str = "sf0.01", keys=None):
    folder = data_dir(scale)
    got = job(spark, folder).toPandas()
    want = duck(folder).execute(sql).df()
    assert_frames_match(got, want, keys)
