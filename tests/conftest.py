"""Shared fixtures: a local Spark session, the bundled data folders and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shrinkscope.session import build_session, checkpoint_dir

PROJECT_TABLES = ("count_lines", "count_files", "upload_blobs", "view_requests", "questions")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        app_name="shrinkscope-tests",
        master="local[*]",
        shuffle_partitions=8,
        extra_conf={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="shrinkscope-wh-")},
    )
    checkpoint_dir(session)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(base_dir: str):
    """A DuckDB connection with one view per project table of ``base_dir``."""
    import duckdb

    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return (1, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (0, "nan")
        return (0, round(value, 4))
    if isinstance(value, (list, tuple)):
        return (0, tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return (0, tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if isinstance(value, dt.datetime):
        return (0, value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return (0, value.isoformat())
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    return (0, value)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if hasattr(a, "asDict"):
        a = a.asDict(recursive=True)
    if hasattr(b, "asDict"):
        b = b.asDict(recursive=True)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_tol) for k in a)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(
    actual: list, expected: list, ordered: bool = False, abs_tol: float = 1e-6
) -> None:
    """Rows equal as multisets (or in order), doubles within a small tolerance."""
    actual = [tuple(r) for r in actual]
    expected = [tuple(r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_norm)
        expected = sorted(expected, key=_norm)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {len(a)} columns, expected {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _close(x, y, abs_tol=abs_tol), f"row {i} column {j}: {x!r} != {y!r}\n{a}\n{e}"
