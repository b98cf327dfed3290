"""Shared fixtures: one local Spark session, the data folders and a DuckDB connection
over the same tables, and an order-insensitive comparison of result rows."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from faultline.session import build_session

TABLES = ["machine_telemetry", "telemetry_labels", "incident_notes", "sensor_log", "card_payments", "run_board",
          "run_files"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="faultline-tests-")
    session = build_session("local[4]", shuffle_partitions=8, app="faultline-tests",
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.checkpoint.dir": f"{scratch}/checkpoints"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sort_key(row: tuple):
    # exact fields first, then doubles rounded coarsely, so last-digit noise cannot reorder rows
    exact = tuple(repr(v) for v in row if not isinstance(v, float))
    approx = tuple(round(v, 4) for v in row if isinstance(v, float))
    return exact, approx


def as_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in (r.asDict().values() if hasattr(r, "asDict") else r)) for r in rows]
    return sorted(out, key=_sort_key)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, tol: float = 1e-7) -> None:
    """The Spark result and the SQL result hold the same rows (doubles within ``tol``)."""
    got = as_rows(spark_df.collect())
    want = as_rows(duck(data_dir).execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    mismatched = [(g, w) for g, w in zip(got, want) if not _close(g, w, tol)]
    assert not mismatched, f"{len(mismatched)} rows differ, first: {mismatched[0]}"
