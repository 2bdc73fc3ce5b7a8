"""Comparison helpers for the tests."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["hr_departments", "hr_jobs", "hired_employees", "staged_departments", "staged_jobs",
          "staged_hires", "landing_lines", "hire_snapshot"]


def duckdb_rows(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t)}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    return value


def _sort_key(row) -> str:
    return repr(tuple(_norm(v) for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected) -> None:
    """Same rows as multisets; floats compare within 1e-9."""
    got = sorted((tuple(r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), f"row {g} != expected {w}"
