"""Queries checked against straightforward Python versions over the collected tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import re

from hirelake.jobs import analytics, reports, sync
from hirelake.model import DEPARTMENTS, HIRES, JOBS
from tests.helpers import assert_same_rows, duckdb_rows
from tests.test_csv_lines import reference as parse_reference


def valid_id(v):
    return v is not None and v != 0


def test_department_rename_history(spark, source_dir):
    stored = {r.id: r.department for r in spark.read.parquet(os.path.join(source_dir, "hr_departments.parquet")).collect()}
    staged = spark.read.parquet(os.path.join(source_dir, "staged_departments.parquet")).collect()
    history = {i: [(0, name)] for i, name in stored.items()}
    current = dict(stored)
    for batch in sorted({r.batch_id for r in staged}):
        rows = [r for r in staged if r.batch_id == batch and valid_id(r.id)]
        for i in {r.id for r in rows}:
            names = [r.department for r in rows if r.id == i]
            best = max(names, key=lambda n: (n is not None, n or ""))
            if i not in current or current[i] != best:
                history.setdefault(i, []).append((batch, best))
            current[i] = best
    expected = []
    for i, periods in history.items():
        for k, (start, name) in enumerate(periods):
            end = periods[k + 1][0] - 1 if k + 1 < len(periods) else None
            expected.append((i, name, start, end))
    assert_same_rows(sync.department_rename_history(spark, source_dir), expected)


def test_batch_state_history(spark, source_dir):
    history = {r.batch_id: r for r in sync.batch_state_history(spark, source_dir).collect()}
    batches = sorted(history)
    assert batches[0] == 0
    valid = ("id IS NOT NULL AND id <> 0 AND department_id IS NOT NULL AND department_id <> 0 AND job_id IS NOT NULL "
             "AND job_id <> 0 AND datetime IS NOT NULL AND trim(datetime, ' ') <> ''")
    for k in batches:
        sql = f"""
        WITH touched AS (SELECT DISTINCT id FROM staged_hires WHERE batch_id <= {k} AND {valid}),
        hires AS (SELECT id FROM hired_employees WHERE id NOT IN (SELECT id FROM touched) UNION ALL SELECT id FROM touched)
        SELECT
          (SELECT count(*) FROM (SELECT id FROM hr_departments UNION SELECT id FROM staged_departments
                                 WHERE batch_id <= {k} AND id IS NOT NULL AND id <> 0)),
          (SELECT count(*) FROM (SELECT id FROM hr_jobs UNION SELECT id FROM staged_jobs
                                 WHERE batch_id <= {k} AND id IS NOT NULL AND id <> 0)),
          (SELECT count(*) FROM hires), (SELECT count(DISTINCT id) FROM hires),
          (SELECT count(*) FROM staged_departments WHERE batch_id <= {k} AND (id IS NULL OR id = 0))
          + (SELECT count(*) FROM staged_jobs WHERE batch_id <= {k} AND (id IS NULL OR id = 0))
          + (SELECT count(*) FROM staged_hires WHERE batch_id <= {k} AND NOT ({valid}))
        """
        want = duckdb_rows(source_dir, sql)[0]
        got = history[k]
        assert (got.departments, got.jobs, got.hire_rows, got.hire_ids, got.errors_total) == want, k


def parsed_landing(spark, source_dir):
    lines = spark.read.parquet(os.path.join(source_dir, "landing_lines.parquet")).collect()
    out = []
    for r in lines:
        base = r.file_name.rsplit("/", 1)[-1]
        spec = DEPARTMENTS if base == "departments.csv" else JOBS if base == "jobs.csv" else HIRES
        out.append((r, spec, parse_reference(r.line, spec)))
    return out


def test_report_reconciliation_adds_up(spark, source_dir):
    for r in reports.report_reconciliation(spark, source_dir).collect():
        assert r.department_total == r.quarterly_total + r.missing_job


def test_approx_distinct_within_five_percent(spark, source_dir):
    exact = {(r.department_id, r.Year): r.n for r in duckdb_rows_as_rows(source_dir)}
    approx = analytics.approx_distinct_employees(spark, source_dir).collect()
    assert len(approx) == len(exact)
    close = sum(1 for r in approx
                if exact[(r.department_id, r.Year)] < 100
                or abs(r.employees - exact[(r.department_id, r.Year)]) <= 0.05 * exact[(r.department_id, r.Year)])
    assert close >= 0.95 * len(approx)


def duckdb_rows_as_rows(source_dir):
    from hirelake.jobs.reports import COUNTED_HIRES_SQL
    Row = collections.namedtuple("Row", "department_id Year n")
    sql = COUNTED_HIRES_SQL + "SELECT department_id, CAST(year(d) AS INTEGER), count(DISTINCT id) FROM counted GROUP BY 1, 2"
    return [Row(*r) for r in duckdb_rows(source_dir, sql)]


def python_hire_date(text):
    if text is None or not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def test_approx_median_rank_error(spark, source_dir):
    rows = spark.read.parquet(os.path.join(source_dir, "hired_employees.parquet")).collect()
    known = {r.id for r in spark.read.parquet(os.path.join(source_dir, "hr_departments.parquet")).collect()}
    dates = collections.defaultdict(list)
    for r in rows:
        d = python_hire_date(r.datetime)
        if d is not None and r.department_id in known:
            dates[r.department_id].append(d)
    result = analytics.approx_median_hire_date(spark, source_dir).collect()
    assert {r.department_id for r in result} == set(dates)
    for r in result:
        values = sorted(dates[r.department_id])
        n = len(values)
        assert r.hires == n
        low = sum(1 for d in values if d < r.median_date)
        high = sum(1 for d in values if d <= r.median_date)
        assert low - 0.01 * n <= n / 2 <= high + 0.01 * n + 1


def test_stratified_sample_bounds(spark, source_dir):
    hires = spark.read.parquet(os.path.join(source_dir, "hired_employees.parquet"))
    sizes = {r.department_id: r["count"] for r in hires.groupBy("department_id").count().collect()}
    sample = analytics.stratified_hire_sample(spark, source_dir)
    taken = {r.department_id: r["count"] for r in sample.groupBy("department_id").count().collect()}
    assert set(taken) == set(sizes)
    for dept, n in sizes.items():
        m = 0.01 * n
        assert max(1, m - 3 * math.sqrt(m)) <= taken[dept] <= m + 3 * math.sqrt(m) + 1
    assert sample.exceptAll(hires).count() == 0
    again = analytics.stratified_hire_sample(spark, source_dir)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, sample.collect()), key=repr)


def record_text(spec, values) -> str:
    parts = []
    for column, value in zip(spec.columns, values):
        if value is None:
            parts.append("" if column in spec.text_columns else "0")
        else:
            parts.append(str(value))
    if spec is not HIRES:
        parts.append("")
    return ",".join(parts)


def missing(spec, values) -> bool:
    row = dict(zip(spec.columns, values))
    return any(row[c] is None or row[c] == 0 or (isinstance(row[c], str) and row[c].strip(" ") == "")
               for c in spec.required)
