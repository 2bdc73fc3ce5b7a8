"""Physical plans of the reports: no Python evaluation, no Cartesian product, fact rows
filtered by broadcast joins, and only the needed columns read."""

from __future__ import annotations

import contextlib
import io
import os

from hirelake.jobs import reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_report_plans(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    for job in (reports.hires_per_department_year, reports.hires_by_month, reports.hires_rollup,
                reports.departments_above_mean):
        text = plan_text(job(spark, source))
        assert "PythonEval" not in text and "ArrowEval" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "BroadcastHashJoin" in text


def test_fact_scan_reads_only_needed_columns(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    text = plan_text(reports.hires_per_department_year(spark, source))
    fact_scans = [line for line in text.splitlines() if "hired_employees.parquet" in line]
    assert fact_scans
    for line in fact_scans:
        assert "name" not in line.split("ReadSchema:")[-1]
