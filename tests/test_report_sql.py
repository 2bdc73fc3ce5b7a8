"""Report queries against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from hirelake.jobs import reports
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (reports.hires_per_department_year, reports.HIRES_PER_DEPARTMENT_YEAR_SQL),
    (reports.departments_above_mean, reports.DEPARTMENTS_ABOVE_MEAN_SQL),
    (reports.departments_vs_mean, reports.DEPARTMENTS_VS_MEAN_SQL),
    (reports.hires_by_month, reports.HIRES_BY_MONTH_SQL),
    (reports.hires_by_weekday, reports.HIRES_BY_WEEKDAY_SQL),
    (reports.hires_by_week, reports.HIRES_BY_WEEK_SQL),
    (reports.busiest_hire_days, reports.BUSIEST_HIRE_DAYS_SQL),
    (reports.first_last_hire, reports.FIRST_LAST_HIRE_SQL),
    (reports.hires_per_job_title, reports.HIRES_PER_JOB_TITLE_SQL),
    (reports.top_jobs_per_department, reports.TOP_JOBS_PER_DEPARTMENT_SQL),
    (reports.hires_rollup, reports.HIRES_ROLLUP_SQL),
    (reports.department_job_share, reports.DEPARTMENT_JOB_SHARE_SQL),
    (reports.department_quarter_totals, reports.DEPARTMENT_QUARTER_TOTALS_SQL),
    (reports.hires_outside_reports, reports.HIRES_OUTSIDE_REPORTS_SQL),
    (reports.calendar_spans_hires, reports.CALENDAR_SPANS_HIRES_SQL),
    (reports.hire_dates, reports.HIRE_DATES_SQL),
    (reports.hires_by_quarter, reports.HIRES_BY_QUARTER_SQL),
    (reports.report_year_filter, reports.REPORT_YEAR_FILTER_SQL),
    (reports.report_reconciliation, reports.REPORT_RECONCILIATION_SQL),
    (reports.hire_calendar, reports.HIRE_CALENDAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, source_dir, job, sql):
    assert_same_rows(job(spark, source_dir), duckdb_rows(source_dir, sql))


def test_quarterly_counts_match_sql(spark, source_dir):
    report = reports.hires_by_quarter(spark, source_dir).drop("IDX")
    assert_same_rows(report, duckdb_rows(source_dir, reports.QUARTERLY_COUNTS_SQL))
