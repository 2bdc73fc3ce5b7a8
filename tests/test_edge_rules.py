"""Edge rules: impossible dates, the malformed-line budget, and the valid/rejected split.
All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hirelake.jobs import staging
from hirelake.model import HIRES
from hirelake.operators.calendar import Calendar
from hirelake.plans import reports

RUN = dt.datetime(2026, 1, 1)


def test_report_fails_on_an_impossible_date_unless_skipping(spark):
    hires = spark.createDataFrame([(1, "A", "2021-02-30T00:00:00Z", 1, 1), (2, "B", "2021-03-01", 1, 1)],
                                  HIRES.schema)
    departments = spark.createDataFrame([(1, "Sales")], "id bigint, department string")
    jobs = spark.createDataFrame([(1, "Analyst")], "id bigint, job string")
    calendar = Calendar(spark, "2000-01-01", "2050-12-31")
    with pytest.raises(Exception, match="not a valid date"):
        reports.quarterly_counts(hires, departments, jobs, calendar).collect()
    skipped = reports.quarterly_counts(hires, departments, jobs, calendar, invalid_dates="skip").collect()
    assert [(r.Year, r.Q1) for r in skipped] == [(2021, 1)]


def test_valid_and_rejected_rows_split_the_staged_input(spark, source_dir):
    staged = spark.read.parquet(os.path.join(source_dir, "staged_hires.parquet"))
    valid = staging.staged_valid_hires(spark, source_dir)
    rejected = staging.staged_rejected_hires(spark, source_dir)
    assert valid.count() + rejected.count() == staged.count()
    assert valid.select("batch_id", "id").exceptAll(staged.select("batch_id", "id")).count() == 0
    assert rejected.filter(F.col("TABLE_NAME") != "HiredEmployees").count() == 0


def test_names_differing_in_case_and_trailing_spaces_group_in_one_report_only(spark):
    departments = spark.createDataFrame([(1, "Sales"), (2, "sales "), (3, "SALES"), (4, None), (5, " Sales")],
                                        "id bigint, department string")
    jobs = spark.createDataFrame([(1, "Analyst")], "id bigint, job string")
    hires = spark.createDataFrame(
        [(i, "x", "2021-05-01", dept, 1) for i, dept in enumerate([1, 1, 2, 3, 4, 5, 5, 5])], HIRES.schema)
    calendar = Calendar(spark, "2000-01-01", "2050-12-31")
    quarterly = reports.hires_by_quarter(hires, departments, jobs, calendar)
    rows = sorted((r.department, r.Q2, r.IDX) for r in quarterly.collect() if r.department is not None)
    assert [(d, q) for d, q, _ in rows] == [(" Sales", 3), ("SALES", 4)]
    assert [r.IDX for r in quarterly.orderBy("IDX").collect()][0] == 1
    assert quarterly.filter("department IS NULL").first().IDX == 1
    above = reports.hires_per_department_year(hires, departments, calendar)
    assert sorted((r.department_id, r.hires) for r in above.collect()) == [(1, 2), (2, 1), (3, 1), (4, 1), (5, 3)]


def test_quarterly_report_is_queryable_as_a_view(spark, data_root):
    from hirelake.jobs import reports as report_jobs

    source = os.path.join(data_root, "sf0.001")
    report = report_jobs.hires_by_quarter(spark, source)
    viewed = spark.sql("SELECT * FROM hires_by_quarter")
    assert sorted(map(tuple, viewed.collect()), key=repr) == sorted(map(tuple, report.collect()), key=repr)


def test_impossible_dates_fail_reports_whatever_the_department(spark):
    departments = spark.createDataFrame([(1, "Sales")], "id long, department string")
    calendar = Calendar(spark, "2021-01-01", "2021-12-31")
    hires = [(1, "a", "2021-03-01", 1, 1), (2, "b", None, 1, 1)]
    wrong = spark.createDataFrame([*hires, (3, "c", "2021-02-30", 77, 1)], HIRES.schema)
    for report in (lambda rows: reports.first_last_hire(rows, departments), lambda rows: reports.hires_by_month(rows, departments, calendar)):
        assert report(spark.createDataFrame(hires, HIRES.schema)).count() == 1
        with pytest.raises(Exception, match="not a valid date"):
            report(wrong).collect()
