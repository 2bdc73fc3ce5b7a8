"""Hot keys: one department with a third of all hires and one id copied across a third
of the rows. Results must stay exact. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from hirelake.jobs import profiling, reports, staging, sync
from hirelake.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, duckdb_rows


@pytest.fixture(scope="module")
def skewed_dir(spark, data_root):
    rng = random.Random(11)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(data_root, "sf0.001")
    for name in ("hr_departments", "hr_jobs", "staged_departments", "staged_jobs", "landing_lines"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    depts = [r.id for r in spark.read.parquet(os.path.join(source, "hr_departments.parquet")).collect()]
    jobs = [r.id for r in spark.read.parquet(os.path.join(source, "hr_jobs.parquet")).collect()]
    hot_dept, n = depts[0], 30000
    hires = []
    for i in range(n):
        if i % 3 == 0:
            hires.append((424242, "Copy Person", "2021-06-15T10:00:00Z", hot_dept, jobs[0]))
        else:
            day = dt.date(2015, 1, 1) + dt.timedelta(days=rng.randrange(4000))
            dept = hot_dept if i % 3 == 1 else rng.choice(depts + [None, 999999])
            hires.append((i, rng.choice(["Ana", "ANA ", None]), f"{day}T08:00:00Z", dept, rng.choice(jobs)))
    spark.createDataFrame(hires, SCHEMAS["hired_employees"]).repartition(8).write.parquet(
        os.path.join(folder, "hired_employees.parquet"))
    loaded = dt.datetime(2026, 1, 5, 8, 0)
    staged = [(1, loaded, 424242, "Copy Person", "2021-07-01T00:00:00Z", hot_dept, jobs[0])] * 50
    staged += [(1, loaded, i, "New", "2021-07-01T00:00:00Z", hot_dept, jobs[1]) for i in range(1, 3000, 7)]
    spark.createDataFrame(staged, SCHEMAS["staged_hires"]).write.parquet(os.path.join(folder, "staged_hires.parquet"))
    spark.createDataFrame(hires[:5000], SCHEMAS["hire_snapshot"]).write.parquet(
        os.path.join(folder, "hire_snapshot.parquet"))
    return folder


CASES = [
    (reports.hires_per_department_year, reports.HIRES_PER_DEPARTMENT_YEAR_SQL),
    (reports.departments_above_mean, reports.DEPARTMENTS_ABOVE_MEAN_SQL),
    (reports.first_last_hire, reports.FIRST_LAST_HIRE_SQL),
    (staging.hire_id_repeats, staging.HIRE_ID_REPEATS_SQL),
    (staging.upsert_hires_batch, staging.UPSERT_HIRES_BATCH_SQL),
    (sync.sync_staged_batches, sync.SYNC_STAGED_BATCHES_SQL),
    (profiling.snapshot_changes, profiling.SNAPSHOT_CHANGES_SQL),
    (profiling.column_quality_profile, profiling.COLUMN_QUALITY_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_keys_stay_exact(spark, skewed_dir, job, sql):
    assert_same_rows(job(spark, skewed_dir), duckdb_rows(skewed_dir, sql))


def test_quarterly_counts_with_hot_department(spark, skewed_dir):
    report = reports.hires_by_quarter(spark, skewed_dir).drop("IDX")
    assert_same_rows(report, duckdb_rows(skewed_dir, reports.QUARTERLY_COUNTS_SQL))
