"""Jobs that inspect staged loads and preview what a load would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.jobs.sync import (SYNC_STAGED_DEPARTMENTS_SQL, SYNC_STAGED_JOBS_SQL, sync_staged_departments,
                                sync_staged_jobs)
from hirelake.model import DEPARTMENTS, HIRES, JOBS
from hirelake.operators.quality import key_violations, valid_rows
from hirelake.plans import staging, sync
from hirelake.plans.sync import StagedLoads
from hirelake.session import new_run_folder
from hirelake.sources.tables import SourceTables, table_path
from hirelake.warehouse import Warehouse

# The load the single-load previews look at.
PREVIEW_BATCH = 1


def staged_loads(tables: SourceTables) -> StagedLoads:
    return StagedLoads(tables.staged_departments, tables.staged_jobs, tables.staged_hires)


def staged_valid_hires(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.staged_valid_hires(SourceTables(spark, source_dir).staged_hires)


def staged_rejected_hires(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.staged_rejected_hires(SourceTables(spark, source_dir).staged_hires)


def staged_distinct_hires(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.staged_distinct_hires(SourceTables(spark, source_dir).staged_hires)


def staged_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.staged_key_conflicts(staged_loads(SourceTables(spark, source_dir)))


def staged_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return sync.staged_orphans(valid_rows(t.staged_hires, HIRES), t.departments,
                               valid_rows(t.staged_departments, DEPARTMENTS), t.jobs,
                               valid_rows(t.staged_jobs, JOBS))


def error_log_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.error_log_summary(staged_loads(SourceTables(spark, source_dir)))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.late_arrivals(SourceTables(spark, source_dir).staged_hires)


def hire_id_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.hire_id_repeats(SourceTables(spark, source_dir).hires)


def orphan_hires(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return staging.orphan_hires(t.hires, t.departments, t.jobs)


def new_hire_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return staging.new_hire_ids(t.staged_hires, t.hires, PREVIEW_BATCH)


def matched_hire_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return staging.matched_hire_updates(t.staged_hires, t.hires, PREVIEW_BATCH)


def upsert_hires_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert load 1 into the hire table, writing a new version beside the one read."""
    t = SourceTables(spark, source_dir)
    warehouse = Warehouse(spark, new_run_folder(spark, "upsert"))
    warehouse.seed({"hired_employees": table_path(source_dir, "hired_employees")})
    result = staging.upsert_hires_batch(t.staged_hires, warehouse.read("hired_employees"), PREVIEW_BATCH)
    warehouse.commit({"hired_employees": warehouse.write_version("hired_employees", result)}, PREVIEW_BATCH)
    return warehouse.read("hired_employees")


# -- reference SQL (DuckDB) over the source tables, used by the tests ------------------

# Staged hire rows with every required field present.
_VALID_HIRE = """(id IS NOT NULL AND id <> 0 AND department_id IS NOT NULL AND department_id <> 0
     AND job_id IS NOT NULL AND job_id <> 0 AND datetime IS NOT NULL AND trim(datetime, ' ') <> '')"""

STAGED_VALID_HIRES_SQL = f"SELECT * FROM staged_hires WHERE {_VALID_HIRE}"

STAGED_REJECTED_HIRES_SQL = f"""
SELECT batch_id, id, 'HiredEmployees' AS TABLE_NAME,
       concat_ws(',', coalesce(CAST(id AS VARCHAR), '0'), coalesce(name, ''), coalesce(datetime, ''),
                 coalesce(CAST(department_id AS VARCHAR), '0'), coalesce(CAST(job_id AS VARCHAR), '0')) AS RECORD
FROM staged_hires WHERE NOT {_VALID_HIRE}
"""

STAGED_DISTINCT_HIRES_SQL = f"""
SELECT DISTINCT batch_id, id, name, datetime, department_id, job_id FROM staged_hires WHERE {_VALID_HIRE}
"""

STAGED_KEY_CONFLICTS_SQL = f"""
WITH d AS (SELECT DISTINCT batch_id, id, department FROM staged_departments WHERE id IS NOT NULL AND id <> 0),
     j AS (SELECT DISTINCT batch_id, id, job FROM staged_jobs WHERE id IS NOT NULL AND id <> 0),
     h AS (SELECT DISTINCT batch_id, id, name, datetime, department_id, job_id FROM staged_hires WHERE {_VALID_HIRE})
SELECT 'Departments' AS table_name, batch_id, id, CAST(count(*) AS BIGINT) AS variants FROM d GROUP BY 2, 3 HAVING count(*) >= 2
UNION ALL
SELECT 'Jobs', batch_id, id, CAST(count(*) AS BIGINT) FROM j GROUP BY 2, 3 HAVING count(*) >= 2
UNION ALL
SELECT 'HiredEmployees', batch_id, id, CAST(count(*) AS BIGINT) FROM h GROUP BY 2, 3 HAVING count(*) >= 2
"""

STAGED_ORPHANS_SQL = """
WITH dk AS (
    SELECT id, min(b) AS k FROM (SELECT id, 0 AS b FROM hr_departments
                                 UNION ALL SELECT id, batch_id FROM staged_departments WHERE id IS NOT NULL AND id <> 0)
    GROUP BY id),
jk AS (
    SELECT id, min(b) AS k FROM (SELECT id, 0 AS b FROM hr_jobs
                                 UNION ALL SELECT id, batch_id FROM staged_jobs WHERE id IS NOT NULL AND id <> 0)
    GROUP BY id)
SELECT h.batch_id, h.id, h.department_id, h.job_id
FROM staged_hires h LEFT JOIN dk ON dk.id = h.department_id LEFT JOIN jk ON jk.id = h.job_id
WHERE h.id IS NOT NULL AND h.id <> 0 AND h.department_id IS NOT NULL AND h.department_id <> 0
  AND h.job_id IS NOT NULL AND h.job_id <> 0 AND h.datetime IS NOT NULL AND trim(h.datetime, ' ') <> ''
  AND (dk.k IS NULL OR dk.k > h.batch_id OR jk.k IS NULL OR jk.k > h.batch_id)
"""

ERROR_LOG_SUMMARY_SQL = """
WITH r AS (
    SELECT batch_id, 'Departments' AS TABLE_NAME, 'id' AS reason FROM staged_departments WHERE id IS NULL OR id = 0
    UNION ALL
    SELECT batch_id, 'Jobs', 'id' FROM staged_jobs WHERE id IS NULL OR id = 0
    UNION ALL
    SELECT batch_id, 'HiredEmployees', CASE
        WHEN id IS NULL OR id = 0 THEN 'id'
        WHEN datetime IS NULL OR trim(datetime, ' ') = '' THEN 'datetime'
        WHEN department_id IS NULL OR department_id = 0 THEN 'department_id'
        WHEN job_id IS NULL OR job_id = 0 THEN 'job_id' END
    FROM staged_hires
    WHERE id IS NULL OR id = 0 OR datetime IS NULL OR trim(datetime, ' ') = ''
       OR department_id IS NULL OR department_id = 0 OR job_id IS NULL OR job_id = 0
)
SELECT batch_id, TABLE_NAME, reason, CAST(count(*) AS BIGINT) AS errors FROM r GROUP BY 1, 2, 3
"""

LATE_ARRIVALS_SQL = """
WITH d AS (
    SELECT batch_id, id, loaded_at,
           CASE WHEN regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr(datetime, 1, 10), '%Y-%m-%d') AS DATE) END AS hire_date
    FROM staged_hires
)
SELECT batch_id, id, hire_date, loaded_at, CAST(date_diff('day', hire_date, CAST(loaded_at AS DATE)) AS INTEGER) AS lag_days
FROM d WHERE hire_date IS NOT NULL AND date_diff('day', hire_date, CAST(loaded_at AS DATE)) > 365
"""

HIRE_ID_REPEATS_SQL = """
WITH r AS (SELECT id, count(*) AS n FROM hired_employees GROUP BY id HAVING count(*) >= 2),
     d AS (SELECT id, count(*) AS k FROM (SELECT DISTINCT id, name, datetime, department_id, job_id
                                          FROM hired_employees) GROUP BY id)
SELECT r.id, CAST(r.n AS BIGINT) AS occurrences, CAST(d.k AS BIGINT) AS distinct_rows FROM r JOIN d USING (id)
"""

ORPHAN_HIRES_SQL = """
SELECT id, name, datetime, department_id, job_id,
       department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM hr_departments) AS bad_department,
       job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM hr_jobs) AS bad_job
FROM hired_employees
WHERE (department_id IS NOT NULL AND department_id NOT IN (SELECT id FROM hr_departments))
   OR (job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM hr_jobs))
"""

# The valid rows of load 1 collapsed to one row per id: the greatest (name, datetime,
# department_id, job_id), NULLs lowest.
_LOAD_ONE_SQL = f"""
WITH ranked AS (
    SELECT id, name, datetime, department_id, job_id,
           row_number() OVER (PARTITION BY id ORDER BY name DESC NULLS LAST, datetime DESC NULLS LAST,
                                                     department_id DESC NULLS LAST, job_id DESC NULLS LAST) AS rn
    FROM staged_hires WHERE batch_id = 1 AND {_VALID_HIRE}
), load_one AS (SELECT id, name, datetime, department_id, job_id FROM ranked WHERE rn = 1)
"""

NEW_HIRE_IDS_SQL = _LOAD_ONE_SQL + """
SELECT * FROM load_one WHERE id NOT IN (SELECT id FROM hired_employees)
"""

MATCHED_HIRE_UPDATES_SQL = _LOAD_ONE_SQL + """
SELECT o.id, o.name AS old_name, n.name AS new_name, o.datetime AS old_datetime, n.datetime AS new_datetime,
       o.department_id AS old_department_id, n.department_id AS new_department_id,
       o.job_id AS old_job_id, n.job_id AS new_job_id,
       o.name IS DISTINCT FROM n.name OR o.datetime IS DISTINCT FROM n.datetime
       OR o.department_id IS DISTINCT FROM n.department_id OR o.job_id IS DISTINCT FROM n.job_id AS changed
FROM hired_employees o JOIN load_one n ON n.id = o.id
"""

UPSERT_HIRES_BATCH_SQL = _LOAD_ONE_SQL + """
SELECT * FROM hired_employees WHERE id NOT IN (SELECT id FROM load_one)
UNION ALL
SELECT * FROM load_one
"""


def dimension_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department and job ids that are NULL or held by more than one row, in the stored
    dimensions and after the staged loads are applied."""
    t = SourceTables(spark, source_dir)
    result = None
    for stage, departments, jobs in (("stored", t.departments, t.jobs),
                                     ("synced", sync_staged_departments(spark, source_dir), sync_staged_jobs(spark, source_dir))):
        for table, df in (("departments", departments), ("jobs", jobs)):
            found = key_violations(df, "id").select(
                F.lit(stage).alias("stage"), F.lit(table).alias("table_name"), "id", F.col("rows").cast("bigint"))
            result = found if result is None else result.unionByName(found)
    return result

DIMENSION_KEY_VIOLATIONS_SQL = """
WITH synced_departments AS (""" + SYNC_STAGED_DEPARTMENTS_SQL + """),
synced_jobs AS (""" + SYNC_STAGED_JOBS_SQL + """)
SELECT 'stored' AS stage, 'departments' AS table_name, id, CAST(count(*) AS BIGINT) AS rows
FROM hr_departments GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'stored', 'jobs', id, CAST(count(*) AS BIGINT) FROM hr_jobs GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'synced', 'departments', id, CAST(count(*) AS BIGINT) FROM synced_departments
GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'synced', 'jobs', id, CAST(count(*) AS BIGINT) FROM synced_jobs GROUP BY id HAVING id IS NULL OR count(*) > 1
"""
