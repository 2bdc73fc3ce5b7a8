"""Jobs that apply staged loads 1 to 12 to the final tables of a source folder.

Each run starts a fresh warehouse under the shared folder whose first versions are the
source folder's final tables (read in place, not copied), applies the loads, and
returns the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.jobs.reports import CALENDAR_END, CALENDAR_START
from hirelake.model import DEPARTMENTS, HIRES, JOBS
from hirelake.plans import corrections, history, sync
from hirelake.plans.sync import StagedLoads
from hirelake.session import new_run_folder, run_time
from hirelake.sources.csv_lines import parse_landing_lines
from hirelake.sources.tables import SourceTables, table_path
from hirelake.warehouse import Warehouse, final_rows, seeded_warehouse

# The load that the reload job applies twice.
RELOAD_BATCH = 1

# The load that the withdrawal job takes back.
WITHDRAWN_BATCH = 3


def source_warehouse(spark: SparkSession, source_dir: str, label: str) -> Warehouse:
    """A new warehouse seeded with the final tables of ``source_dir``."""
    return seeded_warehouse(spark, new_run_folder(spark, label),
                            table_path(source_dir, "hr_departments"),
                            table_path(source_dir, "hr_jobs"),
                            table_path(source_dir, "hired_employees"))


def staged_loads(tables: SourceTables) -> StagedLoads:
    return StagedLoads(tables.staged_departments, tables.staged_jobs, tables.staged_hires)


def synced_warehouse(spark: SparkSession, source_dir: str, label: str = "sync") -> Warehouse:
    """Apply every staged load of ``source_dir`` and return the resulting warehouse."""
    warehouse = source_warehouse(spark, source_dir, label)
    sync.sync_loads(warehouse, staged_loads(SourceTables(spark, source_dir)), run_time())
    return warehouse


def sync_staged_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return synced_warehouse(spark, source_dir).read("hired_employees")


def sync_staged_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The departments after all staged loads; jobs and hires are left alone."""
    warehouse = source_warehouse(spark, source_dir, "sync-departments")
    sync.sync_dimension(warehouse, DEPARTMENTS, SourceTables(spark, source_dir).staged_departments)
    return warehouse.read("departments")


def sync_staged_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The jobs after all staged loads; departments and hires are left alone."""
    warehouse = source_warehouse(spark, source_dir, "sync-jobs")
    sync.sync_dimension(warehouse, JOBS, SourceTables(spark, source_dir).staged_jobs)
    return warehouse.read("jobs")


def sync_error_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The error log of all staged loads; no final table is read or written."""
    warehouse = Warehouse(spark, new_run_folder(spark, "error-log"))
    warehouse.append_errors(sync.load_errors(staged_loads(SourceTables(spark, source_dir)), run_time()))
    return warehouse.errors()


def batch_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return sync.batch_outcomes(t.hires, t.staged_hires)


def batch_state_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return sync.batch_state_history(t.departments, t.jobs, t.hires, staged_loads(t))


def department_rename_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return sync.department_rename_history(t.departments, t.staged_departments)


def hire_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every hire row over the staged loads."""
    t = SourceTables(spark, source_dir)
    return history.hire_versions(t.hires, t.staged_hires)


def report_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hires per department and quarter that a staged load changed, before and after it."""
    t = SourceTables(spark, source_dir)
    return history.quarter_restatements(history.hire_versions(t.hires, t.staged_hires), t.departments,
                                        t.staged_departments, CALENDAR_START, CALENDAR_END)


def open_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected hires of the staged loads that are still open after the landing loads."""
    t = SourceTables(spark, source_dir)
    columns = ["batch_id", *HIRES.columns]
    landed = parse_landing_lines(t.landing_lines)[HIRES.name].filter(~F.col("malformed"))
    staged = history.open_rejects(t.staged_hires.select(*columns))
    return history.open_rejects(landed.select(*columns), before=staged)


def hire_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every hire after the staged and landing loads, with the load, file and line it came from."""
    t = SourceTables(spark, source_dir)
    lines = parse_landing_lines(t.landing_lines)[HIRES.name].filter(~F.col("malformed"))
    return history.hire_sources(t.hires, t.staged_hires, lines)


def withdraw_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The final tables after all staged loads, with one of them taken back."""
    warehouse = synced_warehouse(spark, source_dir, "withdraw")
    corrections.withdraw_load(warehouse, staged_loads(SourceTables(spark, source_dir)), WITHDRAWN_BATCH)
    return final_rows(warehouse)


def merge_duplicate_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The final tables after departments and jobs of the same name were merged."""
    warehouse = source_warehouse(spark, source_dir, "merge")
    corrections.merge_duplicate_dimensions(warehouse)
    return final_rows(warehouse)


def reload_same_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply load 1 twice; table sizes must not change, the error log doubles."""
    t = SourceTables(spark, source_dir)
    warehouse = source_warehouse(spark, source_dir, "reload")
    one = staged_loads(t).only(F.col("batch_id") == RELOAD_BATCH)
    names = {"departments": "Departments", "jobs": "Jobs", "hired_employees": "HiredEmployees"}
    sync.sync_loads(warehouse, one, run_time())
    first = {table: warehouse.current_path(table) for table in names}
    sync.sync_loads(warehouse, one, run_time())
    parts = []
    for table, label in names.items():
        parts.append(spark.read.parquet(first[table]).select(
            F.lit(label).alias("table_name"), F.lit(1).alias("a"), F.lit(0).alias("b"), F.lit(0).alias("c")))
        parts.append(warehouse.read(table).select(
            F.lit(label).alias("table_name"), F.lit(0).alias("a"), F.lit(1).alias("b"), F.lit(0).alias("c")))
    parts.append(warehouse.errors().select(
        F.col("TABLE_NAME").alias("table_name"), F.lit(0).alias("a"), F.lit(0).alias("b"), F.lit(1).alias("c")))
    tagged = parts[0]
    for part in parts[1:]:
        tagged = tagged.unionByName(part)
    return tagged.groupBy("table_name").agg(
        F.sum("a").cast("bigint").alias("rows_after_first"),
        F.sum("b").cast("bigint").alias("rows_after_second"),
        F.sum("c").cast("bigint").alias("errors_logged"))


# -- reference SQL (DuckDB) over the source tables, used by the tests ------------------

# Applying loads 1..n in order leaves, per id, the collapsed row of its latest load.
SYNC_STAGED_BATCHES_SQL = """
WITH valid AS (
    SELECT * FROM staged_hires
    WHERE id IS NOT NULL AND id <> 0 AND department_id IS NOT NULL AND department_id <> 0
      AND job_id IS NOT NULL AND job_id <> 0 AND datetime IS NOT NULL AND trim(datetime, ' ') <> ''
), ranked AS (
    SELECT id, name, datetime, department_id, job_id,
           row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, name DESC NULLS LAST,
                              datetime DESC NULLS LAST, department_id DESC NULLS LAST, job_id DESC NULLS LAST) AS rn
    FROM valid
), latest AS (SELECT id, name, datetime, department_id, job_id FROM ranked WHERE rn = 1)
SELECT * FROM hired_employees WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT * FROM latest
"""

SYNC_STAGED_DEPARTMENTS_SQL = """
WITH ranked AS (
    SELECT id, department,
           row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, department DESC NULLS LAST) AS rn
    FROM staged_departments WHERE id IS NOT NULL AND id <> 0
), latest AS (SELECT id, department FROM ranked WHERE rn = 1)
SELECT * FROM hr_departments WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT * FROM latest
"""

SYNC_STAGED_JOBS_SQL = """
WITH ranked AS (
    SELECT id, job,
           row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, job DESC NULLS LAST) AS rn
    FROM staged_jobs WHERE id IS NOT NULL AND id <> 0
), latest AS (SELECT id, job FROM ranked WHERE rn = 1)
SELECT * FROM hr_jobs WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT * FROM latest
"""

# The error log without its run time, which differs per run.
SYNC_ERROR_LOG_SQL = """
SELECT batch_id, 'Jobs' AS TABLE_NAME,
       concat(coalesce(CAST(id AS VARCHAR), '0'), ',', coalesce(job, ''), ',') AS RECORD
FROM staged_jobs WHERE id IS NULL OR id = 0
UNION ALL
SELECT batch_id, 'Departments',
       concat(coalesce(CAST(id AS VARCHAR), '0'), ',', coalesce(department, ''), ',')
FROM staged_departments WHERE id IS NULL OR id = 0
UNION ALL
SELECT batch_id, 'HiredEmployees',
       concat_ws(',', coalesce(CAST(id AS VARCHAR), '0'), coalesce(name, ''), coalesce(datetime, ''),
                 coalesce(CAST(department_id AS VARCHAR), '0'), coalesce(CAST(job_id AS VARCHAR), '0'))
FROM staged_hires
WHERE id IS NULL OR id = 0 OR department_id IS NULL OR department_id = 0 OR job_id IS NULL OR job_id = 0
   OR datetime IS NULL OR trim(datetime, ' ') = ''
"""

BATCH_OUTCOMES_SQL = """
WITH flagged AS (
    SELECT *, id IS NOT NULL AND id <> 0 AND department_id IS NOT NULL AND department_id <> 0
              AND job_id IS NOT NULL AND job_id <> 0 AND datetime IS NOT NULL AND trim(datetime, ' ') <> '' AS ok
    FROM staged_hires
), ids AS (SELECT DISTINCT batch_id, id FROM flagged WHERE ok),
first AS (SELECT id, min(batch_id) AS f FROM ids GROUP BY id),
cls AS (
    SELECT i.batch_id, i.batch_id = f.f AND i.id NOT IN (SELECT id FROM hired_employees) AS ins
    FROM ids i JOIN first f USING (id)
), per_ids AS (SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE ins) AS ins FROM cls GROUP BY 1),
per AS (SELECT batch_id, count(*) AS staged_rows, count(*) FILTER (WHERE NOT ok) AS rejected,
               count(*) FILTER (WHERE ok) AS valid_rows FROM flagged GROUP BY 1)
SELECT p.batch_id, CAST(p.staged_rows AS BIGINT) AS staged_rows, CAST(p.rejected AS BIGINT) AS rejected,
       CAST(p.valid_rows - coalesce(i.n, 0) AS BIGINT) AS collapsed, CAST(coalesce(i.ins, 0) AS BIGINT) AS inserted,
       CAST(coalesce(i.n, 0) - coalesce(i.ins, 0) AS BIGINT) AS updated
FROM per p LEFT JOIN per_ids i USING (batch_id)
"""

DEPARTMENT_RENAME_HISTORY_SQL = """
WITH events AS (
    SELECT id, 0 AS b, department FROM hr_departments
    UNION ALL
    SELECT id, batch_id, max(department) FROM staged_departments WHERE id IS NOT NULL AND id <> 0 GROUP BY id, batch_id
), marked AS (
    SELECT *, lag(department) OVER (PARTITION BY id ORDER BY b) AS prev,
           row_number() OVER (PARTITION BY id ORDER BY b) AS rn
    FROM events
), starts AS (SELECT id, b, department FROM marked WHERE rn = 1 OR prev IS DISTINCT FROM department)
SELECT id, department, CAST(b AS INTEGER) AS valid_from_batch,
       CAST(lead(b) OVER (PARTITION BY id ORDER BY b) - 1 AS INTEGER) AS valid_to_batch
FROM starts
"""

# Loading load 1 twice: sizes after each run equal those after one run; the error log
# holds every rejected row of load 1 twice.
RELOAD_SAME_BATCH_SQL = """
WITH dv AS (SELECT DISTINCT id FROM staged_departments WHERE batch_id = 1 AND id IS NOT NULL AND id <> 0),
jv AS (SELECT DISTINCT id FROM staged_jobs WHERE batch_id = 1 AND id IS NOT NULL AND id <> 0),
hv AS (SELECT DISTINCT id FROM staged_hires
       WHERE batch_id = 1 AND id IS NOT NULL AND id <> 0 AND department_id IS NOT NULL AND department_id <> 0
         AND job_id IS NOT NULL AND job_id <> 0 AND datetime IS NOT NULL AND trim(datetime, ' ') <> ''),
d AS (SELECT count(*) AS n FROM (SELECT id FROM hr_departments WHERE id NOT IN (SELECT id FROM dv)
                                 UNION ALL SELECT id FROM dv)),
j AS (SELECT count(*) AS n FROM (SELECT id FROM hr_jobs WHERE id NOT IN (SELECT id FROM jv) UNION ALL SELECT id FROM jv)),
h AS (SELECT count(*) AS n FROM (SELECT id FROM hired_employees WHERE id NOT IN (SELECT id FROM hv)
                                 UNION ALL SELECT id FROM hv))
SELECT 'Departments' AS table_name, CAST(d.n AS BIGINT) AS rows_after_first, CAST(d.n AS BIGINT) AS rows_after_second,
       CAST(2 * (SELECT count(*) FROM staged_departments WHERE batch_id = 1 AND (id IS NULL OR id = 0)) AS BIGINT)
           AS errors_logged
FROM d
UNION ALL
SELECT 'Jobs', j.n, j.n, 2 * (SELECT count(*) FROM staged_jobs WHERE batch_id = 1 AND (id IS NULL OR id = 0)) FROM j
UNION ALL
SELECT 'HiredEmployees', h.n, h.n,
       2 * (SELECT count(*) FROM staged_hires WHERE batch_id = 1 AND NOT (
            id IS NOT NULL AND id <> 0 AND department_id IS NOT NULL AND department_id <> 0
            AND job_id IS NOT NULL AND job_id <> 0 AND datetime IS NOT NULL AND trim(datetime, ' ') <> ''))
FROM h
"""

# Table sizes after each load k: the state is the stored rows plus every load up to k.
BATCH_STATE_HISTORY_SQL = """
WITH loads AS (
    SELECT DISTINCT batch_id AS k FROM (
        SELECT batch_id FROM staged_departments UNION SELECT batch_id FROM staged_jobs
        UNION SELECT batch_id FROM staged_hires UNION SELECT 0)
), valid AS (
    SELECT batch_id, id FROM staged_hires
    WHERE id IS NOT NULL AND id <> 0 AND department_id IS NOT NULL AND department_id <> 0
      AND job_id IS NOT NULL AND job_id <> 0 AND datetime IS NOT NULL AND trim(datetime, ' ') <> ''
), rejected AS (
    SELECT batch_id FROM staged_departments WHERE id IS NULL OR id = 0
    UNION ALL SELECT batch_id FROM staged_jobs WHERE id IS NULL OR id = 0
    UNION ALL SELECT batch_id FROM staged_hires WHERE NOT (
        id IS NOT NULL AND id <> 0 AND department_id IS NOT NULL AND department_id <> 0
        AND job_id IS NOT NULL AND job_id <> 0 AND datetime IS NOT NULL AND trim(datetime, ' ') <> '')
)
SELECT CAST(k AS INTEGER) AS batch_id,
    (SELECT count(*) FROM (SELECT id FROM hr_departments UNION SELECT id FROM staged_departments
                           WHERE batch_id <= k AND id IS NOT NULL AND id <> 0)) AS departments,
    (SELECT count(*) FROM (SELECT id FROM hr_jobs UNION SELECT id FROM staged_jobs
                           WHERE batch_id <= k AND id IS NOT NULL AND id <> 0)) AS jobs,
    (SELECT count(*) FROM hired_employees WHERE id NOT IN (SELECT id FROM valid WHERE batch_id <= k))
        + (SELECT count(DISTINCT id) FROM valid WHERE batch_id <= k) AS hire_rows,
    (SELECT count(*) FROM (SELECT id FROM hired_employees UNION SELECT id FROM valid WHERE batch_id <= k)) AS hire_ids,
    (SELECT count(*) FROM rejected WHERE batch_id <= k) AS errors_total
FROM loads
"""
