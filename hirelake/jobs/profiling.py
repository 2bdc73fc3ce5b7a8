"""Data-quality profile jobs over the hire tables and the last hire backup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans import profiling
from hirelake.sources.tables import SCHEMAS, SourceTables


def datetime_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return profiling.datetime_format_profile(
        {"hired_employees": t.hires, "staged_hires": t.staged_hires, "hire_snapshot": t.hire_snapshot})


def column_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return profiling.column_quality_profile(
        {"hired_employees": t.hires, "staged_hires": t.staged_hires, "hire_snapshot": t.hire_snapshot})


def name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return profiling.name_collisions({"departments": (t.departments, "department"),
                                      "jobs": (t.jobs, "job")})


def possible_duplicate_people(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.possible_duplicate_people(SourceTables(spark, source_dir).hires)


def strip_carriage_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.strip_carriage_returns(SourceTables(spark, source_dir).hire_snapshot)


def snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return profiling.snapshot_changes(t.hires, t.hire_snapshot)


# -- reference SQL (DuckDB) over the source tables, used by the tests ------------------

DATETIME_FORMAT_PROFILE_SQL = """
WITH u AS (
    SELECT 'hired_employees' AS table_name, datetime FROM hired_employees
    UNION ALL SELECT 'staged_hires', datetime FROM staged_hires
    UNION ALL SELECT 'hire_snapshot', datetime FROM hire_snapshot
)
SELECT table_name, regexp_replace(datetime, '[0-9]', '9', 'g') AS shape, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE datetime IS NOT NULL AND (NOT regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR try_strptime(substr(datetime, 1, 10), '%Y-%m-%d') IS NULL)) AS BIGINT) AS invalid_dates
FROM u GROUP BY 1, 2
"""

NAME_COLLISIONS_SQL = """
WITH u AS (
    SELECT 'departments' AS table_name, id, department AS name FROM hr_departments WHERE department IS NOT NULL
    UNION ALL SELECT 'jobs', id, job FROM hr_jobs WHERE job IS NOT NULL
)
SELECT table_name, min(name) AS shown, CAST(count(DISTINCT id) AS BIGINT) AS ids,
       CAST(count(DISTINCT name) AS BIGINT) AS spellings
FROM u GROUP BY table_name, lower(rtrim(name)) HAVING count(DISTINCT id) >= 2
"""

POSSIBLE_DUPLICATE_PEOPLE_SQL = """
WITH r AS (
    SELECT lower(trim(name, ' ')) AS name, department_id, id,
           CASE WHEN regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr(datetime, 1, 10), '%Y-%m-%d') AS DATE) END AS hire_date
    FROM hired_employees
)
SELECT name, department_id, hire_date, CAST(count(DISTINCT id) AS BIGINT) AS ids
FROM r WHERE name IS NOT NULL AND department_id IS NOT NULL AND hire_date IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT id) >= 2
"""

STRIP_CARRIAGE_RETURNS_SQL = """
SELECT id, replace(name, chr(13), '') AS name, replace(datetime, chr(13), '') AS datetime, department_id, job_id,
       coalesce(contains(name, chr(13)), false) OR coalesce(contains(datetime, chr(13)), false) AS cleaned
FROM hire_snapshot
"""

SNAPSHOT_CHANGES_SQL = """
WITH cur AS (SELECT id, name, datetime, department_id, job_id FROM hired_employees),
bak AS (SELECT id, replace(name, chr(13), '') AS name, replace(datetime, chr(13), '') AS datetime,
               department_id, job_id FROM hire_snapshot),
counts AS (
    SELECT id, sum(c) AS current_rows, sum(b) AS backup_rows FROM (
        SELECT id, 1 AS c, 0 AS b FROM cur UNION ALL SELECT id, 0, 1 FROM bak) GROUP BY id
), diff AS (
    SELECT id FROM (SELECT * FROM cur EXCEPT SELECT * FROM bak)
    UNION SELECT id FROM (SELECT * FROM bak EXCEPT SELECT * FROM cur)
)
SELECT id, CASE WHEN backup_rows = 0 THEN 'added' WHEN current_rows = 0 THEN 'removed' ELSE 'changed' END AS change,
       CAST(current_rows AS BIGINT) AS current_rows, CAST(backup_rows AS BIGINT) AS backup_rows
FROM counts WHERE id IN (SELECT id FROM diff)
"""


def _column_profile_sql(table: str, schema) -> str:
    parts = []
    for field in schema.fields:
        c = f'"{field.name}"'
        text = field.dataType.typeName() == "string"
        integer = field.dataType.typeName() in ("integer", "long", "short", "byte")
        blanks = f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if text else "0"
        zeros = f"count(*) FILTER (WHERE {c} = 0)" if integer else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, CAST({blanks} AS BIGINT) AS blanks, "
            f"CAST({zeros} AS BIGINT) AS zeros, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    _column_profile_sql(table, SCHEMAS[table]) for table in ("hired_employees", "staged_hires", "hire_snapshot"))
