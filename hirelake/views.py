"""The headline reports as SQL views that follow the warehouse.

The warehouse shows its published tables and the stored calendar in a database of the session's
catalog and moves them with every commit. The views are defined over these tables once; a load, a
restore or a new calendar shows in them without registering anything again.

A view cannot stop a job, so a hire whose datetime holds no valid date counts nowhere, like one
outside the calendar.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from hirelake.operators.calendar import Calendar, date_dimension
from hirelake.warehouse import Warehouse

CALENDAR = "calendar"

# Names are joined to counts by ids, never to hires. IDX numbers report rows only, which are
# bounded by departments, jobs and years.
HIRES_BY_QUARTER = """
WITH by_ids AS (
    SELECT h.department_id, h.job_id, c.Year, count_if(c.Quarter = 1) AS Q1, count_if(c.Quarter = 2) AS Q2,
           count_if(c.Quarter = 3) AS Q3, count_if(c.Quarter = 4) AS Q4
    FROM {database}.hired_employees h
    JOIN {database}.calendar c ON c.FullDate = try_to_date(substring(h.datetime, 1, 10), 'yyyy-MM-dd')
    GROUP BY h.department_id, h.job_id, c.Year
), named AS (
    SELECT min(d.department) AS department, min(j.job) AS job, n.Year,
           sum(n.Q1) AS Q1, sum(n.Q2) AS Q2, sum(n.Q3) AS Q3, sum(n.Q4) AS Q4
    FROM by_ids n JOIN {database}.departments d ON d.id = n.department_id JOIN {database}.jobs j ON j.id = n.job_id
    GROUP BY lower(rtrim(d.department)), lower(rtrim(j.job)), n.Year
)
SELECT department, job, Year, Q1, Q2, Q3, Q4, CAST(row_number() OVER (
    ORDER BY collate(department, 'UNICODE_CI_RTRIM') NULLS FIRST, collate(job, 'UNICODE_CI_RTRIM') NULLS FIRST, Year,
             department NULLS FIRST, job NULLS FIRST) AS BIGINT) AS IDX
FROM named
"""

DEPARTMENTS_ABOVE_MEAN = """
WITH counts AS (
    SELECT c.Year AS YEAR, h.department_id, count(*) AS hires
    FROM {database}.hired_employees h
    JOIN {database}.calendar c ON c.FullDate = try_to_date(substring(h.datetime, 1, 10), 'yyyy-MM-dd')
    GROUP BY c.Year, h.department_id
), compared AS (
    SELECT n.YEAR, n.department_id, d.department AS DEPARTMENT, n.hires,
           sum(n.hires) OVER (PARTITION BY n.YEAR) AS total, count(*) OVER (PARTITION BY n.YEAR) AS departments
    FROM counts n JOIN {database}.departments d ON d.id = n.department_id
)
SELECT YEAR, department_id, DEPARTMENT, hires AS DEPARTMENT_HIRES_YEAR,
       CAST(row_number() OVER (PARTITION BY YEAR ORDER BY hires DESC, department_id) AS BIGINT) AS IDX
FROM compared WHERE hires * departments > total
"""

VIEWS = {"hires_by_quarter": HIRES_BY_QUARTER, "departments_above_mean": DEPARTMENTS_ABOVE_MEAN}


def fill_calendar(warehouse: Warehouse, start: str | _dt.date, end: str | _dt.date) -> None:
    """Replace the stored calendar with all days from ``start`` to ``end``, both included."""
    days = date_dimension(warehouse.spark, start, end).coalesce(1)
    warehouse.commit({CALENDAR: warehouse.write_version(CALENDAR, days)}, 0)


def stored_calendar(warehouse: Warehouse) -> Calendar | None:
    """The stored calendar for the reports, or None if it was never filled."""
    path = warehouse.current_path(CALENDAR)
    if path is None:
        return None
    span = warehouse.read(CALENDAR).agg(F.min("FullDate").alias("start"), F.max("FullDate").alias("end")).first()
    return Calendar(warehouse.spark, span.start, span.end, path)


def register_views(warehouse: Warehouse) -> None:
    """Define both report views in the warehouse's database. Needed once; repeating it changes nothing."""
    warehouse.show()
    for name, query in VIEWS.items():
        database = f"`{warehouse.database}`"
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(database=database)}")
