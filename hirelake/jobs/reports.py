"""Report jobs over the final tables of a source folder.

Reports use the calendar 2000-01-01 to 2050-12-31. The two headline reports are also
registered as temporary views, so they can be queried with SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.dates import hire_date
from hirelake.operators.calendar import Calendar, date_dimension
from hirelake.plans import reports
from hirelake.sources.tables import SourceTables

# Date range of the reporting calendar.
CALENDAR_START = "2000-01-01"
CALENDAR_END = "2050-12-31"

# Period the dashboard charts show by default.
DASHBOARD_YEAR = 2021

# Years the filtered quarterly report shows.
FILTER_YEARS = (2021, 2024)


def calendar(spark: SparkSession) -> Calendar:
    return Calendar(spark, CALENDAR_START, CALENDAR_END)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Registers ``df`` as temporary view ``name`` and returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def hires_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    report = reports.hires_by_quarter(t.hires, t.departments, t.jobs, calendar(spark))
    return register_view(report, "hires_by_quarter")


def departments_above_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    report = reports.departments_above_mean(t.hires, t.departments, calendar(spark))
    return register_view(report, "departments_above_mean")


def report_year_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    report = reports.hires_by_quarter(t.hires, t.departments, t.jobs, calendar(spark))
    return reports.report_year_filter(report, list(FILTER_YEARS))


def department_quarter_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    counts = reports.quarterly_counts(t.hires, t.departments, t.jobs, calendar(spark))
    return reports.department_quarter_totals(counts, DASHBOARD_YEAR)


def departments_vs_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return reports.departments_vs_mean(t.hires, t.departments, calendar(spark), DASHBOARD_YEAR)


def hires_per_department_year(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return reports.hires_per_department_year(t.hires, t.departments, calendar(spark))


def hires_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return reports.hires_by_month(t.hires, t.departments, calendar(spark))


def hires_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return reports.hires_by_weekday(t.hires, t.departments, calendar(spark))


def hires_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return reports.hires_by_week(t.hires, t.departments, calendar(spark))


def busiest_hire_days(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return reports.busiest_hire_days(t.hires, t.departments, calendar(spark))


def hires_per_job_title(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return reports.hires_per_job_title(t.hires, t.jobs)


def top_jobs_per_department(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return reports.top_jobs_per_department(t.hires, t.departments, t.jobs)


def hires_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return reports.hires_rollup(t.hires, t.departments, t.jobs, calendar(spark))


def department_job_share(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return reports.department_job_share(t.hires, t.departments, t.jobs, calendar(spark))


def first_last_hire(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return reports.first_last_hire(t.hires, t.departments)


def hires_outside_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return reports.hires_outside_reports(t.hires, t.departments, t.jobs, calendar(spark))


def report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    cal = calendar(spark)
    quarterly = reports.quarterly_counts(t.hires, t.departments, t.jobs, cal)
    per_department = reports.hires_per_department_year(t.hires, t.departments, cal)
    return reports.report_reconciliation(quarterly, per_department, t.hires, t.departments, t.jobs, cal)


def calendar_spans_hires(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return reports.calendar_spans_hires(t.hires, calendar(spark))


def hire_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.hire_dates(SourceTables(spark, source_dir).hires)


# -- reference SQL (DuckDB) over the source tables, used by the tests ------------------

# Hire rows with a known department and their date as written, inside the calendar.
COUNTED_HIRES_SQL = """
WITH dated AS (
    SELECT e.*,
           CASE WHEN regexp_matches(e.datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr(e.datetime, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM hired_employees e
    WHERE e.department_id IN (SELECT id FROM hr_departments)
),
counted AS (SELECT * FROM dated WHERE d BETWEEN DATE '2000-01-01' AND DATE '2050-12-31')
"""

HIRES_PER_DEPARTMENT_YEAR_SQL = COUNTED_HIRES_SQL + """
SELECT CAST(year(c.d) AS INTEGER) AS YEAR, c.department_id, p.department AS DEPARTMENT,
       CAST(count(*) AS BIGINT) AS hires
FROM counted c JOIN hr_departments p ON p.id = c.department_id
GROUP BY 1, 2, 3
"""

DEPARTMENTS_ABOVE_MEAN_SQL = COUNTED_HIRES_SQL + """
, per AS (
    SELECT CAST(year(c.d) AS INTEGER) AS YEAR, c.department_id, p.department AS DEPARTMENT,
           CAST(count(*) AS BIGINT) AS hires
    FROM counted c JOIN hr_departments p ON p.id = c.department_id
    GROUP BY 1, 2, 3
), stats AS (
    SELECT *, sum(hires) OVER (PARTITION BY YEAR) AS total, count(*) OVER (PARTITION BY YEAR) AS n FROM per
)
SELECT YEAR, department_id, DEPARTMENT, hires AS DEPARTMENT_HIRES_YEAR,
       CAST(row_number() OVER (PARTITION BY YEAR ORDER BY hires DESC, department_id) AS BIGINT) AS IDX
FROM stats WHERE hires * n > total
"""

DEPARTMENTS_VS_MEAN_SQL = COUNTED_HIRES_SQL + """
, per AS (
    SELECT c.department_id, p.department, CAST(count(*) AS BIGINT) AS hires
    FROM counted c JOIN hr_departments p ON p.id = c.department_id
    WHERE year(c.d) = 2021
    GROUP BY 1, 2
), stats AS (SELECT *, sum(hires) OVER () AS total, count(*) OVER () AS n FROM per)
SELECT department_id, department, hires, CAST(total AS DOUBLE) / n AS mean_hires,
       CASE WHEN hires * n > total THEN 'Yes' ELSE 'No' END AS exceeds_mean
FROM stats
"""

HIRES_BY_MONTH_SQL = COUNTED_HIRES_SQL + """
SELECT department_id, CAST(year(d) AS INTEGER) AS Year, CAST(month(d) AS TINYINT) AS Month,
       strftime(d, '%B') AS MonthName, strftime(d, '%m%Y') AS MMYYYY, CAST(count(*) AS BIGINT) AS hires
FROM counted GROUP BY 1, 2, 3, 4, 5
"""

HIRES_BY_WEEKDAY_SQL = COUNTED_HIRES_SQL + """
, per AS (
    SELECT CAST(dayofweek(d) + 1 AS TINYINT) AS Weekday, strftime(d, '%A') AS WeekdayName,
           dayofweek(d) IN (0, 6) AS IsWeekend, CAST(count(*) AS BIGINT) AS hires
    FROM counted GROUP BY 1, 2, 3
)
SELECT *, CAST(hires AS DOUBLE) / sum(hires) OVER () AS share FROM per
"""

HIRES_BY_WEEK_SQL = COUNTED_HIRES_SQL + """
SELECT CAST(year(d) AS INTEGER) AS Year,
       CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS TINYINT) AS WeekOfYear,
       CAST(count(*) AS BIGINT) AS hires
FROM counted GROUP BY 1, 2
"""

BUSIEST_HIRE_DAYS_SQL = COUNTED_HIRES_SQL + """
, per AS (SELECT d AS FullDate, strftime(d, '%A') AS WeekdayName, CAST(count(*) AS BIGINT) AS hires
          FROM counted GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY hires DESC, FullDate) AS INTEGER) AS rank, FullDate, WeekdayName, hires
FROM per QUALIFY rank <= 10
"""

FIRST_LAST_HIRE_SQL = """
WITH dated AS (
    SELECT e.*,
           CASE WHEN regexp_matches(e.datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr(e.datetime, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM hired_employees e
    WHERE e.department_id IN (SELECT id FROM hr_departments) AND e.datetime IS NOT NULL
)
SELECT department_id, min(d) AS first_hire, max(d) AS last_hire, CAST(count(DISTINCT id) AS BIGINT) AS employees
FROM dated GROUP BY 1
"""

HIRES_PER_JOB_TITLE_SQL = """
WITH rows AS (
    SELECT e.job_id, j.job FROM hired_employees e JOIN hr_jobs j ON j.id = e.job_id
)
SELECT min(job) AS job, CAST(count(DISTINCT job_id) AS BIGINT) AS job_ids, CAST(count(*) AS BIGINT) AS hires
FROM rows GROUP BY lower(rtrim(job))
"""

TOP_JOBS_PER_DEPARTMENT_SQL = """
WITH rows AS (
    SELECT e.department_id, j.job FROM hired_employees e
    JOIN hr_jobs j ON j.id = e.job_id
    WHERE e.department_id IN (SELECT id FROM hr_departments)
), groups AS (
    SELECT department_id, min(job) AS job, CAST(count(*) AS BIGINT) AS hires
    FROM rows GROUP BY department_id, lower(rtrim(job))
), ranked AS (
    SELECT department_id,
           CAST(row_number() OVER (PARTITION BY department_id ORDER BY hires DESC, job NULLS LAST) AS INTEGER) AS rank,
           job, hires
    FROM groups
)
SELECT * FROM ranked WHERE rank <= 3
"""

HIRES_ROLLUP_SQL = COUNTED_HIRES_SQL + """
, named AS (
    SELECT p.department, j.job, CAST(year(c.d) AS INTEGER) AS Year
    FROM counted c JOIN hr_departments p ON p.id = c.department_id JOIN hr_jobs j ON j.id = c.job_id
), rolled AS (
    SELECT grouping(lower(rtrim(department)), lower(rtrim(job)), Year) AS g,
           min(department) AS department, min(job) AS job, Year, CAST(count(*) AS BIGINT) AS hires
    FROM named GROUP BY ROLLUP (lower(rtrim(department)), lower(rtrim(job)), Year)
)
SELECT CAST(CASE g WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       CASE WHEN g < 7 THEN department END AS department,
       CASE WHEN g < 3 THEN job END AS job,
       CASE WHEN g = 0 THEN Year END AS Year,
       hires
FROM rolled
"""

DEPARTMENT_JOB_SHARE_SQL = COUNTED_HIRES_SQL + """
, groups AS (
    SELECT c.department_id, min(j.job) AS job, CAST(year(c.d) AS INTEGER) AS Year, CAST(count(*) AS BIGINT) AS hires
    FROM counted c JOIN hr_jobs j ON j.id = c.job_id
    GROUP BY c.department_id, lower(rtrim(j.job)), year(c.d)
)
SELECT *, CAST(hires AS DOUBLE) / sum(hires) OVER (PARTITION BY department_id, Year) AS share FROM groups
"""

QUARTERLY_COUNTS_SQL = COUNTED_HIRES_SQL + """
SELECT min(p.department) AS department, min(j.job) AS job, CAST(year(c.d) AS INTEGER) AS Year,
       CAST(count(*) FILTER (WHERE quarter(c.d) = 1) AS BIGINT) AS Q1,
       CAST(count(*) FILTER (WHERE quarter(c.d) = 2) AS BIGINT) AS Q2,
       CAST(count(*) FILTER (WHERE quarter(c.d) = 3) AS BIGINT) AS Q3,
       CAST(count(*) FILTER (WHERE quarter(c.d) = 4) AS BIGINT) AS Q4
FROM counted c JOIN hr_departments p ON p.id = c.department_id JOIN hr_jobs j ON j.id = c.job_id
GROUP BY lower(rtrim(p.department)), lower(rtrim(j.job)), year(c.d)
"""

DEPARTMENT_QUARTER_TOTALS_SQL = """
WITH q AS (""" + QUARTERLY_COUNTS_SQL + """), one AS (
    SELECT min(department) AS department, sum(Q1) AS Q1, sum(Q2) AS Q2, sum(Q3) AS Q3, sum(Q4) AS Q4
    FROM q WHERE Year = 2021 GROUP BY lower(rtrim(department))
)
SELECT department, 2021 AS Year, QuarterName, CAST(hires AS BIGINT) AS hires
FROM one UNPIVOT (hires FOR QuarterName IN (Q1, Q2, Q3, Q4))
"""

HIRES_OUTSIDE_REPORTS_SQL = """
WITH r AS (
    SELECT CASE
        WHEN department_id IS NULL OR department_id NOT IN (SELECT id FROM hr_departments) THEN 'no_department'
        WHEN job_id IS NULL OR job_id NOT IN (SELECT id FROM hr_jobs) THEN 'no_job'
        WHEN datetime IS NULL THEN 'no_datetime'
        WHEN NOT regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
             OR try_strptime(substr(datetime, 1, 10), '%Y-%m-%d') IS NULL THEN 'invalid_date'
        WHEN CAST(try_strptime(substr(datetime, 1, 10), '%Y-%m-%d') AS DATE)
             NOT BETWEEN DATE '2000-01-01' AND DATE '2050-12-31' THEN 'outside_calendar'
        ELSE 'counted' END AS reason
    FROM hired_employees
)
SELECT reason, CAST(count(*) AS BIGINT) AS rows FROM r GROUP BY 1
"""

CALENDAR_SPANS_HIRES_SQL = """
WITH d AS (
    SELECT CASE WHEN regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr(datetime, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM hired_employees
)
SELECT min(d) AS min_date, max(d) AS max_date,
       CAST(count(*) FILTER (WHERE d < DATE '2000-01-01' OR d > DATE '2050-12-31') AS BIGINT) AS dropped
FROM d WHERE d IS NOT NULL
"""

HIRE_DATES_SQL = """
SELECT id, datetime,
       CASE WHEN regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(substr(datetime, 1, 10), '%Y-%m-%d') AS DATE) END AS hire_date,
       CASE WHEN datetime IS NOT NULL THEN
            regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_strptime(substr(datetime, 1, 10), '%Y-%m-%d') IS NOT NULL END AS valid
FROM hired_employees
"""


def hire_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20-column date dimension spanning the first to the last valid hire date.

    Only the two end dates reach the driver; the days are generated by ``spark.range``."""
    dates = SourceTables(spark, source_dir).hires.select(hire_date(F.col("datetime")).alias("d"))
    first, last = dates.agg(F.min("d"), F.max("d")).first()
    if first is None:
        return date_dimension(spark, "2000-01-01", "2000-01-01").limit(0)
    return date_dimension(spark, first, last)

# The quarterly report with IDX: names ordered case-insensitively by ICU's English
# (root-derived) collation on the lower-cased, right-trimmed name, NULLs first.
HIRES_BY_QUARTER_SQL = """
WITH q AS (""" + QUARTERLY_COUNTS_SQL + """)
SELECT *, CAST(row_number() OVER (
    ORDER BY lower(rtrim(department)) COLLATE en NULLS FIRST, lower(rtrim(job)) COLLATE en NULLS FIRST, Year,
             department NULLS FIRST, job NULLS FIRST) AS BIGINT) AS IDX
FROM q
"""

REPORT_YEAR_FILTER_SQL = "SELECT * FROM (" + HIRES_BY_QUARTER_SQL + ") WHERE Year IN (2021, 2024)"

REPORT_RECONCILIATION_SQL = """
WITH q AS (""" + QUARTERLY_COUNTS_SQL + """),
qt AS (SELECT Year, sum(Q1 + Q2 + Q3 + Q4) AS quarterly_total FROM q GROUP BY 1),
d AS (""" + HIRES_PER_DEPARTMENT_YEAR_SQL + """),
dt AS (SELECT YEAR AS Year, sum(hires) AS department_total FROM d GROUP BY 1),
m AS (""" + COUNTED_HIRES_SQL + """
      SELECT CAST(year(d) AS INTEGER) AS Year, count(*) AS missing_job FROM counted
      WHERE job_id IS NULL OR job_id NOT IN (SELECT id FROM hr_jobs) GROUP BY 1)
SELECT CAST(coalesce(qt.Year, dt.Year) AS INTEGER) AS Year, CAST(coalesce(quarterly_total, 0) AS BIGINT) AS quarterly_total,
       CAST(coalesce(department_total, 0) AS BIGINT) AS department_total,
       CAST(coalesce(m.missing_job, 0) AS BIGINT) AS missing_job
FROM qt FULL JOIN dt ON dt.Year = qt.Year LEFT JOIN m ON m.Year = coalesce(qt.Year, dt.Year)
"""

HIRE_CALENDAR_SQL = """
WITH dated AS (
    SELECT CASE WHEN regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(substr(datetime, 1, 10), '%Y-%m-%d') AS DATE) END AS d
    FROM hired_employees
), span AS (SELECT min(d) AS lo, max(d) AS hi FROM dated),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS FullDate FROM span WHERE lo IS NOT NULL)
SELECT CAST(strftime(FullDate, '%Y%m%d') AS INTEGER) AS DateKey, FullDate, CAST(day(FullDate) AS TINYINT) AS Day,
       strftime(FullDate, '%d') || CASE WHEN day(FullDate) IN (11, 12, 13) THEN 'th' WHEN day(FullDate) % 10 = 1 THEN 'st'
                                        WHEN day(FullDate) % 10 = 2 THEN 'nd' WHEN day(FullDate) % 10 = 3 THEN 'rd'
                                        ELSE 'th' END AS DaySuffix,
       CAST(dayofweek(FullDate) + 1 AS TINYINT) AS Weekday, strftime(FullDate, '%A') AS WeekdayName,
       dayofweek(FullDate) IN (0, 6) AS IsWeekend, CAST((day(FullDate) - 1) // 7 + 1 AS TINYINT) AS DOWInMonth,
       CAST(dayofyear(FullDate) AS SMALLINT) AS DayOfYear,
       CAST((day(FullDate) + dayofweek(date_trunc('month', FullDate)) - 1) // 7 + 1 AS TINYINT) AS WeekOfMonth,
       CAST((dayofyear(FullDate) + dayofweek(date_trunc('year', FullDate)) - 1) // 7 + 1 AS TINYINT) AS WeekOfYear,
       CAST(month(FullDate) AS TINYINT) AS Month, strftime(FullDate, '%B') AS MonthName,
       CAST(quarter(FullDate) AS TINYINT) AS Quarter, 'Q' || quarter(FullDate) AS QuarterName,
       CAST(year(FullDate) AS INTEGER) AS Year, strftime(FullDate, '%m%Y') AS MMYYYY,
       CAST(date_trunc('month', FullDate) AS DATE) AS FirstDayOfMonth, CAST(last_day(FullDate) AS DATE) AS LastDayOfMonth,
       dayofyear(make_date(year(FullDate), 12, 31)) = 366 AS IsLeapYear
FROM days
"""
