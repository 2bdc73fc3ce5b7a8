"""Trend, distribution and audit jobs over the final hire table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.jobs.reports import COUNTED_HIRES_SQL, calendar
from hirelake.plans import analytics
from hirelake.sources.tables import SourceTables

# Seed of the audit sample, so the same tables give the same sample.
SAMPLE_SEED = 42

# Share of each department's hires the audit sample takes.
SAMPLE_FRACTION = 0.01


def quarter_over_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return analytics.quarter_over_quarter(t.hires, t.departments, calendar(spark))


def year_over_year_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return analytics.year_over_year_growth(t.hires, t.departments, calendar(spark))


def cumulative_hires(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return analytics.cumulative_hires(t.hires, t.departments, calendar(spark))


def headcount_at_year_end(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return analytics.headcount_at_year_end(t.hires, t.departments, calendar(spark))


def approx_distinct_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return analytics.approx_distinct_employees(t.hires, t.departments, calendar(spark))


def approx_median_hire_date(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return analytics.approx_median_hire_date(t.hires, t.departments)


def stratified_hire_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.stratified_hire_sample(SourceTables(spark, source_dir).hires,
                                            SAMPLE_FRACTION, SAMPLE_SEED)


def hire_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return analytics.hire_volume_forecast(t.hires, t.departments, calendar(spark))


def daily_hire_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return analytics.daily_hire_anomalies(t.hires, t.departments, calendar(spark))


# -- reference SQL (DuckDB) over the source tables, used by the tests ------------------

QUARTER_OVER_QUARTER_SQL = COUNTED_HIRES_SQL + """
, per AS (SELECT department_id, year(d) * 4 + quarter(d) - 1 AS q, count(*) AS hires FROM counted GROUP BY 1, 2),
spans AS (SELECT department_id, min(q) AS lo, max(q) AS hi FROM per GROUP BY 1),
every AS (SELECT department_id, unnest(range(lo, hi + 1)) AS q FROM spans),
filled AS (SELECT e.department_id, e.q, coalesce(p.hires, 0) AS hires
           FROM every e LEFT JOIN per p ON p.department_id = e.department_id AND p.q = e.q)
SELECT department_id, CAST(q // 4 AS INTEGER) AS Year, CAST(q % 4 + 1 AS TINYINT) AS Quarter,
       CAST(hires AS BIGINT) AS hires,
       CAST(lag(hires) OVER (PARTITION BY department_id ORDER BY q) AS BIGINT) AS prev_hires,
       CAST(hires - lag(hires) OVER (PARTITION BY department_id ORDER BY q) AS BIGINT) AS change
FROM filled
"""

YEAR_OVER_YEAR_GROWTH_SQL = COUNTED_HIRES_SQL + """
, per AS (SELECT department_id, CAST(year(d) AS INTEGER) AS Year, count(*) AS hires FROM counted GROUP BY 1, 2)
SELECT a.department_id, a.Year, CAST(a.hires AS BIGINT) AS hires, CAST(coalesce(b.hires, 0) AS BIGINT) AS prev_hires,
       CASE WHEN coalesce(b.hires, 0) <> 0 THEN CAST(a.hires AS DOUBLE) / b.hires - 1 END AS growth
FROM per a LEFT JOIN per b ON b.department_id = a.department_id AND b.Year = a.Year - 1
"""

CUMULATIVE_HIRES_SQL = COUNTED_HIRES_SQL + """
, per AS (SELECT department_id, CAST(year(d) AS INTEGER) AS Year, CAST(month(d) AS TINYINT) AS Month,
                 count(*) AS hires FROM counted GROUP BY 1, 2, 3)
SELECT department_id, Year, Month, CAST(hires AS BIGINT) AS hires,
       CAST(sum(hires) OVER (PARTITION BY department_id ORDER BY Year, Month ROWS UNBOUNDED PRECEDING) AS BIGINT)
           AS running_total
FROM per
"""

HEADCOUNT_AT_YEAR_END_SQL = COUNTED_HIRES_SQL + """
, firsts AS (SELECT department_id, id, min(year(d)) AS first_year FROM counted GROUP BY 1, 2),
spans AS (SELECT department_id, min(year(d)) AS lo, max(year(d)) AS hi FROM counted GROUP BY 1),
years AS (SELECT department_id, unnest(range(lo, hi + 1)) AS Year FROM spans)
SELECT y.department_id, CAST(y.Year AS INTEGER) AS Year, CAST(count(f.id) AS BIGINT) AS employees
FROM years y LEFT JOIN firsts f ON f.department_id = y.department_id AND f.first_year <= y.Year
GROUP BY 1, 2
"""

HIRE_VOLUME_FORECAST_SQL = COUNTED_HIRES_SQL + """
, per AS (SELECT department_id, (year(d) - 2015) * 4 + quarter(d) - 1 AS x, count(*) AS y
          FROM counted WHERE year(d) BETWEEN 2015 AND 2025 GROUP BY 1, 2),
grid AS (SELECT department_id, unnest(range(0, 44)) AS x FROM (SELECT DISTINCT department_id FROM per)),
filled AS (SELECT g.department_id, g.x, coalesce(p.y, 0) AS y
           FROM grid g LEFT JOIN per p ON p.department_id = g.department_id AND p.x = g.x),
fit AS (SELECT department_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM filled GROUP BY 1)
SELECT department_id, slope, greatest(intercept + slope * 44, 0.0) AS forecast FROM fit
"""

DAILY_HIRE_ANOMALIES_SQL = COUNTED_HIRES_SQL + """
, per AS (SELECT department_id, d AS hire_date, count(*) AS hires FROM counted GROUP BY 1, 2),
stats AS (SELECT department_id, avg(hires) AS m, stddev_pop(hires) AS s FROM per GROUP BY 1)
SELECT p.department_id, p.hire_date, CAST(p.hires AS BIGINT) AS hires, (p.hires - st.m) / st.s AS z
FROM per p JOIN stats st ON st.department_id = p.department_id
WHERE st.s > 0 AND p.hires > st.m + 3 * st.s
"""
