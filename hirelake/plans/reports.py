"""The hiring reports.

All reports count rows of the hire fact. The fact is filtered by semi-joins against the
department and job dimensions and by a join to the calendar, then aggregated on integer ids; names are attached to the small aggregate,
never to fact rows. Names that differ only in letter case or trailing spaces form one
group, shown as the group's code-point-smallest spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import checked_hire_date, hire_date, hire_date_valid
from hirelake.functions.text import name_key, name_order
from hirelake.operators.calendar import Calendar
from hirelake.operators.dimensions import attach_names, flag_known, keep_known
from hirelake.operators.numbering import number_rows

QUARTERS = ("Q1", "Q2", "Q3", "Q4")


# What a report does with a non-NULL datetime that does not start with a valid date:
# "fail" stops the job, "skip" leaves the row out like a date outside the calendar.
INVALID_DATE_POLICIES = ("fail", "skip")


def counted_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame | None,
                  calendar: Calendar | None, calendar_columns: tuple[str, ...] = ("Year",),
                  invalid_dates: str = "fail") -> DataFrame:
    """Hire rows a report counts: known department, known job (when ``jobs`` is given)
    and a hire date inside the calendar. Repeated rows all count. A non-NULL datetime
    that does not start with a valid date fails the job, or with
    ``invalid_dates="skip"`` is left out."""
    if invalid_dates not in INVALID_DATE_POLICIES:
        raise ValueError(f"invalid_dates must be one of {INVALID_DATE_POLICIES}")
    rows = keep_known(hires, "department_id", departments)
    if jobs is not None:
        rows = keep_known(rows, "job_id", jobs)
    if calendar is None:
        return rows
    days = calendar.table.select("FullDate", *[c for c in calendar_columns if c != "FullDate"])
    parse = checked_hire_date if invalid_dates == "fail" else hire_date
    return (rows.withColumn("FullDate", parse(F.col("datetime")))
            .join(days, "FullDate"))


def _shown_name(column: str) -> Column:
    """The code-point-smallest spelling in a name group."""
    return F.min(column).alias(column)


# -- quarterly report -------------------------------------------------------------

def quarterly_counts(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                     calendar: Calendar, invalid_dates: str = "fail") -> DataFrame:
    """Hires per department name group, job name group and year, as Q1..Q4 counts."""
    rows = counted_hires(hires, departments, jobs, calendar, ("Year", "Quarter"), invalid_dates)
    by_ids = rows.groupBy("department_id", "job_id", "Year").agg(
        *[F.count_if(F.col("Quarter") == q).alias(f"Q{q}") for q in (1, 2, 3, 4)])
    named = attach_names(attach_names(by_ids, "department_id", departments, "department"),
                         "job_id", jobs, "job")
    return (named
            .groupBy(name_key(F.col("department")).alias("_dk"),
                     name_key(F.col("job")).alias("_jk"), "Year")
            .agg(_shown_name("department"), _shown_name("job"),
                 *[F.sum(q).alias(q) for q in QUARTERS])
            .select("department", "job", F.col("Year").cast("int"),
                    *[F.col(q).cast("bigint") for q in QUARTERS]))


def report_order() -> list[Column]:
    """IDX order: department, job (case-insensitive, Unicode root order, NULLs first),
    year; exact spellings break the remaining ties."""
    return [name_order(F.col("department")).asc_nulls_first(),
            name_order(F.col("job")).asc_nulls_first(),
            F.col("Year").asc(),
            F.col("department").asc_nulls_first(),
            F.col("job").asc_nulls_first()]


def hires_by_quarter(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                     calendar: Calendar, invalid_dates: str = "fail") -> DataFrame:
    """Hires per department, job and year split into quarters, numbered by IDX."""
    counts = quarterly_counts(hires, departments, jobs, calendar, invalid_dates)
    return number_rows(counts, report_order(), "IDX").select(
        "department", "job", "Year", *QUARTERS, "IDX")


def report_year_filter(report: DataFrame, years: list[int]) -> DataFrame:
    """Rows of the numbered quarterly report for chosen years; IDX keeps its gaps."""
    return report.filter(F.col("Year").isin(list(years)))


def department_quarter_totals(report: DataFrame, year: int) -> DataFrame:
    """Hires per department name group and quarter of one year; all four quarters."""
    one_year = report.filter(F.col("Year") == year)
    per_department = (one_year.groupBy(name_key(F.col("department")).alias("_dk"))
                      .agg(_shown_name("department"), *[F.sum(q).alias(q) for q in QUARTERS]))
    return (per_department
            .unpivot(["department"], list(QUARTERS), "QuarterName", "hires")
            .select("department", F.lit(year).cast("int").alias("Year"), "QuarterName",
                    F.col("hires").cast("bigint")))


# -- department counts and the yearly mean ----------------------------------------

def hires_per_department_year(hires: DataFrame, departments: DataFrame,
                              calendar: Calendar) -> DataFrame:
    """Hire rows per year and department id, with the stored department name."""
    rows = counted_hires(hires, departments, None, calendar, ("Year",))
    counts = rows.groupBy("Year", "department_id").agg(F.count(F.lit(1)).alias("hires"))
    return (attach_names(counts, "department_id", departments, "department", "DEPARTMENT")
            .select(F.col("Year").cast("int").alias("YEAR"), "department_id", "DEPARTMENT",
                    F.col("hires").cast("bigint")))


def departments_above_mean(hires: DataFrame, departments: DataFrame,
                           calendar: Calendar) -> DataFrame:
    """Per year, departments whose hires exceed the mean over that year's hiring
    departments, ranked by hires (descending) then department id. The comparison is
    exact: hires * departments > total."""
    counts = hires_per_department_year(hires, departments, calendar)
    year = Window.partitionBy("YEAR")
    ranked = (counts
              .withColumn("_total", F.sum("hires").over(year))
              .withColumn("_n", F.count(F.lit(1)).over(year))
              .filter(F.col("hires") * F.col("_n") > F.col("_total"))
              .withColumn("IDX", F.row_number().over(
                  year.orderBy(F.col("hires").desc(), F.col("department_id").asc())).cast("bigint")))
    return ranked.select("YEAR", "department_id", "DEPARTMENT",
                         F.col("hires").alias("DEPARTMENT_HIRES_YEAR"), "IDX")


def departments_vs_mean(hires: DataFrame, departments: DataFrame, calendar: Calendar,
                        year: int) -> DataFrame:
    """Every department that hired in ``year`` beside the mean over those departments."""
    counts = hires_per_department_year(hires, departments, calendar).filter(F.col("YEAR") == year)
    everyone = Window.partitionBy("YEAR")
    total, n = F.sum("hires").over(everyone), F.count(F.lit(1)).over(everyone)
    return counts.select(
        "department_id",
        F.col("DEPARTMENT").alias("department"),
        "hires",
        (total / n).cast("double").alias("mean_hires"),
        F.when(F.col("hires") * n > total, F.lit("Yes")).otherwise(F.lit("No")).alias("exceeds_mean"),
    )


# -- calendar breakdowns ------------------------------------------------------------

def hires_by_month(hires: DataFrame, departments: DataFrame, calendar: Calendar) -> DataFrame:
    rows = counted_hires(hires, departments, None, calendar, ("Year", "Month", "MonthName", "MMYYYY"))
    return (rows.groupBy("department_id", "Year", "Month", "MonthName", "MMYYYY")
            .agg(F.count(F.lit(1)).alias("hires"))
            .select("department_id", F.col("Year").cast("int"), F.col("Month").cast("tinyint"),
                    "MonthName", "MMYYYY", "hires"))


def hires_by_weekday(hires: DataFrame, departments: DataFrame, calendar: Calendar) -> DataFrame:
    rows = counted_hires(hires, departments, None, calendar, ("Weekday", "WeekdayName", "IsWeekend"))
    counts = rows.groupBy("Weekday", "WeekdayName", "IsWeekend").agg(F.count(F.lit(1)).alias("hires"))
    # At most seven rows, so the share's total is a window over a tiny table.
    total = F.sum("hires").over(Window.partitionBy(F.lit(1)))
    return counts.select(F.col("Weekday").cast("tinyint"), "WeekdayName", "IsWeekend", "hires",
                         (F.col("hires") / total).cast("double").alias("share"))


def hires_by_week(hires: DataFrame, departments: DataFrame, calendar: Calendar) -> DataFrame:
    rows = counted_hires(hires, departments, None, calendar, ("Year", "WeekOfYear"))
    return (rows.groupBy("Year", "WeekOfYear").agg(F.count(F.lit(1)).alias("hires"))
            .select(F.col("Year").cast("int"), F.col("WeekOfYear").cast("tinyint"), "hires"))


def busiest_hire_days(hires: DataFrame, departments: DataFrame, calendar: Calendar,
                      top: int = 10) -> DataFrame:
    """The ``top`` dates with most hires (ties by earlier date); a distributed top-k."""
    rows = counted_hires(hires, departments, None, calendar, ("WeekdayName",))
    per_day = rows.groupBy("FullDate", "WeekdayName").agg(F.count(F.lit(1)).alias("hires"))
    order = [F.col("hires").desc(), F.col("FullDate").asc()]
    best = per_day.orderBy(*order).limit(top)
    # Ranking the ``top`` rows left after the distributed top-k needs no partitioning.
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "FullDate", "WeekdayName", "hires")


# -- name-group reports --------------------------------------------------------------

def hires_per_job_title(hires: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires per job title group over all departments and years."""
    rows = keep_known(hires, "job_id", jobs)
    by_job = rows.groupBy("job_id").agg(F.count(F.lit(1)).alias("hires"))
    named = attach_names(by_job, "job_id", jobs, "job")
    return (named.groupBy(name_key(F.col("job")).alias("_jk"))
            .agg(_shown_name("job"), F.count(F.lit(1)).alias("job_ids"), F.sum("hires").alias("hires"))
            .select("job", F.col("job_ids").cast("bigint"), F.col("hires").cast("bigint")))


def top_jobs_per_department(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                            top: int = 3) -> DataFrame:
    """Per department id, the ``top`` job title groups by hires (dates not checked)."""
    rows = keep_known(keep_known(hires, "department_id", departments), "job_id", jobs)
    by_ids = rows.groupBy("department_id", "job_id").agg(F.count(F.lit(1)).alias("hires"))
    named = attach_names(by_ids, "job_id", jobs, "job")
    groups = (named.groupBy("department_id", name_key(F.col("job")).alias("_jk"))
              .agg(_shown_name("job"), F.sum("hires").alias("hires")))
    ranked = groups.withColumn("rank", F.row_number().over(
        Window.partitionBy("department_id").orderBy(F.col("hires").desc(), F.col("job").asc_nulls_last())))
    return ranked.filter(F.col("rank") <= top).select(
        "department_id", F.col("rank").cast("int"), "job", F.col("hires").cast("bigint"))


def _named_counts(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                  calendar: Calendar) -> DataFrame:
    rows = counted_hires(hires, departments, jobs, calendar, ("Year",))
    by_ids = rows.groupBy("department_id", "job_id", "Year").agg(F.count(F.lit(1)).alias("hires"))
    return attach_names(attach_names(by_ids, "department_id", departments, "department"),
                        "job_id", jobs, "job")


def hires_rollup(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                 calendar: Calendar) -> DataFrame:
    """Counts at four levels: (department, job, Year)=3, (department, job)=2,
    (department)=1 and the grand total=0. Rolled-up columns are NULL."""
    named = (_named_counts(hires, departments, jobs, calendar)
             .withColumn("_dk", name_key(F.col("department")))
             .withColumn("_jk", name_key(F.col("job"))))
    rolled = named.rollup("_dk", "_jk", "Year").agg(
        F.grouping_id().alias("_gid"), F.min("department").alias("department"),
        F.min("job").alias("job"), F.sum("hires").alias("hires"))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return rolled.select(
        level.cast("int").alias("level"),
        F.when(F.col("_gid") < 7, F.col("department")).alias("department"),
        F.when(F.col("_gid") < 3, F.col("job")).alias("job"),
        F.when(F.col("_gid") == 0, F.col("Year")).cast("int").alias("Year"),
        F.col("hires").cast("bigint"))


def department_job_share(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                         calendar: Calendar) -> DataFrame:
    """Share of each job title group in a department id's hires of a year."""
    rows = counted_hires(hires, departments, jobs, calendar, ("Year",))
    by_ids = rows.groupBy("department_id", "job_id", "Year").agg(F.count(F.lit(1)).alias("hires"))
    named = attach_names(by_ids, "job_id", jobs, "job")
    groups = (named.groupBy("department_id", name_key(F.col("job")).alias("_jk"), "Year")
              .agg(_shown_name("job"), F.sum("hires").alias("hires")))
    total = F.sum("hires").over(Window.partitionBy("department_id", "Year"))
    return groups.select("department_id", "job", F.col("Year").cast("int"),
                         F.col("hires").cast("bigint"), (F.col("hires") / total).cast("double").alias("share"))


def first_last_hire(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """First and latest hire date and distinct employees per department id. As in the counts by
    month, a datetime without a valid date fails the job, whatever department the hire names."""
    dated = hires.withColumn("_date", checked_hire_date(F.col("datetime"))).filter("_date IS NOT NULL")
    rows = keep_known(dated, "department_id", departments)
    return rows.groupBy("department_id").agg(
        F.min("_date").alias("first_hire"), F.max("_date").alias("last_hire"),
        F.countDistinct("id").cast("bigint").alias("employees"))


# -- checks on the reports -----------------------------------------------------------

def hires_outside_reports(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                          calendar: Calendar) -> DataFrame:
    """Why hire rows are missing from the reports: the first reason that applies."""
    flagged = flag_known(flag_known(hires, "department_id", departments, "_dept_ok"),
                         "job_id", jobs, "_job_ok")
    date = hire_date(F.col("datetime"))
    start, end = calendar.first_day, calendar.last_day
    reason = (F.when(~F.col("_dept_ok"), F.lit("no_department"))
              .when(~F.col("_job_ok"), F.lit("no_job"))
              .when(F.col("datetime").isNull(), F.lit("no_datetime"))
              .when(date.isNull(), F.lit("invalid_date"))
              .when((date < F.lit(start)) | (date > F.lit(end)), F.lit("outside_calendar"))
              .otherwise(F.lit("counted")))
    return flagged.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def report_reconciliation(quarterly: DataFrame, per_department: DataFrame, hires: DataFrame,
                          departments: DataFrame, jobs: DataFrame, calendar: Calendar) -> DataFrame:
    """Per year: quarterly report total, department-count total, and the hires the
    quarterly report drops for a NULL or unknown job. department = quarterly + missing."""
    q = quarterly.groupBy("Year").agg(
        sum(F.sum(c) for c in QUARTERS).alias("quarterly_total"))
    d = per_department.groupBy(F.col("YEAR").alias("Year")).agg(F.sum("hires").alias("department_total"))
    rows = flag_known(counted_hires(hires, departments, None, calendar, ("Year",)), "job_id", jobs, "_job_ok")
    m = rows.filter(~F.col("_job_ok")).groupBy("Year").agg(F.count(F.lit(1)).alias("missing_job"))
    joined = q.join(d, "Year", "full").join(m, "Year", "left")
    return joined.select(F.col("Year").cast("int"),
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("quarterly_total", "department_total", "missing_job")])


def calendar_spans_hires(hires: DataFrame, calendar: Calendar) -> DataFrame:
    """Range of all valid hire dates and the rows a calendar would drop."""
    date = hire_date(F.col("datetime"))
    start, end = calendar.first_day, calendar.last_day
    dated = hires.select(date.alias("d")).filter(F.col("d").isNotNull())
    return dated.agg(F.min("d").alias("min_date"), F.max("d").alias("max_date"),
                     F.count_if((F.col("d") < F.lit(start)) | (F.col("d") > F.lit(end))).alias("dropped"))


def hire_dates(hires: DataFrame) -> DataFrame:
    """The hire date each datetime text stands for, with unreadable values flagged."""
    return hires.select("id", "datetime", hire_date(F.col("datetime")).alias("hire_date"),
                        hire_date_valid(F.col("datetime")).alias("valid"))
