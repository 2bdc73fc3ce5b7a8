"""Trend, distribution and audit analytics over counted hires.

Counted hires are hire rows whose department exists and whose hire date lies in the
calendar (see ``reports.counted_hires``). Every analysis aggregates the fact first and
then works on per-department series whose length is bounded by the calendar, so window
partitions stay small however large the fact grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import hire_date
from hirelake.model import HIRES
from hirelake.operators.calendar import Calendar
from hirelake.operators.dimensions import keep_known
from hirelake.plans.reports import counted_hires


def _counts(hires: DataFrame, departments: DataFrame, calendar: Calendar,
            keys: tuple[str, ...], calendar_columns: tuple[str, ...]) -> DataFrame:
    rows = counted_hires(hires, departments, None, calendar, calendar_columns)
    return rows.groupBy("department_id", *keys).agg(F.count(F.lit(1)).alias("hires"))


def quarter_over_quarter(hires: DataFrame, departments: DataFrame, calendar: Calendar) -> DataFrame:
    """Hires per department and quarter, gaps filled with 0, beside the previous quarter."""
    counts = _counts(hires, departments, calendar, ("Year", "Quarter"), ("Year", "Quarter"))
    counts = counts.withColumn("_q", F.col("Year") * 4 + F.col("Quarter") - 1)
    spans = counts.groupBy("department_id").agg(F.min("_q").alias("_lo"), F.max("_q").alias("_hi"))
    every = spans.select("department_id", F.explode(F.sequence("_lo", "_hi")).alias("_q"))
    filled = (every.join(counts.select("department_id", "_q", "hires"), ["department_id", "_q"], "left")
              .fillna(0, ["hires"]))
    prev = F.lag("hires").over(Window.partitionBy("department_id").orderBy("_q"))
    return filled.select(
        "department_id",
        F.floor(F.col("_q") / 4).cast("int").alias("Year"),
        (F.col("_q") % 4 + 1).cast("tinyint").alias("Quarter"),
        F.col("hires").cast("bigint").alias("hires"),
        prev.cast("bigint").alias("prev_hires"),
    ).withColumn("change", (F.col("hires") - F.col("prev_hires")).cast("bigint"))


def year_over_year_growth(hires: DataFrame, departments: DataFrame, calendar: Calendar) -> DataFrame:
    """Yearly hires per department with the prior year's count and the growth ratio."""
    counts = _counts(hires, departments, calendar, ("Year",), ("Year",))
    prior = counts.select("department_id", (F.col("Year") + 1).alias("Year"),
                          F.col("hires").alias("prev_hires"))
    joined = counts.join(prior, ["department_id", "Year"], "left").fillna(0, ["prev_hires"])
    growth = F.when(F.col("prev_hires") != 0, F.col("hires") / F.col("prev_hires") - 1)
    return joined.select("department_id", F.col("Year").cast("int"), F.col("hires").cast("bigint"),
                         F.col("prev_hires").cast("bigint"), growth.cast("double").alias("growth"))


def cumulative_hires(hires: DataFrame, departments: DataFrame, calendar: Calendar) -> DataFrame:
    """Monthly hires per department with the running total up to each month."""
    counts = _counts(hires, departments, calendar, ("Year", "Month"), ("Year", "Month"))
    running = (Window.partitionBy("department_id").orderBy("Year", "Month")
               .rowsBetween(Window.unboundedPreceding, 0))
    return counts.select("department_id", F.col("Year").cast("int"), F.col("Month").cast("tinyint"),
                         F.col("hires").cast("bigint"),
                         F.sum("hires").over(running).cast("bigint").alias("running_total"))


def headcount_at_year_end(hires: DataFrame, departments: DataFrame, calendar: Calendar) -> DataFrame:
    """Distinct employees each department has hired up to the end of every year from its
    first to its last hire year."""
    rows = counted_hires(hires, departments, None, calendar, ("Year",))
    first_year = rows.groupBy("department_id", "id").agg(F.min("Year").alias("Year"))
    new_ids = first_year.groupBy("department_id", "Year").agg(F.count(F.lit(1)).alias("_new"))
    spans = rows.groupBy("department_id").agg(F.min("Year").alias("_lo"), F.max("Year").alias("_hi"))
    years = spans.select("department_id", F.explode(F.sequence("_lo", "_hi")).alias("Year"))
    filled = years.join(new_ids, ["department_id", "Year"], "left").fillna(0, ["_new"])
    running = (Window.partitionBy("department_id").orderBy("Year")
               .rowsBetween(Window.unboundedPreceding, 0))
    return filled.select("department_id", F.col("Year").cast("int"),
                         F.sum("_new").over(running).cast("bigint").alias("employees"))


def approx_distinct_employees(hires: DataFrame, departments: DataFrame, calendar: Calendar,
                              relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ids per department and year."""
    rows = counted_hires(hires, departments, None, calendar, ("Year",))
    return rows.groupBy("department_id", F.col("Year").cast("int").alias("Year")).agg(
        F.approx_count_distinct("id", relative_sd).cast("bigint").alias("employees"))


def approx_median_hire_date(hires: DataFrame, departments: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median hire date per department (rank error at most n / accuracy)."""
    rows = (keep_known(hires, "department_id", departments)
            .select("department_id", hire_date(F.col("datetime")).alias("_d"))
            .filter(F.col("_d").isNotNull()))
    return rows.groupBy("department_id").agg(
        F.percentile_approx("_d", 0.5, accuracy).alias("median_date"),
        F.count(F.lit(1)).alias("hires"))


def stratified_hire_sample(hires: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the rows of every department (NULL is its own group), at
    least one row each, without replacement.

    A row's lot, from 0 to 9,999, is a hash of its values and the seed, so the sample does
    not depend on how the rows are partitioned. Each department keeps its lowest lots until
    they hold its share of rows; lots are counted, so no department is gathered in one task.
    """
    drawn = hires.select(*HIRES.columns).withColumn(
        "_lot", F.pmod(F.xxhash64(*HIRES.columns, F.lit(seed)), F.lit(10_000)))
    counts = drawn.groupBy("department_id", "_lot").agg(F.count(F.lit(1)).alias("_n"))
    department = Window.partitionBy("department_id")
    before = F.sum("_n").over(department.orderBy("_lot")) - F.col("_n")
    limits = (counts.withColumn("_before", before).withColumn("_all", F.sum("_n").over(department))
              .filter(F.col("_before") < F.greatest(F.lit(1.0), fraction * F.col("_all")))
              .groupBy("department_id").agg(F.max("_lot").alias("_last"))
              .withColumnRenamed("department_id", "_department"))
    return (drawn.join(limits, drawn["department_id"].eqNullSafe(limits["_department"]))
            .filter("_lot <= _last").select(*HIRES.columns))


def hire_volume_forecast(hires: DataFrame, departments: DataFrame, calendar: Calendar,
                         first_year: int = 2015, last_year: int = 2025) -> DataFrame:
    """Least-squares line through each department's quarterly counts (quarters without
    hires count 0), evaluated one quarter after the last; negative forecasts become 0.

    With every quarter index 0..n-1 present, the sums of x and x^2 are constants, so the
    fit needs only the sums of y and x*y per department: one aggregation.
    """
    n = (last_year - first_year + 1) * 4
    counts = _counts(hires, departments, calendar, ("Year", "Quarter"), ("Year", "Quarter"))
    counts = (counts.withColumn("_x", (F.col("Year") - first_year) * 4 + F.col("Quarter") - 1)
              .filter((F.col("_x") >= 0) & (F.col("_x") < n)))
    sums = counts.groupBy("department_id").agg(
        F.sum("hires").cast("double").alias("_sy"),
        F.sum(F.col("_x") * F.col("hires")).cast("double").alias("_sxy"))
    sx = n * (n - 1) / 2.0
    sxx = (n - 1) * n * (2 * n - 1) / 6.0
    slope = (F.lit(n) * F.col("_sxy") - F.lit(sx) * F.col("_sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("_sy") - slope * F.lit(sx)) / F.lit(n)
    value = intercept + slope * F.lit(n)
    return sums.select("department_id", slope.alias("slope"),
                       F.greatest(value, F.lit(0.0)).alias("forecast"))


def daily_hire_anomalies(hires: DataFrame, departments: DataFrame, calendar: Calendar,
                         threshold: float = 3.0) -> DataFrame:
    """Days on which a department hired more than mean + threshold * sd of its own
    hiring days (population sd); departments with sd 0 give no rows."""
    daily = (counted_hires(hires, departments, None, calendar, ())
             .groupBy("department_id", F.col("FullDate").alias("hire_date"))
             .agg(F.count(F.lit(1)).alias("hires")))
    stats = daily.groupBy("department_id").agg(F.avg("hires").alias("_mean"),
                                                F.stddev_pop("hires").alias("_sd"))
    joined = daily.join(stats, "department_id")
    return (joined.filter((F.col("_sd") > 0) & (F.col("hires") > F.col("_mean") + threshold * F.col("_sd")))
            .select("department_id", "hire_date", F.col("hires").cast("bigint"),
                    ((F.col("hires") - F.col("_mean")) / F.col("_sd")).alias("z")))
