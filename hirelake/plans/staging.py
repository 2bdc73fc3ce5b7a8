"""Checks and previews over staged loads and the final hire table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.dates import hire_date
from hirelake.model import DEPARTMENTS, HIRES, JOBS
from hirelake.operators.dimensions import flag_known
from hirelake.operators.merge import collapse_per_key, insert_new, update_matched, upsert
from hirelake.operators.quality import (error_record, first_missing_field, key_conflicts,
                                        rejected_rows, valid_rows)
from hirelake.plans.sync import StagedLoads


def staged_valid_hires(staged_hires: DataFrame) -> DataFrame:
    return valid_rows(staged_hires, HIRES).select(
        "batch_id", "loaded_at", *HIRES.columns)


def staged_rejected_hires(staged_hires: DataFrame) -> DataFrame:
    return rejected_rows(staged_hires, HIRES).select(
        "batch_id", "id", F.lit(HIRES.error_name).alias("TABLE_NAME"),
        error_record(HIRES).alias("RECORD"))


def staged_distinct_hires(staged_hires: DataFrame) -> DataFrame:
    """Valid staged hires with exact repeats within a load removed (loaded_at ignored)."""
    return valid_rows(staged_hires, HIRES).select("batch_id", *HIRES.columns).distinct()


def staged_key_conflicts(loads: StagedLoads) -> DataFrame:
    """Ids staged more than once in a load with different values, for all three tables."""
    result = None
    for spec, staged in ((DEPARTMENTS, loads.departments), (JOBS, loads.jobs), (HIRES, loads.hires)):
        found = key_conflicts(valid_rows(staged, spec), spec, ["batch_id"]).select(
            F.lit(spec.error_name).alias("table_name"), F.col("batch_id").cast("int"),
            F.col(spec.key).alias("id"), F.col("variants").cast("bigint"))
        result = found if result is None else result.unionByName(found)
    return result


def error_log_summary(loads: StagedLoads) -> DataFrame:
    """Error-log rows per load, table and first missing field."""
    result = None
    for spec, staged in ((DEPARTMENTS, loads.departments), (JOBS, loads.jobs), (HIRES, loads.hires)):
        rejected = rejected_rows(staged, spec).select(
            F.col("batch_id").cast("int"), F.lit(spec.error_name).alias("TABLE_NAME"),
            first_missing_field(spec).alias("reason"))
        result = rejected if result is None else result.unionByName(rejected)
    return result.groupBy("batch_id", "TABLE_NAME", "reason").agg(F.count(F.lit(1)).alias("errors"))


def late_arrivals(staged_hires: DataFrame, max_days: int = 365) -> DataFrame:
    """Staged hires dated more than ``max_days`` before the load that delivered them."""
    dated = staged_hires.withColumn("hire_date", hire_date(F.col("datetime")))
    lag = F.datediff(F.to_date(F.col("loaded_at")), F.col("hire_date"))
    return (dated.filter(F.col("hire_date").isNotNull())
            .withColumn("lag_days", lag.cast("int"))
            .filter(F.col("lag_days") > max_days)
            .select("batch_id", "id", "hire_date", "loaded_at", "lag_days"))


def hire_id_repeats(hires: DataFrame) -> DataFrame:
    """Ids held by two or more rows of the hire table, with their distinct-row count."""
    return (hires.groupBy("id")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.countDistinct(F.struct(*HIRES.columns)).alias("distinct_rows"))
            .filter(F.col("occurrences") >= 2)
            .select("id", "occurrences", F.col("distinct_rows").cast("bigint")))


def orphan_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hire rows with a non-NULL department or job id that no dimension holds."""
    flagged = flag_known(flag_known(hires, "department_id", departments, "_dept_ok"),
                         "job_id", jobs, "_job_ok")
    bad_department = F.col("department_id").isNotNull() & ~F.col("_dept_ok")
    bad_job = F.col("job_id").isNotNull() & ~F.col("_job_ok")
    return (flagged.withColumn("bad_department", bad_department).withColumn("bad_job", bad_job)
            .filter(F.col("bad_department") | F.col("bad_job"))
            .select(*HIRES.columns, "bad_department", "bad_job"))


def load_changes(staged_hires: DataFrame, batch_id: int) -> DataFrame:
    """The valid rows of one load collapsed to one row per id."""
    batch = staged_hires.filter(F.col("batch_id") == batch_id)
    return collapse_per_key(valid_rows(batch, HIRES), HIRES)


def new_hire_ids(staged_hires: DataFrame, hires: DataFrame, batch_id: int) -> DataFrame:
    return insert_new(hires, load_changes(staged_hires, batch_id), HIRES).select(*HIRES.columns)


def matched_hire_updates(staged_hires: DataFrame, hires: DataFrame, batch_id: int) -> DataFrame:
    updates = update_matched(hires, load_changes(staged_hires, batch_id), HIRES)
    cols = ["id"]
    for c in HIRES.value_columns:
        cols += [f"old_{c}", f"new_{c}"]
    return updates.select(*cols, "changed")


def upsert_hires_batch(staged_hires: DataFrame, hires: DataFrame, batch_id: int) -> DataFrame:
    return upsert(hires, load_changes(staged_hires, batch_id), HIRES)
