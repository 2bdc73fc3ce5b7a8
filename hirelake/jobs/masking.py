"""Copies of the hiring tables for developers, without recognisable people."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.model import HIRES
from hirelake.plans.masking import masked_hires
from hirelake.session import new_run_folder
from hirelake.sources.tables import SourceTables, read_table, table_path

SECRET_SETTING = "spark.hirelake.masking.secret"

MASKED = ("hired_employees", "staged_hires")
UNCHANGED = ("hr_departments", "hr_jobs", "staged_departments", "staged_jobs")


def write_masked_copy(spark: SparkSession, source_dir: str, target_dir: str, secret: str) -> None:
    """Write the stored and staged tables to ``target_dir``, with ids and names of hires replaced.
    All jobs that read these tables also run on the copy."""
    source = SourceTables(spark, source_dir)
    for name in MASKED:
        masked_hires(source.read(name), secret).write.parquet(table_path(target_dir, name))
    for name in UNCHANGED:
        source.read(name).write.parquet(table_path(target_dir, name))


def session_secret(spark: SparkSession) -> str:
    """The secret of the session's settings; when there is none, a new one that ends with it.
    Spark hides settings of such names in its logs."""
    if not spark.conf.get(SECRET_SETTING, None):
        spark.conf.set(SECRET_SETTING, secrets.token_hex(32))
    return spark.conf.get(SECRET_SETTING)


def masked_copy(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Stored and staged hires of a masked copy, by default with the session's secret."""
    target = new_run_folder(spark, "masked")
    write_masked_copy(spark, source_dir, target, secret or session_secret(spark))
    parts = []
    for name in MASKED:
        rows = read_table(spark, target, name)
        load = [F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c)
                for c, t in (("batch_id", "int"), ("loaded_at", "timestamp_ntz"))]
        parts.append(rows.select(F.lit(name).alias("table_name"), *load, *HIRES.columns))
    return parts[0].unionByName(parts[1])
