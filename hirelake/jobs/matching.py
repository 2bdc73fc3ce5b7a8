"""Matching incoming department names to the stored departments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.model import DEPARTMENTS
from hirelake.plans.matching import match_department_names
from hirelake.sources.csv_lines import parse_landing_lines
from hirelake.sources.tables import SourceTables


def department_name_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names from landing department files and staged department rows, each with the
    stored department it most likely means."""
    t = SourceTables(spark, source_dir)
    landing = (parse_landing_lines(t.landing_lines)[DEPARTMENTS.name].filter(~F.col("malformed"))
               .select(F.lit("landing").alias("source"), F.col("department").alias("name")))
    staged = t.staged_departments.select(F.lit("staged").alias("source"), F.col("department").alias("name"))
    return match_department_names(landing.unionByName(staged), t.departments)
