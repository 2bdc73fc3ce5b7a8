"""Reading the warehouse's source tables from a folder of Parquet files.

Every table is read with an explicit schema, so types never depend on inference and a
scan reads only the columns a query uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hirelake.model import DEPARTMENTS, HIRES, JOBS


def _with_batch(spec_schema: T.StructType, extra: list[T.StructField]) -> T.StructType:
    return T.StructType(extra + list(spec_schema.fields))


# Raw lines of CSV files.
LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "hr_departments": DEPARTMENTS.schema,
    "hr_jobs": JOBS.schema,
    "hired_employees": HIRES.schema,
    "hire_snapshot": HIRES.schema,
    "staged_departments": _with_batch(DEPARTMENTS.schema, [T.StructField("batch_id", T.IntegerType())]),
    "staged_jobs": _with_batch(JOBS.schema, [T.StructField("batch_id", T.IntegerType())]),
    "staged_hires": _with_batch(HIRES.schema, [
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "landing_lines": LINES_SCHEMA,
    "delivery_lines": LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass
class SourceTables:
    """The hiring tables of one folder, read lazily on first use."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def departments(self) -> DataFrame:
        return self.read("hr_departments")

    @property
    def jobs(self) -> DataFrame:
        return self.read("hr_jobs")

    @property
    def hires(self) -> DataFrame:
        return self.read("hired_employees")

    @property
    def staged_departments(self) -> DataFrame:
        return self.read("staged_departments")

    @property
    def staged_jobs(self) -> DataFrame:
        return self.read("staged_jobs")

    @property
    def staged_hires(self) -> DataFrame:
        return self.read("staged_hires")

    @property
    def landing_lines(self) -> DataFrame:
        return self.read("landing_lines")

    @property
    def hire_snapshot(self) -> DataFrame:
        return self.read("hire_snapshot")
