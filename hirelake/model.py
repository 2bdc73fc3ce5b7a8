"""Table descriptions of the hiring warehouse.

A ``TableSpec`` names a table and holds its schema, key, required columns, foreign keys,
text length limit and the name used in the error log. The operators take specs as
arguments, so the same validation, upsert and backup code serves every table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Longest text a staged field may hold; longer values make a CSV line malformed.
TEXT_LIMIT = 4000

# Largest number of malformed lines one source file may hold before its load fails.
MALFORMED_BUDGET = 999


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: schema, key and the rules its staged rows must satisfy."""

    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...]
    error_name: str
    backup_name: str
    foreign_keys: dict[str, str] = field(default_factory=dict)
    zero_is_missing: bool = True
    text_limit: int = TEXT_LIMIT
    record_trailing_comma: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.columns if c != self.key]

    @property
    def integer_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields
                if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))]

    @property
    def text_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, T.StringType)]

    def dtype(self, column: str) -> T.DataType:
        return self.schema[column].dataType


DEPARTMENTS = TableSpec(
    name="departments",
    schema=T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("department", T.StringType()),
    ]),
    key="id",
    required=("id",),
    error_name="Departments",
    backup_name="departments",
    record_trailing_comma=True,
)

JOBS = TableSpec(
    name="jobs",
    schema=T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("job", T.StringType()),
    ]),
    key="id",
    required=("id",),
    error_name="Jobs",
    backup_name="jobs",
    record_trailing_comma=True,
)

HIRES = TableSpec(
    name="hired_employees",
    schema=T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("job_id", T.LongType()),
    ]),
    key="id",
    required=("id", "datetime", "department_id", "job_id"),
    error_name="HiredEmployees",
    backup_name="hiredemployees",
    foreign_keys={"department_id": "departments", "job_id": "jobs"},
)

# Final tables in the order a load applies them: jobs, then departments, then hires.
LOAD_ORDER = (JOBS, DEPARTMENTS, HIRES)
SPECS = {spec.name: spec for spec in LOAD_ORDER}

LOAD_ERRORS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("TABLE_NAME", T.StringType()),
    T.StructField("RECORD", T.StringType()),
    T.StructField("INGESTION_DATETIME", T.TimestampNTZType()),
])
