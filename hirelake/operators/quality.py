"""Validation of staged rows: required fields, error-log records, key checks.

A staged row is valid when none of its table's required fields is missing. Missing
means NULL, an empty or all-space text, or integer 0 (keys start at 1). Rejected rows
go to the error log as comma-joined text, one log row per rejected row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import is_missing, record_text
from hirelake.model import TableSpec


def missing_any(spec: TableSpec) -> Column:
    """True when any required field of ``spec`` is missing."""
    tests = [is_missing(F.col(c), spec.dtype(c), spec.zero_is_missing) for c in spec.required]
    result = tests[0]
    for test in tests[1:]:
        result = result | test
    return result


def valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows carrying every required field; repeats kept."""
    return df.filter(~missing_any(spec))


def rejected_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows missing a required field; together with ``valid_rows`` they split the input."""
    return df.filter(missing_any(spec))


def first_missing_field(spec: TableSpec) -> Column:
    """Name of the first missing required field, in table column order."""
    ordered = [c for c in spec.columns if c in spec.required]
    result = None
    for c in ordered:
        test = is_missing(F.col(c), spec.dtype(c), spec.zero_is_missing)
        result = F.when(test, F.lit(c)) if result is None else result.when(test, F.lit(c))
    return result


def error_record(spec: TableSpec) -> Column:
    """The RECORD text of a rejected row: fields in table order, comma-joined."""
    return record_text([F.col(c) for c in spec.columns], [spec.dtype(c) for c in spec.columns],
                       spec.record_trailing_comma)


def error_records(rejects: DataFrame, spec: TableSpec, ingested_at: _dt.datetime) -> DataFrame:
    """Error-log rows ``(batch_id, TABLE_NAME, RECORD, INGESTION_DATETIME)``."""
    return rejects.select(
        F.col("batch_id").cast("int"),
        F.lit(spec.error_name).alias("TABLE_NAME"),
        error_record(spec).alias("RECORD"),
        F.lit(ingested_at).cast("timestamp_ntz").alias("INGESTION_DATETIME"),
    )


def exact_distinct(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct combination of ``columns`` (NULL equals NULL, text exact).

    Copies collapse in the map-side partial aggregation, so a group of copies holding a
    large share of all rows never reaches one task whole."""
    return df.select(*columns).distinct()


def key_conflicts(valid: DataFrame, spec: TableSpec, within: list[str]) -> DataFrame:
    """Keys with two or more different rows inside each ``within`` group."""
    distinct = exact_distinct(valid, within + spec.columns)
    return (distinct.groupBy(*within, spec.key).agg(F.count(F.lit(1)).alias("variants"))
            .filter(F.col("variants") >= 2))


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Keys that are NULL or held by more than one row."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col(key).isNull() | (F.col("rows") > 1)))


def find_orphans(fact: DataFrame, fact_key: str, dimension: DataFrame, dim_key: str = "id") -> DataFrame:
    """Fact rows whose non-NULL ``fact_key`` is absent from the dimension."""
    keys = dimension.select(F.col(dim_key).alias(fact_key))
    return fact.filter(F.col(fact_key).isNotNull()).join(keys, fact_key, "left_anti")
