"""Running counts over streams of hire rows, and the streaming error log.

Aggregations run in update mode: each micro-batch emits only the groups it changed,
with their new totals, and ``foreachBatch`` merges them into the current result (groups
not emitted keep their rows). The aggregation state lives in the stream's checkpoint;
the merged result is published through a commit log. Every attempt starts from the result
of an earlier micro-batch and writes a folder of its own, so a replayed micro-batch never
touches what it reads and leaves the same result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelake.functions.text import name_key
from hirelake.model import DEPARTMENTS, HIRES, JOBS, TableSpec
from hirelake.operators.calendar import Calendar
from hirelake.operators.dimensions import attach_names
from hirelake.operators.quality import error_records, rejected_rows
from hirelake.plans.reports import QUARTERS, counted_hires
from hirelake.warehouse import Warehouse

RESULT = "result"


def merge_updates(current: DataFrame | None, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` whose key has no update, plus all updates (keys NULL-safe).

    ``updates`` holds one row per key. Both sides meet in one aggregation, so a micro-batch is
    computed once and nothing of it is collected for a broadcast."""
    if current is None:
        return updates
    values = F.struct(*[c for c in updates.columns if c not in keys])
    rows = (current.select(*keys, values.alias("_values"), F.lit(0).alias("_new"))
            .unionByName(updates.select(*keys, values.alias("_values"), F.lit(1).alias("_new"))))
    merged = rows.groupBy(*keys).agg(F.max_by("_values", "_new").alias("_values"))
    return merged.select(*[F.col(c if c in keys else f"_values.{c}") for c in updates.columns])


def _merge_into(results: Warehouse, keys: list[str]):
    def apply(updates: DataFrame, epoch_id: int) -> None:
        path = results.path_before(RESULT, epoch_id)
        current = results.spark.read.parquet(path) if path else None
        merged = merge_updates(current, updates, keys)
        target = f"{results.root}/tables/{RESULT}/{uuid.uuid4().hex}"
        merged.write.parquet(target)
        results.commit({RESULT: target}, epoch_id)
    return apply


def read_result(results: Warehouse) -> DataFrame:
    return results.spark.read.parquet(results.current_path(RESULT))


def stream_quarter_counts(hire_stream: DataFrame, departments: DataFrame, jobs: DataFrame,
                          calendar: Calendar, results: Warehouse, checkpoint: str) -> StreamingQuery:
    """Keep Q1..Q4 hire counts per department id, job id and year current as hire rows
    stream in. Departments, jobs and the calendar are static and broadcast."""
    rows = counted_hires(hire_stream, departments, jobs, calendar, ("Year", "Quarter"))
    counts = rows.groupBy("department_id", "job_id", "Year").agg(
        *[F.count_if(F.col("Quarter") == q).alias(f"Q{q}") for q in (1, 2, 3, 4)])
    return (counts.writeStream.outputMode("update")
            .foreachBatch(_merge_into(results, ["department_id", "job_id", "Year"]))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def quarter_counts_by_name(counts: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per-id quarter counts regrouped by department and job name groups."""
    named = attach_names(attach_names(counts, "department_id", departments, "department"),
                         "job_id", jobs, "job")
    return (named.groupBy(name_key(F.col("department")).alias("_dk"), name_key(F.col("job")).alias("_jk"), "Year")
            .agg(F.min("department").alias("department"), F.min("job").alias("job"),
                 *[F.sum(q).alias(q) for q in QUARTERS])
            .select("department", "job", F.col("Year").cast("int"),
                    *[F.col(q).cast("bigint") for q in QUARTERS]))


def stream_hourly_intake(staged_stream: DataFrame, results: Warehouse, checkpoint: str) -> StreamingQuery:
    """Staged hire rows per department and whole hour of load time, as written.

    Rows count however late they arrive, so there is no watermark: the state is one number
    per hour and department."""
    hour = F.date_trunc("hour", "loaded_at").cast("timestamp_ntz").alias("window_start")
    counts = staged_stream.groupBy(hour, "department_id").agg(F.count(F.lit(1)).alias("rows"))
    return (counts.writeStream.outputMode("update")
            .foreachBatch(_merge_into(results, ["window_start", "department_id"]))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_error_log(streams: dict[str, DataFrame], sink: str, checkpoint: str) -> StreamingQuery:
    """Append an error-log row for every streamed staged row missing a required field.

    The file sink commits each micro-batch once through its metadata log, so every
    rejected row is logged exactly once even when the stream restarts."""
    specs: dict[str, TableSpec] = {"departments": DEPARTMENTS, "jobs": JOBS, "hired_employees": HIRES}
    logged = None
    for name, stream in streams.items():
        spec = specs[name]
        part = error_records(rejected_rows(stream, spec), spec, None)
        logged = part if logged is None else logged.unionByName(part)
    stamped = logged.withColumn("INGESTION_DATETIME", F.current_timestamp().cast("timestamp_ntz"))
    return (stamped.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
