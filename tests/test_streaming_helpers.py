"""Helpers of the streaming jobs on rows the tests build."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from hirelake.model import HIRES
from hirelake.sources.tables import SCHEMAS
from hirelake.streaming.counts import _merge_into, merge_updates, read_result, stream_hourly_intake
from hirelake.warehouse import Warehouse


def test_merge_updates_replaces_groups_null_safe(spark):
    current = spark.createDataFrame([(1, None, 5), (1, 2, 7), (3, 4, 1)], "a int, b int, n int")
    updates = spark.createDataFrame([(1, None, 9), (8, 8, 1)], "a int, b int, n int")
    merged = sorted((tuple(r) for r in merge_updates(current, updates, ["a", "b"]).collect()), key=repr)
    assert merged == sorted([(1, None, 9), (1, 2, 7), (3, 4, 1), (8, 8, 1)], key=repr)
    assert merge_updates(None, updates, ["a", "b"]).count() == 2


def test_merge_updates_broadcasts_and_repeats_nothing(spark):
    rows = spark.createDataFrame([(1, 5)], "a int, n int")
    merged = merge_updates(rows, spark.range(7).selectExpr("CAST(id AS INT) AS a", "1 AS n"), ["a"])
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (0, 7") == 1 and "Join" not in plan


def test_hourly_intake_counts_windows_across_micro_batches(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{root}/source"
    t0 = dt.datetime(2026, 1, 5, 8, 0, 0)
    rows = [(1, t0 + dt.timedelta(minutes=m), i, "x", "2021-01-01", dept, 1)
            for i, (m, dept) in enumerate([(1, 7), (59, 7), (61, 7), (62, None), (125, 3)])]
    for chunk in (rows[:2], rows[2:]):
        spark.createDataFrame(chunk, SCHEMAS["staged_hires"]).write.mode("append").parquet(source)
    stream = spark.readStream.schema(SCHEMAS["staged_hires"]).option("maxFilesPerTrigger", 1).parquet(source)
    results = Warehouse(spark, f"{root}/results")
    stream_hourly_intake(stream, results, f"{root}/checkpoint").awaitTermination()
    got = sorted((tuple(r) for r in read_result(Warehouse(spark, results.root)).collect()), key=repr)
    assert got == sorted([(t0, 7, 2), (t0 + dt.timedelta(hours=1), 7, 1), (t0 + dt.timedelta(hours=1), None, 1),
                          (t0 + dt.timedelta(hours=2), 3, 1)], key=repr)


def test_replayed_epoch_leaves_the_same_result(spark):
    results = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    apply = _merge_into(results, ["k"])
    apply(spark.createDataFrame([(1, 1), (2, 1)], "k int, n int"), 0)
    for _ in range(2):
        apply(spark.createDataFrame([(2, 5), (3, 1)], "k int, n int"), 1)
        assert sorted(tuple(r) for r in read_result(results).collect()) == [(1, 1), (2, 5), (3, 1)]


def test_late_rows_count_in_whole_hours_of_any_zone(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for hour in (20, 7):  # the second file is 13 hours late
            row = (1, dt.datetime(2026, 1, 5, hour, 40), hour, "x", "2021-01-01", 7, 1)
            spark.createDataFrame([row], SCHEMAS["staged_hires"]).write.mode("append").parquet(f"{root}/source")
        stream = (spark.readStream.schema(SCHEMAS["staged_hires"]).option("maxFilesPerTrigger", 1)
                  .parquet(f"{root}/source"))
        results = Warehouse(spark, f"{root}/results")
        stream_hourly_intake(stream, results, f"{root}/checkpoint").awaitTermination()
        assert {r.window_start.hour for r in read_result(Warehouse(spark, results.root)).collect()} == {7, 20}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def small_warehouse(spark, root: str) -> Warehouse:
    """A warehouse with one row in each table."""
    paths = {}
    for name, row, schema in (("departments", (1, "Sales"), "id bigint, department string"),
                              ("jobs", (1, "Clerk"), "id bigint, job string"),
                              ("hired_employees", (9, "Bo", "2020-01-01T00:00:00Z", 1, 1), HIRES.schema)):
        paths[name] = f"{root}/seed/{name}"
        spark.createDataFrame([row], schema).write.parquet(paths[name])
    warehouse = Warehouse(spark, f"{root}/warehouse")
    warehouse.seed(paths)
    return warehouse
