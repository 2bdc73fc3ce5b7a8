"""The warehouse's commit log and the broadcast size check, on rows the tests build."""

from __future__ import annotations

import tempfile

from hirelake.model import DEPARTMENTS
from hirelake.operators.dimensions import attach_names
from hirelake.warehouse import Warehouse


def test_latest_commit_wins_and_survives_a_new_reader(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse = Warehouse(spark, root)
    assert warehouse.current_path("departments") is None and warehouse.published_batch() == -1
    assert warehouse.errors().count() == 0
    first = warehouse.write_version("departments", spark.createDataFrame([(1, "A")], DEPARTMENTS.schema))
    warehouse.commit({"departments": first}, 3)
    second = warehouse.write_version("departments", spark.createDataFrame([(1, "B"), (2, "C")], DEPARTMENTS.schema))
    unpublished = Warehouse(spark, root)
    assert [tuple(r) for r in unpublished.read("departments").collect()] == [(1, "A")]
    warehouse.commit({"departments": second}, 4)
    reader = Warehouse(spark, root)
    assert sorted(tuple(r) for r in reader.read("departments").collect()) == [(1, "B"), (2, "C")]
    assert reader.published_batch("departments") == 4
    assert reader.published_batch() == -1


def test_dimension_is_broadcast_only_while_it_is_small(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(50_000).selectExpr("id", "sha2(CAST(id AS STRING), 256) AS department").write.parquet(f"{root}/d")
    fact = spark.range(50_000).selectExpr("id % 7 AS department_id")
    joined = attach_names(fact, "department_id", spark.read.parquet(f"{root}/d"), "department")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    plans = {}
    try:
        for size in ("100m", "10k"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
            again = joined.select("*")
            assert again.count() == 50_000
            plans[size] = again._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plans["100m"]
    assert "SortMergeJoin" in plans["10k"]
