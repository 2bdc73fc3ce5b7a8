"""Properties of applying staged loads. Staged rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hirelake.model import DEPARTMENTS, HIRES, JOBS
from hirelake.plans.sync import LoadRejected, StagedLoads, sync_dimension, sync_loads, sync_loads_in_order
from hirelake.sources.tables import SCHEMAS, SourceTables, table_path
from hirelake.warehouse import Warehouse, seeded_warehouse

RUN = dt.datetime(2026, 1, 1)


def fresh(spark, source_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return seeded_warehouse(spark, root, table_path(source_dir, "hr_departments"),
                            table_path(source_dir, "hr_jobs"), table_path(source_dir, "hired_employees"))


def loads_of(t: SourceTables) -> StagedLoads:
    return StagedLoads(t.staged_departments, t.staged_jobs, t.staged_hires)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_one_pass_equals_load_by_load(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    t = SourceTables(spark, source)
    together, one_by_one = fresh(spark, source), fresh(spark, source)
    sync_loads(together, loads_of(t), RUN)
    sync_loads_in_order(one_by_one, loads_of(t), RUN)
    for table in ("departments", "jobs", "hired_employees"):
        assert rows(together.read(table)) == rows(one_by_one.read(table))
    assert rows(together.errors()) == rows(one_by_one.errors())


def test_rerun_skips_published_loads(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    t = SourceTables(spark, source)
    warehouse = fresh(spark, source)
    sync_loads(warehouse, loads_of(t), RUN)
    before = rows(warehouse.read("hired_employees"))
    errors = warehouse.errors().count()
    sync_loads(Warehouse(spark, warehouse.root), loads_of(t), RUN, resume=True)
    again = Warehouse(spark, warehouse.root)
    assert rows(again.read("hired_employees")) == before
    assert again.errors().count() == errors


def staged(spark, departments=(), jobs=(), hires=()):
    return StagedLoads(spark.createDataFrame(list(departments), SCHEMAS["staged_departments"]),
                       spark.createDataFrame(list(jobs), SCHEMAS["staged_jobs"]),
                       spark.createDataFrame(list(hires), SCHEMAS["staged_hires"]))


def small_warehouse(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = {}
    for spec, data in ((DEPARTMENTS, [(1, "Sales")]), (JOBS, [(1, "Analyst")]),
                       (HIRES, [(10, "Ana", "2021-01-01", 1, 1), (10, "Ana", "2021-01-01", 1, 1)])):
        paths[spec.name] = f"{root}/src/{spec.name}"
        spark.createDataFrame(data, spec.schema).write.parquet(paths[spec.name])
    warehouse = Warehouse(spark, f"{root}/wh")
    warehouse.seed(paths)
    return warehouse


def test_new_department_with_two_names_stops_its_load(spark):
    warehouse = small_warehouse(spark)
    loads = staged(spark, departments=[(1, 2, "Ops"), (2, 7, "A"), (2, 7, "B")])
    with pytest.raises(LoadRejected, match="load 2"):
        sync_loads(warehouse, loads, RUN)
    done = Warehouse(spark, warehouse.root)
    assert rows(done.read("departments")) == [(1, "Sales"), (2, "Ops")]
    assert done.published_batch() == 1


def test_unknown_department_stops_the_load(spark):
    warehouse = small_warehouse(spark)
    loaded_at = dt.datetime(2026, 1, 5)
    loads = staged(spark, hires=[(1, loaded_at, 20, "Bo", "2021-01-01", 99, 1)])
    with pytest.raises(LoadRejected, match="unknown department"):
        sync_loads(warehouse, loads, RUN)
    assert Warehouse(spark, warehouse.root).read("hired_employees").count() == 2


def test_update_replaces_all_stored_copies_and_takes_greatest_variant(spark):
    warehouse = small_warehouse(spark)
    loaded_at = dt.datetime(2026, 1, 5)
    loads = staged(spark, hires=[(1, loaded_at, 10, "A", "2021-02-02", 1, 1), (1, loaded_at, 10, "B", "2021-02-02", 1, 1),
                                 (1, loaded_at, 11, None, "2021-03-03", 1, 1), (1, loaded_at, 12, "C", "   ", 1, 1)])
    sync_loads(warehouse, loads, RUN)
    done = Warehouse(spark, warehouse.root)
    assert rows(done.read("hired_employees")) == sorted(
        [(10, "B", "2021-02-02", 1, 1), (11, None, "2021-03-03", 1, 1)], key=repr)
    assert [r.RECORD for r in done.errors().collect()] == ["12,C,   ,1,1"]


def test_result_does_not_depend_on_partitioning(spark, data_root):
    source = os.path.join(data_root, "odd")
    t = SourceTables(spark, source)
    first = fresh(spark, source)
    sync_loads(first, loads_of(t), RUN)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        second = fresh(spark, source)
        sync_loads(second, loads_of(t), RUN)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert rows(first.read("hired_employees")) == rows(second.read("hired_employees"))


class Stop(Exception):
    pass


@pytest.mark.parametrize("step", ["errors", "dimensions", "hires"])
def test_interrupted_after_any_step_reruns_to_the_same_tables(spark, data_root, step):
    source = os.path.join(data_root, "sf0.001")
    t = SourceTables(spark, source)
    clean = fresh(spark, source)
    sync_loads(clean, loads_of(t), RUN)

    def stop(done: str) -> None:
        if done == step:
            raise Stop(done)

    stopped = fresh(spark, source)
    with pytest.raises(Stop):
        sync_loads(stopped, loads_of(t), RUN, on_publish=stop)
    restarted = Warehouse(spark, stopped.root)
    sync_loads(restarted, loads_of(t), RUN, resume=True)
    for table in ("departments", "jobs", "hired_employees"):
        assert rows(restarted.read(table)) == rows(clean.read(table))
    logged = restarted.errors().count()
    once = clean.errors().count()
    assert logged == (once if step == "hires" else 2 * once)


def test_a_failed_write_publishes_nothing(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    t = SourceTables(spark, source)
    warehouse = fresh(spark, source)
    before = warehouse.current_path("hired_employees")
    broken = StagedLoads(t.staged_departments, t.staged_jobs,
                         t.staged_hires.withColumn("name", F.when(F.col("id") % 7 == 3, F.raise_error(F.lit("lost")))
                                                   .otherwise(F.col("name"))))
    with pytest.raises(Exception):
        sync_loads(warehouse, broken, RUN)
    assert Warehouse(spark, warehouse.root).current_path("hired_employees") == before


def test_tables_without_staged_rows_keep_their_version(spark, data_root):
    warehouse = fresh(spark, os.path.join(data_root, "sf0.001"))
    hires, jobs = warehouse.current_path("hired_employees"), warehouse.current_path("jobs")
    sync_loads(warehouse, staged(spark, departments=[(1, 990, "Glass")]), RUN)
    assert warehouse.read("departments").where("id = 990").count() == 1
    assert (warehouse.current_path("hired_employees"), warehouse.current_path("jobs")) == (hires, jobs)
    assert warehouse.published_batch() == 1


def test_single_dimension_refuses_a_new_id_with_two_names(spark, data_root):
    warehouse = fresh(spark, os.path.join(data_root, "sf0.001"))
    before = warehouse.current_path("departments")
    rows_of_load = staged(spark, departments=[(1, 990, "Glass"), (1, 990, "Paper")]).departments
    with pytest.raises(LoadRejected, match="990"):
        sync_dimension(warehouse, DEPARTMENTS, rows_of_load)
    assert warehouse.current_path("departments") == before
