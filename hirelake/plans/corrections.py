"""Correcting a published warehouse: taking back a load, and merging duplicate dimension rows.

Both write complete new table versions and publish all of them in one commit, so readers see the
tables either before or after the correction. What a correction decides is published with it and
holds for later loads: a withdrawn load is not applied again, and staged rows that name a merged
department or job are read as naming the one that remained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.text import is_missing, name_key
from hirelake.model import DEPARTMENTS, HIRES, JOBS, LOAD_ORDER, TableSpec
from hirelake.operators.merge import collapse_per_key
from hirelake.operators.quality import valid_rows
from hirelake.plans.sync import (LoadRejected, StagedLoads, SyncPlan, first_failing_load, known_loads, replaced,
                                 write_versions)
from hirelake.warehouse import MERGED_IDS, WITHDRAWN, Warehouse


def rows_without_load(current: DataFrame, before: DataFrame, staged: DataFrame, spec: TableSpec, load: int) -> DataFrame:
    """``current`` as if ``load`` had never been applied.

    ``before`` is an earlier state of the table without ``load``, and ``staged`` holds the rows of
    all loads applied since. Only ids whose latest valid row is the withdrawn one change: they get
    back their row of the latest earlier load, or else all their rows of ``before``."""
    valid = valid_rows(staged, spec)
    last = valid.groupBy(spec.key).agg(F.max("batch_id").alias("last_load"))
    changed = last.filter(F.col("last_load") == load).select(spec.key)
    earlier = collapse_per_key(valid.filter(F.col("batch_id") < load).join(changed, spec.key, "left_semi"),
                               spec, ("batch_id",)).select(*spec.columns)
    from_before = changed.join(earlier, spec.key, "left_anti")
    return (current.join(changed, spec.key, "left_anti").unionByName(earlier)
            .unionByName(before.join(from_before, spec.key, "left_semi")))


def withdraw_load(warehouse: Warehouse, loads: StagedLoads, load: int) -> None:
    """Take back one load and keep all others; ``loads`` holds the staged rows of every load.

    Raises ``LoadRejected`` and changes nothing if another load would then break a key rule, for
    example by a hire whose department only the withdrawn load brought, or if departments or jobs
    were merged since. Withdrawing a load again changes nothing. The error log keeps its rejects,
    and a backup made before still contains the load."""
    if load in warehouse.withdrawn_loads():
        return
    loads = known_loads(warehouse, loads)
    before, staged = {}, {}
    for spec, rows in zip((DEPARTMENTS, JOBS, HIRES), (loads.departments, loads.jobs, loads.hires)):
        version = warehouse.version_without(spec.name, load)
        if version is None:
            raise LoadRejected(f"load {load}: no state of {spec.name} from before it is left")
        if warehouse.merged_since(version.seq):
            raise LoadRejected(f"load {load}: departments or jobs were merged since")
        before[spec.name] = warehouse.read_path(spec.name, version.path)
        staged[spec.name] = rows.filter(F.col("batch_id").between(version.batch_id + 1, warehouse.published_batch(spec.name)))
    applied = StagedLoads(*(staged[spec.name] for spec in (DEPARTMENTS, JOBS, HIRES)))
    failing = first_failing_load(before["departments"], before["jobs"], applied.only(F.col("batch_id") != load))
    if failing:
        raise LoadRejected(f"without load {load}, load {failing[0]} fails: {failing[1]}")
    tables = {spec.name: rows_without_load(warehouse.read(spec.name), before[spec.name], staged[spec.name], spec, load)
              for spec in LOAD_ORDER}
    plan = SyncPlan(tables["departments"], tables["jobs"], tables["hired_employees"], errors=None)
    paths = write_versions(warehouse, plan, applied.only(F.col("batch_id") == load))
    warehouse.commit(paths | {WITHDRAWN: ""},
                     {name: warehouse.published_batch(name) for name in paths} | {WITHDRAWN: load})


# -- duplicate departments and jobs ---------------------------------------------------------

def duplicates(table: DataFrame, spec: TableSpec) -> DataFrame:
    """``id``, ``kept_id`` and ``kept_name`` of every row whose name other rows share, letter case
    and trailing spaces ignored. Rows without a name have no duplicates."""
    name = spec.columns[1]
    named = table.filter(~is_missing(F.col(name), spec.dtype(name))).withColumn("same", name_key(F.col(name)))
    groups = (named.groupBy("same").agg(F.min("id").alias("kept_id"), F.min(name).alias("kept_name"),
                                        F.count(F.lit(1)).alias("rows")).filter("rows > 1"))
    return named.join(groups, "same").select("id", "kept_id", "kept_name")


def merge_duplicate_dimensions(warehouse: Warehouse) -> None:
    """Make one row of all departments, and of all jobs, that share a name: the smallest id with
    the code-point-smallest spelling. Hires that name a merged id get the one that remained."""
    paths, merged = {}, None
    for spec in (DEPARTMENTS, JOBS):
        table = warehouse.read(spec.name)
        found = duplicates(table, spec)
        name = spec.columns[1]
        kept = (table.join(found, "id", "left").filter("kept_id IS NULL OR kept_id = id")
                .withColumn(name, F.coalesce("kept_name", name)))
        paths[spec.name] = warehouse.write_version(spec.name, kept)
        gone = found.filter("id <> kept_id").select(F.lit(spec.name).alias("table_name"), "id", "kept_id")
        merged = gone if merged is None else merged.unionByName(gone)
    if warehouse.current_path(MERGED_IDS):  # ids merged before may point to one that is merged now
        now = merged.select("table_name", F.col("id").alias("kept_id"), F.col("kept_id").alias("now_id"))
        earlier = warehouse.read(MERGED_IDS).join(now, ["table_name", "kept_id"], "left")
        merged = merged.unionByName(earlier.select("table_name", "id", F.coalesce("now_id", "kept_id").alias("kept_id")))
    paths[MERGED_IDS] = warehouse.write_version(MERGED_IDS, merged)
    merged = warehouse.read_path(MERGED_IDS, paths[MERGED_IDS])
    hires = replaced(replaced(warehouse.read(HIRES.name), "department_id", merged, DEPARTMENTS), "job_id", merged, JOBS)
    paths[HIRES.name] = warehouse.write_version(HIRES.name, hires)
    loads = {spec.name: warehouse.published_batch(spec.name) for spec in LOAD_ORDER}
    warehouse.commit(paths, loads | {MERGED_IDS: max(loads.values())})
