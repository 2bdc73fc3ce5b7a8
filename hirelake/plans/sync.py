"""Applying staged loads to the final tables.

A staged load (batch) holds department, job and hire rows. Applying loads in order:

1. Rows missing a required field are rejected and appended to the error log.
2. The valid rows of a load collapse to one row per id (the greatest tuple of the other
   columns, NULLs lowest, text by code point).
3. An id absent from the final table is inserted; a present id has all of its stored
   rows replaced by the staged row. Nothing else changes.

Since a later load overrides an earlier one, applying loads 1..n in order leaves, for
every id, the collapsed row of its latest load. ``sync_loads`` computes exactly that in
one aggregation and one anti join per table, instead of rewriting the hire table once
per load. Before writing anything it checks that no new dimension id has two different
rows in one load and that every valid hire names a department and job known at its
load; otherwise it raises and no table changes. Dimensions are published before hires,
and the error log is appended before hires are published, so a rerun after an
interruption repeats error rows only for loads whose hires were not yet published.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.model import DEPARTMENTS, HIRES, JOBS, TableSpec
from hirelake.operators.merge import collapse_per_key, upsert
from hirelake.operators.quality import error_records, missing_any, rejected_rows, valid_rows
from hirelake.warehouse import MERGED_IDS, Warehouse


class LoadRejected(Exception):
    """A load breaks a key rule; no final table was changed."""


@dataclass
class StagedLoads:
    """Staged rows of one or more loads, each row tagged with its ``batch_id``."""

    departments: DataFrame
    jobs: DataFrame
    hires: DataFrame

    def only(self, condition) -> "StagedLoads":
        return StagedLoads(self.departments.filter(condition), self.jobs.filter(condition),
                           self.hires.filter(condition))

    def union(self, other: "StagedLoads") -> "StagedLoads":
        """Both sets of loads; only the load number and the table's columns are kept."""
        def both(a: DataFrame, b: DataFrame, spec: TableSpec) -> DataFrame:
            columns = ["batch_id", *spec.columns]
            return a.select(*columns).unionByName(b.select(*columns))
        return StagedLoads(both(self.departments, other.departments, DEPARTMENTS),
                           both(self.jobs, other.jobs, JOBS), both(self.hires, other.hires, HIRES))

    def batch_ids(self) -> list[int]:
        ids = (self.departments.select("batch_id").union(self.jobs.select("batch_id"))
               .union(self.hires.select("batch_id")).distinct().collect())
        return sorted(row.batch_id for row in ids)


def replaced(rows: DataFrame, column: str, merged: DataFrame, spec: TableSpec) -> DataFrame:
    """``rows`` with the merged ids of ``spec`` in ``column`` replaced by the ids that remained."""
    ids = merged.filter(F.col("table_name") == spec.name).select(F.col("id").alias(column), "kept_id")
    return (rows.join(ids, column, "left").withColumn(column, F.coalesce("kept_id", column)).select(*rows.columns))


def with_merged_ids(loads: StagedLoads, merged: DataFrame) -> StagedLoads:
    """Staged loads that name merged departments and jobs by the ids that remained. A staged name
    of a merged id is thereby a new name for the one that remained."""
    hires = replaced(replaced(loads.hires, "department_id", merged, DEPARTMENTS), "job_id", merged, JOBS)
    return StagedLoads(replaced(loads.departments, "id", merged, DEPARTMENTS),
                       replaced(loads.jobs, "id", merged, JOBS), hires)


def known_loads(warehouse: Warehouse, loads: StagedLoads) -> StagedLoads:
    """``loads`` as corrections of the warehouse leave them: without the loads that were taken back,
    and with merged departments and jobs named by the ids that remained."""
    withdrawn = warehouse.withdrawn_loads()
    if withdrawn:
        loads = loads.only(~F.col("batch_id").isin(withdrawn))
    return with_merged_ids(loads, warehouse.read(MERGED_IDS)) if warehouse.current_path(MERGED_IDS) else loads


def new_key_conflicts(current: DataFrame, staged_valid: DataFrame, spec: TableSpec) -> DataFrame:
    """Ids new to the table whose first load holds two or more different rows."""
    distinct = staged_valid.select("batch_id", *spec.columns).distinct()
    first = distinct.groupBy(spec.key).agg(F.min("batch_id").alias("batch_id"))
    new_first = first.join(current.select(spec.key), spec.key, "left_anti")
    return (distinct.join(new_first, [spec.key, "batch_id"])
            .groupBy(spec.key, "batch_id").agg(F.count(F.lit(1)).alias("variants"))
            .filter(F.col("variants") >= 2))


def known_from(current: DataFrame, staged_valid: DataFrame, key: str = "id") -> DataFrame:
    """For every dimension id, the first load after which it exists (0 = before any)."""
    stored = current.select(F.col(key), F.lit(0).alias("known_from"))
    staged = staged_valid.groupBy(key).agg(F.min("batch_id").alias("known_from"))
    return stored.unionByName(staged).groupBy(key).agg(F.min("known_from").alias("known_from"))


def staged_orphans(valid_hires: DataFrame, departments: DataFrame, valid_departments: DataFrame,
                   jobs: DataFrame, valid_jobs: DataFrame) -> DataFrame:
    """Valid staged hires whose department or job is unknown when their load runs."""
    dept = known_from(departments, valid_departments).select(
        F.col("id").alias("department_id"), F.col("known_from").alias("_dept_from"))
    job = known_from(jobs, valid_jobs).select(
        F.col("id").alias("job_id"), F.col("known_from").alias("_job_from"))
    joined = (valid_hires.join(dept, "department_id", "left")
              .join(job, "job_id", "left"))
    unknown = ((F.col("_dept_from").isNull() | (F.col("_dept_from") > F.col("batch_id")))
               | (F.col("_job_from").isNull() | (F.col("_job_from") > F.col("batch_id"))))
    return joined.filter(unknown).select("batch_id", "id", "department_id", "job_id")


@dataclass
class SyncPlan:
    """The outcome of applying loads, before anything is written."""

    departments: DataFrame
    jobs: DataFrame
    hires: DataFrame
    errors: DataFrame


def first_failing_load(departments: DataFrame, jobs: DataFrame, loads: StagedLoads):
    """The earliest load that breaks a key rule, as ``(batch_id, reason)``, or None.

    A new dimension id with two different rows in one load, and a valid hire naming a
    department or job unknown at its load, both stop a load. All checks run as one job
    whose result is a distributed top-1."""
    valid = {spec.name: valid_rows(df, spec) for spec, df in
             ((DEPARTMENTS, loads.departments), (JOBS, loads.jobs), (HIRES, loads.hires))}
    problems = None
    for spec, current in ((JOBS, jobs), (DEPARTMENTS, departments)):
        found = new_key_conflicts(current, valid[spec.name], spec).select(
            "batch_id", F.concat(F.lit(f"{spec.error_name}: new id "), F.col(spec.key).cast("string"),
                                 F.lit(" has "), F.col("variants").cast("string"),
                                 F.lit(" different rows")).alias("reason"))
        problems = found if problems is None else problems.unionByName(found)
    orphans = staged_orphans(valid["hired_employees"], departments, valid["departments"],
                             jobs, valid["jobs"]).select(
        "batch_id", F.concat(F.lit("HiredEmployees: hire "), F.col("id").cast("string"),
                             F.lit(" names unknown department "), F.coalesce(F.col("department_id").cast("string"), F.lit("")),
                             F.lit(" or job "), F.coalesce(F.col("job_id").cast("string"), F.lit(""))).alias("reason"))
    first = problems.unionByName(orphans).orderBy("batch_id", "reason").first()
    return None if first is None else (first.batch_id, first.reason)


def plan_sync(warehouse: Warehouse, departments: DataFrame, jobs: DataFrame, hires: DataFrame, loads: StagedLoads,
              ingested_at: _dt.datetime) -> SyncPlan:
    """Final tables and error-log rows after applying ``loads`` in batch order.

    The changes of each table, one row per id, are written first: the upsert needs them twice, and
    Spark then knows their size when it chooses how to join them with the stored rows."""
    def changed(spec: TableSpec, table: DataFrame, staged: DataFrame) -> DataFrame:
        latest = collapse_per_key(valid_rows(staged, spec), spec, ("batch_id",))
        return upsert(table, warehouse.write_changes(spec.name, latest), spec)

    with ThreadPoolExecutor(max_workers=3) as pool:
        tables = {spec.name: pool.submit(changed, spec, table, staged) for spec, table, staged in (
            (JOBS, jobs, loads.jobs), (DEPARTMENTS, departments, loads.departments), (HIRES, hires, loads.hires))}
        new_tables = {name: table.result() for name, table in tables.items()}
    return SyncPlan(new_tables["departments"], new_tables["jobs"], new_tables["hired_employees"],
                    load_errors(loads, ingested_at))


def load_errors(loads: StagedLoads, ingested_at: _dt.datetime) -> DataFrame:
    """Error-log rows for the staged rows that miss a required field."""
    logged = [error_records(rejected_rows(df, spec), spec, ingested_at) for spec, df in
              ((JOBS, loads.jobs), (DEPARTMENTS, loads.departments), (HIRES, loads.hires))]
    return logged[0].unionByName(logged[1]).unionByName(logged[2])


def sync_dimension(warehouse: Warehouse, spec: TableSpec, staged: DataFrame) -> None:
    """Apply the staged rows of one dimension, all loads in order, and publish that table alone.

    Raises ``LoadRejected`` and changes nothing if a new id has two different rows in a load."""
    current, valid = warehouse.read(spec.name), valid_rows(staged, spec)
    conflict = new_key_conflicts(current, valid, spec).orderBy("batch_id", spec.key).first()
    if conflict:
        raise LoadRejected(f"load {conflict.batch_id}: {spec.error_name}: new id {conflict[spec.key]} "
                           f"has {conflict.variants} different rows")
    last = staged.agg(F.max("batch_id")).first()[0]
    if last is not None:
        changed = upsert(current, collapse_per_key(valid, spec, ("batch_id",)), spec)
        warehouse.commit({spec.name: warehouse.write_version(spec.name, changed)}, last)


def publish_versions(warehouse: Warehouse, errors: DataFrame, paths: dict[str, str], last_batch: int,
                     on_publish=None, run_id: str | None = None) -> None:
    """Append error rows, then publish the written dimension versions, then hires.

    ``on_publish(step)`` is called after each step ("errors", "dimensions", "hires"),
    for progress reporting."""
    warehouse.append_errors(errors, run_id)
    if on_publish:
        on_publish("errors")
    warehouse.commit({"jobs": paths["jobs"], "departments": paths["departments"]}, last_batch)
    if on_publish:
        on_publish("dimensions")
    warehouse.commit({"hired_employees": paths["hired_employees"]}, last_batch)
    if on_publish:
        on_publish("hires")


def write_versions(warehouse: Warehouse, plan: SyncPlan, loads: StagedLoads, new_hires: bool = False) -> dict[str, str]:
    """The path of every table's new version; independent writes run concurrently. A table for
    which nothing is staged keeps its version, except hires that do not come from it (``new_hires``)."""
    def write(name: str, table: DataFrame, staged: DataFrame) -> str:
        keep = staged.isEmpty() and not (new_hires and name == HIRES.name)
        return warehouse.current_path(name) if keep else warehouse.write_version(name, table)

    with ThreadPoolExecutor(max_workers=3) as pool:
        versions = {name: pool.submit(write, name, table, staged) for name, table, staged in (
            ("jobs", plan.jobs, loads.jobs), ("departments", plan.departments, loads.departments),
            ("hired_employees", plan.hires, loads.hires))}
        return {name: future.result() for name, future in versions.items()}


def sync_loads(warehouse: Warehouse, loads: StagedLoads, ingested_at: _dt.datetime,
               resume: bool = False, refused: tuple[int, str] | None = None,
               on_publish=None, run_id: str | None = None, hires: DataFrame | None = None) -> int:
    """Apply ``loads`` in batch order and publish the result; returns the last load applied.

    Loads before the first failing one are applied and published; the failing load and
    everything after it change nothing, and ``LoadRejected`` is raised. ``refused`` names
    a load the caller already rejected (for example for too many malformed lines). With
    ``resume`` loads already published are skipped, so a stopped run can simply be
    started again. ``run_id`` keys the error-log rows (see ``Warehouse.append_errors``).
    ``hires`` stands in for the published hire table, for example rows from a backup."""
    loads = known_loads(warehouse, loads)
    if resume:
        loads = loads.only(F.col("batch_id") > warehouse.resume_point())
    batch_ids = loads.batch_ids()
    if not batch_ids:
        if refused:
            raise LoadRejected(f"load {refused[0]}: {refused[1]}")
        return warehouse.published_batch()
    departments, jobs = warehouse.read("departments"), warehouse.read("jobs")
    new_hires = hires is not None
    hires = hires if new_hires else warehouse.read("hired_employees")
    if refused is None:
        # Common case: check the key rules while the new table versions are written.
        # Versions stay unpublished until the check has passed.
        with ThreadPoolExecutor(max_workers=1) as pool:
            check = pool.submit(first_failing_load, departments, jobs, loads)
            plan = plan_sync(warehouse, departments, jobs, hires, loads, ingested_at)
            paths = write_versions(warehouse, plan, loads, new_hires)
            failing = check.result()
        if failing is None:
            publish_versions(warehouse, plan.errors, paths, batch_ids[-1], on_publish, run_id)
            return batch_ids[-1]
    else:
        failing = first_failing_load(departments, jobs, loads)
        if failing is None or refused[0] <= failing[0]:
            failing = refused
    applied = [b for b in batch_ids if b < failing[0]]
    if applied:
        good = loads.only(F.col("batch_id") < failing[0])
        plan = plan_sync(warehouse, departments, jobs, hires, good, ingested_at)
        paths = write_versions(warehouse, plan, good, new_hires)
        publish_versions(warehouse, plan.errors, paths, applied[-1], on_publish, run_id)
    raise LoadRejected(f"load {failing[0]}: {failing[1]}")


def sync_loads_in_order(warehouse: Warehouse, loads: StagedLoads, ingested_at: _dt.datetime,
                        resume: bool = True) -> int:
    """Apply loads one at a time, publishing after each (used where every load must be
    visible on its own, e.g. when loads arrive as a stream)."""
    last = warehouse.published_batch()
    for batch_id in loads.batch_ids():
        if resume and batch_id <= warehouse.resume_point():
            continue
        last = sync_loads(warehouse, loads.only(F.col("batch_id") == batch_id), ingested_at)
    return last


# -- analyses of a replay, computed without writing tables ----------------------------------

def batch_outcomes(stored_hires: DataFrame, staged_hires: DataFrame) -> DataFrame:
    """Per load: staged rows, rejected, collapsed repeats, inserted and updated ids."""
    flagged = staged_hires.withColumn("_valid", ~missing_any(HIRES))
    per_batch = flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(~F.col("_valid")).alias("rejected"),
        F.count_if(F.col("_valid")).alias("_valid_rows"))
    ids = flagged.filter(F.col("_valid")).select("batch_id", "id").distinct()
    first = ids.groupBy("id").agg(F.min("batch_id").alias("_first"))
    stored = stored_hires.select("id").distinct().withColumn("_stored", F.lit(True))
    classified = ids.join(first, "id").join(stored, "id", "left")
    inserted = (F.col("batch_id") == F.col("_first")) & F.col("_stored").isNull()
    per_ids = classified.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_ids"), F.count_if(inserted).alias("inserted"))
    joined = per_batch.join(per_ids, "batch_id", "left").fillna(0, ["_ids", "inserted"])
    return joined.select(
        F.col("batch_id").cast("int"), "staged_rows", "rejected",
        (F.col("_valid_rows") - F.col("_ids")).cast("bigint").alias("collapsed"),
        F.col("inserted").cast("bigint"),
        (F.col("_ids") - F.col("inserted")).cast("bigint").alias("updated"))


def batch_state_history(departments: DataFrame, jobs: DataFrame, stored_hires: DataFrame,
                        loads: StagedLoads) -> DataFrame:
    """Table sizes after each load of a replay; batch 0 is the state before any load."""
    deltas = []
    for name, current, staged, spec in (("departments", departments, loads.departments, DEPARTMENTS),
                                        ("jobs", jobs, loads.jobs, JOBS)):
        first = known_from(current, valid_rows(staged, spec))
        deltas.append(first.groupBy(F.col("known_from").alias("batch_id"))
                      .agg(F.count(F.lit(1)).alias(name)))
    touched = (valid_rows(loads.hires, HIRES).groupBy("id")
               .agg(F.min("batch_id").alias("_first")))
    stored = stored_hires.groupBy("id").agg(F.count(F.lit(1)).alias("_rows"))
    per_id = stored.join(touched, "id", "full")
    initial = per_id.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("hire_rows"),
                         F.count("_rows").alias("hire_ids")).withColumn("batch_id", F.lit(0))
    changes = (per_id.filter(F.col("_first").isNotNull())
               .groupBy(F.col("_first").alias("batch_id"))
               .agg((F.count(F.lit(1)) - F.coalesce(F.sum("_rows"), F.lit(0))).alias("hire_rows"),
                    F.count_if(F.col("_rows").isNull()).alias("hire_ids")))
    deltas += [initial, changes]
    errors = None
    for staged, spec in ((loads.departments, DEPARTMENTS), (loads.jobs, JOBS), (loads.hires, HIRES)):
        per = rejected_rows(staged, spec).groupBy("batch_id").agg(F.count(F.lit(1)).alias("errors_total"))
        errors = per if errors is None else errors.unionByName(per)
    deltas.append(errors)
    metrics = ["departments", "jobs", "hire_rows", "hire_ids", "errors_total"]
    batches = (loads.departments.select("batch_id").union(loads.jobs.select("batch_id"))
               .union(loads.hires.select("batch_id")).union(departments.sparkSession.range(1)
                                                            .select(F.lit(0).alias("batch_id")))
               .distinct())
    combined = None
    for delta in deltas:
        cols = [F.col("batch_id").cast("int").alias("batch_id")]
        cols += [(F.col(m) if m in delta.columns else F.lit(0)).cast("bigint").alias(m) for m in metrics]
        part = delta.select(*cols)
        combined = part if combined is None else combined.unionByName(part)
    per_batch = combined.groupBy("batch_id").agg(*[F.sum(m).alias(m) for m in metrics])
    # At most one row per load: a running sum over a tiny table.
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    full = batches.join(per_batch, "batch_id", "left").fillna(0, metrics)
    return full.select(F.col("batch_id").cast("int"),
                       *[F.sum(m).over(running).cast("bigint").alias(m) for m in metrics])


def department_rename_history(departments: DataFrame, staged_departments: DataFrame) -> DataFrame:
    """Periods during which each department id kept one stored name across loads."""
    initial = departments.select("id", F.lit(0).alias("batch_id"), "department")
    per_load = (valid_rows(staged_departments, DEPARTMENTS)
                .groupBy("id", "batch_id").agg(F.max("department").alias("department")))
    events = initial.unionByName(per_load)
    # Per id at most one event per load, so each window partition stays small.
    by_id = Window.partitionBy("id").orderBy("batch_id")
    starts = (events.withColumn("_prev", F.lag("department").over(by_id))
              .withColumn("_first", F.row_number().over(by_id) == 1)
              .filter(F.col("_first") | ~F.col("department").eqNullSafe(F.col("_prev"))))
    return starts.select(
        "id", "department", F.col("batch_id").cast("int").alias("valid_from_batch"),
        (F.lead("batch_id").over(by_id) - 1).cast("int").alias("valid_to_batch"))
