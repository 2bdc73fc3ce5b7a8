"""Withdrawn loads, merged dimensions, row sources and masked copies against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from hirelake.jobs import masking, reports, sync
from hirelake.model import DEPARTMENTS, HIRES, JOBS, SPECS
from hirelake.plans import corrections
from hirelake.plans.sync import LoadRejected, StagedLoads, sync_loads
from hirelake.session import new_run_folder, run_time
from hirelake.sources.tables import SourceTables
from hirelake.warehouse import Warehouse, final_rows


def bag(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def small(spark):
    """A warehouse of a few rows and four loads; load 3 changes, repeats and adds rows."""
    warehouse = Warehouse(spark, new_run_folder(spark, "corrections"))
    day = "2021-01-01"
    tables = {"departments": [(1, "Sales"), (2, "sales "), (3, None), (4, " "), (5, " Sales"), (9, "Law")],
              "jobs": [(1, "Clerk"), (2, "Cook")],
              "hired_employees": [(10, "a", day, 1, 1), (10, "a", day, 1, 1), (11, "b", day, 2, 2), (12, "c", None, 77, None)]}
    warehouse.commit({name: warehouse.write_version(name, spark.createDataFrame(rows, SPECS[name].schema))
                      for name, rows in tables.items()}, 0)

    def staged(spec, rows):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.schema)
        return spark.createDataFrame(rows, f"batch_id INT, {columns}")
    loads = StagedLoads(
        staged(DEPARTMENTS, [(3, 6, "New"), (3, 9, "Legal")]), staged(JOBS, [(1, 3, "Driver")]),
        staged(HIRES, [(1, 11, "b1", day, 1, 3), (2, 13, "d", day, 1, 1), (3, 10, "x", day, 1, 1), (3, 11, "b3", day, 1, 1),
                       (3, 13, "d3", day, 1, 1), (3, 14, "e3", day, 6, 1), (3, 15, None, None, 1, 1), (4, 13, "d4", day, 1, 1)]))
    return warehouse, loads, staged


@pytest.mark.parametrize("each", [False, True])
def test_withdrawn_load_leaves_what_the_others_give(spark, small, each):
    warehouse, loads, _ = small
    if each:  # every load has its own state
        for load in (1, 2, 3, 4):
            sync_loads(warehouse, loads.only(f"batch_id = {load}"), run_time())
    else:
        sync_loads(warehouse, loads, run_time())
    corrections.withdraw_load(warehouse, loads, 3)
    day = "2021-01-01"
    assert bag(warehouse.read("hired_employees")) == Counter({
        (10, "a", day, 1, 1): 2, (11, "b1", day, 1, 3): 1, (12, "c", None, 77, None): 1, (13, "d4", day, 1, 1): 1})
    assert {r.id: r.department for r in warehouse.read("departments").collect()}.items() >= {9: "Law"}.items()
    assert warehouse.read("departments").count() == 6
    before = warehouse.current_path("hired_employees")
    reopened = Warehouse(spark, warehouse.root)
    corrections.withdraw_load(reopened, loads, 3)
    assert reopened.current_path("hired_employees") == before
    # Applied again, the other loads change nothing and the withdrawn one stays away.
    state = bag(final_rows(reopened))
    sync_loads(reopened, loads, run_time())
    assert bag(final_rows(reopened)) == state
    # A second withdrawal does not bring the first load back.
    corrections.withdraw_load(reopened, loads, 4)
    names = {r.id: r.name for r in reopened.read("hired_employees").collect()}
    assert names == {10: "a", 11: "b1", 12: "c", 13: "d"}


def test_needed_load_cannot_be_withdrawn(small):
    warehouse, loads, staged = small
    loads = loads.union(StagedLoads(staged(DEPARTMENTS, []), staged(JOBS, []), staged(HIRES, [(4, 20, "n", "2021-01-01", 6, 1)])))
    sync_loads(warehouse, loads, run_time())
    state = bag(final_rows(warehouse))
    with pytest.raises(LoadRejected, match="without load 3, load 4 fails"):
        corrections.withdraw_load(warehouse, loads, 3)
    assert bag(final_rows(warehouse)) == state and warehouse.withdrawn_loads() == []


def test_withdrawal_equals_a_replay_without_the_load(spark, source_dir):
    loads = sync.staged_loads(SourceTables(spark, source_dir)).only("batch_id <> 3")
    replay = sync.source_warehouse(spark, source_dir, "replay")
    sync_loads(replay, loads, run_time())
    assert bag(sync.withdraw_load(spark, source_dir)) == bag(final_rows(replay))


def test_merged_ids_hold_for_later_loads(spark, small):
    warehouse, _, staged = small
    corrections.merge_duplicate_dimensions(warehouse)
    assert bag(warehouse.read("departments")) == Counter([(1, "Sales"), (3, None), (4, " "), (5, " Sales"), (9, "Law")])
    state = bag(final_rows(warehouse))
    assert state["hiredemployees", 11, "b", "2021-01-01", 1, 2] == 1
    corrections.merge_duplicate_dimensions(warehouse)
    assert bag(final_rows(warehouse)) == state
    # Department 1 is renamed through its merged id, then merged itself.
    later = StagedLoads(staged(DEPARTMENTS, [(1, 2, "LAW"), (1, 0, "x")]), staged(JOBS, []),
                        staged(HIRES, [(1, 30, "z", "2021-01-01", 2, 1)]))
    sync_loads(warehouse, later, run_time())
    corrections.merge_duplicate_dimensions(warehouse)
    assert {r.id: r.department for r in warehouse.read("departments").collect()} == {1: "LAW", 3: None, 4: " ", 5: " Sales"}
    assert bag(warehouse.read("merged_ids")) == Counter([("departments", 2, 1), ("departments", 9, 1)])


def test_merge_keeps_the_quarter_counts(spark, source_dir):
    t = SourceTables(spark, source_dir)
    merged = sync.merge_duplicate_dimensions(spark, source_dir).collect()
    for kind, table, column in (("departments", t.departments, "department_id"), ("jobs", t.jobs, "job_id")):
        groups = defaultdict(list)
        for key, name in table.collect():
            groups[(name or "").rstrip(" ").lower() or key].append((key, name))
        kept = {key: min(k for k, _ in rows) for rows in groups.values() for key, _ in rows}
        want = Counter((min(k for k, _ in rows), min(n for _, n in rows) if len(rows) > 1 else rows[0][1]) for rows in groups.values())
        assert Counter((r.id, r.name) for r in merged if r.table_name == kind) == want
        hires = Counter((r.id, kept.get(r[column], r[column])) for r in t.hires.collect())
        assert Counter((r.id, r[column]) for r in merged if r.table_name == "hiredemployees") == hires


def test_every_hire_names_its_source(spark, source_dir):
    t = SourceTables(spark, source_dir)
    lines = {r.line_id: r for r in sync.parse_landing_lines(t.landing_lines)["hired_employees"].filter("NOT malformed").collect()}
    last, first_line = {}, {}
    delivered = [(r.batch_id, r, None) for r in t.staged_hires.collect()] + [(r.batch_id, r, r.line_id) for r in lines.values()]
    for load, r, line in delivered:
        if r.id and (r.datetime or "").strip(" ") and r.department_id and r.job_id:
            last[r.id] = max(last.get(r.id, 0), load)
            key = (load, *(r[c] for c in HIRES.columns))
            first_line[key] = min(first_line.get(key, line), line) if line is not None else None
    rows = sync.hire_sources(spark, source_dir).collect()
    for r in rows:
        assert r.batch_id == last.get(r.id, 0)
        if r.batch_id:
            assert r.line_id == first_line[(r.batch_id, *r[:5])]
        assert r.file_name == (lines[r.line_id].file_name if r.line_id is not None else None)
    loads = sync.staged_loads(t)
    landed = t.landing_lines.sparkSession.createDataFrame(
        [(r.batch_id, *(r[c] for c in HIRES.columns)) for r in lines.values()], "batch_id INT, id LONG, name STRING, datetime STRING, department_id LONG, job_id LONG")
    changes = sync.sync.collapse_per_key(sync.sync.valid_rows(loads.hires.select(*landed.columns).union(landed), HIRES), HIRES, ("batch_id",))
    assert Counter(tuple(r[:5]) for r in rows) == bag(sync.sync.upsert(t.hires, changes, HIRES))


def test_masked_copy(spark, source_dir):
    folder = new_run_folder(spark, "masked-test")
    masking.write_masked_copy(spark, source_dir, folder, "one")  # made up for the test
    for job in (reports.hires_by_quarter, reports.departments_above_mean, sync.batch_outcomes):
        assert bag(job(spark, folder)) == bag(job(spark, source_dir))
    source = SourceTables(spark, source_dir)
    originals = Counter()
    for table in masking.MASKED:
        columns = [c for c in source.read(table).columns if c not in ("id", "name")]
        assert bag(source.read(table).select(*columns)) == bag(SourceTables(spark, folder).read(table).select(*columns))
        originals.update(r.id for r in source.read(table).collect())
    copy, other = (masking.masked_copy(spark, source_dir, secret).collect() for secret in ("one", "two"))
    ids = Counter(r.id for r in copy)
    assert sorted(ids.values()) == sorted(originals.values()) and ids[0] == originals[0] and ids[None] == originals[None]
    assert not (ids.keys() - {0, None}) & {r.id for r in other}


def test_masked_values(spark):
    rows = [(i, n) for i, n in enumerate(["Ann", "ann", "Ann ", "", "  ", None], -2)] + [(None, "Ann"), (2 ** 63 - 1, "Ann"), (-2 ** 63, "Ann")]
    table = spark.createDataFrame(rows, "id LONG, name STRING")
    got = [tuple(r) for r in masking.masked_hires(table, "one").collect()]
    assert got[2][0] == 0 and got[6][0] is None and len({r[0] for r in got}) == len(rows)
    assert len({r[1] for r in got[:3]}) == 3 and [r[1] for r in got[3:6]] == ["", "  ", None]
    assert got[0][1] == got[6][1] != "Ann"
