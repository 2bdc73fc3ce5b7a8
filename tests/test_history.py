"""Versions, restated counts and open rejects against a replay in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from hirelake.jobs import sync
from hirelake.plans import history
from hirelake.sources.csv_lines import parse_landing_lines
from hirelake.sources.tables import SourceTables

LOADS = range(13)


def missing(row) -> str:
    blank = {"datetime": not (row.datetime or "").strip(" ")}
    return ",".join(c for c in ("id", "datetime", "department_id", "job_id") if blank.get(c, not row[c]))


def values(row) -> tuple:
    return row.id, row.name, row.datetime, row.department_id, row.job_id


def lowest_first(row: tuple) -> tuple:
    return tuple((v is not None, v.encode() if isinstance(v, str) else v) for v in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def replay(request, spark, data_root):
    """The source folder and the hire rows after each load."""
    folder = f"{data_root}/{request.param}"
    t = SourceTables(spark, folder)
    table = defaultdict(list)
    for row in t.hires.collect():
        table[row.id].append(values(row))
    staged = defaultdict(lambda: defaultdict(list))
    for row in t.staged_hires.collect():
        if not missing(row):
            staged[row.batch_id][row.id].append(values(row))
    states = []
    for load in LOADS:
        table.update({key: [max(rows, key=lowest_first)] for key, rows in staged[load].items()})
        states.append(Counter(row for rows in table.values() for row in rows))
    return folder, states


def test_versions_give_every_state(spark, replay):
    folder, states = replay
    versions = sync.hire_history(spark, folder).collect()
    for load in LOADS:
        stood = Counter(values(v) for v in versions if v.valid_from_batch <= load
                        and (v.valid_to_batch is None or v.valid_to_batch >= load))
        assert stood == states[load], load
    # An equal staged row begins nothing: neighbouring versions of a single row differ.
    after = {(v.id, v.valid_from_batch): values(v) for v in versions if v.valid_from_batch}
    ended = Counter((v.id, v.valid_to_batch) for v in versions)
    for v in versions:
        if v.valid_to_batch is not None and ended[v.id, v.valid_to_batch] == 1:
            assert after[v.id, v.valid_to_batch + 1] != values(v)
    state = history.state_after(sync.hire_history(spark, folder), 5)
    assert Counter(map(tuple, state.collect())) == states[5]


def test_restatements_are_the_differences_of_full_counts(spark, replay):
    folder, states = replay
    t = SourceTables(spark, folder)
    known, counts = {r.id for r in t.departments.collect()}, []
    staged = [(r.batch_id, r.id) for r in t.staged_departments.collect() if r.id]
    for load in LOADS:
        known |= {key for batch, key in staged if batch == load}
        cells = Counter()
        for (_, _, text, department, _), times in states[load].items():
            try:
                day = dt.date.fromisoformat((text or "")[:10])
            except ValueError:
                continue
            if department in known and 2000 <= day.year <= 2050:
                cells[department, day.year, (day.month + 2) // 3] += times
        counts.append(cells)
    want = {(load, *cell, counts[load - 1][cell], counts[load][cell]) for load in LOADS[1:]
            for cell in counts[load - 1].keys() | counts[load].keys() if counts[load - 1][cell] != counts[load][cell]}
    got = [tuple(r) for r in sync.report_restatements(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)


def test_open_rejects(spark, replay):
    folder, _ = replay
    t = SourceTables(spark, folder)
    columns = ["batch_id", "id", "name", "datetime", "department_id", "job_id"]
    landed = parse_landing_lines(t.landing_lines)["hired_employees"].filter("NOT malformed").select(*columns)
    rows = t.staged_hires.select(*columns).collect() + landed.collect()
    last = {}
    for r in rows:
        if not missing(r):
            last[r.id] = max(last.get(r.id, 0), r.batch_id)
    want = Counter()
    for r in rows:
        if missing(r) and (not r.id or last.get(r.id, 0) < r.batch_id):
            record = ",".join([str(r.id or 0), r.name or "", r.datetime or "", str(r.department_id or 0), str(r.job_id or 0)])
            want[r.batch_id, r.id, record, missing(r)] += 1
    got = sync.open_rejects(spark, folder).collect()
    assert {tuple(r)[:4]: r.times for r in got} == want and len(got) == len(want)
    together = history.open_rejects(t.staged_hires.select(*columns).unionByName(landed)).collect()
    assert sorted(map(str, together)) == sorted(map(str, got))
