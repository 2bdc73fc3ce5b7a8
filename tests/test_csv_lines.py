"""The CSV line parser against a brute-force reference built on Python's csv module.

The lines are made up for the test and include deliberately broken ones."""

from __future__ import annotations

import csv
import re

from hirelake.model import DEPARTMENTS, HIRES
from hirelake.sources.csv_lines import parse_lines

LONG = "x" * 4001
HIRE_LINES = [
    "1,Ana,2021-01-15T09:00:00Z,1,1", "2,\"Doe, Jane\",2021-01-01,3,4", '3,"Say ""hi""",2021,1,1',
    "4,Bo,2021,1,1\r", "5,Bo,2021,1,1\r\r", ",Nobody,2021,1,1", "6,,,,", "7,a,b,c,d", "8,a,b,1", "9,a,b,1,2,3",
    "99999999999999999999,a,b,1,1", " 10,a,b,1,1", "11,a,b, 1,1", "+12,a,b,1,1", "-13,a,b,1,1",
    f"14,{LONG},b,1,1", "", "15,a\rb,c,1,1", "16,\"\",x,1,1", "17,a,b,1,",
]
DEPT_LINES = ["1,Engineering", ",Ghost", "0,Zero", "x,Broken", "952", "3,\"Payroll, Benefits\"", "4,a,b",
              f"5,{LONG}", "6,Sales\r", "7,", ""]
INTEGER = re.compile(r"^[+-]?[0-9]+$")


def reference(line: str, spec) -> tuple:
    """(malformed, typed fields) following the documented rules."""
    text = line[:-1] if line.endswith("\r") else line
    # An interior carriage return is ordinary text; shield it from the csv module.
    fields = [f.replace("\0", "\r") for f in next(csv.reader([text.replace("\r", "\0")]))] if text else []
    if len(fields) != len(spec.columns):
        return (True,)
    values = []
    for column, raw in zip(spec.columns, fields):
        value = raw if raw != "" else None
        if column in spec.integer_columns and value is not None:
            if not INTEGER.match(value) or not -2**63 <= int(value) < 2**63:
                return (True,)
            value = int(value)
        if column in spec.text_columns and value is not None and len(value) > spec.text_limit:
            return (True,)
        values.append(value)
    if spec is HIRES and values[0] is None:
        return (True,)
    return (False, *values)


def check(spark, lines, spec):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "n int, line string")
    got = {r.n: (True,) if r.malformed else (False, *[r[c] for c in spec.columns])
           for r in parse_lines(df, spec).collect()}
    for i, line in enumerate(lines):
        assert got[i] == reference(line, spec), repr(line)


def test_hire_lines(spark):
    check(spark, HIRE_LINES, HIRES)


def test_dimension_lines(spark):
    check(spark, DEPT_LINES, DEPARTMENTS)


def test_private_use_characters_and_carriage_returns_survive(spark):
    text = "a\ue000r\rb\ue000e"
    row = parse_lines(spark.createDataFrame([(f'1,"{text}"',)], "line string"), DEPARTMENTS).first()
    assert (row.department, row.malformed) == (text, False)
