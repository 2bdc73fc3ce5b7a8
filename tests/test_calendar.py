"""The date dimension against an independent Python calculation."""

from __future__ import annotations

import calendar as pycal
import datetime as dt

from hirelake.operators.calendar import date_dimension

SUFFIX = {1: "st", 2: "nd", 3: "rd"}


def expected_row(d: dt.date) -> dict:
    sunday_first = (d.isoweekday() % 7) + 1
    first = d.replace(day=1)
    jan1 = d.replace(month=1, day=1)
    first_dow = (first.isoweekday() % 7) + 1
    jan1_dow = (jan1.isoweekday() % 7) + 1
    doy = d.timetuple().tm_yday
    suffix = "th" if 11 <= d.day <= 13 else SUFFIX.get(d.day % 10, "th")
    return {
        "DateKey": int(d.strftime("%Y%m%d")), "FullDate": d, "Day": d.day, "DaySuffix": f"{d.day:02d}{suffix}",
        "Weekday": sunday_first, "WeekdayName": pycal.day_name[d.weekday()], "IsWeekend": sunday_first in (1, 7),
        "DOWInMonth": (d.day - 1) // 7 + 1, "DayOfYear": doy,
        "WeekOfMonth": (d.day + first_dow - 2) // 7 + 1, "WeekOfYear": (doy + jan1_dow - 2) // 7 + 1,
        "Month": d.month, "MonthName": pycal.month_name[d.month], "Quarter": (d.month - 1) // 3 + 1,
        "QuarterName": f"Q{(d.month - 1) // 3 + 1}", "Year": d.year, "MMYYYY": d.strftime("%m") + f"{d.year:04d}",
        "FirstDayOfMonth": first, "LastDayOfMonth": d.replace(day=pycal.monthrange(d.year, d.month)[1]),
        "IsLeapYear": pycal.isleap(d.year),
    }


def test_every_day_1900_to_2100(spark):
    rows = date_dimension(spark, "1900-01-01", "2100-12-31").collect()
    assert len(rows) == (dt.date(2100, 12, 31) - dt.date(1900, 1, 1)).days + 1
    for row in rows:
        assert row.asDict() == expected_row(row.FullDate)


def test_spot_values(spark):
    spots = {
        "2000-02-29": ("29th", 3, 5, 5, 10, "022000", True),
        "2000-12-31": ("31st", 1, 5, 6, 54, "122000", True),
        "2021-01-01": ("01st", 6, 1, 1, 1, "012021", False),
        "2021-01-03": ("03rd", 1, 1, 2, 2, "012021", False),
        "2021-11-11": ("11th", 5, 2, 2, 46, "112021", False),
        "2021-12-22": ("22nd", 4, 4, 4, 52, "122021", False),
    }
    rows = {str(r.FullDate): r for r in date_dimension(spark, "2000-01-01", "2021-12-31").collect()}
    for day, values in spots.items():
        r = rows[day]
        assert (r.DaySuffix, r.Weekday, r.DOWInMonth, r.WeekOfMonth, r.WeekOfYear, r.MMYYYY, r.IsLeapYear) == values


def test_start_after_end_gives_the_start_day(spark):
    rows = date_dimension(spark, "2021-01-05", "2021-01-01").collect()
    assert [r.FullDate for r in rows] == [dt.date(2021, 1, 5)]


def test_schema(spark):
    types = dict(date_dimension(spark, "2021-01-01", "2021-01-02").dtypes)
    assert types == {
        "DateKey": "int", "FullDate": "date", "Day": "tinyint", "DaySuffix": "string", "Weekday": "tinyint",
        "WeekdayName": "string", "IsWeekend": "boolean", "DOWInMonth": "tinyint", "DayOfYear": "smallint",
        "WeekOfMonth": "tinyint", "WeekOfYear": "tinyint", "Month": "tinyint", "MonthName": "string",
        "Quarter": "tinyint", "QuarterName": "string", "Year": "int", "MMYYYY": "string",
        "FirstDayOfMonth": "date", "LastDayOfMonth": "date", "IsLeapYear": "boolean"}
