"""Hire-date parsing and the calendar attributes of a date.

Hire times are stored as text. The hire date is the leading ``yyyy-MM-dd`` of that
text taken as written, never shifted through a time zone: ``2021-12-31T23:30:00-05:00``
is a hire on 2021-12-31.

Calendar weeks start on Sunday (weekday 1) and the week holding 1 January is week 1,
so week numbers run 1 to 54 and differ from ISO weeks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def hire_date(text: Column) -> Column:
    """Date of the leading yyyy-MM-dd of ``text``; NULL when absent or not a real date.

    Strict parsing of the first ten characters accepts exactly the texts that match
    ``DATE_PREFIX_PATTERN`` and name a real day (ASCII digits only, no sign, two-digit
    month and day), so no separate pattern test runs per row."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def hire_date_valid(text: Column) -> Column:
    """True when ``text`` starts with a real date, False otherwise, NULL for NULL text."""
    return F.when(text.isNotNull(), hire_date(text).isNotNull())


def checked_hire_date(text: Column) -> Column:
    """Like ``hire_date`` but fails the job on non-NULL text without a valid date."""
    parsed = hire_date(text)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("hire datetime is not a valid date: "), text)),
    ).otherwise(parsed)


def day_suffix(d: Column) -> Column:
    """Zero-padded day with its English ordinal suffix: 01st, 02nd, 11th, 22nd."""
    day = F.dayofmonth(d)
    suffix = (F.when(day.isin(11, 12, 13), F.lit("th"))
              .when(day % 10 == 1, F.lit("st"))
              .when(day % 10 == 2, F.lit("nd"))
              .when(day % 10 == 3, F.lit("rd"))
              .otherwise(F.lit("th")))
    return F.concat(F.date_format(d, "dd"), suffix)


def week_of_month(d: Column) -> Column:
    """Sunday-start week within the month; the 1st is in week 1."""
    return ((F.dayofmonth(d) + F.dayofweek(F.trunc(d, "month")) - 2) / 7).cast("int") + 1


def week_of_year(d: Column) -> Column:
    """Sunday-start week within the year; 1 January is in week 1."""
    return ((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7).cast("int") + 1


def calendar_columns(d: Column) -> dict[str, Column]:
    """The date dimension's columns, in table order, as expressions of the date ``d``."""
    return {
        "DateKey": F.date_format(d, "yyyyMMdd").cast("int"),
        "FullDate": d,
        "Day": F.dayofmonth(d).cast("tinyint"),
        "DaySuffix": day_suffix(d),
        "Weekday": F.dayofweek(d).cast("tinyint"),
        "WeekdayName": F.date_format(d, "EEEE"),
        "IsWeekend": F.dayofweek(d).isin(1, 7),
        "DOWInMonth": (((F.dayofmonth(d) - 1) / 7).cast("int") + 1).cast("tinyint"),
        "DayOfYear": F.dayofyear(d).cast("smallint"),
        "WeekOfMonth": week_of_month(d).cast("tinyint"),
        "WeekOfYear": week_of_year(d).cast("tinyint"),
        "Month": F.month(d).cast("tinyint"),
        "MonthName": F.date_format(d, "MMMM"),
        "Quarter": F.quarter(d).cast("tinyint"),
        "QuarterName": F.concat(F.lit("Q"), F.quarter(d).cast("string")),
        "Year": F.year(d),
        "MMYYYY": F.date_format(d, "MMyyyy"),
        "FirstDayOfMonth": F.trunc(d, "month"),
        "LastDayOfMonth": F.last_day(d),
        "IsLeapYear": F.dayofyear(F.make_date(F.year(d), F.lit(12), F.lit(31))) == 366,
    }
