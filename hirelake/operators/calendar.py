"""The date dimension: one row per day of a range, with 20 calendar attributes."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.dates import calendar_columns


def _as_date(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def calendar_size(start: str | _dt.date, end: str | _dt.date) -> int:
    """Rows ``date_range`` yields: both ends included, and one row when start > end."""
    return max((_as_date(end) - _as_date(start)).days, 0) + 1


def date_range(spark: SparkSession, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, in column ``FullDate``.

    A start after the end still yields a single row, the start date.
    """
    first = _as_date(start)
    return (spark.range(calendar_size(start, end))
            .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("FullDate")))


def date_dimension(spark: SparkSession, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """The calendar table for a date range: DateKey, FullDate, ..., IsLeapYear."""
    days = date_range(spark, start, end)
    return days.select([c.alias(name) for name, c in calendar_columns(F.col("FullDate")).items()])


@dataclass(frozen=True)
class Calendar:
    """A date dimension defined by its range; its row count is known without a job."""

    spark: SparkSession
    start: str | _dt.date
    end: str | _dt.date
    path: str | None = None

    @property
    def rows(self) -> int:
        return calendar_size(self.start, self.end)

    @property
    def first_day(self) -> _dt.date:
        return _as_date(self.start)

    @property
    def last_day(self) -> _dt.date:
        return max(_as_date(self.start), _as_date(self.end))

    @property
    def table(self) -> DataFrame:
        """The calendar rows: read from ``path`` once stored, else generated."""
        if self.path is not None:
            return self.spark.read.parquet(self.path)
        return date_dimension(self.spark, self.start, self.end)

    def stored(self, path: str) -> "Calendar":
        """Write the calendar table to ``path`` and return the calendar reading it."""
        date_dimension(self.spark, self.start, self.end).write.parquet(path)
        return replace(self, path=path)
