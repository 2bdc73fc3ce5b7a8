"""Text and missing-value expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Collation that orders names case-insensitively under the Unicode root order and
# ignores trailing spaces; accents and leading spaces still count.
NAME_ORDER_COLLATION = "UNICODE_CI_RTRIM"


def is_missing(column: Column, dtype: T.DataType, zero_is_missing: bool = True) -> Column:
    """True for NULL, an empty or all-space string, and (optionally) integer 0."""
    if isinstance(dtype, T.StringType):
        return column.isNull() | (F.trim(column) == F.lit(""))
    if zero_is_missing and isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return column.isNull() | (column == F.lit(0))
    return column.isNull()


def null_safe_text(column: Column, dtype: T.DataType) -> Column:
    """Value as text for the error log: a NULL integer prints 0, a NULL text prints empty."""
    if isinstance(dtype, T.StringType):
        return F.coalesce(column, F.lit(""))
    return F.coalesce(column.cast("string"), F.lit("0"))


def record_text(columns: list[Column], dtypes: list[T.DataType], trailing_comma: bool = False) -> Column:
    """Values joined by commas without quoting, as the error log stores a rejected row."""
    parts = [null_safe_text(c, t) for c, t in zip(columns, dtypes)]
    if trailing_comma:
        parts.append(F.lit(""))
    return F.concat_ws(",", *parts)


def name_key(column: Column) -> Column:
    """Grouping key for names equal when letter case and trailing spaces are ignored."""
    return F.lower(F.rtrim(column))


def name_order(column: Column) -> Column:
    """Sort expression comparing names case-insensitively in Unicode root order."""
    return F.collate(column, NAME_ORDER_COLLATION)


def strip_carriage_returns(column: Column) -> Column:
    """Remove every carriage return from a text value; NULL stays NULL."""
    return F.translate(column, "\r", "")


def text_shape(column: Column) -> Column:
    """Shape of a text: every ASCII digit becomes 9, other characters stay."""
    return F.translate(column, "0123456789", "9999999999")
