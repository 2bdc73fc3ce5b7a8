"""Data-quality profiles of the hire tables and their backups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions.dates import hire_date
from hirelake.functions.text import name_key, text_shape
from hirelake.functions.text import strip_carriage_returns as without_carriage_returns
from hirelake.model import HIRES


def datetime_format_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and textual shape of ``datetime``, with invalid-date counts."""
    union = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table_name"), "datetime")
        union = part if union is None else union.unionByName(part)
    invalid = F.col("datetime").isNotNull() & hire_date(F.col("datetime")).isNull()
    return (union.groupBy("table_name", text_shape(F.col("datetime")).alias("shape"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(invalid).alias("invalid_dates")))


def column_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, blank texts, integer zeros, distinct values.

    Every row is unpivoted into one entry per column and aggregated by (column, value)
    first; copies of a value collapse map-side, then each column's entries are summed.
    """
    union = None
    for name, df in tables.items():
        entries = []
        for field in df.schema.fields:
            c = F.col(field.name)
            is_text = isinstance(field.dataType, T.StringType)
            is_int = isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
            entries.append(F.struct(
                F.lit(field.name).alias("column_name"),
                c.cast("string").alias("value"),
                (F.coalesce(F.trim(c) == "", F.lit(False)) if is_text else F.lit(False)).alias("blank"),
                (F.coalesce(c == 0, F.lit(False)) if is_int else F.lit(False)).alias("zero")))
        part = df.select(F.lit(name).alias("table_name"), F.explode(F.array(*entries)).alias("e"))
        union = part if union is None else union.unionByName(part)
    per_value = (union.groupBy("table_name", "e.column_name", "e.value", "e.blank", "e.zero")
                 .agg(F.count(F.lit(1)).alias("n")))
    return per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).cast("bigint").alias("blanks"),
        F.sum(F.when(F.col("zero"), F.col("n")).otherwise(0)).cast("bigint").alias("zeros"),
        F.count("value").cast("bigint").alias("distinct_values"))


def name_collisions(dimensions: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Names that different ids share when letter case and trailing spaces are ignored."""
    union = None
    for table_name, (df, column) in dimensions.items():
        part = df.filter(F.col(column).isNotNull()).select(
            F.lit(table_name).alias("table_name"), "id", F.col(column).alias("name"))
        union = part if union is None else union.unionByName(part)
    return (union.groupBy("table_name", name_key(F.col("name")).alias("_key"))
            .agg(F.min("name").alias("shown"), F.countDistinct("id").alias("ids"),
                 F.countDistinct("name").alias("spellings"))
            .filter(F.col("ids") >= 2)
            .select("table_name", "shown", F.col("ids").cast("bigint"), F.col("spellings").cast("bigint")))


def possible_duplicate_people(hires: DataFrame) -> DataFrame:
    """Different ids with the same trimmed, case-folded name, department and hire date."""
    rows = hires.select(
        F.lower(F.trim(F.col("name"))).alias("name"), "department_id",
        hire_date(F.col("datetime")).alias("hire_date"), "id")
    rows = rows.filter(F.col("name").isNotNull() & F.col("department_id").isNotNull()
                       & F.col("hire_date").isNotNull())
    return (rows.groupBy("name", "department_id", "hire_date")
            .agg(F.countDistinct("id").cast("bigint").alias("ids"))
            .filter(F.col("ids") >= 2))


def strip_carriage_returns(backup: DataFrame) -> DataFrame:
    """Backup rows with every carriage return removed from text; ``cleaned`` marks rows
    that held one."""
    texts = HIRES.text_columns
    held = None
    for c in texts:
        has = F.coalesce(F.col(c).contains("\r"), F.lit(False))
        held = has if held is None else (held | has)
    return backup.select(*[without_carriage_returns(F.col(c)).alias(c) if c in texts else F.col(c)
                           for c in HIRES.columns], held.alias("cleaned"))


def snapshot_changes(current: DataFrame, backup: DataFrame) -> DataFrame:
    """Ids whose set of distinct rows differs between the table and its backup."""
    cleaned = backup.select(*[without_carriage_returns(F.col(c)).alias(c) if c in HIRES.text_columns
                              else F.col(c) for c in HIRES.columns])
    row = F.struct(*HIRES.value_columns).alias("_row")
    tagged = (current.select("id", row, F.lit(1).alias("_cur"), F.lit(0).alias("_bak"))
              .unionByName(cleaned.select("id", row, F.lit(0).alias("_cur"), F.lit(1).alias("_bak"))))
    per_row = tagged.groupBy("id", "_row").agg(F.sum("_cur").alias("_cur"), F.sum("_bak").alias("_bak"))
    per_id = per_row.groupBy("id").agg(
        F.sum("_cur").alias("current_rows"), F.sum("_bak").alias("backup_rows"),
        F.max(((F.col("_cur") > 0) != (F.col("_bak") > 0)).cast("int")).alias("_differs"))
    change = (F.when(F.col("backup_rows") == 0, F.lit("added"))
              .when(F.col("current_rows") == 0, F.lit("removed"))
              .otherwise(F.lit("changed")))
    return (per_id.filter(F.col("_differs") == 1)
            .select("id", change.alias("change"), F.col("current_rows").cast("bigint"),
                    F.col("backup_rows").cast("bigint")))
