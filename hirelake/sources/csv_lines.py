"""Parsing headerless CSV lines into typed staging rows, setting malformed lines aside.

Lines are parsed with Spark's CSV parser (``from_csv``, double-quote quoting, a doubled
quote inside quotes is one quote) into text fields, then checked and typed with
built-in expressions, so everything stays in generated JVM code:

- One trailing carriage return is dropped, so CRLF and LF files read alike.
- A line is malformed when its field count differs from the table's, an integer field
  is not plain digits with an optional sign within 64 bits (spaces, letters, overflow),
  a text field exceeds the length limit, or the key of a hire line is empty.
- Empty fields become NULL; text is otherwise kept exactly.

Landing files are read as text with an explicit line separator. A file's load and table follow
from its path, ``<landing>/<load>/<name>.csv``; the file may also be a folder of parts, as Spark
writes it, and its folders may be named ``batch_id=<load>/file=<name>.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.model import DEPARTMENTS, HIRES, JOBS, TableSpec

_CORRUPT = "_corrupt_record"
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# Spark's CSV parser treats a carriage return as a line end and drops it. Carriage
# returns left after the one trailing CR is removed are part of the data, so they pass
# through the parser as an escape character and a letter, as does the escape itself.
ESCAPE = "\ue000"

# Load number and file name in the path of a landing file or of one of its parts.
LANDING_PATH = r"/(?:batch_id=)?(\d+)/(?:file=)?([^/]+\.csv)(?:/[^/]*)?$"

LANDING_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("file", T.StringType()),
])


def table_of_file(file_name: Column) -> Column:
    """Which table a landing file feeds, from its name: departments, jobs or hires."""
    base = F.element_at(F.split(file_name, "/"), -1)
    return (F.when(base == "departments.csv", F.lit(DEPARTMENTS.name))
            .when(base == "jobs.csv", F.lit(JOBS.name))
            .when(base.contains("hired_employees"), F.lit(HIRES.name)))


def drop_trailing_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r\\z", "")


def _shielded(line: Column) -> Column:
    return F.replace(F.replace(line, F.lit(ESCAPE), F.lit(f"{ESCAPE}e")), F.lit("\r"), F.lit(f"{ESCAPE}r"))


def _restored(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(f"{ESCAPE}r"), F.lit("\r")), F.lit(f"{ESCAPE}e"), F.lit(ESCAPE))


def _text_schema(spec: TableSpec) -> str:
    return ", ".join([f"`{c}` string" for c in spec.columns] + [f"{_CORRUPT} string"])


def parse_lines(lines: DataFrame, spec: TableSpec, line_col: str = "line") -> DataFrame:
    """Adds the table's typed columns and ``malformed`` to every line of ``lines``."""
    shielded = _shielded(drop_trailing_cr(F.col(line_col)))
    fields = F.from_csv(shielded, _text_schema(spec),
                        {"mode": "PERMISSIVE", "escape": '"', "columnNameOfCorruptRecord": _CORRUPT})
    parsed = lines.withColumn("_f", fields)
    bad = (drop_trailing_cr(F.col(line_col)) == "") | F.col(f"_f.{_CORRUPT}").isNotNull()
    typed = []
    for c in spec.columns:
        raw = F.col(f"_f.`{c}`")
        if c in spec.integer_columns:
            bad = bad | (raw.isNotNull() & (~raw.rlike(INTEGER_TEXT) | F.expr(f"try_cast(`_f`.`{c}` as bigint)").isNull()))
            typed.append(F.expr(f"try_cast(`_f`.`{c}` as bigint)").cast(spec.dtype(c)).alias(c))
        else:
            bad = bad | (raw.isNotNull() & (F.length(_restored(raw)) > spec.text_limit))
            typed.append(_restored(raw).alias(c))
    if spec is HIRES:
        bad = bad | F.col(f"_f.`{spec.key}`").isNull()
    return parsed.select(*[F.col(c) for c in lines.columns], *typed, bad.alias("malformed"))


def parse_landing_lines(lines: DataFrame) -> dict[str, DataFrame]:
    """Lines of ``(..., file_name, line)`` parsed per table they feed."""
    kind = table_of_file(F.col("file_name"))
    return {spec.name: parse_lines(lines.filter(kind == spec.name), spec)
            for spec in (DEPARTMENTS, JOBS, HIRES)}


def read_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every line of the landing files as ``(file_name, batch_id, line)``. Files whose path names
    no load or no CSV file are left alone."""
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(landing_dir)
    path = F.col("_metadata.file_path")
    return landing_lines_of(text.select(
        "value", F.regexp_extract(path, LANDING_PATH, 1).try_cast("int").alias("batch_id"),
        F.regexp_extract(path, LANDING_PATH, 2).alias("file")).filter(F.col("batch_id").isNotNull()))


def landing_lines_of(text: DataFrame) -> DataFrame:
    """``(value, batch_id, file)`` rows of a landing text scan as ``(file_name, batch_id, line)``."""
    return text.select(
        F.concat(F.lit("landing/"), F.col("batch_id").cast("string"), F.lit("/"), F.col("file")).alias("file_name"),
        F.col("batch_id").cast("int"),
        F.col("value").alias("line"))
