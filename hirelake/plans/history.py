"""What staged loads did to the hire table, load by load, without replaying them.

Every stored hire row has versions: it stands from the load that brought it to the last load
before the one that replaced it. A staged valid row replaces all current rows of its id, unless
there is one and it is equal. With the versions known, any earlier state is a filter, and the
changes of any count are sums over the versions that begin and end at a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.dates import hire_date
from hirelake.functions.text import is_missing
from hirelake.model import DEPARTMENTS, HIRES
from hirelake.operators.quality import error_record, missing_any, rejected_rows, valid_rows
from hirelake.plans.sync import known_from


def hire_versions(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Every version of every hire row: its values, ``valid_from_batch`` (0 for stored rows) and
    ``valid_to_batch``, the last load after which it stood (NULL while current).

    Repeated stored rows have a version each. Stored rows of one id are counted before they meet
    its staged rows, so an id that is repeated often does not gather in one task."""
    values = F.struct(*HIRES.value_columns).alias("values")
    staged = (valid_rows(staged, HIRES).groupBy("id", "batch_id").agg(F.max(values).alias("values"))
              .withColumn("copies", F.lit(1).cast("bigint")))
    touched = staged.select("id").distinct()
    before = (stored.join(touched, "id", "left_semi").groupBy("id")
              .agg(F.max(values).alias("values"), F.count(F.lit(1)).alias("copies"))
              .select("id", F.lit(0).alias("batch_id"), "values", "copies"))
    # At most one row for each load and id.
    by_id = Window.partitionBy("id").orderBy("batch_id")
    unchanged = F.lag("copies").over(by_id).eqNullSafe(F.lit(1)) & F.lag("values").over(by_id).eqNullSafe(F.col("values"))
    begun = (before.unionByName(staged).withColumn("begins", (F.col("batch_id") == 0) | ~unchanged).filter("begins")
             .withColumn("valid_to_batch", (F.lead("batch_id").over(by_id) - 1).cast("int")))
    new = begun.filter("batch_id > 0").select(
        "id", "values.*", F.col("batch_id").cast("int").alias("valid_from_batch"), "valid_to_batch")
    ended = begun.filter("batch_id = 0").select("id", "valid_to_batch")
    kept = stored.select(*HIRES.columns, F.lit(0).alias("valid_from_batch")).join(ended, "id", "left")
    return kept.unionByName(new)


def hire_sources(stored: DataFrame, staged: DataFrame, lines: DataFrame) -> DataFrame:
    """The hire table after all loads, each row with the load, file and line of its values.

    ``lines`` holds the well-formed hire lines of applied landing loads (``file_name``, ``line_id``,
    ``batch_id`` and the hire columns). ``batch_id`` is 0 for rows that no load has delivered, and
    file and line are NULL for rows that came as tables. Of equal lines the first one is named."""
    values = ["batch_id", *HIRES.value_columns]
    delivered = (staged.select("id", *values, F.lit(None).cast("bigint").alias("line_id"), F.lit(None).cast("string").alias("file_name"))
                 .unionByName(lines.select("id", *values, "line_id", "file_name")))
    # The greatest tuple is the row that loads keep; the smallest line has the greatest negative.
    picked = (valid_rows(delivered, HIRES).groupBy("id")
              .agg(F.max(F.struct(*values, (-F.col("line_id")).alias("line"), "file_name")).alias("last")))
    source = [F.col("last.batch_id").cast("int").alias("batch_id"), "last.file_name", (-F.col("last.line")).alias("line_id")]
    untouched = stored.join(picked.select("id"), "id", "left_anti").select(
        *HIRES.columns, F.lit(0).alias("batch_id"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_id"))
    return untouched.unionByName(picked.select("id", *[f"last.{c}" for c in HIRES.value_columns], *source))


def state_after(versions: DataFrame, load: int) -> DataFrame:
    """The hire table as it was after ``load``."""
    stood = (F.col("valid_from_batch") <= load) & (F.col("valid_to_batch").isNull() | (F.col("valid_to_batch") >= load))
    return versions.filter(stood).select(*HIRES.columns)


def quarter_restatements(versions: DataFrame, departments: DataFrame, staged_departments: DataFrame,
                         first_day: str, last_day: str) -> DataFrame:
    """Hires per department and quarter before and after each load that changed them.

    A version counts from its first load, or from the one that made its department known, until
    it ends. Versions are counted by these two loads before their changes are summed up."""
    day = hire_date(F.col("datetime"))
    known = known_from(departments, valid_rows(staged_departments, DEPARTMENTS)).select(
        F.col("id").alias("department_id"), "known_from")
    spans = (versions.filter(day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
             .groupBy("department_id", F.year(day).alias("Year"), F.quarter(day).cast("tinyint").alias("Quarter"),
                      "valid_from_batch", "valid_to_batch").agg(F.count(F.lit(1)).alias("hires"))
             .join(known, "department_id")
             .withColumn("from", F.greatest("valid_from_batch", "known_from"))
             .filter(F.col("valid_to_batch").isNull() | (F.col("valid_to_batch") >= F.col("from"))))
    cell = ["department_id", "Year", "Quarter"]
    changes = spans.select(*cell, F.explode(F.array(
        F.struct(F.col("from").alias("batch_id"), F.col("hires").alias("change")),
        F.struct((F.col("valid_to_batch") + 1).alias("batch_id"), (-F.col("hires")).alias("change")))).alias("c"))
    by_load = (changes.filter("c.batch_id IS NOT NULL").groupBy(*cell, F.col("c.batch_id").cast("int").alias("batch_id"))
               .agg(F.sum("c.change").alias("change")))
    # At most one row for each load and cell.
    running = Window.partitionBy(*cell).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    after = F.sum("change").over(running)
    return (by_load.withColumn("hires_after", after).filter("batch_id > 0 AND change <> 0")
            .select("batch_id", *cell, (F.col("hires_after") - F.col("change")).alias("hires_before"), "hires_after"))


OPEN_REJECTS = ["batch_id", "id", "RECORD", "missing", "times"]


def open_rejects(hires: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Rejected hire rows that no valid row of the same or a later load has put right.

    ``hires`` holds ``batch_id`` and the hire columns of one or more loads. ``before`` may give the
    list that earlier loads left: new loads then only settle its rows and add their own. Id 0
    (or none) names no hire, so its rejects stay open. ``times`` counts equal rejected rows."""
    names = [F.when(is_missing(F.col(c), HIRES.dtype(c), HIRES.zero_is_missing), F.lit(c))
             for c in HIRES.columns if c in HIRES.required]
    rejects = (rejected_rows(hires, HIRES)
               .groupBy(F.col("batch_id").cast("int").alias("batch_id"), "id", error_record(HIRES).alias("RECORD"),
                        F.concat_ws(",", *names).alias("missing"))
               .agg(F.count(F.lit(1)).alias("times")))
    pending = rejects if before is None else rejects.unionByName(before.select(*OPEN_REJECTS))
    delivered = (hires.filter(~missing_any(HIRES)).groupBy(F.col("id").alias("valid_id"))
                 .agg(F.max("batch_id").alias("last_load")))
    nobody = F.coalesce(F.col("id"), F.lit(0)) == 0
    settled = (F.col("id") == F.col("valid_id")) & (F.col("last_load") >= F.col("batch_id"))
    return (pending.filter(~nobody).join(delivered, settled, "left_anti")
            .unionByName(pending.filter(nobody)).select(*OPEN_REJECTS))
