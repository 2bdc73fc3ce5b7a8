"""A folder of final tables with atomic publication.

Parquet files cannot be updated in place, and overwriting a table while reading it
fails. Each change therefore writes a complete new version of a table into its own
folder, and only then appends a commit record naming that folder. Readers follow the
latest commit, so a version that was interrupted half-way is never read, and the
previous version stays readable until the new one is published.

Layout under the warehouse root::

    tables/<table>/<version>/part-*.parquet   complete table versions
    changes/<table>/<run>/part-*.parquet       the rows that a sync put into a table
    commits/part-*.json                        append-only commit log
    load_errors/run_id=<run>/batch_id=<load>/  error log, one folder per run and load

Each commit record carries the number of the last staged load it contains, so a load
that is run again resumes after the last published load. A table restored from an older
backup goes back to that backup's load number, and the loads since then apply again.

A warehouse can show its tables in a database of the session's catalog: every commit then
moves them to the new versions, so SQL views over them follow (see ``hirelake.views``).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.model import HIRES, LOAD_ERRORS_SCHEMA, SPECS

# Names in the commit log beside those of final tables: loads taken back (by load number), and
# the table of merged department and job ids.
WITHDRAWN = "withdrawn_load"
MERGED_IDS = "merged_ids"

COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("batch_id", T.IntegerType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


class Warehouse:
    """Final tables of one warehouse root, read and published through a commit log."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._log: list | None = None

    # -- commit log -----------------------------------------------------------------

    @property
    def _commit_dir(self) -> str:
        return f"{self.root}/commits"

    def _commits(self) -> list:
        if self._log is None:
            try:
                self._log = (self.spark.read.schema(COMMIT_SCHEMA).json(self._commit_dir)
                             .orderBy("seq").collect())
            except Exception as exc:  # no commit yet: the folder does not exist
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                self._log = []
        return self._log

    def commit(self, paths: dict[str, str], batch_id: int | dict[str, int]) -> None:
        """Publish table versions: one commit record per table, appended together. The load
        number is one for all tables or one for each."""
        loads = batch_id if isinstance(batch_id, dict) else dict.fromkeys(paths, batch_id)
        seq = max((row.seq for row in self._commits()), default=0) + 1
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(seq, name, path, int(loads[name]), now) for name, path in paths.items()]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self._commit_dir)
        # One writer per warehouse: extend the known log instead of reading it again.
        self._log = self._commits() + [Row(**dict(zip(COMMIT_SCHEMA.names, row))) for row in rows]
        if self.database:
            self.show(list(paths))

    def show(self, tables: list[str] | None = None) -> None:
        """Point the tables of the catalog's database to the published versions."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/catalog'")
        for table in tables or sorted({row.table_name for row in self._commits()}):
            if table == WITHDRAWN:
                continue
            name, path = f"`{self.database}`.`{table}`", self.current_path(table)
            if self.spark.catalog.tableExists(name):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)
            else:
                columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.read(table).schema)
                self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")

    def current_path(self, table: str) -> str | None:
        latest = None
        for row in self._commits():
            if row.table_name == table:
                latest = row
        return latest.path if latest else None

    def path_before(self, table: str, batch_id: int) -> str | None:
        """The last version of ``table`` published with an earlier batch number."""
        earlier = [row for row in self._commits() if row.table_name == table and row.batch_id < batch_id]
        return earlier[-1].path if earlier else None

    def withdrawn_loads(self) -> list[int]:
        """Loads that were taken back and must not be applied again."""
        return sorted({row.batch_id for row in self._commits() if row.table_name == WITHDRAWN})

    def version_without(self, table: str, load: int) -> Row | None:
        """The commit record of the last version of ``table`` that contains neither ``load`` nor a
        load that was taken back after it."""
        taken = [row for row in self._commits() if row.table_name == WITHDRAWN]
        clean = [row for row in self._commits() if row.table_name == table and row.batch_id < load
                 and not any(t.seq > row.seq and t.batch_id <= row.batch_id for t in taken)]
        return clean[-1] if clean else None

    def merged_since(self, seq: int) -> bool:
        """Whether departments or jobs were merged after commit ``seq``."""
        return any(row.table_name == MERGED_IDS and row.seq > seq for row in self._commits())

    def published_batch(self, table: str = "hired_employees") -> int:
        """Last staged load contained in the published version of ``table`` (-1 if none)."""
        return next((row.batch_id for row in reversed(self._commits()) if row.table_name == table), -1)

    def resume_point(self) -> int:
        """The last load that all final tables contain; applying later ones again is harmless."""
        return min(self.published_batch(table) for table in SPECS)

    # -- tables -----------------------------------------------------------------------

    def read(self, table: str) -> DataFrame:
        path = self.current_path(table)
        if path is None:
            raise KeyError(f"table {table!r} has no published version in {self.root}")
        return self.read_path(table, path)

    def read_path(self, table: str, path: str) -> DataFrame:
        """A version of ``table``, published or not."""
        reader = self.spark.read.schema(SPECS[table].schema) if table in SPECS else self.spark.read
        return reader.parquet(path)

    def write_version(self, table: str, df: DataFrame) -> str:
        """Write a complete new version of ``table``; it stays unpublished until committed."""
        path = f"{self.root}/tables/{table}/{uuid.uuid4().hex}"
        (df.select(*SPECS[table].columns) if table in SPECS else df).write.parquet(path)
        return path

    def write_changes(self, table: str, changes: DataFrame) -> DataFrame:
        """Write what loads change in ``table``, one row per key, and return it as written."""
        path = f"{self.root}/changes/{table}/{uuid.uuid4().hex}"
        changes.select(*SPECS[table].columns).write.parquet(path)
        return self.read_path(table, path)

    def seed(self, tables: dict[str, str], batch_id: int = 0) -> None:
        """Publish existing Parquet folders or files as the first versions of tables."""
        self.commit(tables, batch_id)

    # -- error log ----------------------------------------------------------------------

    @property
    def error_log_path(self) -> str:
        return f"{self.root}/load_errors"

    def append_errors(self, errors: DataFrame, run_id: str | None = None) -> None:
        """Add error-log rows under ``run_id=<run>/batch_id=<load>/``.

        Without ``run_id`` every call is a new run, so loading a batch twice logs its
        rejects twice. A stable ``run_id`` (a stream's) replaces that run's rows of the
        same loads instead, so a replayed step logs every rejected row once."""
        run = run_id or uuid.uuid4().hex
        (errors.select(*[f.name for f in LOAD_ERRORS_SCHEMA.fields])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{self.error_log_path}/run_id={run}"))

    def errors(self) -> DataFrame:
        """All error-log rows: ``batch_id, TABLE_NAME, RECORD, INGESTION_DATETIME``."""
        columns = [f.name for f in LOAD_ERRORS_SCHEMA.fields]
        try:
            logged = self.spark.read.option("basePath", self.error_log_path).parquet(self.error_log_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], LOAD_ERRORS_SCHEMA)
        return logged.select(*[F.col(f.name).cast(f.dataType) for f in LOAD_ERRORS_SCHEMA.fields]).select(*columns)


def final_rows(warehouse: Warehouse) -> DataFrame:
    """The rows of all final tables in one, named by ``table_name``; ``name`` is the department,
    job title or employee name, and columns that a table lacks are NULL."""
    parts = []
    for spec in SPECS.values():
        source = {"id": "id", "name": spec.columns[1]} | {c: c for c in HIRES.columns[2:] if c in spec.columns}
        parts.append(warehouse.read(spec.name).select(F.lit(spec.backup_name).alias("table_name"), *[
            (F.col(source[c]) if c in source else F.lit(None)).cast(HIRES.dtype(c)).alias(c) for c in HIRES.columns]))
    return parts[0].union(parts[1]).union(parts[2])


def seeded_warehouse(spark: SparkSession, root: str, departments: str, jobs: str,
                     hires: str) -> Warehouse:
    """A warehouse whose first versions are the given Parquet paths (no copy is made)."""
    warehouse = Warehouse(spark, root)
    warehouse.seed({"departments": departments, "jobs": jobs, "hired_employees": hires})
    return warehouse
