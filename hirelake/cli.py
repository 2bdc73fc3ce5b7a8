"""Command line for the standalone warehouse jobs.

    python -m hirelake.cli sync    --source DIR --warehouse ROOT
    python -m hirelake.cli load    --landing DIR --warehouse ROOT
    python -m hirelake.cli backup  --warehouse ROOT --backups ROOT
    python -m hirelake.cli restore --table NAME --warehouse ROOT --backups ROOT
    python -m hirelake.cli recover --source DIR --warehouse ROOT --backups ROOT
    python -m hirelake.cli calendar --warehouse ROOT --start DATE --end DATE
    python -m hirelake.cli report  --warehouse ROOT --name NAME --out PATH [--skip-invalid-dates]
    python -m hirelake.cli refresh --landing DIR --warehouse ROOT --out PATH [--start DATE --end DATE]
    python -m hirelake.cli views   --warehouse ROOT --database NAME

``sync`` seeds an empty warehouse with the source folder's final tables, then applies
its staged loads. ``recover`` rebuilds a lost hire table from its backup and the staged loads
made since. ``calendar`` fills the stored calendar that reports then use, ``refresh`` loads the
waiting files and writes the quarterly report, and ``views`` registers both reports in a database
of the session's catalog. Every job can be rerun after a failure: loads resume after the last
published load, and backups replace the previous one only once complete.
"""

from __future__ import annotations

import argparse
import sys

from hirelake import views
from hirelake.jobs import masking
from hirelake.jobs.reports import CALENDAR_END, CALENDAR_START, calendar
from hirelake.plans import backup, corrections, ingest, reports, sync
from hirelake.session import build_session, run_time
from hirelake.sources.tables import SourceTables, table_path
from hirelake.warehouse import MERGED_IDS, Warehouse

REPORTS = {
    "hires_by_quarter": lambda w, cal, invalid: reports.hires_by_quarter(
        w.read("hired_employees"), w.read("departments"), w.read("jobs"), cal, invalid),
    "departments_above_mean": lambda w, cal, invalid: reports.departments_above_mean(
        w.read("hired_employees"), w.read("departments"), cal),
}


def _warehouse(spark, args) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    source = getattr(args, "source", None)
    if warehouse.current_path("departments") is None and source:
        names = {"departments": "hr_departments", "jobs": "hr_jobs"}
        if args.command != "recover":
            names["hired_employees"] = "hired_employees"
        warehouse.seed({table: table_path(source, name) for table, name in names.items()})
    return warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hirelake")
    commands = parser.add_subparsers(dest="command", required=True)
    p = commands.add_parser("sync", help="apply the staged loads of a source folder")
    p.add_argument("--source", required=True)
    p.add_argument("--warehouse", required=True)
    p = commands.add_parser("load", help="load waiting landing files")
    p.add_argument("--landing", required=True)
    p.add_argument("--warehouse", required=True)
    p = commands.add_parser("backup", help="back up jobs, departments and hires to Avro")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--backups", required=True)
    p = commands.add_parser("restore", help="replace one table from its last backup")
    p.add_argument("--table", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--backups", required=True)
    p = commands.add_parser("recover", help="rebuild the hire table from its backup and the loads since")
    p.add_argument("--source", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--backups", required=True)
    p = commands.add_parser("withdraw", help="take back one staged load and keep all others")
    p.add_argument("--source", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--load", required=True, type=int)
    p = commands.add_parser("merge", help="merge departments and jobs of the same name")
    p.add_argument("--warehouse", required=True)
    p = commands.add_parser("mask", help="copy the source tables with ids and names of hires replaced "
                                         f"(by the secret in the setting {masking.SECRET_SETTING})")
    p.add_argument("--source", required=True)
    p.add_argument("--out", required=True)
    p = commands.add_parser("calendar", help="replace the stored calendar")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--start", required=True)
    p.add_argument("--end", required=True)
    p = commands.add_parser("refresh", help="load waiting landing files and write the quarterly report")
    p.add_argument("--landing", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--start", default=CALENDAR_START)
    p.add_argument("--end", default=CALENDAR_END)
    p = commands.add_parser("views", help="register the reports as SQL views that follow the tables")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--database", required=True)
    p = commands.add_parser("report", help="write a report as Parquet")
    p.add_argument("--warehouse", required=True)
    p.add_argument("--name", required=True, choices=sorted(REPORTS))
    p.add_argument("--out", required=True)
    p.add_argument("--skip-invalid-dates", action="store_true",
                   help="leave out hires whose datetime is not a valid date instead of failing")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "mask":
        masking.write_masked_copy(spark, args.source, args.out, masking.session_secret(spark))
        print(f"wrote the masked tables to {args.out}")
        return 0
    warehouse = _warehouse(spark, args)
    if args.command == "sync":
        t = SourceTables(spark, args.source)
        loads = sync.StagedLoads(t.staged_departments, t.staged_jobs, t.staged_hires)
        last = sync.sync_loads(warehouse, loads, run_time(), resume=True)
        print(f"published through load {last}")
    elif args.command == "load":
        last = ingest.load_landing(warehouse, args.landing, run_time())
        print(f"published through load {last}")
    elif args.command == "backup":
        backup.backup_tables(warehouse, backup.BackupStore(Warehouse(spark, args.backups)))
        print("backup published")
    elif args.command == "restore":
        report = backup.restore_table(args.table, backup.BackupStore(Warehouse(spark, args.backups)), warehouse)
        print(f"restored {report.table}: {report.unknown_departments} rows with unknown department, "
              f"{report.unknown_jobs} with unknown job")
    elif args.command == "report":
        invalid = "skip" if args.skip_invalid_dates else "fail"
        REPORTS[args.name](warehouse, views.stored_calendar(warehouse) or calendar(spark), invalid).write.parquet(args.out)
        print(f"wrote {args.name} to {args.out}")
    elif args.command == "recover":
        t = SourceTables(spark, args.source)
        loads = sync.StagedLoads(t.staged_departments, t.staged_jobs, t.staged_hires)
        backup.recover_hires(backup.BackupStore(Warehouse(spark, args.backups)), warehouse, loads, run_time())
        print(f"recovered through load {warehouse.published_batch()}")
    elif args.command == "withdraw":
        t = SourceTables(spark, args.source)
        loads = sync.StagedLoads(t.staged_departments, t.staged_jobs, t.staged_hires)
        corrections.withdraw_load(warehouse, loads, args.load)
        print(f"withdrawn: {', '.join(map(str, warehouse.withdrawn_loads()))}")
    elif args.command == "merge":
        corrections.merge_duplicate_dimensions(warehouse)
        print(f"merged ids: {warehouse.read(MERGED_IDS).count()}")
    elif args.command == "calendar":
        views.fill_calendar(warehouse, args.start, args.end)
        print(f"calendar from {args.start} to {args.end}")
    elif args.command == "refresh":
        report = ingest.load_and_report(warehouse, args.landing, run_time(), args.start, args.end)
        report.write.parquet(args.out)
        print(f"published through load {warehouse.published_batch()}, wrote hires_by_quarter to {args.out}")
    elif args.command == "views":
        warehouse.database = args.database
        views.register_views(warehouse)
        print(f"registered {', '.join(views.VIEWS)} in {args.database}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
