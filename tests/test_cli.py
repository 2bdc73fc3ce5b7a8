"""The standalone jobs through the command line."""

from __future__ import annotations

import os
import tempfile

import pytest

from hirelake import cli
from hirelake.warehouse import Warehouse


def test_sync_backup_restore_report(spark, data_root, capsys):
    source = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse, backups = os.path.join(root, "wh"), os.path.join(root, "bk")
    assert cli.main(["sync", "--source", source, "--warehouse", warehouse]) == 0
    assert "published through load 12" in capsys.readouterr().out
    assert cli.main(["backup", "--warehouse", warehouse, "--backups", backups]) == 0
    assert cli.main(["restore", "--table", "JoBs", "--warehouse", warehouse, "--backups", backups]) == 0
    assert "restored jobs" in capsys.readouterr().out
    out = os.path.join(root, "report")
    assert cli.main(["report", "--warehouse", warehouse, "--name", "hires_by_quarter", "--out", out,
                     "--skip-invalid-dates"]) == 0
    assert spark.read.parquet(out).count() > 0
    assert Warehouse(spark, warehouse).published_batch() == 12
    with pytest.raises(ValueError):
        cli.main(["restore", "--table", "DimDate", "--warehouse", warehouse, "--backups", backups])


def test_plain_files_calendar_refresh_views_and_recovery(spark, data_root, capsys):
    source = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse, backups, landing = (os.path.join(root, name) for name in ("wh", "bk", "landing"))
    assert cli.main(["sync", "--source", source, "--warehouse", warehouse]) == 0
    before = Warehouse(spark, warehouse).read("hired_employees").count()

    # A delivery made up for the test, as plain files.
    files = {"13/departments.csv": "990,Glass\n", "13/jobs.csv": "990,Blower\r\n",
             "14/hired_employees-000001.csv": "99000001,Ida,2024-02-03,990,990\nbad line\n", "14/notes.txt": "1,2\n"}
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(landing, name)), exist_ok=True)
        with open(os.path.join(landing, name), "w", newline="") as file:
            file.write(text)
    assert cli.main(["calendar", "--warehouse", warehouse, "--start", "2024-02-01", "--end", "2024-02-29"]) == 0
    assert cli.main(["views", "--warehouse", warehouse, "--database", "test_reports"]) == 0
    out = os.path.join(root, "report")
    assert cli.main(["refresh", "--landing", landing, "--warehouse", warehouse, "--out", out]) == 0
    assert "published through load 14" in capsys.readouterr().out
    assert Warehouse(spark, warehouse).read("hired_employees").count() == before + 1
    glass = spark.read.parquet(out).filter("department = 'Glass'").collect()
    assert [(r.job, r.Year, r.Q1) for r in glass] == [("Blower", 2024, 1)]

    # Another process moved the tables: registering the views again shows its state.
    assert cli.main(["views", "--warehouse", warehouse, "--database", "test_reports"]) == 0
    assert spark.sql("SELECT Q1 FROM test_reports.hires_by_quarter WHERE department = 'Glass'").collect() == [(1,)]

    assert cli.main(["backup", "--warehouse", warehouse, "--backups", backups]) == 0
    lost = os.path.join(root, "lost")
    assert cli.main(["recover", "--source", source, "--warehouse", lost, "--backups", backups]) == 0
    assert Warehouse(spark, lost).read("hired_employees").count() == before + 1


def test_corrections_and_masked_copy(spark, data_root, capsys):
    source = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warehouse, masked = os.path.join(root, "wh"), os.path.join(root, "masked")
    assert cli.main(["mask", "--source", source, "--out", masked]) == 0
    assert cli.main(["sync", "--source", masked, "--warehouse", warehouse]) == 0
    assert cli.main(["withdraw", "--source", masked, "--warehouse", warehouse, "--load", "3"]) == 0
    assert "withdrawn: 3" in capsys.readouterr().out
    assert cli.main(["merge", "--warehouse", warehouse]) == 0
    found = Warehouse(spark, warehouse)
    assert f"merged ids: {found.read('merged_ids').count()}" in capsys.readouterr().out
    assert found.published_batch() == 12 and found.withdrawn_loads() == [3]
