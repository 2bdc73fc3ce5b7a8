"""Staging, sync and profile queries against their reference SQL."""

from __future__ import annotations

import pytest

from hirelake.jobs import  sync
from tests.helpers import assert_same_rows, duckdb_rows


def test_error_log_matches_sql(spark, source_dir):
    logged = sync.sync_error_log(spark, source_dir).drop("INGESTION_DATETIME")
    assert_same_rows(logged, duckdb_rows(source_dir, sync.SYNC_ERROR_LOG_SQL))
