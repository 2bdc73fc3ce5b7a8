"""Analytics and column profiles against their reference SQL."""

from __future__ import annotations

import pytest

from hirelake.jobs import analytics, profiling
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (analytics.quarter_over_quarter, analytics.QUARTER_OVER_QUARTER_SQL),
    (analytics.year_over_year_growth, analytics.YEAR_OVER_YEAR_GROWTH_SQL),
    (analytics.cumulative_hires, analytics.CUMULATIVE_HIRES_SQL),
    (analytics.headcount_at_year_end, analytics.HEADCOUNT_AT_YEAR_END_SQL),
    (analytics.hire_volume_forecast, analytics.HIRE_VOLUME_FORECAST_SQL),
    (analytics.daily_hire_anomalies, analytics.DAILY_HIRE_ANOMALIES_SQL),
    (profiling.column_quality_profile, profiling.COLUMN_QUALITY_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, source_dir, job, sql):
    assert_same_rows(job(spark, source_dir), duckdb_rows(source_dir, sql))
