"""The audit sample depends on rows and seed alone."""

from __future__ import annotations

from hirelake.model import HIRES
from hirelake.plans.analytics import stratified_hire_sample


def test_sample_is_the_same_for_any_partitioning_and_keeps_its_share(spark):
    rows = [(i, f"n{i}", "2021-01-01", None if i % 100 == 0 else i % 2, 1) for i in range(20_000)]
    hires = spark.createDataFrame(rows, HIRES.schema)
    one, many = (sorted(map(tuple, stratified_hire_sample(hires.repartition(n)).collect()), key=repr) for n in (1, 7))
    assert one == many
    sizes = {d: sum(r[3] == d for r in one) for d in (None, 0, 1)}
    assert sizes[None] >= 1 and 95 <= sizes[0] <= 105 and 95 <= sizes[1] <= 105
