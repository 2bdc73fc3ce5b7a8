"""Distributed row numbering against sorting in Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hirelake.operators.numbering import number_rows


def test_numbering_matches_a_sort(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), rng.choice(["a", "B", None, "c"]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, s string, u int").repartition(13)
    order = [F.col("k").asc(), F.col("s").asc_nulls_first(), F.col("u").asc()]
    got = [(r.u, r.IDX) for r in number_rows(df, order).collect()]
    ranked = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or "", r[2]))
    assert sorted(got) == sorted((r[2], i + 1) for i, r in enumerate(ranked))


def test_numbering_an_empty_table(spark):
    df = spark.createDataFrame([], "k int")
    assert number_rows(df, [F.col("k")]).count() == 0
