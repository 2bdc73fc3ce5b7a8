"""Hire-date parsing: strict parsing of the first ten characters equals the documented
rule (a leading yyyy-MM-dd that names a real day). Inputs are made-up date-like texts."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from hirelake.functions.dates import DATE_PREFIX_PATTERN, hire_date, hire_date_valid

ALPHABET = "0123456789-+ T:Z.٣１a"


def rule(text):
    if text is None or not re.match(DATE_PREFIX_PATTERN, text):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def mutated_texts(n: int, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        chars = list(f"{rng.randint(1, 12000):04d}-{rng.randint(0, 13):02d}-{rng.randint(0, 32):02d}"
                     + rng.choice(["", "T10:00:00Z", " 1", "x", "-05:00"]))
        for _ in range(rng.randint(0, 3)):
            chars[rng.randrange(len(chars))] = rng.choice(ALPHABET)
        if rng.random() < 0.1:
            chars.insert(rng.randrange(len(chars) + 1), rng.choice(ALPHABET))
        text = "".join(chars)
        if not text.startswith("0000"):
            texts.append(text)
    return texts + ["2021-02-30T00:00:00Z", "2020-02-29", "2021-12-31T23:30:00-05:00", "", "   ", "2021-3-05"]


def test_parse_equals_rule(spark):
    texts = mutated_texts(20000)
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = {r.t: (r.d, r.v) for r in df.select("t", hire_date(F.col("t")).alias("d"),
                                                  hire_date_valid(F.col("t")).alias("v")).collect()}
    for text in texts:
        expected = rule(text)
        assert got[text] == (expected, expected is not None), text
    assert got[None] == (None, None)
