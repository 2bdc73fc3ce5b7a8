"""The mix of sources against a plain calculation of its targets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hirelake.llm import source_mix


def targets_of(sizes: dict, weights: dict, total: float, epochs: float) -> dict:
    """Deals the words by weight; whoever gets too much keeps the limit and leaves the deal."""
    done, open_sources = {}, set(sizes)
    while open_sources:
        left, weight = total - sum(done.values()), sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if left * weights[s] / weight > epochs * sizes[s]}
        if not over:
            return done | {s: left * weights[s] / weight for s in open_sources}
        done |= {s: epochs * sizes[s] for s in over}
        open_sources -= over
    return done


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_taken_words(spark, store, seed):
    pick = random.Random(seed)
    names = [None, "", "a", "B", "\U0001F600", "￮"][:pick.randint(2, 6)]
    rows = [(i, " ".join("w" * pick.choice([0, 1, 5, 300])), pick.choice(names), 1) for i in range(200)]
    rows += [rows[0], (None, "no id\there", "a", 1), (900, None, "a", 1), (901, " \n", "only empty", 1), (902, "x " * 9_000, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    weigh = source_mix.cyclic_weights(3, 1, 2)
    mixed = source_mix.mix(docs, weigh, store, seed=seed).collect()

    assert sorted(str((r.doc_id, r.source, r.size)) for r in mixed) == sorted(
        str((i, s, len((t or "").encode().split()))) for i, t, s, _ in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in mixed:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    want = targets_of(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2.0)
    for r in mixed:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for source, target in want.items():
        assert target - 1.001 < taken[source] < target + 0.001

    again = source_mix.mix(docs.repartition(5), weigh, store, seed=seed).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_corpus_without_words(spark, store):
    docs = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    weigh = source_mix.cyclic_weights(1)
    assert [(r.taken, r.target) for r in source_mix.mix(docs, weigh, store).collect()] == [(0, 0.0)] * 2
    assert source_mix.mix(docs.where(F.lit(False)), weigh, store).count() == 0
