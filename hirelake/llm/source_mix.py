"""Mixing the sources of a corpus to target weights.

A mix holds a share of all words of a corpus, dealt to the sources by weight. No source is
repeated more than a few times (epochs): one that would be is clamped there, and what it leaves
over is dealt anew by weight to the others until no source is above its limit. That is a water
level: a source's target is its weight times the level, or its limit if that is lower.

A source's documents are then taken whole as often as its target allows. What is left goes to
documents in the order of seeded random numbers, the last of them in part, so that each source's
words equal its target to the word. The place in that order is found from the sizes of ranges
of random numbers, so only one such range of a source is ever sorted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.operators.numbering import number_rows

WORD = r"[^\x20\x09-\x0D]+"

# Ranges of random numbers that a source's documents are counted in.
RANGES = 1 << 14


def cyclic_weights(*weights: float) -> Callable[[DataFrame], DataFrame]:
    """Gives sources these weights in turn, by name in code point order, the missing one last."""
    def weigh(sources: DataFrame) -> DataFrame:
        ranked = number_rows(sources, [F.col("source").asc_nulls_last()], "rank")
        turn = (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int")
        return ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn)).drop("rank")

    return weigh


def water_level(sources: DataFrame, total: float, epochs: float) -> float:
    """Words for each unit of weight at which all sources together take ``total`` words.

    Each round clamps the sources that the last level fills; only three sums reach the driver."""
    level = 0.0
    while True:
        full = F.col("source_size") * epochs <= F.col("weight") * level
        clamped, weight = sources.agg(F.sum(F.when(full, F.col("source_size") * epochs)),
                                      F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            return float("inf")
        raised = (total - (clamped or 0.0)) / weight
        if raised <= level:
            return level
        level = raised


def mix(docs: DataFrame, weigh: Callable[[DataFrame], DataFrame], store: Callable[[DataFrame], DataFrame],
        share: float = 1.5, epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """How many words of each document a mix takes, repeats counted, in column ``taken``.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored. ``weigh`` adds a
    positive ``weight`` to the table of sources (``source``, ``source_size``), and ``store`` keeps a
    DataFrame where all executors can read it. Every row of ``docs`` gives one row, repeated rows
    too; a missing source is a source of its own, and a text that is missing or without words has
    size 0, of which nothing is taken. An empty table gives an empty mix. The same rows and seed
    give the same mix."""
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = store(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        draw.alias("draw"), F.pmod(draw, F.lit(RANGES)).cast("int").alias("range")))
    ranges = store(sized.groupBy("source", "range").agg(F.sum("size").alias("words")))
    sources = store(weigh(ranges.groupBy("source").agg(F.sum("words").alias("source_size"))))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level = water_level(sources, total, epochs)

    limit = F.col("source_size") * F.lit(epochs)
    targets = sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    targets = targets.withColumn("whole", whole).withColumn(
        "rest", F.floor("target") - F.col("whole") * F.col("source_size"))

    documents = _join(sized, store(_join(targets, _cuts(ranges, targets), "left")), "inner")
    # The cut is one range of each source, so the window sorts few documents of even a huge one.
    order = Window.partitionBy("source").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(order), F.lit(0))
    in_cut = F.col("range").eqNullSafe(F.col("cut"))
    parts = [
        documents.where(~in_cut).withColumn("part", F.when(F.col("range") < F.col("cut"), F.col("size")).otherwise(0)),
        documents.where(in_cut).withColumn("part", F.greatest(F.lit(0), F.least("size", left))),
    ]
    return parts[0].unionByName(parts[1]).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") * F.col("size") + F.col("part")).cast("long").alias("taken"))


def _cuts(ranges: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source the range in which its ``rest`` ends, and the words in the ranges before."""
    up_to = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranges.withColumn("end", F.sum("words").over(up_to))
    found = _join(summed, targets.select("source", "rest"), "inner")
    before = F.col("end") - F.col("words")
    return found.where((before <= F.col("rest")) & (F.col("rest") < F.col("end"))).select(
        "source", F.col("range").alias("cut"), before.alias("before"))


def _join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """A join by source in which a missing source equals itself."""
    named = right.withColumnRenamed("source", "other_source")
    return left.join(named, left["source"].eqNullSafe(named["other_source"]), how).drop("other_source")
