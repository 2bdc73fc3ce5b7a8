"""Similarity digests of documents from their least probable byte windows.

In text, bytes repeat: the higher the entropy of a short window, the less probable it is.
From every stretch of a text the window of highest entropy is taken, the first among equals,
so equal passages give equal windows wherever they stand. The windows fill a chain of Bloom
filters in their order. Two fingerprints are compared by the bits their filters share beyond
what chance would give, as a share of the most they could.

Short texts have short windows and long texts long ones; texts in between have both, so near
copies of different length always have windows of one width. Each width has its own filters. A stretch grows with the text, and
the windows of longer stretches are among those of shorter ones. The empty text has the empty
fingerprint.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW, SHORT_WINDOW = 16, 4
# Bytes from which texts have long windows, and from which they have no short ones.
LONG_FROM, SHORT_BELOW = 64, 128
LEAST_STRETCH, MOST_STRETCH = 4, 64
FILTER_BITS, HASHES, FILTER_FEATURES = 2048, 5, 160
_MULTIPLIERS = np.random.default_rng(1).integers(1, 2 ** 63, WINDOW, np.uint64) | np.uint64(1)


def _repeat_gains(window: int) -> np.ndarray:
    """What a further equal byte adds to the sum of count * log2(count), as whole numbers."""
    counts = np.arange(window + 1, dtype=float)
    sums = counts * np.log2(np.maximum(counts, 1))
    return np.round(np.diff(sums) * 1000).astype(np.int64)


_GAINS = {window: _repeat_gains(window) for window in (WINDOW, SHORT_WINDOW)}


def features(raw: bytes, window: int) -> np.ndarray:
    """64-bit hashes of a text's selected windows of one width, each once, in order."""
    data = np.frombuffer(raw.ljust(window, b"\0"), np.uint8)
    earlier, later = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for distance in range(1, window):
        equal = data[distance:] == data[:-distance]
        earlier[distance:] += equal
        later[:-distance] += equal
    gains = _GAINS[window]
    repetition = np.cumsum(gains[earlier])[window - 1:]  # low where entropy is high
    repetition[1:] -= np.cumsum(gains[later])[:len(repetition) - 1]
    order = (repetition << 32) | np.arange(len(repetition))
    stretch = LEAST_STRETCH
    while stretch < MOST_STRETCH and stretch * 32 <= len(raw):
        stretch *= 2
    if len(order) <= stretch:
        order = order.min(keepdims=True)
    else:
        step = 1
        while step < stretch:
            order = np.minimum(order[:-step], order[step:])
            step *= 2
    starts = np.unique(order & 0xFFFFFFFF)
    windows = np.lib.stride_tricks.sliding_window_view(data, window)[starts].astype(np.uint64)
    hashed = (windows * _MULTIPLIERS[:window]).sum(axis=1, dtype=np.uint64)
    hashed ^= hashed >> np.uint64(29)
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    hashed ^= hashed >> np.uint64(32)
    _, first = np.unique(hashed, return_index=True)
    return hashed[np.sort(first)]


def fingerprint(text: str | None) -> np.ndarray:
    """The chained filters of a text, one to a row, as bits."""
    raw = (text or "").encode("utf-8", "replace")
    widths = [SHORT_WINDOW] * (0 < len(raw) < SHORT_BELOW) + [WINDOW] * (len(raw) >= LONG_FROM)
    return np.concatenate([np.zeros((0, FILTER_BITS), bool), *(_filters(features(raw, window)) for window in widths)])


def _filters(hashed: np.ndarray) -> np.ndarray:
    chain = np.zeros((-(-len(hashed) // FILTER_FEATURES), FILTER_BITS), bool)
    row = np.arange(len(hashed)) // FILTER_FEATURES
    for i in range(HASHES):
        chain[row, (hashed >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)] = True
    return chain


def to_text(chain: np.ndarray) -> str:
    return base64.b64encode(np.packbits(chain, axis=1).tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, FILTER_BITS // 8)
    return np.unpackbits(raw, axis=1).astype(bool)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 to 1: each filter of the shorter chain against its best match in the other.
    Two empty texts are alike, an empty and another text are not."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if (len(a), a.sum()) > (len(b), b.sum()):
        a, b = b, a
    set_a, set_b = a.sum(axis=1, dtype=float)[:, None], b.sum(axis=1, dtype=float)[None, :]
    common = a.astype(np.float32) @ b.astype(np.float32).T
    chance = set_a * set_b / FILTER_BITS
    most = np.minimum(set_a, set_b)
    shares = np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1)
    return float(np.average(shares.max(axis=1), weights=set_a[:, 0]))


def add_fingerprints(docs: DataFrame, text: str = "text", column: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` as text in ``column``."""
    rest = [c for c in docs.columns if c != column]
    schema = T.StructType([docs.schema[c] for c in rest] + [T.StructField(column, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [to_text(fingerprint(t)) for t in batch.column(rest.index(text)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], names=schema.names)

    return docs.select(*rest).mapInArrow(run, schema)


COMPARED = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("n_chars", T.LongType()),
    T.StructField("edited_sha256", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("edited_fingerprint", T.StringType()),
    T.StructField("near_edited", T.DoubleType()),
    T.StructField("near_next", T.DoubleType()),
])


def with_next(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` in partitions by ascending ``doc_id``, each followed by the first document of
    the next partition (``guest``); the last partition is followed by the very first.

    The texts are shuffled once. Only one number per partition reaches the driver."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2 ** 63))).alias("place"))
    shares = [i / parts for i in range(1, parts)]
    limits = sorted({int(x) for x in rows.approxQuantile("place", shares, 0.1 / parts)}) if shares else []
    bounds = F.array(*map(F.lit, limits)) if limits else F.array().cast("array<bigint>")
    rows = rows.withColumn("part", F.size(F.filter(bounds, lambda bound: bound <= F.col("place"))))
    firsts = sorted(rows.groupBy("part").agg(F.min("place")).collect())
    before = spark.createDataFrame(
        [(place, firsts[i - 1][0]) for i, (_, place) in enumerate(firsts)], "place BIGINT, guest_of INT")
    own = F.struct(F.col("part"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("guest_of").alias("part"), F.lit(True).alias("guest"))
    return (rows.join(F.broadcast(before), "place", "left")
            .withColumn("at", F.explode(F.when(F.col("guest_of").isNull(), F.array(own)).otherwise(F.array(own, guest))))
            .select("doc_id", "text", "at.guest", "at.part", "place")
            .repartitionById(len(limits) + 1, F.col("part"))
            .sortWithinPartitions("guest", "place", "text")
            .select("doc_id", "text", "guest"))


def compare_edited(spark: SparkSession, docs: DataFrame, share: int = 4) -> DataFrame:
    """Every document's fingerprint next to that of an edited copy and of the next document.

    The copy's last ``1/share`` of characters is replaced by the first as many of the next
    document by ``doc_id``. NULL texts count as empty, NULL ids come first; rows that repeat an
    id follow each other by text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the document that waits for the next one
        for batch in batches:
            done = []
            for key, text, guest in zip(*(c.to_pylist() for c in batch.columns)):
                own = fingerprint(text)
                if last:
                    done.append(_compared(*last, text, own, share))
                last = (key, text, own)
                if guest:
                    last = None
                    break
            yield pa.RecordBatch.from_pylist([dict(zip(COMPARED.names, row)) for row in done], _ARROW)
            if done and last is None:
                return

    return with_next(spark, docs).mapInArrow(run, COMPARED)


_ARROW = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compared(key: int | None, text: str, own: np.ndarray, following: str, next_print: np.ndarray, share: int) -> tuple:
    size = len(text) // share
    edited = text[:len(text) - size] + following[:size]
    other = fingerprint(edited)
    return (key, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), to_text(own), to_text(other),
            likeness(own, other), likeness(own, next_print))
