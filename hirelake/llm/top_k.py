"""Exact search for the k highest inner products, by histograms of the scores.

Queries and candidates are packed into blocks, and every query block meets every candidate
block in some task, which scores the pair by one matrix product. Scores are never stored.
Both sides are shuffled to meet: the copies of the queries grow with the candidates, so they
must not be gathered on the driver to be broadcast.
A first pass counts each query's scores in wide bins; adding up the counts of all blocks
shows in which bin the k-th score lies. A second pass splits that bin again. The last pass
keeps what reaches the bin, at most k candidates of each block, and ranks it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCALE = 1024
BINS = 512
PASSES = 2
QUERY_ROWS, CANDIDATE_ROWS = 4096, 4096
# Candidates for which the queries are copied once more, and queries for which the candidates are.
GROUP_ROWS, PART_ROWS = 4 * CANDIDATE_ROWS, 8 * QUERY_ROWS
# Types of a block's numbers, the narrowest first, and what their size must stay below.
NUMBERS = {"<i2": 2 ** 15, "<i4": 2 ** 31, "<f8": math.inf}

BLOCK = T.StructType([
    T.StructField("dim", T.IntegerType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("matrix", T.BinaryType()),
])
QUERY_BLOCK = T.StructType([*BLOCK.fields, T.StructField("bounds", T.BinaryType())])


def whole_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector``: floor(1024 * x) of every component. Rows without an id, without
    a vector, or with a component that is NULL or not finite are left out."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite)
            .select(F.col(key).cast("long").alias("id"),
                    F.transform(vector, _floor).alias("vector")))


def _floor(x: Column) -> Column:
    """floor(1024 * x) as a double; from 2^52 on every double is whole already."""
    scaled = x.cast("double") * SCALE
    return F.when(F.abs(scaled) < 2.0 ** 52, F.floor(scaled).cast("double")).otherwise(scaled)


def _packed(matrix: np.ndarray) -> bytes:
    largest = np.abs(matrix).max(initial=0)
    return matrix.astype(next((kind for kind, end in NUMBERS.items() if largest < end), "<f8")).tobytes()


def _unpacked(matrix: bytes, rows: int, dim: int) -> np.ndarray:
    kind = next(kind for kind in NUMBERS if len(matrix) == rows * dim * np.dtype(kind).itemsize)
    return np.frombuffer(matrix, kind).reshape(rows, dim).astype(float)


def _blocks(rows: int, schema: T.StructType):
    """Packs (id, vector[, low, width]) rows of equal length into blocks of at most ``rows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            vectors = batch.column(1)
            lengths = np.diff(vectors.offsets.to_numpy())
            values = vectors.flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(lengths) - lengths
            bounds = [c.to_numpy(zero_copy_only=False) for c in batch.columns[2:]]
            for dim in np.unique(lengths):
                those = np.flatnonzero(lengths == dim)
                for i in range(0, len(those), rows):
                    part = those[i:i + rows]
                    matrix = values[starts[part][:, None] + np.arange(dim)]
                    cells = [int(dim), ids[part].astype("<i8").tobytes(), _packed(matrix)]
                    if bounds:
                        cells.append(np.stack([b[part] for b in bounds]).astype("<f8").tobytes())
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(schema.names, cells))],
                        pa.schema([("dim", pa.int32())] + [(n, pa.binary()) for n in schema.names[1:]]))

    return run


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products, exact: in doubles while they can't exceed 2^53, else in Python's
    integers, held to the range of 64 bits."""
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if largest < 2 ** 53:
        return (queries @ candidates.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    exact = whole(queries) @ whole(candidates).T
    return np.clip(exact, -(2 ** 63), 2 ** 63 - 1).astype(np.int64)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Ids and bounds of the queries, ids of the candidates, their scores and which pairs count."""
    for batch in batches:
        for row in batch.to_pylist():
            q, c = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["c_ids"], "<i8")
            bounds = np.frombuffer(row["bounds"], "<f8").reshape(2, -1)
            scores = _scores(_unpacked(row["matrix"], len(q), row["dim"]), _unpacked(row["c_matrix"], len(c), row["dim"]))
            yield q, bounds, c, scores, q[:, None] != c[None, :]


COUNTS = T.StructType([T.StructField("id", T.LongType()), T.StructField("bin", T.IntegerType()),
                       T.StructField("n", T.LongType())])
FOUND = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()),
                      T.StructField("score", T.LongType())])


def _count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for q, (low, width), _, scores, counted in _pairs(batches):
        found = []
        for i in range(len(q)):
            bins = np.floor((scores[i][counted[i]] - low[i]) / width[i])
            n = np.bincount(np.minimum(bins[bins >= 0], BINS).astype(np.int64))
            places = np.flatnonzero(n)
            found.append((places.astype(np.int32), n[places]))
        yield _rows(COUNTS, q, found)


def _select(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for q, (low, _), c, scores, counted in _pairs(batches):
            found = []
            for i in range(len(q)):
                near = np.flatnonzero(counted[i] & (scores[i] >= low[i]))
                near = near[np.lexsort((c[near], -scores[i][near]))[:k]]
                found.append((c[near], scores[i][near]))
            yield _rows(FOUND, q, found)

    return run


def _rows(schema: T.StructType, keys: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """A row for each value found, after its query's id."""
    repeated = np.repeat(keys, [len(values) for values, _ in found])
    return pa.RecordBatch.from_arrays(
        [pa.array(repeated), *(pa.array(np.concatenate(column)) for column in zip(*found))], names=schema.names)


def top_k(spark: SparkSession, queries: DataFrame, candidates: DataFrame, k: int = 10,
          key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` candidates of highest inner product for every query: ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``. Equal scores rank by the smaller id.

    Vectors are compared with vectors of their own length. A candidate with the query's id is
    the query itself. Query ids that repeat are searched once; candidates that repeat are
    ranked as often as they occur. Queries without a candidate have no rows."""
    asked = whole_vectors(queries, key, vector).groupBy("id").agg(F.min("vector").alias("vector"))
    stored = whole_vectors(candidates, key, vector)
    largest, n_stored = stored.agg(F.max(F.array_max(F.transform("vector", F.abs))), F.count("*")).first()
    largest = largest or 0.0
    n_queries = asked.count()
    query_blocks = max(1, math.ceil(n_queries / QUERY_ROWS))
    parts = max(1, math.ceil(n_queries / PART_ROWS))
    groups = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(n_stored / GROUP_ROWS)))

    # Every group of candidates meets every part of the queries under one join key.
    c = (stored.mapInArrow(_blocks(CANDIDATE_ROWS, BLOCK), BLOCK)
         .select("dim", F.col("ids").alias("c_ids"), F.col("matrix").alias("c_matrix"),
                 F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int").alias("group"),
                 F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")))

    reach = F.aggregate("vector", F.lit(0.0), lambda a, x: a + F.abs(x)) * largest + 1
    bounded = asked.select("id", "vector", (-reach).alias("low"), (2 * reach / BINS).alias("width"))

    def met(bounded: DataFrame) -> DataFrame:
        blocks = (bounded.repartition(query_blocks, "id").mapInArrow(_blocks(QUERY_ROWS, QUERY_BLOCK), QUERY_BLOCK)
                  .withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))
                  .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
        return c.join(blocks.hint("merge"), ["dim", "part", "group"])

    for _ in range(PASSES):
        counts = met(bounded).mapInArrow(_count_scores, COUNTS).groupBy("id", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("bin")))
        reached = (counts.withColumn("above", above).where(F.col("above") >= k)
                   .groupBy("id").agg(F.max("bin").alias("bin")))
        step = F.coalesce("bin", F.lit(0))
        bounded = (bounded.join(reached, "id", "left")
                   .select("id", "vector", (F.col("low") + step * F.col("width")).alias("low"),
                           (F.col("width") / BINS).alias("width")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met(bounded).mapInArrow(_select(k), FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
