"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents meet by joining on a part of their shingles, called blocks here. All shingles have one
order: by how common they are, then by hash. Two similar sets have at least three quarters of
the larger one in common, so the first shingle that both have is among the first quarter of
either (the prefix principle). Some more shingles are joined than that, so similar documents share
as many more; documents that share fewer with all others together are out at once.

The order puts shingles that very many documents share last, so a common passage brings no
documents together. Equal sets are handled once, and so are blocks that the same sets share.
Within a group of documents that share a block, all are compared with one of them, in a few
rounds with another one each; only pairs that are then still unconnected are compared with
each other. Candidates are first compared by sketches of one parity bit a cell, as these are
small: more differing bits than similar sets can have differing shingles rule a pair out. The
others are verified on the whole sets.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.components import components

WORDS = 5
# Similar: 100 * intersection >= 75 * union. Then the symmetric difference is at most
# (a + b) / 7, and the larger set has at most 4/3 of the smaller one's shingles.
SHARE = 75
# One more shingle is joined for so many.
SHINGLES_PER_EXTRA_BLOCK = 16
# Rounds in which each set is compared with one other set of its blocks, before all pairs that are
# still open are. They end when few pairs a set are open. Otherwise there are so many at least, and
# more while a round links one in so many sets: a set that is linked to one of a large group need not
# be compared with all of it.
ROUNDS, SETS_PER_LINK, OPEN_PAIRS = 3, 1000, 16
# Cells in which tasks look for frequent shingles, and times the mean from which one is frequent.
COMMON_BITS, COMMON_TIMES = 18, 4
# Bits of the filter that tells which blocks or sets are needed.
FILTER_BITS = 26

_RANDOM = np.random.default_rng(3)
_BYTES = _RANDOM.integers(1, 2 ** 63, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z as a-z
_ORDER = _RANDOM.integers(1, 2 ** 63, WORDS, np.uint64) | np.uint64(1)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers with all their bits stirred, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64."""
    if len(_powers[0]) < size:
        size = 1 << size.bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2 ** 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers


def hashed_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of UTF-8 bytes start, and their 64-bit hashes. Words are runs of anything
    but ASCII white space, with A-Z lower-cased."""
    space = np.concatenate([[True], _SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up[:len(data)])])
    return starts, mixed((sums[ends] - sums[starts]) * down[starts])


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles. A text of fewer words is
    one shingle."""
    _, words = hashed_words(np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8))
    if not len(words):
        return np.zeros(0, np.uint64)
    if len(words) < WORDS:
        return mixed((words * _ORDER[:len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    count = len(words) - WORDS + 1
    return np.unique(mixed(sum(words[i:i + count] * _ORDER[i] for i in range(WORDS))))


def set_id(found: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    return int(mixed(found + np.uint64(len(found))).sum(dtype=np.uint64).astype(np.int64))


def sketch(found: np.ndarray) -> bytes:
    """The parity of the shingles in each cell, with two to four cells a shingle."""
    bits = max(3, len(found).bit_length() + 1)
    cell = (found >> np.uint64(64 - bits)).astype(np.int64)
    return np.packbits((np.bincount(cell, minlength=1 << bits) & 1).astype(np.uint8)).tobytes()


def differing_bits(left: bytes, right: bytes) -> int:
    """In how many cells two sketches differ, at most the sets' symmetric difference. The finer
    sketch is made as coarse as the other: a wider cell's parity is that of its parts."""
    left, right = (np.unpackbits(np.frombuffer(side, np.uint8)) for side in (left, right))
    size = min(len(left), len(right))
    left, right = (np.bitwise_xor.reduce(side.reshape(size, -1), axis=1) for side in (left, right))
    return int((left != right).sum())


def spare_blocks(size: int) -> int:
    """How many joined blocks a set shares at least with a similar one that has as many to spare."""
    return 1 + size // SHINGLES_PER_EXTRA_BLOCK


def least_shared(size: int) -> int:
    """How many of its joined blocks a set shares with every similar set: as many as the smallest
    of these, of three quarters of its size, has to spare."""
    return spare_blocks(-(-3 * size // 4))


def joined_blocks(found: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The blocks by which a set meets similar ones: of its shingles in the order by how common
    they are, as many as a similar set may lack and ``spare_blocks`` more."""
    order = np.argsort(common[found >> np.uint64(64 - COMMON_BITS)], kind="stable")
    return found[order[:len(found) - -(-3 * len(found) // 4) + spare_blocks(len(found))]]


def _each_set(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The sets of a task's documents, each once."""
    seen = set()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            found = shingles(text)
            if len(found) and (number := set_id(found)) not in seen:
                seen.add(number)
                yield number, found


def _chunks(rows: Iterator[tuple], size: int = 500_000) -> Iterator[list[tuple]]:
    """Rows in runs whose last columns hold about ``size`` numbers."""
    some, total = [], 0
    for row in rows:
        some.append(row)
        total += len(row[-1])
        if total >= size:
            yield some
            some, total = [], 0
    if some:
        yield some


def id_filter(numbers: DataFrame) -> np.ndarray:
    """A filter of fixed size: the bits of all ``id`` numbers in a bitmap."""
    words = (numbers.select(F.expr(f"shiftright(id & {(1 << FILTER_BITS) - 1}L, 6)").alias("word"),
                            F.expr("shiftleft(1L, CAST(id & 63 AS INT))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits"))).toArrow()
    bitmap = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bitmap[words.column(0).to_numpy()] = words.column(1).to_numpy()
    return bitmap


def passes(bitmap: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether numbers may be among those that the filter was made from."""
    cell = numbers & ((1 << FILTER_BITS) - 1)
    return (bitmap[cell >> 6] >> (cell & 63)) & 1 == 1


class Corpus:
    """The passes over the texts. None keeps a set; each computes them anew."""

    def __init__(self, spark: SparkSession, docs: DataFrame):
        self._spark = spark
        self._docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def documents(self) -> DataFrame:
        """``doc_id``, ``n_shingles`` and ``set_id`` (NULL for an empty set). Rows without
        ``n_shingles`` tell for each ``cell`` how often its shingles occur, ``n``, if a task found
        them frequent."""

        def run(batches):
            counts, seen = np.zeros(1 << COMMON_BITS, np.int64), set()
            for batch in batches:
                sets = [shingles(text) for text in batch.column(1).to_pylist()]
                numbers = [set_id(s) if len(s) else None for s in sets]
                new = {number: s for number, s in zip(numbers, sets) if number is not None and number not in seen}
                seen.update(new)
                for some in _chunks((s,) for s in new.values()):
                    cells = np.concatenate([s for s, in some]) >> np.uint64(64 - COMMON_BITS)
                    counts += np.bincount(cells.astype(np.int64), minlength=len(counts))
                none = pa.nulls(len(sets), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(numbers, pa.int64()), none, none],
                    names=names)
            often = np.flatnonzero(counts > COMMON_TIMES * (counts.mean() + 1))
            none = pa.nulls(len(often), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, none, pa.array(often), pa.array(counts[often])], names=names)

        names = ["doc_id", "n_shingles", "set_id", "cell", "n"]
        return self._docs.mapInArrow(run, ", ".join(f"{name} BIGINT" for name in names))

    def block_rows(self, common: np.ndarray) -> DataFrame:
        """``id`` of each joined block, ``set_id`` and ``least``, how many of its blocks the set
        shares with a similar one."""
        shared = self._spark.sparkContext.broadcast(common)

        def run(batches):
            rows = ((number, least_shared(len(found)), joined_blocks(found, shared.value).view(np.int64))
                    for number, found in _each_set(batches))
            for some in _chunks(rows):
                sizes = [len(keys) for *_, keys in some]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([keys for *_, keys in some])),
                     pa.array(np.repeat(np.array([number for number, *_ in some], np.int64), sizes)),
                     pa.array(np.repeat(np.array([least for _, least, _ in some], np.int32), sizes))],
                    names=["id", "set_id", "least"])

        return self._docs.select("text").mapInArrow(run, _BLOCK_ROWS)

    def sets(self, firsts: DataFrame) -> DataFrame:
        """``set_id``, ``size``, ``sketch`` and ``shingles`` (64-bit numbers) of the sets in
        ``firsts``, each from the document ``doc_id`` there. Few others or repeated ones come too."""
        shared = self._spark.sparkContext.broadcast(id_filter(
            firsts.select(F.col("set_id").bitwiseXOR(F.coalesce("doc_id", F.lit(0))).alias("id"))))

        def run(batches):
            for some in _chunks(_needed_sets(batches, shared.value)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n for n, _ in some], pa.int64()), pa.array([len(s) for _, s in some], pa.int64()),
                     pa.array([sketch(s) for _, s in some], pa.binary()),
                     pa.array([s.tobytes() for _, s in some], pa.binary())],
                    names=["set_id", "size", "sketch", "shingles"])

        return self._docs.mapInArrow(run, "set_id BIGINT, size BIGINT, sketch BINARY, shingles BINARY")


_BLOCK_ROWS = "id BIGINT, set_id BIGINT, least INT"


def _needed_sets(batches: Iterator[pa.RecordBatch], needed: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The sets of the documents that pass ``needed``."""
    seen = set()
    for batch in batches:
        for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
            found = shingles(text)
            if len(found) and (number := set_id(found)) not in seen and passes(needed, np.array([number ^ (doc_id or 0)]))[0]:
                seen.add(number)
                yield number, found


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in the order of ``id`` and ``set_id``, those whose id several sets have, each once."""
    last, last_met = None, False  # whether the last row is alone shows with the next batch
    for batch in batches:
        if last is not None:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        ids, sets = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (sets[1:] != sets[:-1])])[:len(ids)])
        if not len(new):
            continue
        same = ids[new[1:]] == ids[new[:-1]]
        met = np.concatenate([[last_met], same]) | np.concatenate([same, [False]])
        yield batch.take(pa.array(new[:-1][met[:-1]]))
        last, last_met = batch.slice(new[-1], 1), met[-1]
    if last_met:
        yield last


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of sets that are similar."""
    for batch in batches:
        kept = []
        for left, right in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            if len(left) > len(right):
                left, right = right, left
            place = np.minimum(np.searchsorted(right, left), len(right) - 1)
            both = int((right[place] == left).sum())
            kept.append(100 * both >= SHARE * (len(left) + len(right) - both))
        yield pa.RecordBatch.from_arrays(list(batch.columns[:2]), names=["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sketches differ in no more bits than similar sets differ in shingles."""
    for batch in batches:
        kept = [differing_bits(left, right) <= most for left, right, most in
                zip(*(column.to_pylist() for column in batch.columns[2:]))]
        yield pa.RecordBatch.from_arrays(list(batch.columns[:2]), names=["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _verified(pairs: DataFrame, sets: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The pairs of similar sets. Only sets in pairs with close sketches are shuffled whole."""
    small = sets.select("set_id", "size", "sketch")
    left, right = small.toDF("a", "left_size", "left"), small.toDF("b", "right_size", "right")
    close = checkpoint(
        pairs.join(left, "a").join(right, "b")
        .where("4 * least(left_size, right_size) >= 3 * greatest(left_size, right_size)")
        .select("a", "b", "left", "right", F.expr("(left_size + right_size) DIV 7").alias("most"))
        .mapInArrow(_close, "a BIGINT, b BIGINT"))
    shared = pairs.sparkSession.sparkContext.broadcast(id_filter(close.selectExpr("explode(array(a, b)) AS id")))

    def needed(batches):
        for batch in batches:
            yield batch.filter(pa.array(passes(shared.value, batch.column(0).to_numpy())))

    whole = sets.select("set_id", "shingles").mapInArrow(needed, "set_id BIGINT, shingles BINARY")
    return (close.join(whole.toDF("a", "left"), "a").join(whole.toDF("b", "right"), "b")
            .select("a", "b", "left", "right").mapInArrow(_similar, "a BIGINT, b BIGINT"))


def _distinct_blocks(members: DataFrame) -> DataFrame:
    """``members`` with one block for all that the same sets share, and their number as
    ``weight``. Blocks of a single set go."""
    same = (members.groupBy("id").agg(F.bit_xor(F.xxhash64("set_id")).alias("sets"), F.count("*").alias("n"))
            .where("n > 1").groupBy("sets", "n").agg(F.min("id").alias("id"), F.count("*").alias("weight")))
    return members.join(same.select("id", "weight"), "id").select("id", "set_id", "least", "weight")


def _placed(members: DataFrame, found: DataFrame) -> DataFrame:
    """``members`` with the component of each set, as far as their blocks have several. Sets with
    too few such blocks for a similar set in another component go."""
    placed = (members.join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
              .select("id", "set_id", "least", "weight", F.coalesce("component", "set_id").alias("component")))
    placed = placed.join(_open_blocks(placed).select("id"), "id")
    likely = placed.groupBy("set_id", "least").agg(F.sum("weight").alias("n")).where("n >= least").select("set_id")
    return placed.join(likely, "set_id")


def _open_blocks(placed: DataFrame, *more) -> DataFrame:
    """The blocks whose sets belong to different components."""
    ends = F.min("component").alias("x"), F.max("component").alias("y")
    return placed.groupBy("id").agg(*ends, *more).where("x <> y").drop("x", "y")


def near_duplicates(spark: SparkSession, docs: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that a document
    is linked with over any path.

    ``docs`` has ``doc_id`` and ``text``. Documents without words are linked with nothing.
    Repeated rows and ids are kept. ``checkpoint`` stores a DataFrame."""
    corpus = Corpus(spark, docs)
    stored = checkpoint(corpus.documents())
    documents = stored.where("n_shingles IS NOT NULL").select("doc_id", "n_shingles", "set_id")
    cells = stored.where("cell IS NOT NULL").groupBy("cell").agg(F.sum("n")).toArrow()
    common = np.zeros(1 << COMMON_BITS, np.int64)
    common[cells.column(0).to_numpy()] = cells.column(1).to_numpy()

    members = checkpoint(corpus.block_rows(common).repartition("id").sortWithinPartitions("id", "set_id")
                         .mapInArrow(_met, _BLOCK_ROWS))
    likely = members.groupBy("set_id", "least").agg(F.count("*").alias("n")).where("n >= least").select("set_id")
    members = checkpoint(_distinct_blocks(checkpoint(members.join(likely, "set_id"))))
    firsts = documents.join(members.select("set_id").distinct(), "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    sets = checkpoint(corpus.sets(firsts))
    n_sets = sets.count()

    placed, compared, links = members.withColumn("component", F.col("set_id")), None, None
    for number in itertools.count():
        hubs = _open_blocks(placed, F.min_by(F.struct("set_id", "component"), F.xxhash64("set_id", F.lit(number))).alias("hub"))
        pairs = (placed.join(hubs, "id").where("component <> hub.component").groupBy("set_id", "hub.set_id").agg(F.sum("weight"))
                 .toDF("b", "a", "n").groupBy("b").agg(F.max_by("a", F.struct("n", "a")).alias("a")).select("a", "b"))
        pairs = checkpoint(pairs)
        verified = checkpoint(_verified(pairs, sets, checkpoint))
        compared, links = (pairs, verified) if links is None else (compared.union(pairs), links.union(verified))
        placed = checkpoint(_placed(placed.drop("component"), components(links, checkpoint)))
        left = placed.groupBy("id").count().agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0] or 0
        if left <= OPEN_PAIRS * n_sets or number + 1 >= ROUNDS and verified.count() <= n_sets // SETS_PER_LINK:
            break

    # What these comparisons leave open: pairs that share enough blocks but no component.
    others = placed.select("id", F.col("set_id").alias("b"), F.col("component").alias("other"))
    done = compared.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = (placed.withColumnRenamed("set_id", "a").join(others, "id").where("component <> other AND a < b")
            .groupBy("a", "b", "least").agg(F.sum("weight").alias("n")).where("n >= least")
            .select("a", "b").join(done, ["a", "b"], "left_anti"))
    found = components(links.union(_verified(checkpoint(rest), sets, checkpoint)), checkpoint)

    classes = documents.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("class"))
    smallest = classes.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return classes.join(smallest, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
