"""Toxicity scores from two class-conditional Kneser-Ney models of how words are spelt.

One model is counted over toxic, one over ordinary labelled documents. Both predict each
character of a word from the five before it. Their counts are discounted, and what is taken
away goes to a model that both share: the counts of the two classes together, which in turn
back off to the number of contexts that a shorter sequence continues. So an expression that
is rare in a class scores as in the shared model and says little. Each document counts a
word once. The models are a table of all sequences seen and of their contexts, which give what
the classes leave to unseen ones. It is joined with the distinct sequences of all documents first.
Their values, kept in a table of fixed size, bound what each word can add; the few words that may
count are then scored exactly.

A document's evidence is the difference of the two log-likelihoods, normalised by length.
Only words that are clearly likelier in toxic documents add to it: insults are few among
many ordinary words. A logistic curve, fitted on labelled documents that the models have not
seen, turns the evidence into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.llm.byte_bpe import column_slices, slices
from hirelake.llm.shingle_join import hashed_words, id_filter, passes

ORDER, SHORT_ORDER = 6, 4
DISCOUNT = 0.8
# Observations that the shared model counts for in each context of a class.
SHARED_WEIGHT = 50.0
# Log-likelihood that a word must be likelier by in toxic documents to count.
LEAST_EVIDENCE = 1.0
# Log-likelihoods are summed as whole multiples of 1 / UNIT, so their order changes nothing.
UNIT = 1 << 20
# Evidence is given for this many words.
PER_WORDS = 100
# Distinct words that a task counts or remembers at a time.
WORDS_AT_ONCE = 300_000
# Distinct sequences that a task remembers.
GRAMS_AT_ONCE = 3_000_000
# Cells of the table that bounds the values of sequences, and the steps it rounds them up to.
BOUND_BITS, BOUND_STEP = 23, UNIT >> 9
# Bytes of texts whose words a task splits at a time.
TEXT_AT_ONCE = 250_000
# Characters of distinct words whose sequences a task looks up at a time.
CHARS_AT_ONCE = 1_000_000
# Cells of the histogram that the logistic curve is fitted to.
CURVE_BINS = 2000

_MULTIPLIERS = np.random.default_rng(2).integers(1, 2 ** 62, ORDER, np.int64) | 1

GRAMS = T.StructType([T.StructField(name, T.LongType()) for name in
                      ("gram", "context", "short", "short_context", "toxic", "ordinary")])


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> 31)
    values = values * np.int64(0x3F58476D1CE4E5B9)
    return values ^ (values >> 29)


def _windows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of every character with the five before it, and the number of its word.
    Words begin with zeros and end with a space."""
    start = "\0" * (ORDER - 1)
    joined = "".join(f"{start}{word.strip(_PUNCTUATION)} " for word in words)
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")
    windows = np.lib.stride_tricks.sliding_window_view(points, ORDER)
    ends = np.flatnonzero(points[ORDER - 1:] != 0)  # windows whose last character is real
    word = np.cumsum(points == ord(" ")) - (points == ord(" "))
    return windows[ends], word[ends + ORDER - 1]


_PUNCTUATION = ".,;:!?\"'()[]{}|*#%&$"


def _hashed(windows: np.ndarray) -> np.ndarray:
    total = np.full(len(windows), windows.shape[1], np.int64)
    for points, multiplier in zip(windows.T, _MULTIPLIERS[ORDER - windows.shape[1]:]):
        total += points.astype(np.int64) * multiplier
    return _mixed(total)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of character sequences in toxic and ordinary documents."""
    counts = Counter(), Counter()
    for batch in batches:
        texts = (text for some in column_slices(batch.column(0), TEXT_AT_ONCE) for text in some)
        for text, toxic in zip(texts, batch.column(1).to_pylist()):
            counts[toxic == 1].update(set(words_of(text)))
            if len(counts[0]) + len(counts[1]) > WORDS_AT_ONCE:
                yield _grams(*counts)
                counts = Counter(), Counter()
    if counts[0] or counts[1]:
        yield _grams(*counts)


def _grams(ordinary: Counter, toxic: Counter) -> pa.RecordBatch:
    words = list(ordinary.keys() | toxic.keys())
    windows, word = _windows(words)
    gram = _hashed(windows)
    _, first, which = np.unique(gram, return_index=True, return_inverse=True)
    columns = [gram[first], _hashed(windows[first, :-1]), _hashed(windows[first, -SHORT_ORDER:]),
               _hashed(windows[first, -SHORT_ORDER:-1])]
    for counted in (toxic, ordinary):
        each = np.fromiter((counted[w] for w in words), float, len(words))
        columns.append(np.bincount(which, each[word], len(first)).astype(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=GRAMS.names)


def _models(grams: DataFrame) -> DataFrame:
    """For every ``context`` the log-likelihoods under the toxic minus the ordinary model, in
    units: ``seen`` by sequence, and ``unseen`` for all others."""
    in_short = Window.partitionBy("short_context")
    short = grams.groupBy("short", "short_context").agg(F.count("*").alias("kinds"))
    short = short.select("short", (F.col("kinds") / F.sum("kinds").over(in_short)).alias("p_short"))
    names = ("toxic", "ordinary")
    contexts = grams.join(short, "short").groupBy("context").agg(
        F.collect_list(F.struct("gram", *names, "p_short")).alias("grams"),
        *(F.sum(name).alias(f"n_{name}") for name in names),
        *(F.count_if(F.col(name) > 0).alias(f"kinds_{name}") for name in names))

    def left(name: str) -> Column:
        """What a class leaves to the shared model, whose share is the same for both classes."""
        return (SHARED_WEIGHT + DISCOUNT * F.col(f"kinds_{name}")) / (F.col(f"n_{name}") + SHARED_WEIGHT)

    def units(likely) -> Column:
        return F.round(UNIT * F.log(likely("toxic") / likely("ordinary"))).cast("long")

    def entry(gram: Column) -> Column:
        shared = ((gram["toxic"] + gram["ordinary"] - DISCOUNT + DISCOUNT * F.size("grams") * gram["p_short"])
                  / (F.col("n_toxic") + F.col("n_ordinary")))
        return F.struct(gram["gram"], units(lambda name: left(name) * shared + F.greatest(
            gram[name] - DISCOUNT, F.lit(0.0)) / (F.col(f"n_{name}") + SHARED_WEIGHT)))

    return contexts.select("context", units(left).alias("unseen"), F.map_from_entries(F.transform("grams", entry)).alias("seen"))


def fit(labelled: DataFrame, checkpoint) -> DataFrame:
    """The models' table from ``text`` and ``toxic`` (1 or 0)."""
    return fit_counts(labelled.select("text", "toxic").mapInArrow(_count, GRAMS), checkpoint)


def fit_counts(counted: DataFrame, checkpoint) -> DataFrame:
    """The models' table from counts of sequences, which may have several rows each."""
    grams = (counted.groupBy(*GRAMS.names[:4])
             .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).persist(StorageLevel.DISK_ONLY))
    model = checkpoint(_models(grams))
    grams.unpersist()
    return model


def _ids(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word without the punctuation around it."""
    ended = "\n".join(word.strip(_PUNCTUATION) + "|" for word in words)
    return hashed_words(np.frombuffer(ended.encode("utf-8", "replace"), np.uint8))[1].view(np.int64)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
    """The words of a task's texts, some at a time and seldom repeated."""
    known: set[str] = set()
    for batch in batches:
        for some in column_slices(batch.column(0), TEXT_AT_ONCE):
            new = {word.strip(_PUNCTUATION) for text in some for word in set(words_of(text))} - known
            if len(known) > WORDS_AT_ONCE:
                known.clear()
            known |= new
            if new:
                yield list(new)


def _distinct_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sequences of a task's texts with their contexts."""
    known = np.zeros(0, np.int64)
    for words in _distinct_words(batches):
        windows, _ = _windows(words)
        grams, first = np.unique(_hashed(windows), return_index=True)
        if len(known):
            new = known[np.minimum(np.searchsorted(known, grams), len(known) - 1)] != grams
            grams, first = grams[new], first[new]
        known = np.sort(np.concatenate([known, grams]), kind="stable") if len(known) < GRAMS_AT_ONCE else grams
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(_hashed(windows[first, :-1]))], names=["gram", "context"])


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each sequence of some words with its context and the ids of the words that have it."""
    for words in slices((word for batch in batches for word in batch.column(0).to_pylist()), CHARS_AT_ONCE):
        windows, word = _windows(words)
        grams = _hashed(windows)
        order = np.argsort(grams, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], grams[order[1:]] != grams[order[:-1]]]))
        having = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)), pa.int32()), pa.array(_ids(words)[word[order]]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(grams[order[first]]), pa.array(_hashed(windows[order[first], :-1])), having], names=["gram", "context", "words"])


def _value() -> Column:
    """What a sequence adds to the evidence of a word."""
    return F.coalesce(F.try_element_at("seen", F.col("gram")), "unseen", F.lit(0))


def value_bounds(docs: DataFrame, model: DataFrame) -> np.ndarray:
    """For every cell the highest value of the sequences of ``docs`` in it, in steps."""
    cell = F.col("gram").bitwiseAND((1 << BOUND_BITS) - 1).cast("int").alias("cell")
    found = (docs.select("text").mapInArrow(_distinct_sequences, "gram BIGINT, context BIGINT").join(model, "context", "left")
             .select(cell, F.ceil(_value() / BOUND_STEP).cast("smallint").alias("value"))
             .groupBy("cell").agg(F.max("value").alias("value"))).toArrow()
    bounds = np.zeros(1 << BOUND_BITS, np.int16)
    bounds[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return bounds


def likely_words(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Each ``word`` of ``docs`` that may count: all that do, and few others."""
    bounds = docs.sparkSession.sparkContext.broadcast(value_bounds(docs, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _distinct_words(batches):
            windows, word = _windows(words)
            most = np.bincount(word, bounds.value[_hashed(windows) & ((1 << BOUND_BITS) - 1)], len(words))
            kept = np.flatnonzero(most * BOUND_STEP > LEAST_EVIDENCE * UNIT)
            yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in kept.tolist()], pa.string())], names=["word"])

    return docs.select("text").mapInArrow(run, "word STRING").distinct()


def word_evidence(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``id`` and ``evidence``, in units, of the words of ``docs`` that count."""
    sequences = likely_words(docs, model).mapInArrow(_sequences, "gram BIGINT, context BIGINT, words ARRAY<BIGINT>")
    evidence = F.sum("value") - int(LEAST_EVIDENCE * UNIT)
    return (sequences.join(model, "context", "left").select(F.explode("words").alias("id"), _value().alias("value"))
            .groupBy("id").agg(evidence.alias("evidence")).where("evidence > 0"))


def document_evidence(docs: DataFrame, model: DataFrame, checkpoint) -> DataFrame:
    """``doc_id`` and ``evidence`` of every row of ``docs``."""
    counting = checkpoint(word_evidence(docs, model))
    wanted = docs.sparkSession.sparkContext.broadcast(id_filter(counting))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int | None] = {}  # words that may count have an id
        for batch in batches:
            sizes, found = [], []
            for some in column_slices(batch.column(1), TEXT_AT_ONCE):
                documents = [words_of(text) for text in some]
                new = list(set().union(*documents) - known.keys())
                if len(known) > WORDS_AT_ONCE:
                    known.clear()
                    new = list(set().union(*documents))
                if new:
                    ids = _ids(new)
                    known.update(zip(new, (i if ok else None for i, ok in zip(ids.tolist(), passes(wanted.value, ids).tolist()))))
                sizes.extend(map(len, documents))
                found.extend([i for i in map(known.__getitem__, words) if i is not None] for words in documents)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "n_words", "ids"])

    # Rows may repeat, so they are numbered; stored, they keep their numbers.
    rows = checkpoint(docs.mapInArrow(run, "doc_id BIGINT, n_words BIGINT, ids ARRAY<BIGINT>")
                      .withColumn("row", F.monotonically_increasing_id()))
    sums = (rows.select("row", F.explode("ids").alias("id")).groupBy("row", "id").count().join(counting, "id")
            .groupBy("row").agg(F.sum(F.col("count") * F.col("evidence")).alias("sum")))
    share = F.coalesce("sum", F.lit(0)) / UNIT / F.greatest("n_words", F.lit(1))
    return rows.join(sums, "row", "left").select("doc_id", (PER_WORDS * share).alias("evidence"))


def _curve(histogram: list, width: float) -> tuple[float, float]:
    """Slope and height of the logistic curve through (bin, toxic, n) counts, by Newton's method
    with a weak pull of the slope towards 1."""
    x = np.array([row["bin"] * width for row in histogram], float)
    toxic = np.array([row["toxic"] for row in histogram], float)
    n = np.array([row["n"] for row in histogram], float)
    slope, height = 1.0, math.log((toxic.sum() + 1) / (n.sum() - toxic.sum() + 1)) if len(x) else 0.0
    for _ in range(50 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(slope * x + height, -30, 30)))
        w = n * p * (1 - p)
        pull = np.array([0.1 * (slope - 1), 0.01 * height])
        gradient = np.array([(x * (n * p - toxic)).sum(), (n * p - toxic).sum()]) + pull
        bend = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.01]])
        change = np.linalg.solve(bend, gradient)
        slope, height = slope - np.clip(change[0], -2, 2), height - np.clip(change[1], -2, 2)
        if abs(change).max() < 1e-6:
            break
    return float(slope), float(height)


def count_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of sequences in the documents that have a label; ``labels`` has each id once.

    Texts stay where they are read: filters of fixed size tell the label of an id. The ids for which
    they are wrong are found without the texts; only documents that may be among these are shuffled."""
    context = docs.sparkSession.sparkContext
    docs, is_toxic = docs.where("doc_id IS NOT NULL"), F.col("toxic") == 1
    known = context.broadcast([id_filter(labels.where(which).select(F.col("doc_id").cast("long").alias("id")))
                               for which in (~is_toxic, is_toxic)])

    def told(ids: np.ndarray) -> np.ndarray:
        """1 for ordinary, 2 for toxic, 0 for neither and 3 for both."""
        ordinary, toxic = (passes(bitmap, ids) for bitmap in known.value)
        return ordinary + 2 * toxic

    def wrong(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            yield batch.select(["doc_id"]).filter(pa.array(told(ids) != batch.column(1).to_numpy()))

    right = F.when(F.col("toxic").isNull(), 0).when(is_toxic, 2).otherwise(1).alias("told")
    unsure = context.broadcast(id_filter(docs.select("doc_id").join(labels, "doc_id", "left").select("doc_id", right)
                                         .mapInArrow(wrong, "doc_id BIGINT").select(F.col("doc_id").alias("id"))))

    def sure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            label = told(ids)
            kept = pa.array((label > 0) & ~passes(unsure.value, ids))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array((label == 2).astype(np.int32))], names=["text", "toxic"]).filter(kept)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(unsure.value, batch.column(0).to_numpy())))

    docs = docs.select("doc_id", "text")
    counted = docs.mapInArrow(lambda batches: _count(sure(batches)), GRAMS)
    if unsure.value.any():
        counted = counted.union(docs.mapInArrow(others, "doc_id BIGINT, text STRING").join(labels, "doc_id")
                                .select("text", "toxic").mapInArrow(_count, GRAMS))
    return counted


def score(spark: SparkSession, docs: DataFrame, labels: DataFrame, checkpoint, limit: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (probability of being toxic) and ``predicted``.

    ``labels`` has ``doc_id`` and ``toxic``. Documents whose CRC-32 of the id modulo 4 is 2 are
    held out of all learning; remainders 0 and 1 give the models, 3 the curve. Unlabelled rows
    and NULL labels teach nothing; without any labels every score is 0.5. Empty and NULL texts
    have no evidence and score the curve's height. ``checkpoint`` stores a DataFrame."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    labels = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit_counts(count_labelled(docs.where(fold < 2), labels.where(fold < 2)), checkpoint)
    found = checkpoint(document_evidence(docs, model, checkpoint))
    width = 0.02
    histogram = (found.join(labels.where(fold == 3), "doc_id")
                 .groupBy(F.greatest(F.least(F.round(F.col("evidence") / width), F.lit(CURVE_BINS)),
                                     F.lit(-CURVE_BINS)).alias("bin"))
                 .agg(F.sum(F.col("toxic").cast("long")).alias("toxic"), F.count("*").alias("n"))).collect()
    slope, height = _curve(histogram, width)
    probability = 1 / (1 + F.exp(-(F.col("evidence") * slope + height)))
    return (found.select("doc_id", (fold == 2).alias("held_out"), probability.alias("score"), "evidence")
            .withColumn("predicted", (F.col("score") >= limit).cast("int"))
            .select("doc_id", "held_out", "score", "predicted", "evidence"))
