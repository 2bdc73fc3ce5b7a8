"""Removal of lines that repeat, exactly or nearly, across documents.

A line is the set of its words. Two lines match when their sets have a Jaccard similarity of
at least 0.75, and a line goes if it matches an earlier one (by ``doc_id``, then line). The
join is exact. Words are ordered by rarity, so lines that match share one of their first
``n / 4 + 1`` words (prefix filter), by which they are shuffled once. The words' places and the
lines' lengths rule out most of the pairs that meet there (positional and length filters). So
does a sketch of 128 bits, each the parity of the words that fall on it: lines that match
differ in few words and hence in few bits. The other pairs are verified on all words.

A line needs one earlier match only. So among the lines that share a word, each looks at the
earlier ones from the first on, until it finds one whose sketch is clearly close. Only lines
that match none of those they found and had more to look at are then joined with all lines of
their words. Thousands of variants of a line thus never form all pairs, and no task holds a
whole group.

Lines without words are kept, and documents without an id keep all their lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.byte_bpe import column_slices
from hirelake.llm.shingle_join import hashed_words, id_filter, mixed, passes

# Cells in which word counts are kept; words that share one are ordered as equally rare.
CELL_BITS = 19
# Lines of a word that later ones look at before they are left to the second join.
REACH = 4096
# Rows that a task compares at a time.
ROWS_AT_ONCE = 200_000
# Bytes of texts whose words a task hashes at a time.
BYTES_AT_ONCE = 250_000
# Words in which lines differ at most, in all likelihood, by the number of bits in which their
# sketches differ: words that fall on one bit cancel out.
LIKELY_DIFFERENCE = np.append(-80 * np.log1p(-np.arange(64) / 64) + (np.arange(64) > 0), np.full(65, np.inf))
# Larger sets and places are capped at this in the filters, which then let more pairs pass.
MOST = 0xFFFF

# ``word`` holds a word's hash, the size of the line's set and the word's place in it.
PREFIXES = "word BIGINT, low BIGINT, high BIGINT, doc_id BIGINT, line_no INT"
PAIRS = "doc_id BIGINT, line_no INT, other_doc BIGINT, other_line INT, kind INT"
CANDIDATE, MORE, COPY = range(3)


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every lower-case word and the number of its line, over all texts."""
    data = np.frombuffer("\n".join(texts).lower().encode("utf-8", "replace"), np.uint8)
    starts, words = hashed_words(data)
    return words, np.searchsorted(np.flatnonzero(data == ord("\n")), starts)


def word_commonness(docs: DataFrame) -> np.ndarray:
    """For every cell how common its words are, on a logarithmic scale. All words count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for texts in column_slices(batch.column(0), BYTES_AT_ONCE):
                counts += np.bincount(_cell(_words(texts)[0] >> np.uint64(32)), minlength=len(counts))
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(counts[cells])], names=["cell", "n"])

    found = docs.select("text").mapInArrow(run, "cell INT, n BIGINT").groupBy("cell").agg(F.sum("n").alias("n")).select(
        "cell", F.least(F.round(2 * F.log2("n")), F.lit(63)).cast("tinyint")).toArrow()
    table = np.zeros(1 << CELL_BITS, np.uint8)
    table[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return table


def _cell(tokens: np.ndarray) -> np.ndarray:
    return (tokens & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64)


class Sets:
    """The word sets of all lines of some texts that have words, laid end to end. Words are
    32-bit hashes; ``whole`` has each line's union of the bits of its words' 64-bit hashes."""

    def __init__(self, texts: list[str], keys: np.ndarray, common: np.ndarray):
        hashes, line = _words(texts)
        tokens = hashes >> np.uint64(32)
        sizes = np.fromiter((text.count("\n") + 1 for text in texts), np.int64, len(texts))
        first_line = np.cumsum(sizes) - sizes
        lines, first, place = np.unique(line, return_index=True, return_inverse=True)
        self.whole = np.bitwise_or.reduceat(hashes, first) if len(first) else hashes
        # Line, commonness and hash in one number, so one sort orders the words of all lines.
        order = np.sort((place.astype(np.uint64) << np.uint64(38)) | (common[_cell(tokens)].astype(np.uint64) << np.uint64(32)) | tokens)
        order = order[np.diff(order, prepend=~order[:1]) != 0]
        n = np.bincount((order >> np.uint64(38)).astype(np.int64), minlength=len(lines))
        self.tokens, self.n, self.starts = order & np.uint64(0xFFFFFFFF), n, np.cumsum(n) - n
        doc = np.searchsorted(first_line, lines, "right") - 1
        self.doc, self.line = keys[doc], (lines - first_line[doc]).astype(np.int32)

    def prefixes(self, equal_once: bool = True) -> pa.RecordBatch:
        """A row for each of a line's rarest words. With ``equal_once``, of equal sets only the
        earliest has them; the others have one row without a size."""
        if not len(self.n):
            return pa.RecordBatch.from_arrays([pa.array([], t) for t in _PREFIX_TYPES], names=_PREFIX_NAMES)
        stirred = mixed(self.tokens + np.uint64(1))
        bit, upper = np.uint64(1) << (stirred & np.uint64(63)), (stirred & np.uint64(64)) != 0
        low = np.bitwise_xor.reduceat(np.where(upper, 0, bit), self.starts)
        high = np.bitwise_xor.reduceat(np.where(upper, bit, 0), self.starts)
        # One or two words match equal sets only, whose sketches have to be equal: 32 bits a word are
        # too few to tell so many short lines apart.
        low = np.where(self.n <= 2, self.whole, low)
        ids = np.add.reduceat(stirred, self.starts) + mixed(self.whole)
        order = np.lexsort((self.line, self.doc, ids))
        same = np.concatenate([[False], equal_once & (ids[order[1:]] == ids[order[:-1]])])
        kept, copies, their = order[~same], order[same], order[~same][np.cumsum(~same)[same] - 1]
        # A row that repeats a document has its lines at the same places: they are no copies.
        copies = copies[(self.doc[copies] != self.doc[their]) | (self.line[copies] != self.line[their])]
        sizes = self.n[kept] // 4 + 1
        row = np.repeat(kept, sizes)
        at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        n = self.n[row]
        shape = (np.minimum(n, MOST) << 16) | np.where(n > MOST, 0, at)
        word = (self.tokens[self.starts[row] + at] << np.uint64(32)) | shape.astype(np.uint64)
        # Copies are compared with nothing, so they go anywhere but to one task.
        word = np.concatenate([word, mixed(self.doc[copies].view(np.uint64)) >> np.uint64(32) << np.uint64(32)])
        row = np.concatenate([row, copies])
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (word.view(np.int64), low.view(np.int64)[row], high.view(np.int64)[row], self.doc[row], self.line[row])],
            names=_PREFIX_NAMES)

    def wanted(self, bitmap: np.ndarray) -> pa.RecordBatch:
        """The words of the lines that pass a filter of places."""
        rows = np.flatnonzero(passes(bitmap, self.doc ^ (self.line.astype(np.int64) << 17)))
        tokens = self.tokens.astype("<u4")
        return pa.RecordBatch.from_arrays(
            [pa.array(self.doc[rows]), pa.array(self.line[rows]),
             pa.array([tokens[a:a + n].tobytes() for a, n in zip(self.starts[rows].tolist(), self.n[rows].tolist())], pa.binary())],
            names=["doc_id", "line_no", "tokens"])


_PREFIX_NAMES = ["word", "low", "high", "doc_id", "line_no"]
_PREFIX_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]


def _from_sets(docs: DataFrame, common, make: Callable[[Sets], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``make`` returns for the sets of all lines, some texts at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, done = batch.column(0).to_numpy(), 0
            for texts in column_slices(batch.column(1), BYTES_AT_ONCE):
                yield make(Sets(texts, keys[done:done + len(texts)], common.value))
                done += len(texts)

    return docs.mapInArrow(run, schema)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of several batches at a time."""
    some, size = [], 0
    for batch in batches:
        some.append(batch)
        size += batch.num_rows
        if size >= ROWS_AT_ONCE:
            yield [column.to_numpy() for column in pa.Table.from_batches(some).columns]
            some, size = [], 0
    if size:
        yield [column.to_numpy() for column in pa.Table.from_batches(some).columns]


def _compare(rows: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether lines whose first common word this is can match, by length, place and sketch, and
    whether their sketches are clearly close."""
    word, low, high, doc, line = rows
    mine, other = word[i], word[j]
    both = ((mine >> 16) & MOST) + ((other >> 16) & MOST)
    left = np.minimum(((mine >> 16) & MOST) - (mine & MOST), ((other >> 16) & MOST) - (other & MOST))
    some = np.flatnonzero(7 * left >= 3 * both)
    i, j, both = i[some], j[some], both[some]
    bits = np.bitwise_count(low[i] ^ low[j]).astype(np.int64) + np.bitwise_count(high[i] ^ high[j])
    apart = (doc[i] != doc[j]) | (line[i] != line[j])
    fits, close = np.zeros(len(mine), bool), np.zeros(len(mine), bool)
    fits[some] = apart & ((7 * bits <= both) | (both >= MOST))
    close[some] = apart & (7 * LIKELY_DIFFERENCE[bits] <= both)
    return fits, close


def _found(kind: int, doc: np.ndarray, line: np.ndarray, *other: np.ndarray) -> pa.RecordBatch:
    """Rows of ``PAIRS``; without the other line's document and number these are NULL."""
    other = [pa.array(column) for column in other] or [pa.nulls(len(doc), pa.int64()), pa.nulls(len(doc), pa.int32())]
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(line), *other, pa.array(np.full(len(doc), kind, np.int32))],
                                      names=["doc_id", "line_no", "other_doc", "other_line", "kind"])


def _found_pairs(doc: np.ndarray, line: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    later, earlier = (np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*pairs)) if pairs else np.zeros((2, 0), np.int64)
    return _found(CANDIDATE, doc[later], line[later], doc[earlier], line[earlier])


def _candidates(prefixes: DataFrame, reach: int) -> DataFrame:
    """Lines with an earlier line that may match (``CANDIDATE``), lines that did not look at all
    earlier ones (``MORE``) and lines whose set occurs earlier (``COPY``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for rows in _runs(batches):
            rows[1], rows[2] = rows[1].view(np.uint64), rows[2].view(np.uint64)
            copies = (rows[0] & 0xFFFFFFFF) == 0
            copy_doc, copy_line = rows[3][copies], rows[4][copies]
            rows = [column[~copies] for column in rows]
            new = 0
            if before is not None:
                new = len(before[0])
                rows = [np.concatenate(both) for both in zip(before, rows)]
            yield _found(COPY, copy_doc, copy_line)
            token = rows[0] >> 32
            doc, line = rows[3], rows[4]
            first = np.searchsorted(token, token)
            active = np.arange(new, len(token))
            pairs, held, more = [], 0, []
            for step in range(reach):
                active = active[first[active] + step < active]
                if not len(active):
                    break
                fits, close = _compare(rows, active, first[active] + step)
                pairs.append((active[fits], first[active[fits]] + step))
                held += len(pairs[-1][0])
                if held >= ROWS_AT_ONCE:
                    yield _found_pairs(doc, line, pairs)
                    pairs, held = [], 0
                more.append(active[close])
                active = active[~close]
            yield _found_pairs(doc, line, pairs)
            more = np.concatenate([*more, active])
            yield _found(MORE, doc[more], line[more])
            if len(token):  # the last word may go on; its first lines are looked at again
                before = [column[first[-1]:first[-1] + reach] for column in rows]

    token = F.shiftright("word", 32)
    return (prefixes.repartition(token).sortWithinPartitions(token, "doc_id", "line_no")
            .mapInArrow(run, PAIRS).distinct())


def _equal_enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose words match."""
    for batch in batches:
        kept = []
        for left, right in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            if left != right:
                left, right = memoryview(left).cast("I"), memoryview(right).cast("I")
                kept.append(7 * len(set(left).intersection(right)) >= 3 * (len(left) + len(right)))
            else:
                kept.append(True)
        yield pa.RecordBatch.from_arrays(list(batch.columns[:2]), names=["doc_id", "line_no"]).filter(pa.array(kept, pa.bool_()))


def _matched(docs: DataFrame, common, pairs: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``doc_id`` and ``line_no`` of the lines that match their partner by all words."""
    spark = docs.sparkSession
    places = pairs.select("doc_id", "line_no").union(pairs.select("other_doc", "other_line"))
    wanted = spark.sparkContext.broadcast(id_filter(places.select(
        F.col("doc_id").bitwiseXOR(F.shiftleft(F.col("line_no").cast("long"), 17)).alias("id"))))
    tokens = store(_from_sets(docs, common, lambda sets: sets.wanted(wanted.value), "doc_id BIGINT, line_no INT, tokens BINARY"))
    other = tokens.toDF("other_doc", "other_line", "other_tokens")
    return (pairs.join(tokens, ["doc_id", "line_no"]).join(other, ["other_doc", "other_line"])
            .select("doc_id", "line_no", "tokens", "other_tokens")
            .mapInArrow(_equal_enough, "doc_id BIGINT, line_no INT").distinct())


def _all_candidates(docs: DataFrame, common, prefixes: DataFrame, unfinished: DataFrame) -> DataFrame:
    """Every earlier line that may match one of ``unfinished``."""
    theirs = _from_sets(docs.join(unfinished.select("doc_id").distinct(), "doc_id", "left_semi"), common,
                        lambda sets: sets.prefixes(equal_once=False), PREFIXES)
    fields = {"token": F.shiftright("word", 32), "n": F.shiftright("word", 16).bitwiseAND(MOST),
              "at": F.col("word").bitwiseAND(MOST)}
    left = theirs.withColumns(fields).drop("word").join(unfinished, ["doc_id", "line_no"])
    wanted = prefixes.sparkSession.sparkContext.broadcast(id_filter(left.select(F.col("token").alias("id"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(wanted.value, batch.column(0).to_numpy() >> 32)))

    right = prefixes.mapInArrow(run, PREFIXES).withColumns(fields).where("n > 0").select(
        "token", F.col("doc_id").alias("other_doc"), F.col("line_no").alias("other_line"),
        *(F.col(c).alias(f"other_{c}") for c in ("n", "at", "low", "high")))
    both = F.col("n") + F.col("other_n")
    bits = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in ("low", "high"))
    near = (7 * bits <= both) | (both >= MOST)
    fits = 7 * F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at")) >= 3 * both
    is_earlier = F.struct("other_doc", "other_line") < F.struct("doc_id", "line_no")
    return left.join(right, "token").where(is_earlier & fits & near).select(
        "doc_id", "line_no", "other_doc", "other_line").distinct()


def repeated_lines(docs: DataFrame, store: Callable[[DataFrame], DataFrame], reach: int = REACH) -> DataFrame:
    """``doc_id`` and ``line_no`` of every line that matches an earlier one.

    ``docs`` has ``doc_id`` and ``text``; NULL and empty texts have one empty line. Lines of
    rows that repeat an id are told apart by nothing, so those at one place stay or go
    together. ``store`` writes a DataFrame to shared storage and reads it back. ``reach`` limits
    what a line looks at first; it does not change the result."""
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    common = docs.sparkSession.sparkContext.broadcast(word_commonness(docs))
    prefixes = _from_sets(docs, common, Sets.prefixes, PREFIXES)
    found = store(_candidates(prefixes, reach))
    matched = store(_matched(docs, common, found.where(F.col("kind") == CANDIDATE).drop("kind"), store).union(
        found.where(F.col("kind") == COPY).select("doc_id", "line_no")))
    unfinished = store(found.where(F.col("kind") == MORE).select("doc_id", "line_no").distinct()
                       .join(matched, ["doc_id", "line_no"], "left_anti"))
    if not unfinished.isEmpty():
        matched = matched.union(_matched(docs, common, store(_all_candidates(docs, common, prefixes, unfinished)), store))
    return matched.distinct()


def removed_by_document(docs: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``doc_id`` and ``removed``, the ascending numbers of its repeated lines, if it has any."""
    return repeated_lines(docs, store).groupBy("doc_id").agg(F.sort_array(F.collect_list("line_no")).alias("removed"))


def without_repeated_lines(docs: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs``, with all its columns, whose ``text`` has lost its repeated lines."""
    removed = removed_by_document(docs, store).withColumnsRenamed({"doc_id": "removed_of", "removed": "removed_lines"})
    kept = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("removed_lines", i))
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return (docs.join(removed, docs["doc_id"] == removed["removed_of"], "left")
            .withColumn("text", text).select(*docs.columns))
