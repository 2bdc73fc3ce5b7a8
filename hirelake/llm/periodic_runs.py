"""Periodic runs: stretches of a text in which the same words come round again and again.

Every run consists of rotations of a Lyndon word, and that word is the longest one that starts
at its place, either in the order of the words or in the reverse order. So the runs follow from
two Lyndon arrays:

1. Grouping: suffixes are sorted into groups by their first word; from the highest group down,
   each suffix lends its group's word to the nearest lower suffix before it, whose own word grows
   by it. This first phase of Baier's suffix sorting ends with every suffix in the group of its
   longest Lyndon word, so it yields the Lyndon array without sorting the suffixes.
2. Roots: a Lyndon word that is followed by one of the same length may be a run's root.
3. Extension: a root grows to both sides as far as words one period apart are equal.

A run of at least four periods holds each of its words four times, so a text is first cut at
words that are rarer; what is left is short in ordinary prose. No run is lost by that.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hirelake.llm.byte_bpe import slices

# A run has at least so many words and so many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def lyndon_lengths(text: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place of ``text``."""
    order = np.argsort(text, kind="stable")
    firsts = np.searchsorted(text[order], text)
    # A group is a stretch of ``order`` and known by its start; higher groups start later.
    group, order, place = firsts.tolist(), order.tolist(), np.argsort(order, kind="stable").tolist()
    stop = dict(zip(*(a.tolist() for a in _stops(np.sort(firsts)))))
    length = dict.fromkeys(stop, 1)
    before = [-1] * len(order)
    end = len(order)
    while end:
        start = group[order[end - 1]]
        lent: dict[int, int] = {}
        for i in sorted(order[start:end]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                lent[j] = lent.get(j, 0) + 1
        width, end = length[start], start
        # Those that borrow the most become the highest groups of their old one.
        borrowers = sorted(((group[j], times, j) for j, times in lent.items()), reverse=True)
        for old, some in itertools.groupby(borrowers, key=lambda b: b[0]):
            old_length = length[old]
            for times, same in itertools.groupby(some, key=lambda b: b[1]):
                moved, top = [j for _, _, j in same], stop[old]
                for free, j in enumerate(moved, top - len(moved)):
                    other, here = order[free], place[j]
                    order[free], order[here], place[j], place[other] = j, other, free, here
                new = top - len(moved)
                for j in moved:
                    group[j] = new
                length[new], stop[new] = old_length + times * width, top
                if new != old:
                    stop[old] = new
    return np.fromiter(map(length.__getitem__, group), np.int64, len(group))


def _stops(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, sizes = np.unique(firsts, return_counts=True)
    return starts, starts + sizes


def repeated_stretches(words: np.ndarray, text: np.ndarray, times: int) -> np.ndarray:
    """Places of ``words`` left after cutting every text at words rarer than ``times`` in their stretch.

    ``text`` numbers the text of each word. Cutting ends once it removes little."""
    places, stretch = np.arange(len(words)), text
    while len(places):
        _, key, counts = np.unique(stretch * (words.max() + 1) + words[places], return_inverse=True, return_counts=True)
        kept = counts[key] >= times
        left, stretch = places[kept], stretch[kept]
        if not len(left):
            return left
        breaks = (np.diff(left) > 1) | (np.diff(stretch) != 0)
        stretch = np.concatenate([[0], np.cumsum(breaks)])
        long = np.bincount(stretch)[stretch] >= LEAST_WORDS
        before, places, stretch = len(places), left[long], stretch[long]
        if len(places) > 0.95 * before:
            break
    return places


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of two arrays are equal."""
    size, done, step = min(len(a), len(b)), 0, 16
    while done < size:
        differ = a[done:min(done + step, size)] != b[done:min(done + step, size)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return size


def runs_of(words: np.ndarray, text: np.ndarray, periods: int = LEAST_PERIODS) -> np.ndarray:
    """Start, length and period of every run, in order; places count through all texts.

    ``words`` numbers the words of one text after another, and ``text`` their texts in ascending
    order. ``periods`` is 3 at least: in shorter runs no root need be followed by another."""
    places = repeated_stretches(words, text, periods)
    if not len(places):
        return np.zeros((0, 3), np.int64)
    # A separator ends each stretch: lower than all words in both orders, and equal to nothing.
    cut = np.flatnonzero((np.diff(places) > 1) | (np.diff(text[places]) != 0)) + 1
    cut = np.append(cut, len(places))
    string = np.insert(words[places] + 1, cut, 0)
    origin = np.insert(places, cut, -1)
    ends = np.flatnonzero(string == 0)
    compared = string.copy()
    compared[ends] = -1 - np.arange(len(ends))
    found: set[tuple[int, int, int]] = set()
    for ranked in (string, np.where(string > 0, string.max() + 1 - string, 0)):
        found |= _extended(compared, lyndon_lengths(ranked), periods)
    rows = np.array(sorted((int(origin[start]), length, period) for start, length, period in found), np.int64)
    return rows.reshape(-1, 3)


def _extended(string: np.ndarray, lyndon: np.ndarray, periods: int) -> set[tuple[int, int, int]]:
    """Runs grown from the Lyndon words that are followed by one of the same length."""
    root = np.flatnonzero((string >= 0) & (np.arange(len(string)) + 2 * lyndon <= len(string)))
    period = lyndon[root]
    twice = (lyndon[root + period] == period) & (string[root] == string[root + period]) \
        & (string[root + period - 1] == string[root + 2 * period - 1])
    root, period = root[twice], period[twice]
    key = np.sort(period * len(string) + root)
    found, k = set(), 0
    while k < len(key):
        p, i = divmod(int(key[k]), len(string))
        end = i + p + _equal(string[i:], string[i + p:])
        start = i - _equal(string[:i][::-1], string[:i + p][::-1])
        if end - start >= max(LEAST_WORDS, periods * p):
            found.add((start, end - start, p))
        # Roots inside this stretch would grow to the same one.
        k = max(k + 1, int(np.searchsorted(key, p * len(string) + end - p, "right")))
    return found


def collapse(docs: DataFrame, text: str = "text", periods: int = LEAST_PERIODS) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to its first period.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and every row gives one row,
    repeated rows too. Words are what white space of ASCII separates. ``runs`` lists start, length
    and period in words, by start and then period; ``collapsed`` holds the words outside the later
    periods of all runs, joined by single spaces. A text that is missing or without words has no
    runs and collapses to the empty text. A task holds the words of about a million characters at
    a time, or of one longer text."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("runs", RUNS),
                           T.StructField("collapsed", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1).to_pylist()):
                runs, collapsed = _collapse_some([t.encode().split() for t in texts], periods)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), runs, collapsed], names=schema.names)
                done += len(texts)

    return docs.selectExpr("doc_id", f"CAST(`{text}` AS STRING) AS text").mapInArrow(run, schema)


def _collapse_some(texts: list[list[bytes]], periods: int) -> tuple[pa.Array, pa.Array]:
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.concatenate([[0], np.cumsum(sizes)])
    number = dict(zip(dict.fromkeys(itertools.chain.from_iterable(texts)), itertools.count()))
    words = np.fromiter(map(number.__getitem__, itertools.chain.from_iterable(texts)), np.int64, first[-1])
    found = runs_of(words, np.repeat(np.arange(len(texts)), sizes), periods)
    start, length, period = found.T
    owner = np.searchsorted(first, start, "right") - 1
    change = np.zeros(first[-1] + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    collapsed = [b" ".join(words if not hit else itertools.compress(words, kept[a:a + len(words)].tolist())).decode()
                 for words, a, hit in zip(texts, first.tolist(), np.isin(np.arange(len(texts)), owner).tolist())]
    rows = pa.StructArray.from_arrays([start - first[owner], length, period], names=["start", "length", "period"])
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), rows), pa.array(collapsed, pa.string())
