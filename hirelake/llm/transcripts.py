"""Splitting of chat transcripts into turns, with the role of each.

A hidden Markov model reads a transcript line by line. Its states tell who speaks and whether
the line begins a turn or goes on with one. What it sees of a line is a speaker marker, such as
``User:``, its length, whether it ends in a question, and whether the line before was empty or a
question. Markers may be missing, wrong or quoted. Chances are first counted as if every turn had
a marker, then again from the turns that these chances give.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hirelake.llm.chat import MARKER_PATTERN, MARKER_TRUST, MARKERS, ROLES

MARKER = re.compile(MARKER_PATTERN)
LOOKS = 48
# Share of turns without a marker, and of other lines that look as if they had one.
MISSING, STRAY = 0.1, 0.01
RECOUNTS = 2
# States are 2 * role for a turn's first line and 2 * role + 1 for its others.
_ROLE, _GOES_ON = np.arange(6) // 2, np.arange(6) % 2 == 1
_SEEN_MARKER = np.log([  # by state, then marker; the last is none
    [STRAY / 3] * 3 + [1 - STRAY] if on else
    [(1 - MISSING) * (MARKER_TRUST if m == role else (1 - MARKER_TRUST) / 2) for m in range(3)] + [MISSING]
    for role, on in zip(_ROLE.tolist(), _GOES_ON.tolist())])


def _read(text: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Lines without their markers, the markers' roles (3 for none) and what lines look like."""
    lines, markers, looks, before = [], [], [], 0
    for line in text.split("\n"):
        found = MARKER.match(line)
        body = line[found.end():] if found else line
        size, asks = len(body.strip()), body.rstrip().endswith("?")
        lines.append(body)
        markers.append(ROLES.index(MARKERS[found[1].lower()]) if found else 3)
        looks.append((min((size + 1).bit_length() // 2, 7) * 2 + asks) * 3 + before)
        before = 2 if asks else int(size == 0 and not found)
    return lines, np.array(markers), np.array(looks)


def _decode(markers: np.ndarray, looks: np.ndarray, chances: tuple[np.ndarray, ...]) -> np.ndarray:
    """The likeliest states of a transcript's lines."""
    start, step, look = chances
    seen = _SEEN_MARKER[:, markers].T + look[:, looks].T
    score, back = start + seen[0], np.zeros((len(seen), 6), np.int8)
    for i in range(1, len(seen)):
        ways = score[:, None] + step
        back[i] = ways.argmax(axis=0)
        score = ways.max(axis=0) + seen[i]
    states = np.empty(len(seen), np.int64)
    states[-1] = score.argmax()
    for i in range(len(seen) - 1, 0, -1):
        states[i - 1] = back[i, states[i]]
    return states


def _count(transcripts: DataFrame, chances: tuple[np.ndarray, ...] | None) -> tuple[np.ndarray, ...]:
    """Log-chances of the first state, the next state and each look. A few hundred counts reach
    the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((6, 7 + LOOKS), np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                _, markers, looks = _read(text or "")
                if chances:
                    states = _decode(markers, looks, chances)
                else:  # lines without a marker go on with the turn before
                    marked = np.flatnonzero(markers < 3)
                    if not len(marked):
                        continue
                    markers, looks = markers[marked[0]:], looks[marked[0]:]
                    last = np.maximum.accumulate(np.where(markers < 3, np.arange(len(markers)), 0))
                    states = 2 * markers[last] + (markers == 3)
                counts[states[0], 6] += 1
                np.add.at(counts, (states[:-1], states[1:]), 1)
                np.add.at(counts, (states, 7 + looks), 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(counts.size)), pa.array(counts.ravel())], names=["cell", "n"])

    counts = np.zeros(6 * (7 + LOOKS))
    for cell, n in transcripts.select("text").mapInArrow(run, "cell BIGINT, n BIGINT").groupBy("cell").sum("n").collect():
        counts[cell] = n
    counts = counts.reshape(6, -1)
    possible = ~_GOES_ON[None, :] | (_ROLE[:, None] == _ROLE[None, :])  # a turn goes on with its own role only
    start, step, look = (counts[:, 6] + 1) * ~_GOES_ON, (counts[:, :6] + 1) * possible, counts[:, 7:] + 1
    with np.errstate(divide="ignore"):
        return tuple(np.log(x / x.sum(axis=-1, keepdims=True)) for x in (start, step, look))


def split_turns(transcripts: DataFrame) -> DataFrame:
    """The turns of each row's ``text``, with the row's other columns: ``turn`` from 0,
    ``first_line`` from 0, ``n_lines``, ``role`` and ``text`` without its marker. A NULL or empty
    text is one empty turn."""
    chances = None
    for _ in range(1 + RECOUNTS):
        chances = _count(transcripts, chances)
    rest = [c for c in transcripts.columns if c != "text"]
    schema = T.StructType([transcripts.schema[c] for c in rest]).add("turn", "long").add("first_line", "integer").add(
        "n_lines", "integer").add("role", "string").add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, turns = [], []
            for row, text in enumerate(batch.column(len(rest)).to_pylist()):
                lines, markers, looks = _read(text or "")
                states = _decode(markers, looks, chances)
                firsts = np.flatnonzero(~_GOES_ON[states]).tolist()
                for turn, (first, end) in enumerate(zip(firsts, [*firsts[1:], len(lines)])):
                    rows.append(row)
                    turns.append((turn, first, end - first, ROLES[_ROLE[states[first]]], "\n".join(lines[first:end])))
            columns = [pa.array(c, t) for c, t in zip(zip(*turns), (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.string()))]
            if rows:
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(rows)) for c in batch.columns[:-1]), *columns], names=schema.names)

    return transcripts.select(*rest, "text").mapInArrow(run, schema)
