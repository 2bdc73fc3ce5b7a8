"""Packing of tokenized documents into training sequences.

Documents keep their order. The ids of many documents form one run, and dynamic programming
chooses where to cut it: at the end of a document for free, at the end of a sentence for a
small penalty, elsewhere for a larger one. A sequence costs the padding it needs; one whose
length is a power of two needs none. The cheapest way to end a sequence at a cut is a
minimum over the cuts of the last ``width`` ids, which a monotone queue keeps at hand, so
the work is linear in the number of cuts.

Runs are packed where the documents lie: no shuffle, and a task holds one run at a time.
"""

from __future__ import annotations

from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hirelake.llm.byte_bpe import byte_table, rank_encoder

# Penalties in ids of padding.
SENTENCE_PENALTY = 1.0
BROKEN_PENALTY = 16.0
# Ids between the cuts that are possible inside a sentence.
BROKEN_STEP = 128
# Sequences shorter than two to this power are padded all the same.
LEAST_POWER = 7
# Ids of a run: some hundred sequences.
RUN_IDS = 500_000
# Sequence numbers of a task start at its partition's number times this.
TASK_SEQUENCES = 1 << 40

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ids", T.BinaryType()),
])


def choose_cuts(places: np.ndarray, penalties: np.ndarray, width: int) -> list[int]:
    """The cheapest cuts of a run, from its start to its end.

    ``places`` are the possible cuts in ascending order, first 0 and last the run's length,
    no more than ``width`` apart."""
    where, extra = places.tolist(), penalties.tolist()
    # Predecessors at a distance of a power of two need no padding.
    exact: dict[int, list[int]] = {}
    for power in range(LEAST_POWER, width.bit_length()):
        wanted = places - (1 << power)
        found = np.searchsorted(places, wanted)
        hit = np.flatnonzero((1 << power <= width) & (wanted >= 0) & (places[found] == wanted))
        for j, i in zip(hit.tolist(), found[hit].tolist()):
            exact.setdefault(j, []).append(i)
    cost, before = [0.0] * len(where), [0] * len(where)
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])  # ascending cost + place
    for j in range(1, len(where)):
        place = where[j]
        while where[queue[0][1]] < place - width:
            queue.popleft()
        best, i = queue[0]
        best += width - place
        for other in exact.get(j, ()):
            if cost[other] < best:
                best, i = cost[other], other
        cost[j], before[j] = best + extra[j], i
        key = cost[j] + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [where[-1]], len(where) - 1
    while j:
        j = before[j]
        cuts.append(where[j])
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, ends: np.ndarray, sentence_end: np.ndarray,
                  width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and penalties of the cuts of a run whose documents end at ``ends``."""
    sentences = np.flatnonzero(sentence_end[ids]) + 1
    step = min(BROKEN_STEP, width)
    steps = np.arange(step, len(ids), step)
    places = np.concatenate([[0], ends, sentences, steps])
    penalties = np.concatenate([np.zeros(1 + len(ends)), np.full(len(sentences), SENTENCE_PENALTY),
                                np.full(len(steps), BROKEN_PENALTY)])
    places, first = np.unique(places, return_index=True)  # the first is the cheapest
    return places, penalties[first]


def sentence_ends(table: list[bytes]) -> np.ndarray:
    """Whether a sentence or line ends with each id."""
    return np.array([token.endswith((b".", b"!", b"?", b"\n")) for token in table])


def pack(docs: DataFrame, tokenizer_json: str, width: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of documents, each with its ids and its place in a sequence.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Every document is
    followed by ``end_id``, so one without text (NULL counts as empty) is a piece of one id.
    Repeated rows are packed as often as they occur. Sequences hold at most ``width`` ids and
    are numbered apart in every partition; an empty table gives no pieces."""
    separator = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends_sentence = sentence_ends(byte_table(tokenizer_json))
        encode = rank_encoder(tokenizer_json).encode_ordinary
        sequence = TaskContext.get().partitionId() * TASK_SEQUENCES
        names: list[int | None] = []
        texts: list[bytes] = []
        size = 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(key)
                texts.append(array("I", encode(text.as_py() or "")).tobytes() + separator)
                size += len(texts[-1]) // 4
                if size >= RUN_IDS:
                    packed, sequence = _pack_run(names, texts, ends_sentence, width, sequence)
                    yield packed
                    names, texts, size = [], [], 0
        if texts:
            yield _pack_run(names, texts, ends_sentence, width, sequence)[0]

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text").mapInArrow(run, PIECES)


def _pack_run(names: list, texts: list[bytes], ends_sentence: np.ndarray, width: int,
              sequence: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of one run, and the next free sequence number."""
    raw = b"".join(texts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) // 4
    ends = np.cumsum(lengths)
    cuts = np.array(choose_cuts(*possible_cuts(np.frombuffer(raw, "<u4"), ends, ends_sentence, width), width))
    edges = np.union1d(cuts, ends)
    starts, stops = edges[:-1], edges[1:]
    doc = np.searchsorted(ends, starts, "right")
    window = np.searchsorted(cuts, starts, "right") - 1
    columns = [
        pa.array(names, pa.int64()).take(pa.array(doc)),
        pa.array(starts - (ends - lengths)[doc]),
        pa.array(stops - starts),
        pa.array(lengths[doc]),
        pa.array(sequence + window),
        pa.array(starts - cuts[window]),
        pa.array([raw[4 * a:4 * b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=PIECES.names), sequence + len(cuts) - 1
