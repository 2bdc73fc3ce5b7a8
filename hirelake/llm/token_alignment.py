"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers cover the same bytes, so their tokens are intervals over them. Sorted by where
they start, intervals coalesce: a group ends where the next start reaches the furthest end so far,
which is where tokens of both end together. The last two tokens of a group are linked. How often
two ids are linked in the whole corpus tells which id of one vocabulary stands for which of the
other.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.llm.byte_bpe import byte_table, rank_encoder, slices

SPACE = "▁"  # stands for a space in pieces

# A table of linked ids is sent to every executor up to so many rows, about 100 MB; a larger one
# is joined by shuffling.
BROADCAST_PAIRS = 2_000_000


@functools.lru_cache(maxsize=1)
def _pieces(model: bytes) -> tuple:
    """The piece tokenizer and the bytes of each of its ids."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    return pieces, [bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
                    else pieces.id_to_piece(i).replace(SPACE, " ").encode() for i in range(len(pieces))]


def piece_count(model: bytes) -> int:
    """The size of a piece vocabulary."""
    return len(_pieces(model)[1])


@functools.lru_cache(maxsize=1)
def _signs(count: int) -> list[str]:
    """Every id after a separator: a comma, a bar, a semicolon or, at a text's start, nothing."""
    return [sign + str(i) for sign in (",", "|", ";", "") for i in range(count)]


def _lengths(ids: np.ndarray, table: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, table), np.int64, len(table))[ids]


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval, given in the order of their starts."""
    reached = np.maximum.accumulate(ends)
    return np.concatenate([[0], np.cumsum(starts[1:] >= reached[:-1])])


def align(docs: DataFrame, tokenizer_json: str, piece_model: bytes, text: str = "text") -> DataFrame:
    """Every document's tokens by a byte-level BPE (A) and a piece tokenizer (B), aligned.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and every row gives one row,
    repeated rows too. A encodes the text after a space, which B puts there by itself; strings of
    special tokens are ordinary text. ``groups`` lists the ids of each group, such as
    ``5,6|7;8|9,1``, and ``links`` holds the linked ids, A's times the size of B's vocabulary plus
    B's. A text that is missing, empty, or not given back byte for byte by the tokens of both has
    no tokens. A task holds about a million characters at a time, or one longer text."""
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_a", T.LongType()),
        T.StructField("n_b", T.LongType()), T.StructField("groups", T.StringType()),
        T.StructField("links", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1).to_pylist(), chars=250_000):
                columns = _align_some(texts, tokenizer_json, piece_model)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), *columns], names=schema.names)
                done += len(texts)

    return docs.selectExpr("doc_id", f"CAST(`{text}` AS STRING) AS text").mapInArrow(run, schema)


def _align_some(texts: list[str], tokenizer_json: str, piece_model: bytes) -> list[pa.Array]:
    a_table, (pieces, b_table) = byte_table(tokenizer_json), _pieces(piece_model)
    encode = rank_encoder(tokenizer_json).encode_ordinary
    tokens = []
    for text, b in zip(texts, pieces.encode(texts, num_threads=1)):
        spaced = " " + text
        same = text and b"".join(map(b_table.__getitem__, b)) == spaced.encode()
        tokens.append((encode(spaced), b) if same else ([], []))
    sizes = np.array([[len(a), len(b)] for a, b in tokens], np.int64).reshape(-1, 2)
    ids = [np.fromiter((i for pair in tokens for i in pair[side]), np.int64, sizes[:, side].sum()) for side in (0, 1)]
    ends = [np.cumsum(_lengths(i, table)) for i, table in zip(ids, (a_table, b_table))]
    starts = [np.concatenate([[0], e[:-1]]) if len(e) else e for e in ends]

    side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
    text = np.concatenate([np.repeat(np.arange(len(texts)), sizes[:, k]) for k in (0, 1)])
    both, start, end = np.concatenate(ids), np.concatenate(starts), np.concatenate(ends)
    order = np.lexsort((start,))
    group = np.empty(len(order), np.int64)
    if len(order):
        group[order] = coalesce(start[order], end[order])
    listed = np.lexsort((side, group))  # both sides of a group, each in the order of the text
    group, side, text, both = group[listed], side[listed], text[listed], both[listed]

    new_text = np.diff(text, prepend=-1) != 0
    new_group, new_side = np.diff(group, prepend=-1) != 0, np.diff(side, prepend=0) != 0
    size = max(len(a_table), len(b_table))
    sign = np.select([new_text, new_group, new_side], [3, 2, 1], 0)
    written = list(map(_signs(size).__getitem__, (sign * size + both).tolist()))
    stops = np.concatenate([[0], np.cumsum(sizes.sum(axis=1))]).tolist()
    last = np.append(new_group[1:], True) if len(group) else new_group
    links = both[last & (side == 1)] + len(b_table) * both[np.append(new_side[1:] & (side[:-1] == 0), False)] \
        if len(group) else both
    offsets = np.searchsorted(text[last], np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.array(sizes[:, 0]), pa.array(sizes[:, 1]),
            pa.array(["".join(written[i:j]) for i, j in zip(stops, stops[1:])], pa.string()),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(links))]


def link_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """How often each two ids are linked (``count``), and whether no other id is linked more
    often with the same id of B (``best``)."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("count"))
    counts = counts.withColumn("b", F.pmod("link", F.lit(b_size)))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))


def score_links(aligned: DataFrame, b_size: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``aligned``, which is stored, with its links weighed by the whole corpus: ``n_links``,
    ``n_best``, the number whose ids are linked as often as any with that id of B, and
    ``count_sum``, the sum of their counts."""
    kept = store(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = store(link_counts(kept, b_size))
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    scores = (kept.select("row", F.explode("links").alias("link")).join(counts, "link").groupBy("row")
              .agg(F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum")))
    return (kept.withColumn("n_links", F.size("links").cast("long")).drop("links").join(scores, "row", "left")
            .drop("row").fillna(0, ["n_best", "count_sum"]))
