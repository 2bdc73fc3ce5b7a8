"""Byte-level BPE encoding and decoding of text columns.

A tokenizer is described by its JSON text, which the driver reads once and ships with the
task, so executors need no access to the vocabulary file. Encoding runs over Arrow batches.
Two facts keep it fast and exact:

* the split patterns always cut before a line break and before a single space that is
  followed by a visible character, so a text can be encoded word by word;
* words repeat, so each distinct word is encoded once per cache lifetime.

Texts with other white space next to a cut (double spaces, a space before a line break)
are encoded whole. NULL counts as the empty text, which has no ids.
"""

from __future__ import annotations

import base64
import codecs
import functools
import itertools
import json
import os
from array import array
from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Signs that are taken off a word's end before it is encoded.
SIGNS = ".,;:!?()[]{}\"*#%&$|"

# Characters of text that are split into words at a time; bounds a task's memory.
SLICE_CHARS = 1_000_000

# Rows that are decoded at a time.
DECODED_ROWS = 500


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the characters
    from U+0100 on, in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = itertools.count(0x100)
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]



def tokenizer_from_ranks(content: bytes) -> str:
    """Tokenizer JSON for a file of base64 tokens and their ranks.

    A rank file holds no merges. Each token's last merge is found by merging its bytes by
    rank until two parts are left; the tokens' ranks order the merges."""
    from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

    ranks = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in content.splitlines() if line)}
    letters = byte_characters()
    spell = lambda token: "".join(letters[b] for b in token)
    merges = []
    for token in sorted(ranks, key=ranks.get):
        parts = _last_two_parts(token, ranks)
        if len(parts) == 2:
            merges.append((spell(parts[0]), spell(parts[1])))
    tokenizer = Tokenizer(models.BPE(
        vocab={spell(t): r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def _last_two_parts(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(itertools.pairwise(parts))
                 if a + b in ranks]
        if not pairs:
            break
        i = min(pairs)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


class _Pieces(dict):
    """Ids of words as little-endian unsigned 32-bit bytes; None where a word touches
    white space, so that its text must be encoded whole."""

    def __init__(self, tokenizer, prefix: str, capacity: int):
        super().__init__()
        self._tokenizer, self._prefix, self._capacity = tokenizer, prefix, capacity
        self._signs: dict[str, bytes] = {}
        self._again: set[str] = set()
        self._bytes = 0
        self._line_break, = tokenizer.encode("\n", add_special_tokens=False).ids

    def clear(self) -> None:
        super().clear()
        self._signs.clear()
        self._again.clear()
        self._bytes = 0

    @staticmethod
    def _size(words: Collection[str]) -> int:
        """About the bytes that words take with their ids and places in the table."""
        return sum(map(len, words)) * 3 + 250 * len(words)

    def learn(self, words: set[str]) -> None:
        if self._bytes > self._capacity:
            # Most words never come again; those that did are kept.
            kept = {w: self[w] for w in self._again}
            self.clear()
            if self._size(kept) < self._capacity // 2:
                self.update(kept)
                self._bytes = self._size(kept)
        self._again |= words & self.keys()
        new = [w for w in words if w not in self]
        self._bytes += self._size(new)
        self.update(dict.fromkeys(new))
        # The pattern also cuts between a letter or digit and the signs that end a word.
        stems = [w.rstrip(SIGNS) for w in new]
        whole = [w for w, stem in zip(new, stems) if w and not w[0].isspace() and not stem[-1:].isalnum()]
        parts = {stem for stem in stems if stem[-1:].isalnum() and not stem[0].isspace()}
        parts = [*(p for p in parts if self.get(p) is None), *whole]
        self.update(zip(parts, self._encoded(parts)))
        for word, stem in zip(new, stems):
            if len(stem) < len(word) and (ids := self.get(stem)) and self[word] is None:
                self[word] = ids + self._ends_in(word[len(stem):])

    def _encoded(self, parts: list[str]) -> Iterator[bytes]:
        """The ids of each part. Many are encoded as one text, a line each: nothing joins over a
        line break unless white space stands before it."""
        closed = [p for p in parts if not p[-1].isspace()]
        lines = ["\n".join(self._prefix + p for p in closed[i:i + 1000]) for i in range(0, len(closed), 1000)]
        ids = (array("I", e.ids) for e in self._tokenizer.encode_batch_fast(lines, add_special_tokens=False))
        found = dict(zip(closed, itertools.chain.from_iterable(map(self._split, ids))))
        for part in parts:
            yield found[part] if part in found else array(
                "I", self._tokenizer.encode(self._prefix + part, add_special_tokens=False).ids).tobytes()

    def _split(self, ids: array) -> Iterator[bytes]:
        numbers = np.frombuffer(ids, "<u4")
        stops = np.append(np.flatnonzero(numbers == self._line_break), len(numbers)).tolist()
        raw, start = ids.tobytes(), 0
        for stop in stops:
            yield raw[4 * start:4 * stop]
            start = stop + 1

    def _ends_in(self, signs: str) -> bytes:
        if signs not in self._signs:
            self._signs[signs] = array("I", self._tokenizer.encode(signs, add_special_tokens=False).ids).tobytes()
        return self._signs[signs]


class Encoder:
    """Encodes texts to ids, given as little-endian unsigned 32-bit bytes. What it learns about
    words takes about ``capacity`` bytes, and as much again for the words of one slice of text."""

    def __init__(self, tokenizer_json: str, capacity: int = 64_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True  # special strings are ordinary text
        self._first = _Pieces(self._tokenizer, "", capacity // 4)
        self._later = _Pieces(self._tokenizer, " ", capacity // 4 * 3)
        self._line_break = self._whole("\n")

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        for some in slices(texts):
            lines = [[line.split(" ") for line in text.split("\n")] for text in some]
            self._first.learn({words[0] for text in lines for words in text})
            self._later.learn({w for text in lines for words in text for w in words[1:]})
            for text, words in zip(some, lines):
                yield self._by_words(text, words)

    def forget(self) -> None:
        """Free the words learnt."""
        self._first.clear()
        self._later.clear()

    def _by_words(self, text: str, lines: list[list[str]]) -> bytes:
        if not text:
            return b""
        first, later = self._first.__getitem__, self._later.__getitem__
        try:
            return self._line_break.join(
                b"".join([first(words[0]), *map(later, words[1:])]) for words in lines)
        except TypeError:  # a None: white space next to a cut
            return self._whole(text)


def slices(texts: Iterable[str | None], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Texts in runs of about so many characters; NULL becomes empty."""
    some, size = [], 0
    for text in texts:
        some.append(text or "")
        size += len(some[-1])
        if size >= chars:
            yield some
            some, size = [], 0
    if some:
        yield some


def column_slices(column: pa.Array, size: int) -> Iterator[list[str]]:
    """The texts of a column in runs of at most about ``size`` bytes, so that few exist as Python
    strings at a time; NULL becomes empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start, done = 0, 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield [text or "" for text in column.slice(start, stop - start).to_pylist()]
        start, done = stop, ends[stop - 1]


def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes of each id: the byte table reversed over the vocabulary."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    model = json.loads(tokenizer_json)
    vocab = dict(model["model"]["vocab"])
    special = {t["id"]: t["content"].encode() for t in model.get("added_tokens", [])}
    table = [b""] * (max([*vocab.values(), *special], default=-1) + 1)
    for token, number in vocab.items():
        if number not in special:
            table[number] = bytes(byte_of[c] for c in token)
    for number, content in special.items():
        table[number] = content
    return table


def decode_bytes(ids: bytes, table: list[bytes]) -> bytes:
    """The bytes that little-endian unsigned 32-bit ids stand for."""
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode_parts(parts: Iterable[bytes], table: list[bytes]) -> Iterator[str]:
    """The text of consecutive runs of ids. A character whose bytes are split between two
    runs belongs to the run that completes it; invalid bytes become U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for part in parts:
        yield decoder.decode(decode_bytes(part, table))
    if rest := decoder.decode(b"", final=True):
        yield rest


def character_offsets(text: str, ids: bytes, table: list[bytes]) -> np.ndarray:
    """Row per id: first and one past the last character of ``text`` that it touches."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    lengths = np.fromiter(map(len, map(table.__getitem__, np.frombuffer(ids, "<u4").tolist())), np.int64)
    ends = np.cumsum(lengths)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1  # of each byte
    if not len(ends):
        return np.zeros((0, 2), np.int64)
    return np.stack([character[ends - lengths], character[ends - 1] + 1], axis=1)


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Encoder:
    """The encoder of a Python worker, kept from task to task without the words it learnt."""
    return Encoder(tokenizer_json)


@functools.lru_cache(maxsize=2)
def byte_table(tokenizer_json: str) -> list[bytes]:
    return token_bytes(tokenizer_json)


@functools.lru_cache(maxsize=1)
def rank_encoder(tokenizer_json: str):
    """The same tokenizer by the library for rank files, which is several times as fast.

    It fits vocabularies that split texts by ``SPLIT_PATTERN`` and whose merges are in the order
    of their ids; others are refused."""
    import tiktoken

    table = token_bytes(tokenizer_json)
    model = json.loads(tokenizer_json)
    special = {t["id"] for t in model.get("added_tokens", [])}
    vocab = model["model"]["vocab"]
    pairs = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
    made = [vocab[a + b] for a, b in pairs]
    if made != sorted(made):
        raise ValueError("the merges of this vocabulary are not in the order of its ids")
    ranks = {token: number for number, token in enumerate(table) if number not in special}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "ids",
           offsets: str | None = None) -> DataFrame:
    """``docs`` with the ids of column ``text`` in column ``ids``, as little-endian unsigned
    32-bit bytes. ``offsets`` names a further column for each id's first character."""
    rest = [c for c in docs.columns if c not in (text, ids, offsets)]
    fields = [docs.schema[c] for c in rest] + [T.StructField(ids, T.BinaryType())]
    if offsets:
        fields.append(T.StructField(offsets, T.ArrayType(T.IntegerType())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_json)
        for batch in batches:
            done = 0
            for texts in slices(batch.column(len(rest)).to_pylist()):
                encoded = list(known.encode(texts))
                columns = [*(c.slice(done, len(texts)) for c in batch.columns[:-1]), pa.array(encoded, pa.binary())]
                if offsets:
                    table = byte_table(tokenizer_json)
                    starts = [character_offsets(t, i, table)[:, 0].astype(np.int32) for t, i in zip(texts, encoded)]
                    columns.append(pa.array(starts, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])
                done += len(texts)
        known.forget()  # the worker may wait long for another task

    return docs.select(*rest, F.col(text).cast("string")).mapInArrow(run, T.StructType(fields))


def decode(docs: DataFrame, tokenizer_json: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that column ``ids`` stands for in column ``decoded``.

    Bytes, not text: a run of ids cut from a longer one can begin or end inside a character.
    ``decode_parts`` turns consecutive runs into text."""
    rest = [c for c in docs.columns if c != decoded]
    schema = T.StructType([docs.schema[c] for c in rest] + [T.StructField(decoded, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_table(tokenizer_json)
        for batch in batches:
            for start in range(0, len(batch), DECODED_ROWS):
                some = batch.slice(start, DECODED_ROWS)
                raw = pa.array((decode_bytes(i.as_py() or b"", table) for i in some.column(rest.index(ids))), pa.binary())
                yield pa.RecordBatch.from_arrays([*some.columns, raw], names=schema.names)

    return docs.select(*rest).mapInArrow(run, schema)
