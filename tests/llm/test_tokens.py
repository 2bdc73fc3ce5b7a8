"""Encoding against the reference library, exact round trips, and packed sequences."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import tiktoken

from hirelake.llm import byte_bpe, packing


def test_ids_equal_those_of_the_rank_files_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        content = file.read()
    ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in content.splitlines())}
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(1)
    signs = ["a", "the", "é", "1", " ", " ", "\n", "\t", "'s", "'", "!", "...", "日本", "\U0001F600", "\r", "\x85", "#"]
    texts = ["".join(pick.choice(signs) for _ in range(pick.randint(0, 20))) for _ in range(3000)]
    encoder = byte_bpe.Encoder(byte_bpe.tokenizer_from_ranks(content))
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text), repr(text)


def test_texts_survive_encoding_and_decoding(corpus, tokenizer):
    docs = corpus.select("doc_id", "text", "source")
    rows = byte_bpe.decode(byte_bpe.encode(docs, tokenizer), tokenizer).collect()

    want = sorted((r.doc_id, (r.text or "").encode()) for r in docs.collect() if r.doc_id is not None)
    assert sorted((r.doc_id, bytes(r.decoded)) for r in rows if r.doc_id is not None) == want
    assert byte_bpe.encode(docs.limit(0), tokenizer).count() == 0


def test_split_characters_and_offsets(tokenizer):
    text, table = "a \U0001F600 é", byte_bpe.token_bytes(tokenizer)
    ids, = byte_bpe.Encoder(tokenizer).encode([text])
    parts = [ids[i:i + 4] for i in range(0, len(ids), 4)]
    assert "".join(byte_bpe.decode_parts(parts, table)) == text
    offsets = byte_bpe.character_offsets(text, ids, table)
    assert offsets[0].tolist() == [0, 1] and offsets[-1][1] == len(text)


def test_pieces_hold_every_id_once_and_little_padding(corpus, tokenizer):
    pieces = packing.pack(corpus, tokenizer, width=64).collect()
    by_document, sequences = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_document.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert by_document[3][0].length == 1  # a missing text is its end mark
    for number, parts in by_document.items():
        if number != 1:  # document 1 is there twice
            assert sum(p.length for p in parts) == parts[0].doc_tokens
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64


def test_cuts_are_the_cheapest():
    pick = random.Random(3)
    for _ in range(30):
        places = np.array([0, *np.cumsum([pick.randint(1, 9) for _ in range(12)])])
        penalties = np.array([0.0, *[pick.choice([0, 1, 5]) for _ in range(12)]])
        best = {0: 0.0}
        for j, place in enumerate(places[1:].tolist(), 1):
            best[place] = penalties[j] + min(best[i] + 16 - (place - i) for i in best if place - i <= 16)
        cuts = packing.choose_cuts(places, penalties, 16)
        cost = sum(16 - (b - a) + penalties[places.tolist().index(b)] for a, b in zip(cuts, cuts[1:]))
        assert cost == best[int(places[-1])]
