"""Aligned tokens against a plain walk over their bytes."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hirelake.llm import byte_bpe, token_alignment

TEXTS = [None, "", "a", " ", "Hello world, hello!", "Größe 日本語 \U0001F600\U0001F680 é", "  two  spaces \n\ttabs\r\n",
         "<|endoftext|> <s> </s> <0x41>", "a ▁ sign", "x" * 3000, "don't we'll 1234567 ...", "Hello world, hello!",
         "nul \x00 sign", "straße " * 400]


@pytest.fixture(scope="module")
def piece_model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def aligned_by_hand(text: str | None, a, table: list[bytes], b) -> list[tuple[list[int], list[int]]]:
    """Groups of the ids of both sides, found by adding tokens to the side that lies behind."""
    if not text:
        return []
    left = [(i, table[i]) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
             for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text))]
    if b"".join(t for _, t in right) != (" " + text).encode():
        return []
    groups, at = [], [0, 0]
    while left or right:
        if at[0] == at[1]:
            groups.append(([], []))
        side = 0 if at[0] <= at[1] else 1
        number, token = (left, right)[side].pop(0)
        groups[-1][side].append(number)
        at[side] += len(token)
    return groups


def test_alignment_equals_a_walk_over_the_bytes(spark, store, tokenizer, piece_model):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, "no id", 0)],
                                 "doc_id long, text string, links int")
    a, b = Tokenizer.from_str(tokenizer), SentencePieceProcessor(model_proto=piece_model)
    a.encode_special_tokens = True
    want = {i: aligned_by_hand(t, a, byte_bpe.token_bytes(tokenizer), b) for i, t in [*enumerate(TEXTS), (None, "no id")]}
    links = {i: [(left[-1], right[-1]) for left, right in groups] for i, groups in want.items()}
    counts = Counter(link for some in links.values() for link in some)
    highest = {}
    for (_, right), count in counts.items():
        highest[right] = max(highest.get(right, 0), count)

    size = token_alignment.piece_count(piece_model)
    rows = token_alignment.score_links(token_alignment.align(docs, tokenizer, piece_model), size, store).collect()
    assert len(rows) == len(TEXTS) + 1
    assert not want[8] and want[7]
    for r in rows:
        groups = want[r.doc_id]
        assert r.groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups), TEXTS[r.doc_id]
        assert (r.n_a, r.n_b) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups))
        own = links[r.doc_id]
        assert (r.n_links, r.count_sum) == (len(own), sum(counts[link] for link in own))
        assert r.n_best == sum(counts[link] == highest[link[1]] for link in own)


def test_empty_table(spark, store, tokenizer, piece_model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.align(docs, tokenizer, piece_model)
    assert token_alignment.score_links(aligned, token_alignment.piece_count(piece_model), store).count() == 0
