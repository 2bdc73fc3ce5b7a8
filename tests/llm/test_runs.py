"""Lyndon arrays and periodic runs against brute force."""

from __future__ import annotations

import random

import numpy as np

from hirelake.llm import periodic_runs


def longest_lyndon(text: list[int], i: int) -> int:
    """The longest word from ``i`` that is lower than all of its proper ends."""
    words = (text[i:j] for j in range(i + 1, len(text) + 1))
    return max(len(w) for w in words if all(w < w[k:] for k in range(1, len(w))))


def all_runs(text: list[int], periods: int) -> list[list[int]]:
    """Every stretch, by comparing each pair of words one period apart."""
    found = {}
    for period in range(1, len(text)):
        start = 0
        while start + period < len(text):
            end = start
            while end + period < len(text) and text[end] == text[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, periods * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted([start, length, period] for (start, length), period in found.items())


def test_grouping_yields_the_lyndon_array():
    pick = random.Random(1)
    for _ in range(300):
        text = [pick.randint(0, pick.choice([1, 2, 3])) for _ in range(pick.randint(1, 14))]
        want = [longest_lyndon(text, i) for i in range(len(text))]
        assert periodic_runs.lyndon_lengths(np.array(text)).tolist() == want, text


def test_runs_equal_those_found_by_comparing_all_words():
    pick = random.Random(2)
    for _ in range(1000):
        text = []
        for _ in range(pick.randint(1, 5)):
            root = [pick.randint(0, 3) for _ in range(pick.randint(1, 4))]
            text += root * pick.randint(1, 7) + root[:pick.randint(0, len(root))]
        one = np.zeros(len(text), int)
        for periods in (3, 4):
            assert periodic_runs.runs_of(np.array(text), one, periods).tolist() == all_runs(text, periods), text


def test_runs_end_with_their_text():
    words, text = np.array([7] * 10), np.array([0] * 5 + [1] * 5)
    assert periodic_runs.runs_of(words, text).tolist() == []


def test_odd_texts(spark):
    texts = [None, "", " \t\n", "a", "a b " * 5 + "c", "\x85  " * 7, "x " * 50_000, "a b " * 5 + "c",
             "q " + "a a a a a a b " * 4 + "\r\nend"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a " * 6, 1)], "doc_id long, text string, runs int")
    rows = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse(docs).collect()}

    assert rows[0] == rows[1] == rows[2] == ([], "")
    assert rows[3] == ([], "a")
    assert rows[4] == rows[7] == ([(0, 10, 2)], "a b c")
    assert rows[5] == ([(0, 7, 1)], "\x85 ")  # white space beyond ASCII belongs to words
    assert rows[6] == ([(0, 50_000, 1)], "x")
    # A run of runs: inner ones are cut as well as the outer one.
    assert rows[8] == ([(1, 6, 1), (1, 28, 7), (8, 6, 1), (15, 6, 1), (22, 6, 1)], "q a b end")
    assert rows[None] == ([(0, 6, 1)], "a")
    assert periodic_runs.collapse(docs.limit(0)).count() == 0
