"""Small corpora, made up for the tests, and storage for them."""

from __future__ import annotations

import os
import random

import pytest

from hirelake.llm import queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(count)]


@pytest.fixture(scope="session")
def corpus(spark):
    """Ordinary, copied, edited, empty, missing and repeated texts."""
    queries.send_code(spark)
    base = words(0, 60)
    texts = [" ".join(base), " ".join(base), " ".join(base[:-3] + ["other", "end"]), None, "", " \n\t ", "one", "One",
             "a b c d e", "\n".join(" ".join(words(i, 12)) for i in range(5)) + "\n" + " ".join(base[:30]),
             "x" * 50_000, "Größe, 日本 \U0001F600!\r\n  two  spaces \n", " ".join(words(9, 3000))]
    rows = [(i, text, None, "a", None) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1], (None, "no id here", None, None, None)], DOCS)


@pytest.fixture(scope="session")
def store(spark):
    return queries.table_store(spark)


@pytest.fixture(scope="session")
def checkpoint(spark):
    return queries.checkpointer(spark)


@pytest.fixture(scope="session")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
