"""Small tables for the training-data operators. All texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest

LONG = "word " * 30_000
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start string, seed int"


def sentence(r: random.Random, words: int) -> str:
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and columns with clashing names."""
    r = random.Random(1)
    lines = "\n".join(sentence(r, 9) for _ in range(12))
    texts = [None, "", " \n ", LONG, "one two", lines, lines, f"{sentence(r, 40)}\n{lines}\n{sentence(r, 30)}", "é 🙂\n\n  x", *(sentence(r, 80) for _ in range(8))]
    rows = [(i, text, "en" if i % 3 else None, None, None, "taken", 5) for i, text in enumerate(texts)]
    rows += [rows[5], (None, sentence(r, 50), None, "s", 1, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
