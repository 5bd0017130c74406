"""Helpers to build small document tables. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, doc string, block int"


@pytest.fixture()
def documents(spark):
    """A function from {id: text} to a document table with clashing extra columns."""

    def build(texts: dict[int | None, str | None] | list[tuple]):
        pairs = texts.items() if isinstance(texts, dict) else texts
        rows = [(doc, text, None, None if i % 5 == 4 else f"s{i % 3}", 0, "x", i) for i, (doc, text) in enumerate(pairs)]
        return spark.createDataFrame(rows, COLUMNS).repartition(3)

    return build


@pytest.fixture()
def prose():
    """A function that makes repeatable text of so many words."""

    def write(seed: int, count: int) -> list[str]:
        rng = random.Random(seed)
        return ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(count)]

    return write


@pytest.fixture()
def odd_texts(prose):
    """Null, empty, blank, one-word, repeated and very long texts."""
    long = " ".join(prose(99, 20_000))
    return {1: None, 2: "", 3: " \n\t", 4: "word", 5: "word", 6: long, 7: long, 8: "É x \U0001f600\n\n", 9: "a " * 300}
