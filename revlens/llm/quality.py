"""Quality rules as a cascade that stops at a document's first failure.

Rules differ in what they cost and in how many documents they reject. Both are
measured on a sample, and the rules then run in the order of rejections per
second. The order changes only the time: a document stays if it passes all.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents on which cost and rejections are measured, on average.
SAMPLE_SIZE = 2000
LEAST_WORDS = 50
SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"


class Measures(NamedTuple):
    """Plain counts of a text, also reported for kept documents."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def measure(text: str, words: list[bytes]) -> Measures:
    return Measures(
        len(words),
        len(text) - sum(map(text.count, SPACE)),
        sum(map(text.count, SYMBOLS)),
        repeated_lines(text),
        repeated_words(words),
    )


def repeated_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return len(lines) - len(set(lines))


def repeated_words(words: list[bytes]) -> int:
    """Words inside a sequence of three that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, reached = 0, 0
    for place, window in enumerate(windows):
        if counts[window] > 1:
            covered += place + 3 - max(place, reached)
            reached = place + 3
    return covered


def base_failed(counts: Measures) -> bool:
    """Too short, or more than half of it repeated."""
    return counts.n_words < LEAST_WORDS or 2 * counts.n_repeat_words > counts.n_words


Rule = Callable[[str, list[bytes], Measures], bool]


def many_symbols(text: str, words: list[bytes], counts: Measures) -> bool:
    return 10 * counts.n_symbols > counts.n_words


def many_repeated_lines(text: str, words: list[bytes], counts: Measures) -> bool:
    return 10 * counts.n_dup_lines > 3 * (text.count("\n") + 1)


def shouting(text: str, words: list[bytes], counts: Measures) -> bool:
    """More than three in ten words have no small letter but a capital one."""
    return 10 * sum(map(str.isupper, text.split())) > 3 * len(words)


def odd_word_length(text: str, words: list[bytes], counts: Measures) -> bool:
    return not 2 * counts.n_words <= counts.word_chars <= 20 * counts.n_words


def few_different_words(text: str, words: list[bytes], counts: Measures) -> bool:
    """One word makes up more than three tenths of the text."""
    return 10 * max(Counter(words).values(), default=0) > 3 * len(words)


def few_letters(text: str, words: list[bytes], counts: Measures) -> bool:
    """More than three in ten words hold no letter."""
    return 10 * sum(word.upper() == word.lower() and word.isascii() for word in words) > 3 * len(words)


RULES: tuple[Rule, ...] = (
    many_symbols,
    many_repeated_lines,
    shouting,
    odd_word_length,
    few_different_words,
    few_letters,
)


def order_rules(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """The rules by rejections per second on a sample of the documents, best first."""

    def trial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            split = [text.encode().split() for text in texts]
            counts = [measure(text, words) for text, words in zip(texts, split)]
            for number, rule in enumerate(rules):
                start = time.perf_counter()
                rejected = sum(map(rule, texts, split, counts))
                seconds = time.perf_counter() - start
                yield pd.DataFrame({"rule": [number], "rejected": [rejected], "seconds": [seconds]})

    texts = docs.select(F.col(text_column).alias("text"))
    fraction = min(1.0, SAMPLE_SIZE / max(1, texts.count()))
    trials = texts.sample(fraction, seed=1).mapInPandas(trial, "rule int, rejected long, seconds double")
    rows = trials.groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds"))
    gain = {row["rule"]: row["rejected"] / max(row["seconds"], 1e-9) for row in rows.collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0), i))]


def judge_quality(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Count words, symbols and repeats of every document and say whether it is kept.

    Returns one row per input row: the id, the fields of ``Measures``,
    ``base_failed`` (under 50 words, or over half of the words repeated) and
    ``kept`` (passes that and all ``rules``). Null and empty texts have no words
    and fail. Other columns are ignored.
    """
    ordered = order_rules(docs, text_column, rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                text = text or ""
                words = text.encode().split()
                counts = measure(text, words)
                failed = base_failed(counts)
                kept = not failed and not any(rule(text, words, counts) for rule in ordered)
                rows.append((*counts, failed, kept))
            columns = list(zip(*rows)) if rows else [()] * 7
            types = [pa.int64()] * 5 + [pa.bool_()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("id")] + [pa.array(c, t) for c, t in zip(columns, types)],
                ["id", *Measures._fields, "base_failed", "kept"],
            )

    selected = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = ", ".join(f"{field} long" for field in Measures._fields)
    schema = f"id {selected.schema['id'].dataType.simpleString()}, {counts}, base_failed boolean, kept boolean"
    return selected.mapInArrow(judge, schema).withColumnRenamed("id", id_column)
