"""SimHash groups against all pairs compared directly."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64

from revlens.llm import simhash


def print_by_definition(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_brute_force(prints: dict[int, int]) -> dict[int, int]:
    group = {doc: doc for doc in prints}
    for a in sorted(prints):
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {doc: new if value == old else value for doc, value in group.items()}
    return group


@given(st.text(alphabet="aAbBÉ \t\n\x0b\xa0.\U0001f600", max_size=60))
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text.encode()) == print_by_definition(text)


def test_long_text_in_chunks(prose, monkeypatch):
    text = " ".join(prose(3, 1000))
    monkeypatch.setattr(simhash, "CHUNK", 7)
    assert simhash.fingerprint(text.encode()) == print_by_definition(text)


def test_spark_hashes_alike(spark):
    rows = spark.sql("SELECT xxhash64('a bc é') AS h").first()
    assert rows.h % 2**64 == xxh64("a bc é".encode(), seed=42).intdigest()


@pytest.mark.parametrize("tile_size", [simhash.TILE_SIZE, 2])
def test_groups_equal_brute_force(documents, prose, odd_texts, monkeypatch, tile_size):
    monkeypatch.setattr(simhash, "TILE_SIZE", tile_size)
    rng = random.Random(5)
    texts = dict(odd_texts)
    for doc in range(20, 140):
        words = prose(doc % 9, 400)
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
        texts[doc] = " ".join(words)
    rows = {row.doc_id: row for row in simhash.simhash_groups(documents(texts)).collect()}
    prints = {doc: print_by_definition(text) for doc, text in texts.items()}
    expected = groups_by_brute_force(prints)
    assert {doc: row.component_id for doc, row in rows.items()} == expected
    assert {doc: int(row.fingerprint, 16) for doc, row in rows.items()} == prints
    assert all(len(row.fingerprint) == 16 for row in rows.values())
    assert len(set(expected.values())) < len(set(prints.values()))


PRINTS = st.lists(st.integers(0, 2**10) | st.integers(-(2**63), -(2**63) + 2**10), min_size=1, max_size=40)


@given(PRINTS, PRINTS)
def test_few_links_join_what_all_pairs_join(left, right):
    sides = [np.array(sorted(set(side)), np.int64) for side in (left, right)]
    links = simhash.tile_links(*sides).T.tolist()
    pairs = [(a, b) for a in sides[0].tolist() for b in sides[1].tolist() if a != b and (a % 2**64 ^ b % 2**64).bit_count() <= 2]
    assert len(links) <= len(sides[0]) + len(sides[1])

    def joined(edges):
        group = {node: node for pair in pairs for node in pair}
        for _ in group:
            for a, b in edges:
                group[a] = group[b] = min(group[a], group[b])
        return group

    assert joined(links) == joined(pairs)


def test_every_tile_in_reach_is_compared_once():
    steps = simhash._steps()
    assert len(steps) == len(set(steps)) == 21


def test_repeated_and_null_ids(documents):
    assert simhash.simhash_groups(documents({})).count() == 0
    rows = simhash.simhash_groups(documents([(7, "a b"), (7, "a b"), (7, "c d e"), (None, "c d e"), (None, "z")])).collect()
    assert sorted((row.doc_id or 0, row.component_id or 0) for row in rows) == [(0, 0), (0, 7), (7, 7), (7, 7), (7, 7)]
