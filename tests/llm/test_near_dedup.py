"""Near-duplicate groups against all pairs compared directly."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline
from revlens.llm import near_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups_by_brute_force(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for doc, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in texts}
    for a in sorted(texts):
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {doc: new if value == old else value for doc, value in group.items()}
    return group


def edited_copies(prose, count: int) -> dict[int, str]:
    rng = random.Random(5)
    texts = {}
    for doc in range(count):
        words = prose(doc % 7, 150)
        for _ in range(rng.choice([0, 1, 2, 4, 12])):
            words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
        texts[doc] = " ".join(words)
    return texts


@pytest.mark.parametrize("region_size", [near_dedup.REGION_SIZE, 8])
def test_groups_equal_brute_force(documents, prose, monkeypatch, region_size):
    monkeypatch.setattr(near_dedup, "REGION_SIZE", region_size)
    texts = edited_copies(prose, 90)
    rows = near_dedup.near_duplicates(documents(texts)).collect()
    assert {row.doc_id: row.component_id for row in rows} == groups_by_brute_force(texts)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_odd_texts(documents, odd_texts):
    rows = {row.doc_id: row for row in near_dedup.near_duplicates(documents(odd_texts)).collect()}
    assert {doc: row.component_id for doc, row in rows.items()} == groups_by_brute_force(odd_texts)
    assert [rows[doc].n_shingles for doc in (1, 2, 3, 4, 9)] == [0, 0, 0, 1, 1]


def test_empty_table_and_null_ids(documents):
    assert near_dedup.near_duplicates(documents({})).count() == 0
    rows = near_dedup.near_duplicates(documents([(None, "a b"), (None, "a b"), (3, "a b")])).collect()
    assert sorted((row.component_id or 0, row.kept) for row in rows) == [(0, True), (0, True), (3, True)]


def test_copies_that_resemble_only_their_original(documents, prose):
    original = prose(1, 400)
    texts = {0: " ".join(original)}
    rng = random.Random(3)
    for doc in range(1, 3001):
        words = list(original)
        for place in rng.sample(range(5, 395, 10), 6):
            words[place] = f"new{doc}"
        texts[doc] = " ".join(words)
    rows = near_dedup.near_duplicates(documents(texts)).collect()
    assert {row.component_id for row in rows} == {0}


def test_a_shared_passage_compares_few_sets(documents, prose, monkeypatch):
    passage = prose(1, 200)
    texts = {doc: " ".join(passage + prose(1000 + doc // 2 * 2, 90) + [f"w{doc}"]) for doc in range(3000)}
    compared = []
    link = near_dedup._links_between_groups

    def counted(docs, members, unsettled, percent, scratch):
        compared.append(members.join(unsettled, "region").count())
        return link(docs, members, unsettled, percent, scratch)

    monkeypatch.setattr(near_dedup, "_links_between_groups", counted)
    rows = near_dedup.near_duplicates(documents(texts)).collect()
    assert {row.doc_id: row.component_id for row in rows} == {doc: doc // 2 * 2 for doc in texts}
    assert sum(compared) < len(texts)


def test_groups_do_not_depend_on_partitions(spark, documents, prose):
    texts = edited_copies(prose, 12)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = near_dedup.near_duplicates(documents(texts)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {row.doc_id: row.component_id for row in rows} == groups_by_brute_force(texts)


def test_pipeline_keeps_one_row_of_each_id(spark, documents):
    docs = documents([(1, "a b c"), (1, "a b c"), (2, "d e f"), (None, "g"), (None, "g")])
    rows = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((row.doc_id or 0, row.text) for row in rows) == [(0, "g"), (0, "g"), (1, "a b c"), (2, "d e f")]
