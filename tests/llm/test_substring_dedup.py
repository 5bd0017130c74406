"""Repeated passages against a direct search for every window."""

from __future__ import annotations

import random

import numpy as np
import pytest

from revlens.llm import substring_dedup
from revlens.llm.fm_index import FMIndex
from revlens.session import Scratch


def cut_by_brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int, list[str]]]:
    words = {doc: [w.decode() for w in (text or "").encode().split()] for doc, text in texts.items()}
    seen: dict[tuple, int] = {}
    result = {}
    for doc in sorted(words):
        covered = set()
        for i in range(len(words[doc]) - 12):
            if seen.setdefault(tuple(words[doc][i : i + 13]), doc) < doc:
                covered.update(range(i, i + 13))
        left = [word for i, word in enumerate(words[doc]) if i not in covered]
        result[doc] = (len(words[doc]), len(covered), left)
    return result


@pytest.mark.parametrize("limit", [substring_dedup.ANCHOR_LIMIT, 1])
def test_cuts_equal_brute_force(documents, prose, odd_texts, monkeypatch, limit):
    monkeypatch.setattr(substring_dedup, "ANCHOR_LIMIT", limit)
    rng = random.Random(2)
    shared = [prose(i, rng.choice([12, 13, 14, 60])) for i in range(6)]
    texts = dict(odd_texts)
    for doc in range(20, 60):
        parts = [prose(100 + doc, 20), rng.choice(shared), prose(200 + doc, 5), rng.choice(shared)]
        texts[doc] = "\n".join(" ".join(part) for part in parts)
    rows = substring_dedup.remove_repeats(documents(texts)).collect()
    found = {row.doc_id: (row.n_words, row.n_removed, [w.decode() for w in (row.text or "").encode().split()]) for row in rows}
    assert found == cut_by_brute_force(texts)
    assert all(row.text == texts[row.doc_id] for row in rows if not row.n_removed)


def test_null_ids_and_empty_tables(documents, prose):
    text = " ".join(prose(1, 30))
    rows = substring_dedup.remove_repeats(documents([(None, text), (None, text), (4, text)])).collect()
    assert [row.n_removed for row in rows] == [0, 0, 0]
    assert substring_dedup.remove_repeats(documents({})).count() == 0


def test_texts_that_share_only_short_phrases_are_not_searched(spark, documents, prose):
    class Kept(Scratch):
        tables = []

        def table(self, frame):
            self.tables.append(super().table(frame))
            return self.tables[-1]

    texts = {}
    for doc in range(40):
        own = [f"{word}{doc}x{i}" for i, word in enumerate(prose(doc, 60))]
        texts[doc] = " ".join(" ".join(own[i : i + 6]) + " at the same time" for i in range(0, 60, 6))
    with Kept(spark, "phrases") as scratch:
        docs = documents(texts).selectExpr("CAST(doc_id AS long) AS doc", "text")
        assert substring_dedup.repeated_windows(docs, scratch).count() == 0
        assert [table.count() for table in scratch.tables if "words" in table.columns] == [0]


def test_runs_of_equal_words_are_one_segment():
    text = b"one two three four five six " + b"so it goes " * 400 + b"and then it ends here for good"
    found = substring_dedup.segments_of(text, np.array([len(text.split())]))
    joined = substring_dedup.join_runs(found)
    assert len(found.anchors) > 390 and len(joined.anchors) < 30
    assert joined.starts[0] == 0 and joined.ends[-1] == len(text.split()) - 12
    assert (joined.starts[1:] == joined.ends[:-1]).all()


def test_copies_do_not_crowd_an_anchor(documents, prose, monkeypatch):
    def no_rows(batches):
        assert sum(batch.num_rows for batch in batches) == 0
        return iter(())

    monkeypatch.setattr(substring_dedup, "ANCHOR_LIMIT", 20)
    monkeypatch.setattr(substring_dedup, "_single_windows", no_rows)
    text = " ".join(prose(1, 40))
    rows = substring_dedup.remove_repeats(documents({doc: text for doc in range(50)})).collect()
    assert sorted((row.doc_id, row.n_removed) for row in rows) == [(0, 0)] + [(doc, 40) for doc in range(1, 50)]


def test_index_finds_all_places():
    rng = np.random.default_rng(0)
    text = np.append(rng.integers(1, 4, 400), 0)
    patterns = np.lib.stride_tricks.sliding_window_view(text[:-1], 6)
    rows, starts, ends = FMIndex(text, 4, 6).repeats(patterns)
    places = FMIndex(text, 4, 6).places
    for row, pattern in enumerate(patterns):
        expected = [i for i in range(len(patterns)) if (patterns[i] == pattern).all()]
        hit = np.flatnonzero(rows == row)
        assert sorted(places[starts[hit[0]] : ends[hit[0]]]) == expected if len(hit) else len(expected) == 1
