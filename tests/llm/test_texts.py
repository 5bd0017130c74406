"""Mixing, fingerprints, language model, toxicity, quality rules and licenses."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens.llm import fingerprints, licenses, mixing, quality, toxicity


def test_mix_takes_each_source_up_to_its_target(documents, odd_texts, prose):
    texts = odd_texts | {20 + i: " ".join(prose(i, 7 * i)) for i in range(60)}
    docs = documents(texts)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    total = sum(row["size"] for row in rows)
    assert total == sum(len((text or "").encode().split()) for text in texts.values())
    taken, targets = Counter(), {}
    for row in rows:
        taken[row.source] += row.taken
        targets[row.source] = row.target
        assert 0 <= row.taken <= 2 * row["size"]
    assert all(abs(taken[source] - target) <= 1 for source, target in targets.items())
    assert math.isclose(sum(targets.values()), 1.5 * total)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(7)).collect())
    mixed = mixing.take_mix(docs, mixing.mix_sources(docs))
    assert mixed.columns == docs.columns
    assert sum(len((row.text or "").encode().split()) for row in mixed.collect()) == sum(taken.values())
    assert mixing.mix_sources(documents({})).count() == 0


def test_fingerprints_locate_edits(documents, odd_texts, prose):
    before = "\n".join(" ".join(prose(i, 20)) for i in range(12))
    after = before.replace("\n", "\nnew words ", 1)
    one, other = fingerprints.merkle_tree(before.encode()), fingerprints.merkle_tree(after.encode())
    (start, end), = fingerprints.edited_spans(one, other)
    assert "new words" in after.encode()[start:end].decode() and end - start < len(after) / 4
    for text in odd_texts.values():
        tree = fingerprints.merkle_tree((text or "").encode())
        assert not tree.phrases.ends or tree.phrases.ends[-1] == len((text or "").encode())
    docs = documents(odd_texts | {30: before}).withColumn("other", F.lit(after))
    rows = {row.doc_id: row for row in fingerprints.compare_versions(docs, "text", {"v": "other"}).collect()}
    assert rows[6].fingerprint == rows[7].fingerprint and rows[1].fingerprint == rows[2].fingerprint
    assert rows[30].v_likeness > 0.8 and rows[4].v_likeness == 0 and rows[1].v_likeness == 0


def test_toxicity_of_held_out_texts(spark, documents, odd_texts, prose):
    # The marked words stand in for insults; they are made up for the test.
    texts = {i: " ".join(prose(i, 60) + (["zzgrumpf"] if i % 4 == 0 else [])) for i in range(20, 420)}
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(20, 320)], "doc_id long, toxic int")
    docs = documents(texts | odd_texts)
    weights = toxicity.train(docs, labels)
    rows = {row.doc_id: row for row in toxicity.score_toxicity(docs, weights).collect()}
    assert all(rows[i].predicted == int(i % 4 == 0) for i in range(320, 420))
    assert all(0 <= row.score <= 1 for row in rows.values()) and len(rows) == len(texts) + len(odd_texts)
    unlabelled = toxicity.train(docs, labels.where("false"))
    assert toxicity.score_toxicity(docs, unlabelled).select("score").distinct().count() == 1


def test_quality_counts_and_verdicts(documents, odd_texts, prose):
    clean = " ".join(prose(3, 80))
    texts = odd_texts | {
        20: clean,
        21: clean.upper(),
        22: clean.replace(" ", " | "),
        23: "a b c d\n" * 30,
        24: "x a b c y a b c a b c z",
    }
    rows = {row.doc_id: row for row in quality.judge_quality(documents(texts)).collect()}
    assert [doc for doc in (20, 21, 22, 23) if rows[doc].kept] == [20]
    assert (rows[23].n_dup_lines, rows[23].n_repeat_words, rows[24].n_repeat_words) == (29, 120, 9)
    assert (rows[8].n_words, rows[8].word_chars, rows[22].n_symbols) == (2, 4, 79)
    assert rows[1].base_failed and not rows[1].kept and rows[6].kept
    assert quality.judge_quality(documents({})).count() == 0


def test_license_notices(documents, odd_texts, prose):
    filler = " ".join(prose(3, 40))
    notice = "released under the\nMIT License"
    changed = licenses.TEMPLATES["BSD text"].replace("source and binary", "source, object and binary").upper()
    texts = odd_texts | {20: f"é {filler} {notice}. {filler}", 21: filler, 22: f"{changed} {notice}"}
    rows = licenses.find_licenses(documents(texts)).orderBy("doc_id", "start").collect()
    assert [(row.doc_id, row.license) for row in rows] == [(20, "MIT"), (22, "BSD text"), (22, "MIT")]
    assert texts[20].encode()[rows[0].start : rows[0].end].decode().rstrip(".") == notice
    assert all(row.coverage >= 0.8 for row in rows)


def test_license_versions_and_relatives():
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    notices = {
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "This work is licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "This work is licensed under the GNU General Public License, version 7": "GPL",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "Released under the ISC License": "ISC",
        "Distributed under the Mozilla Public License, version 2.0": "MPL-2.0",
        "The MIT License (MIT)": "MIT",
        "License: MIT": "MIT",
        "Apache License Version 2.0, January 2004": "Apache-2.0",
        "This library is licensed under LGPL 2.1": "LGPL-2.1",
        "Licensed under the GPL v3": "GPL-3.0",
        "released under GPL v2.0 or later": "GPL-2.0",
    }
    for notice, license in notices.items():
        assert [match.license for match in index.find(f"x y {notice}. z".encode())] == [license], notice


def test_licenses_named_together_are_all_found():
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    for notice in (
        "SPDX-License-Identifier: MIT OR Apache-2.0",
        "Licensed under MIT OR Apache-2.0",
        "licensed under the MIT License or the Apache License, Version 2.0",
    ):
        assert [match.license for match in index.find(notice.encode())] == ["MIT", "Apache-2.0"]


def test_long_texts_are_found_with_every_fifth_word_changed(prose):
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    names = [name for name, text in licenses.TEMPLATES.items() if isinstance(text, str) and len(text.split()) > 25]
    for name in names:
        if name.startswith(("MIT", "BSL", "Zlib")):
            words = licenses.TEMPLATES[name].split()
            words[4::5] = prose(1, len(words[4::5]))
            found = index.find(" ".join([*prose(2, 50), *words, *prose(3, 50)]).encode())
            assert [match.license for match in found] == [name]
            assert 0.79 < found[0].coverage < 0.85


def test_license_notices_with_a_word_left_out(prose):
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    filler = " ".join(prose(3, 30))
    for license, texts in licenses.TEMPLATES.items():
        for text in [texts] if isinstance(texts, str) else texts:
            words = text.encode().translate(licenses._PLAIN).decode().split()
            for i, word in enumerate(words):
                if len(words) >= 5 and word not in licenses.DECIDING:
                    changed = " ".join([filler, *words[:i], *words[i + 1 :], filler])
                    assert [match.license for match in index.find(changed.encode())] == [license], (text, word)
