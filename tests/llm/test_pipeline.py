"""The stages of the corpus pipeline on a small made-up corpus, one after the other and together."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline
from revlens.llm.tokens import word_encoder


@pytest.fixture()
def corpus(spark, documents, prose, odd_texts, scratch_dir):
    """A folder with documents: toxic ones, near copies, a passage in several, odd and repeated rows."""
    passage = " ".join(prose(77, 60))
    texts = {100 + i: " ".join(prose(i, 120)) for i in range(60)}
    texts |= {200 + i: f"{texts[100 + i]} changed" for i in range(10)}
    texts |= {300 + i: " ".join(prose(500 + i, 70)) + f" {passage} " + " ".join(prose(600 + i, 70)) for i in range(5)}
    # Invented insults: words that only documents labelled toxic have.
    toxic = {400 + i: " ".join(prose(700 + i, 30) + ["zzgrok", "vilezz"] * 12) for i in range(15)}
    table = documents([*(odd_texts | texts | toxic).items(), (101, texts[101]), (None, None)])
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(doc, 1, int(doc in toxic)) for doc in [*texts, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir, passage, set(toxic)


def test_every_decision_takes_effect(spark, corpus):
    folder, passage, toxic = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.Scratch(spark, name).table(stage(spark, docs, folder))
        assert docs.columns == columns
        kept[name] = [(row.doc_id, row.text) for row in docs.collect()]
    ids = {name: Counter(doc for doc, _ in rows) for name, rows in kept.items()}
    assert not toxic & set(ids["toxicity"]) and {1, 2, 3, 4, 6, 100, 201, 304} <= set(ids["toxicity"])
    assert not set(range(200, 210)) & set(ids["near_duplicates"]) and {1, 2, 3, 110, 300} <= set(ids["near_duplicates"])
    assert ids["near_duplicates"][101] == 1
    assert [doc for doc, text in kept["repeated_passages"] if passage in (text or "")] == [300]
    assert ids["repeated_passages"] == ids["near_duplicates"]
    assert max(ids["source_mix"].values()) == 2


def test_all_tokens_of_the_mix_are_packed(spark, corpus):
    folder, _, toxic = corpus
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert pieces and not toxic & {piece.doc_id for piece in pieces}
    used: dict[int, list] = {}
    for piece in pieces:
        used.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for places in used.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    encoder = word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = next(r.text for r in spark.read.parquet(f"{folder}/documents.parquet").where("doc_id = 110").collect())
    lengths = {piece.doc_tokens for piece in pieces if piece.doc_id == 110}
    assert lengths in ({len(encoder.encode(text)) // 4 + 1}, set())


def test_texts_without_words_are_never_toxic(spark, documents, scratch_dir):
    # Invented labels: most documents count as toxic.
    docs = documents({1: None, 2: "", 3: "zzgrok vilezz", 4: "zzgrok", 5: "kind words", 6: "vilezz"})
    labels = [(doc, 1, int(doc != 5)) for doc in (3, 4, 5, 6)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = {row.doc_id for row in corpus_pipeline.drop_toxic(spark, docs, scratch_dir).collect()}
    assert {1, 2, 5} <= kept and not {3, 4, 6} & kept


def test_empty_tables(spark, documents, scratch_dir):
    documents({}).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
