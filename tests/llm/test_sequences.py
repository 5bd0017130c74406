"""Token encoding, packing and training order as exact round trips."""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from revlens.llm.packing import first_fit, pack_documents
from revlens.llm.tokens import word_encoder
from revlens.llm.training_order import permute, read_from_slot, token_sequences, write_training_order
from revlens.session import work_dir


@pytest.fixture()
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache
def unchanged_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def ids_of(path: str, text: str | None) -> list[int]:
    return unchanged_tokenizer(path).encode(text or "", add_special_tokens=False).ids


PARTS = st.sampled_from([*"aAbé'sST.,! \n\t09ΣİK<|>\u0301\xa0\u2028ßªµǅ", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"])


@settings(max_examples=2000, deadline=None)
@given(st.lists(PARTS | st.characters(exclude_categories=["Cs"]), max_size=30).map("".join))
@example("İ.")
@example("a<|startoftext|>b.")
def test_words_encode_like_whole_texts(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert np.frombuffer(word_encoder(path).encode(text), "<u4").tolist() == ids_of(path, text)


def test_packing_places_every_token_once(documents, odd_texts, prose, tokenizer_path):
    texts = odd_texts | {20 + i: " ".join(prose(i, 10 * i)) for i in range(30)}
    rows = pack_documents(documents(texts), tokenizer_path, sequence_length=256, with_ids=True).collect()
    found: dict[int, dict[int, list[int]]] = {}
    room: dict[int, list[tuple[int, int]]] = {}
    for row in rows:
        found.setdefault(row.doc_id, {})[row.start] = row.ids
        room.setdefault(row.sequence_id, []).append((row.offset, row.length))
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
    for doc, text in texts.items():
        assert [i for _, part in sorted(found[doc].items()) for i in part] == [*ids_of(tokenizer_path, text), 1]
    for pieces in room.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(row.length for row in rows) > 0.97 * 256 * len(room)


@given(st.lists(st.integers(1, 50), max_size=60))
def test_first_fit_equals_a_plain_search(lengths):
    lengths.sort(reverse=True)
    room, expected = [], []
    for length in lengths:
        place = next((i for i, free in enumerate(room) if free >= length), len(room))
        if place == len(room):
            room.append(50)
        expected.append((place, 50 - room[place]))
        room[place] -= length
    assert list(zip(*first_fit(lengths, 50))) == expected


@given(st.integers(1, 3000), st.integers(-(2**63), 2**63 - 1))
def test_permutation_reaches_every_slot(size, key):
    assert sorted(permute(np.arange(size), size, key).tolist()) == list(range(size))


def test_training_order_round_trip(spark, documents, odd_texts, tokenizer_path):
    path = work_dir(spark, "order")
    sequences = token_sequences(documents(odd_texts), tokenizer_path, length=64)
    order = write_training_order(sequences, path, key=3, shard_size=100).collect()
    assert sorted(row.slot for row in order) == list(range(len(order)))
    assert all(row.shard == row.slot // 100 and len(row.ids) == 128 for row in order)
    tokens = [i for row in order for i in np.frombuffer(row.ids, "<u2")[: row.n_ids].tolist()]
    expected = [i for text in odd_texts.values() for i in [*ids_of(tokenizer_path, text), 1]]
    assert sorted(tokens) == sorted(expected)
    rest = read_from_slot(spark, path, 150, shard_size=100).collect()
    assert [row.slot for row in rest] == list(range(150, len(order)))


def test_empty_tables(spark, documents, tokenizer_path):
    assert pack_documents(documents({}), tokenizer_path).count() == 0
    assert write_training_order(token_sequences(documents({}), tokenizer_path), work_dir(spark, "none")).count() == 0
