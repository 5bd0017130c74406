"""Token sequences written in a random training order.

Documents become sequences of a fixed number of token ids. A keyed Feistel
network permutes their numbers: it maps every number to one slot of the whole
order and needs no table or sort to do so. Numbers that land beyond the last
slot walk on through the network until they land inside. Sequences are then
written to shards by ranges of slots. All shards hold the same number of
sequences of the same size, so a reader finds slot N without an index and can
stop and go on anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.tokens import word_encoder
from revlens.llm.words import mix
from revlens.session import Scratch

SEQUENCE_LENGTH = 2048
SHARD_SIZE = 4096
END_ID = 1
ROUNDS = 6


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot of each number below ``size``: a permutation that ``key`` chooses."""
    half = np.uint64((max(size - 1, 1).bit_length() + 1) // 2)
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([key], np.int64).view(np.uint64)))
    slots = np.array(numbers, np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right + round_key) & mask)
        slots[walking] = left << half | right
        walking = walking[slots[walking] >= size]
    return slots.astype(np.int64)


def token_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """All texts as token ids, an end id after each, cut into sequences of ``length``.

    Returns ``part`` and ``number`` (which together name a sequence), ``ids``
    (little-endian unsigned 16-bit), ``n_ids`` and ``doc_ids`` (the documents in
    it). The last sequence of a part is filled up with end ids, which ``n_ids``
    does not count. Null and empty texts are just the end id.
    """
    end = np.array([END_ID], "<u2").tobytes()
    names = ["part", "number", "ids", "n_ids", "doc_ids"]
    types = [pa.int32(), pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int64())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        if encoder.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the tokenizer has ids of more than 16 bits")
        part, number = TaskContext.get().partitionId(), 0
        open_ids, open_docs = b"", []
        rows = []
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                ids = np.frombuffer(encoder.encode(text or ""), "<u4").astype("<u2").tobytes() + end
                open_ids += ids
                open_docs.append(doc)
                while len(open_ids) >= 2 * length:
                    rows.append((part, number, open_ids[: 2 * length], length, open_docs))
                    number += 1
                    open_ids = open_ids[2 * length :]
                    open_docs = [doc] if open_ids else []
                if len(rows) >= 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
        if open_ids:
            count = len(open_ids) // 2
            rows.append((part, number, open_ids + end * (length - count), count, open_docs))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    return docs.mapInArrow(cut, "part int, number long, ids binary, n_ids int, doc_ids array<long>")


def write_training_order(
    sequences: DataFrame, path: str, key: int = 0, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Write sequences to ``path`` in the order that ``key`` chooses, and read them back.

    Adds ``slot`` (place in the whole order, without gaps from 0) and ``shard``
    (``slot`` divided by ``shard_size``). Each shard is a folder with one file
    sorted by slot. ``path`` must be new.
    """
    with Scratch(sequences.sparkSession, "training-order") as scratch:
        sequences = scratch.table(sequences)
        counts = sequences.groupBy("part").count().orderBy("part").collect()
        sizes = np.array([row["count"] for row in counts], np.int64)
        total = int(sizes.sum())
        starts = dict(zip([row["part"] for row in counts], (np.cumsum(sizes) - sizes).tolist()))

        @F.pandas_udf("long")
        def slot_of(part: pd.Series, number: pd.Series) -> pd.Series:
            return pd.Series(permute((part.map(starts) + number).to_numpy(), total, key))

        placed = sequences.withColumn("slot", slot_of("part", "number")).drop("part", "number")
        placed = placed.withColumn("shard", F.expr(f"slot div {shard_size}"))
        shards = max(1, -(-total // shard_size))
        (
            placed.repartition(shards, "shard")
            .sortWithinPartitions("shard", "slot")
            .write.partitionBy("shard")
            .option("compression", "zstd")
            .parquet(path)
        )
    return sequences.sparkSession.read.schema(placed.schema).parquet(path)


def read_from_slot(spark: SparkSession, path: str, slot: int, shard_size: int = SHARD_SIZE) -> DataFrame:
    """The sequences from ``slot`` on, in order; earlier shards are not opened."""
    order = spark.read.parquet(path)
    return order.where((F.col("shard") >= slot // shard_size) & (F.col("slot") >= slot)).orderBy("slot")
