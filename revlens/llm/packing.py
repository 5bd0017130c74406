"""Packing documents into training sequences by first-fit decreasing.

Each document becomes token ids and an end id, cut into pieces of the
sequence length and a rest. The pieces are dealt at random into groups of
bounded size. Each group is packed on its own: longest piece first, each into
the first sequence with room, which a tournament tree over the free room finds
in logarithmic time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tokens import word_encoder
from revlens.session import Scratch

SEQUENCE_LENGTH = 2048
END_ID = 1
#: Expected number of pieces that are packed together.
GROUP_SIZE = 8192


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_length: int = SEQUENCE_LENGTH,
    with_ids: bool = False,
) -> DataFrame:
    """Place every token of every document in a sequence of ``sequence_length`` ids.

    Returns one row per piece: the document's id, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers), ``doc_tokens`` (ids of the whole document),
    ``sequence_id``, ``offset`` (ids before it in its sequence) and, if asked
    for, ``ids``. A null or empty text is just the end id. Repeated rows are
    packed once each; a null id stays null. Other columns are ignored.
    """
    schema = "doc long, start long, length long, ids_crc32 long, doc_tokens long, ticket long"
    schema += ", ids array<int>" if with_ids else ""
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        ticket = 0
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = []
                some = batch.slice(part, 500)
                for doc, text in zip(some.column("doc").to_pylist(), some.column("text").to_pylist()):
                    ids = encoder.encode(text or "") + end
                    for start in range(0, len(ids), 4 * sequence_length):
                        piece = ids[start : start + 4 * sequence_length]
                        ticket += 1
                        row = (doc, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, ticket)
                        rows.append(row + ((np.frombuffer(piece, "<i4"),) if with_ids else ()))
                names = [field.split()[0] for field in schema.split(", ")]
                columns = [pa.array(column) for column in zip(*rows)]
                columns[0] = columns[0].cast(pa.int64())
                yield pa.RecordBatch.from_arrays(columns, names)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(
            ["length", "doc", "start", "ticket"], ascending=[False, True, True, True]
        )
        bins, offsets = first_fit(group["length"].tolist(), sequence_length)
        group["sequence_id"] = group["pack"] * 2**32 + np.array(bins, np.int64)
        group["offset"] = np.array(offsets, np.int64)
        return group.drop(columns=["pack", "ticket"])

    docs = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    with Scratch(docs.sparkSession, "packing") as scratch:
        pieces = scratch.table(docs.mapInArrow(cut, schema))
        groups = max(1, math.ceil(pieces.count() / GROUP_SIZE))
        dealt = pieces.withColumn(
            "pack", F.pmod(F.xxhash64("doc", "start", "ticket"), F.lit(groups))
        )
        out = schema.replace(", ticket long", "") + ", sequence_id long, offset long"
        packed = dealt.groupBy("pack").applyInPandas(pack, out)
        return scratch.result(packed.withColumnRenamed("doc", id_column))


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin of each length and the room used there before it, in the given order.

    ``room`` is a tournament tree: each node holds the larger of its two
    children, each leaf the free room of one bin.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets
