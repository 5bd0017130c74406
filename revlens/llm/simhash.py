"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits, each the majority of that bit among the hashes of
all shingles of a text. Two documents are linked if their fingerprints differ in
at most ``RADIUS`` bits. All distinct fingerprints are compared with each other,
tile by tile, by exclusive-or and bit counts. A tile holds fingerprints with the
same number of set bits in each of their four quarters. These numbers
can differ by no more than the bits do, so tiles whose numbers are further apart
than the radius are never brought together: of random fingerprints that leaves
less than 2% of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from revlens.llm.words import text_bytes
from revlens.operators.graph import connected_components
from revlens.session import Scratch

RADIUS = 2
SHINGLE_WORDS = 3
HASH_SEED = 42
#: Fingerprints in a tile, about.
TILE_SIZE = 512
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: bytes) -> int:
    """The SimHash of a UTF-8 text: its 3-word shingles, repeats included, vote on every bit.

    Only A-Z are lower-cased. A text of fewer words is one shingle; a text
    without words has the fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-SHINGLE_WORDS].tolist()]
    ends = (ends[SHINGLE_WORDS - 1 :] - 1).tolist() or [None]
    joined = b" ".join(words)
    votes = np.zeros(64, np.int64)
    for first in range(0, len(starts), CHUNK):
        hashes = [
            xxh64_intdigest(joined[start:end], HASH_SEED)
            for start, end in zip(starts[first : first + CHUNK], ends[first : first + CHUNK])
        ]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The fingerprint of every document and the group that it is linked to.

    Returns one row per input row: the id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id reachable over links, itself
    included. Null, empty and blank texts have the fingerprint zero and are linked
    like any other. Rows that repeat an id are each judged by their own text; a
    null id stands for no group: it gets the smallest other id of its group, or
    null. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    with Scratch(docs.sparkSession, "simhash") as scratch:
        marked = scratch.table(docs.mapInArrow(_fingerprints, "doc long, print long"))
        prints = scratch.table(marked.groupBy("print").agg(F.min("doc").alias("first")))
        links = connected_components(_links(prints.select("print"), scratch), scratch)
        members = links.union(links.select("component", "component").distinct())
        firsts = members.join(prints, F.col("node") == F.col("print")).groupBy("component").agg(F.min("first").alias("group"))
        groups = members.join(firsts, "component").select(F.col("node").alias("print"), "group")
        groups = prints.join(groups, "print", "left").select("print", F.coalesce("group", "first").alias("group"))
        return scratch.result(
            marked.join(groups, "print").select(
                F.col("doc").alias(id_column),
                F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                F.col("group").alias("component_id"),
            )
        )


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text) for text in text_bytes(batch.column("text"))], np.uint64)
        docs = batch.column("doc").cast(pa.int64())
        yield pa.RecordBatch.from_arrays([docs, pa.array(prints.view(np.int64))], ["doc", "print"])


#: Set bits of the four quarters are written as digits of a number to this base,
#: large enough that no sum with a step between tiles runs into the next digit.
_BASE = 32


def _steps() -> list[int]:
    """From one tile's digits to those of all tiles within the radius, each pair once."""
    moves = [m for m in product(range(-RADIUS, RADIUS + 1), repeat=4) if sum(map(abs, m)) <= RADIUS]
    steps = [sum(move * _BASE**place for place, move in enumerate(m)) for m in moves]
    return [step for step in steps if step >= 0]


def _links(prints: DataFrame, scratch: Scratch) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within the radius of each other."""
    quarters = [F.bit_count(F.expr(f"shiftrightunsigned(print, {16 * i}) & 65535")) * _BASE**i for i in range(4)]
    placed = prints.withColumn("cell", sum(quarters[1:], quarters[0]).cast("long"))
    # At most 17 to the power of 4 rows, however many documents there are.
    cells = scratch.table(placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE_SIZE).alias("tiles")))
    tiles = scratch.table(
        placed.join(F.broadcast(cells), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("print"), "tiles").alias("tile"))
        .agg(F.collect_list("print").alias("prints"))
    )
    steps = F.explode(F.array(*[F.lit(step).cast("long") for step in _steps()]))
    # A cell of many tiles is looked up tile by tile, which spreads it over tasks.
    asked = (
        tiles.select(F.col("cell").alias("from"), F.col("tile").alias("from_tile"), F.col("prints").alias("others"), steps.alias("step"))
        .withColumn("cell", F.col("from") + F.col("step"))
        .join(F.broadcast(cells), "cell")
        .withColumn("lowest", F.when(F.col("step") == 0, F.col("from_tile")).otherwise(0))
        .select("cell", "others", F.explode(F.sequence("lowest", F.col("tiles") - 1)).alias("tile"))
    )
    return tiles.join(asked, ["cell", "tile"]).select("prints", "others").mapInArrow(_compare, "a long, b long")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros((2, 0), np.int64)]
        left, right = batch.column("prints"), batch.column("others")
        for row in range(len(batch)):
            found.append(tile_links(*[side[row].values.to_numpy() for side in (left, right)]))
        yield pa.RecordBatch.from_arrays([pa.array(side) for side in np.concatenate(found, axis=1)], ["a", "b"])


def tile_links(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Two rows of linked values, enough to join all that lie within the radius of each other."""
    differing = (left[:, None] ^ right).view(np.uint64)
    near = np.bitwise_count(differing) <= RADIUS
    rows, columns = np.nonzero(near)
    a, b = left[rows], right[columns]
    if len(a) <= len(left) + len(right):
        return np.stack([a, b])[:, a != b]
    values, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = places[: len(a)], places[len(a) :]
    group = np.arange(len(values))
    while True:
        lowest = np.minimum(group[a], group[b])
        moved = group.copy()
        np.minimum.at(moved, a, lowest)
        np.minimum.at(moved, b, lowest)
        moved = moved[moved]
        if (moved == group).all():
            return np.stack([values, values[group]])[:, group != np.arange(len(values))]
        group = moved
