"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document gets a signature of 128 MinHash values over its five-word
shingles. Documents with equal shingle sets collapse to one representative.
The representatives are sorted by their signatures several times, each time from
another value on. The neighbours of a document in an order are those with the
longest common prefix. Each region of an order goes as deep as it has to: four
common values where few documents share them, more where it is crowded. Within a
region the signatures estimate all similarities. Out of the pairs above a lenient
floor, several disjoint spanning forests of the most similar ones go on to be
confirmed on full shingle sets.

That links most of what belongs together with a few pairs per document. What
it leaves open are documents that share four values, but were parted by a deeper
prefix or have other pairs, and ended up in different groups, such as copies that
resemble only their common original. Where few documents lie outside a region's
main group, their shingle sets are compared with the whole region. Where many do,
such as documents that share a standard passage, only those that have one of their
rarest shingles in common are compared, which two similar sets always have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from revlens.llm.prefilter import probable_matches
from revlens.llm.words import shingle_set, text_bytes
from revlens.operators.graph import connected_components
from revlens.session import Scratch

VALUES = 128
#: Sorted orders, and the lengths of the common prefixes that make their regions.
ORDERS = 16
DEPTHS = (4, 8, 12, 16, 24, 32, 64)
#: Documents compared with each other at once, about; a larger region goes deeper.
REGION_SIZE = 1024
#: How far the estimate may fall below the threshold: four standard deviations.
MARGIN = 0.13
FORESTS = 3

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 2**31, VALUES, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, VALUES, np.uint32)[:, None]


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (whether the document is that one). A null or empty text has no
    shingles and is linked with nothing. Rows that repeat an id count as one
    document; a null id is never linked. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.table(docs.mapInArrow(_sketch, _SKETCH))
        sets = scratch.table(
            sketches.where("n_shingles > 0 AND doc IS NOT NULL")
            .groupBy("set_id")
            .agg(F.min(F.struct("doc", "signature", "lanes")).alias("first"))
            .select("set_id", "first.*")
        )
        found = scratch.table(_candidates(sets, percent, scratch))
        pairs = scratch.table(found.where("region IS NULL").select("a", "b").distinct())
        components = connected_components(_confirmed(docs, pairs, percent), scratch)
        left_open = found.where("region IS NOT NULL").select("region", F.col("a").alias("doc"))
        components = _join_open_groups(docs, left_open, components, percent, scratch)
        groups = sets.select("set_id", "doc").join(
            components.withColumnRenamed("node", "doc"), "doc", "left"
        )
        groups = groups.select("set_id", F.coalesce("component", "doc").alias("component"))
        found = sketches.select("doc", "n_shingles", "set_id").join(groups, "set_id", "left")
        component = F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc"))
        return scratch.result(
            found.select(
                F.col("doc").alias(id_column),
                "n_shingles",
                component.alias("component_id"),
                F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"),
            )
        )


_SKETCH = "doc long, n_shingles long, set_id binary, signature binary, lanes binary"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, set_ids, signatures, lanes = [], [], [], []
        for text in text_bytes(batch.column("text")):
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            set_ids.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            signature = minhash(shingles)
            signatures.append(signature.tobytes())
            lanes.append(signature.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc").cast(pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(set_ids, pa.binary()),
                pa.array(signatures, pa.binary()),
                pa.array(lanes, pa.binary()),
            ],
            ["doc", "n_shingles", "set_id", "signature", "lanes"],
        )


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the ``VALUES`` hash functions."""
    halves = (shingles >> np.uint64(32)).astype(np.uint32)
    signature = np.full(VALUES, 2**32 - 1, np.uint32)
    for start in range(0, len(halves), 1024):
        hashed = (halves[start : start + 1024] ^ _OFFSETS) * _FACTORS
        np.minimum(signature, hashed.min(axis=1), out=signature)
    return signature


def _regions(sets: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Each document's region in every sorted order, and the sizes of those with several.

    ``root`` is the region of the shortest prefix, ``crowded`` whether it was too
    large, so that ``region`` has a longer one.
    """
    step = 4 * VALUES // ORDERS
    prefix = lambda depth: F.xxhash64("tree", F.substring("sorted_by", 1, 4 * depth))
    dealt = (
        sets.withColumn("signature", F.concat("signature", "signature"))
        .select("doc", "lanes", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"))
        .withColumn("sorted_by", F.expr(f"substring(signature, {step} * tree + 1, {4 * DEPTHS[-1]})"))
        .withColumn("region", prefix(DEPTHS[0]))
        .select("doc", "lanes", "tree", "sorted_by", "region", F.col("region").alias("root"), F.lit(False).alias("crowded"))
    )
    for depth in (*DEPTHS[1:], None):
        sizes = scratch.table(dealt.groupBy("region").agg(F.count("*").alias("size")).where("size > 1"))
        too_large = sizes.where(F.col("size") > REGION_SIZE).select("region", F.lit(True).alias("split"))
        if depth is None or too_large.isEmpty():
            break
        dealt = (
            dealt.join(too_large, "region", "left")
            .withColumn("region", F.when(F.col("split"), prefix(depth)).otherwise(F.col("region")))
            .withColumn("crowded", F.col("crowded") | F.col("split").isNotNull())
            .drop("split")
        )
    return dealt.drop("tree", "sorted_by"), sizes


def _candidates(sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs ``a``, ``b`` to confirm, and documents ``a`` with other pairs in a ``region``.

    Documents whose equals beyond the deepest prefix are still too many are compared
    in random parts, which differ from order to order.
    """
    dealt, sizes = _regions(sets, scratch)
    parts = sizes.where(F.col("size") > REGION_SIZE).select("region", F.ceil(F.col("size") / REGION_SIZE).alias("parts"))
    part = F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("doc", "region"), "parts")).otherwise(0)
    shared = (
        probable_matches(dealt, "region", sizes.select("region"))
        .join(parts, "region", "left")
        .select("region", part.alias("part"), (F.col("crowded") | F.col("parts").isNotNull()).alias("crowded"), "doc", "lanes")
    )
    floor = int((percent / 100 - MARGIN) * VALUES)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, crowds, docs, lanes in _whole_regions(batches):
            left, right, open_docs, open_regions = [], [], [], []
            changes = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            bounds = [0, *changes.tolist(), len(keys)]
            for start, end in zip(bounds, bounds[1:]):
                chosen, others = spanning_pairs(lanes[start:end], floor) if end - start > 1 else ([], [])
                left += [docs[start + a] for a, _ in chosen]
                right += [docs[start + b] for _, b in chosen]
                others = [] if crowds[start] else others
                open_docs += [docs[start + i] for i in others]
                open_regions += [keys[start, 0]] * len(others)
            found = np.array([left, right], np.int64).reshape(2, -1)
            columns = [
                [*found.min(axis=0).tolist(), *open_docs],
                [*found.max(axis=0).tolist(), *[None] * len(open_docs)],
                [*[None] * len(left), *open_regions],
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "region"])

    found = (
        shared.repartition("region", "part")
        .sortWithinPartitions("region", "part")
        .mapInArrow(pairs, "a long, b long, region long")
    )
    parted = dealt.where("crowded").select(F.col("doc").alias("a"), F.lit(None).cast("long").alias("b"), F.col("root").alias("region"))
    return found.union(parted)


def _whole_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Columns of the batches, moving the last region to the next batch, where it may go on."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = (
            np.stack([batch.column("region").to_numpy(), batch.column("part").to_numpy()], axis=1),
            batch.column("crowded").to_numpy(zero_copy_only=False),
            batch.column("doc").to_numpy(),
            np.frombuffer(b"".join(batch.column("lanes").to_pylist()), np.uint8).reshape(-1, VALUES),
        )
        if held is not None:
            columns = tuple(np.concatenate(pair) for pair in zip(held, columns))
        differs = np.flatnonzero((columns[0] != columns[0][-1]).any(axis=1))
        cut = int(differs[-1]) + 1 if len(differs) else 0
        if cut:
            yield tuple(column[:cut] for column in columns)
        held = tuple(column[cut:] for column in columns)
    if held is not None:
        yield held


def spanning_pairs(lanes: np.ndarray, floor: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Pairs of rows that agree in ``floor`` or more lanes, enough to span their groups.

    Takes several maximum spanning forests in turn, each without the pairs of
    those before it. Also returns the rows that have further such pairs.
    """
    if len(lanes) == 2:
        return [(0, 1)] if np.count_nonzero(lanes[0] == lanes[1]) >= floor else [], []
    agree = np.empty((len(lanes), len(lanes)), np.int16)
    step = max(1, (1 << 22) // lanes.size)
    for start in range(0, len(lanes), step):
        same = lanes[start : start + step, None, :] == lanes[None, :, :]
        agree[start : start + step] = np.count_nonzero(same, axis=2)
    np.fill_diagonal(agree, 0)
    rows = np.flatnonzero((agree >= floor).any(axis=1))
    agree = agree[np.ix_(rows, rows)]
    pairs = []
    for _ in range(FORESTS if len(rows) else 0):
        forest = _spanning_forest(agree, floor)
        for a, b in forest:
            agree[a, b] = agree[b, a] = 0
            pairs.append((int(rows[a]), int(rows[b])))
    return pairs, rows[(agree >= floor).any(axis=1)].tolist()


def _spanning_forest(weights: np.ndarray, floor: int) -> list[tuple[int, int]]:
    """Edges of a maximum spanning forest over the weights of ``floor`` or more."""
    best = weights[0].copy()
    nearest = np.zeros(len(weights), np.int64)
    best[0] = -1
    edges = []
    for _ in range(len(weights) - 1):
        node = int(best.argmax())
        if best[node] >= floor:
            edges.append((int(nearest[node]), node))
        best[node] = -1
        closer = (weights[node] > best) & (best >= 0)
        best[closer] = weights[node][closer]
        nearest[closer] = node
    return edges


def _confirmed(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            previous = None
            for a, b in zip(text_bytes(batch.column("text_a")), text_bytes(batch.column("text_b"))):
                if a != previous:
                    previous, first = a, shingle_set(a)
                second = shingle_set(b)
                shared = len(np.intersect1d(first, second, assume_unique=True))
                keep.append(100 * shared >= percent * (len(first) + len(second) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = _texts(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc")))
    return (
        pairs.join(texts.toDF("a", "text_a"), "a")
        .join(texts.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(confirm, "a long, b long")
    )


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return probable_matches(docs, "doc", ids).dropDuplicates(["doc"])


def _join_open_groups(
    docs: DataFrame, left_open: DataFrame, components: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """``components`` with the links that regions of several groups still hide."""
    members = scratch.table(
        left_open.join(components.withColumnRenamed("node", "doc"), "doc", "left").select(
            "region", "doc", F.coalesce("component", "doc").alias("component"), F.lit(True).alias("leads")
        )
    )
    unsettled = scratch.table(_unsettled(members))
    if unsettled.isEmpty():
        return components
    links = _links_between_groups(docs, members, unsettled.where("rows = 1"), percent, scratch)
    scattered = members.join(unsettled.where("rows > 1"), "region", "left_semi").select("doc", "component").distinct()
    if not scattered.isEmpty():
        sharing = scratch.table(_by_rare_shingles(docs, scattered, percent, scratch))
        links = links.union(_links_between_groups(docs, sharing, _unsettled(sharing), percent, scratch))
    return connected_components(components.toDF("a", "b").union(links), scratch)


def _unsettled(members: DataFrame) -> DataFrame:
    """The regions with several groups, and how many blocks their comparison takes.

    Every link between groups has an end outside the ``main`` group, and one that
    ``leads``. The fewer of those are compared with the whole region.
    """
    return (
        members.groupBy("region", "component")
        .agg(F.count("*").alias("size"), F.count_if("leads").alias("leading"))
        .groupBy("region")
        .agg(
            F.max_by("component", "size").alias("main"),
            F.sum("size").alias("all"),
            (F.sum("size") - F.max("size")).alias("outside"),
            F.sum("leading").alias("leading"),
        )
        .where("outside > 0 AND leading > 0")
        .select(
            "region",
            "main",
            (F.col("leading") < F.col("outside")).alias("by_lead"),
            F.ceil(F.least("leading", "outside") / REGION_SIZE).alias("rows"),
            F.ceil(F.col("all") / REGION_SIZE).alias("columns"),
        )
    )


def _by_rare_shingles(docs: DataFrame, members: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """The documents once for each of their rarest shingles that others have too, as ``region``.

    Two sets that are similar enough share a shingle among the rarest of the larger
    set and the still fewer rarest of the smaller one, with which it ``leads``.
    """

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(text_bytes(batch.column("text"))):
                found = shingle_set(text).view(np.int64)
                columns = [np.full(len(found), batch.column(name)[row].as_py()) for name in ("doc", "component")]
                columns += [np.full(len(found), len(found)), found]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "component", "n", "region"])

    texts = _texts(docs, members.select("doc")).join(members, "doc").select("doc", "component", "text")
    every = scratch.table(texts.mapInArrow(shingles, "doc long, component long, n long, region long"))
    common = every.groupBy("region").agg(F.count("*").alias("uses")).where("uses > 1")
    alone = F.col("n") - F.count("*").over(W.partitionBy("doc"))
    place = alone + F.row_number().over(W.partitionBy("doc").orderBy("uses", "region"))
    return (
        every.join(common, "region")
        .withColumn("place", place)
        .where(F.expr(f"place <= n - ({percent} * n + 99) div 100 + 1"))
        .withColumn("leads", F.expr(f"place <= n - ({2 * percent} * n + {99 + percent}) div {100 + percent} + 1"))
        .select("region", "doc", "component", "leads")
    )


def _links_between_groups(
    docs: DataFrame, members: DataFrame, unsettled: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Pairs of groups ``a``, ``b`` that a link between two of their documents joins.

    The work is dealt in blocks, so that several tasks can share a region.
    """
    members = scratch.table(members.join(unsettled, "region"))
    place = F.xxhash64("doc", "region")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    chosen = members.where("if(by_lead, leads, component != main)").select(
        "region", F.pmod(place, "rows").alias("row"), every("columns").alias("column"), "doc", "component", F.lit(True).alias("chosen")
    )
    whole = members.select(
        "region", every("rows").alias("row"), F.pmod(place, "columns").alias("column"), "doc", "component", F.lit(False).alias("chosen")
    )

    def compare(block: pa.Table) -> pa.Table:
        sets = [shingle_set(text) for text in text_bytes(block.column("text").combine_chunks())]
        groups = block.column("component").to_numpy()
        is_chosen = block.column("chosen").to_numpy()
        left, right = np.flatnonzero(is_chosen), np.flatnonzero(~is_chosen)
        similar = similar_sets([sets[i] for i in left], [sets[i] for i in right], percent)
        similar &= groups[left][:, None] != groups[right]
        a, b = np.nonzero(similar)
        links = np.unique(np.stack([groups[left[a]], groups[right[b]]], axis=1), axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return (
        chosen.union(whole)
        .join(_texts(docs, members.select("doc")), "doc")
        .groupBy("region", "row", "column")
        .applyInArrow(compare, "a long, b long")
    )


def similar_sets(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` (rows) and ``right`` (columns) have that Jaccard similarity."""
    sizes = [np.array([len(values) for values in side], np.int64) for side in (left, right)]
    shared = np.zeros((len(left), len(right)), np.float32)
    if not shared.size:
        return shared > 0
    flat = [np.concatenate(side) for side in (left, right)]
    common = np.intersect1d(*flat)
    places = []
    for values, counts in zip(flat, sizes):
        found = np.isin(values, common)
        columns = np.searchsorted(common, values[found])
        order = np.argsort(columns)
        places.append((np.repeat(np.arange(len(counts)), counts)[found][order], columns[order]))
    for start in range(0, len(common), 4096):
        tables = []
        for (rows, columns), counts in zip(places, sizes):
            first, last = np.searchsorted(columns, [start, start + 4096])
            table = np.zeros((len(counts), 4096), np.float32)
            table[rows[first:last], columns[first:last] - start] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    return 100 * shared.astype(np.int64) >= percent * (sizes[0][:, None] + sizes[1] - shared.astype(np.int64))
