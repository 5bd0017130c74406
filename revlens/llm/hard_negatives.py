"""Hard negatives for contrastive training, by exact search behind an angular filter.

For an anchor and one of its nearest vectors of the same label, a hard negative
is a vector of another label whose score comes close to the positive's, but stays
below it. Scores are integer inner products of scaled vectors.

Every vector stores its length and its angles to a few reference directions. By
the triangle inequality, two vectors' angles to one reference bound the angle
between them, and so, times both lengths, their score. Vectors lie in windows
of one label and similar angles. An anchor's integer scores are worked out only for
windows whose bounds overlap the scores it still looks for. Anchors and
vectors meet block by block, so a task holds one bounded block of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import Scratch

SCALE = 256
#: Scaled vectors are shorter than this, so that doubles hold every score exactly.
LONGEST = 2.0**26
#: The reference directions come from so many vectors, drawn by a hash of their ids.
SAMPLE = 2048
REFERENCES = 8
ANCHOR_BLOCK = 2048
ROW_BLOCK = 16384
WINDOW = 256
#: What rounding may add to an angle or, as a share of both lengths, to a score.
ANGLE_SLACK = 1e-5
SCORE_SLACK = 1e-9
#: Candidates that a task gathers before it cuts them to the best.
BUFFER = 1 << 19


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
    positives: int = 5,
    negatives: int = 10,
    percents: tuple[int, int] = (30, 90),
) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its first ``positives``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Positives are other vectors of the
    anchor's label; a negative has another label and a score within ``percents``
    of the positive's. Higher scores come first, ties by smaller id. Components are
    scaled by ``SCALE`` and rounded down.

    Rows with a null id or label, a null vector, or a null or non-finite component take no
    part, nor do vectors of a length of ``LONGEST / SCALE`` (262,144) or more. Of
    rows that repeat an id, only the smallest in label and vector counts. Missing
    components of shorter vectors are zeros. Other columns are ignored.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    with Scratch(vectors.sparkSession, "hard-negatives") as scratch:
        rows = scratch.table(rows.mapInArrow(_with_angles(_references(rows)), _STORED))
        rows = scratch.table(rows.groupBy("id").agg(F.min(F.struct(*rows.columns[1:])).alias("row")).select("id", "row.*"))
        rows, blocks = _dealt(rows)
        anchors = scratch.table(rows.where("is_anchor").drop("block", "is_anchor"))
        anchor_blocks = -(-anchors.count() // ANCHOR_BLOCK)
        if not anchor_blocks:
            return vectors.sparkSession.createDataFrame([], _NONE)
        any_score = anchors.withColumn("targets", F.array().cast("array<long>"))
        found = _search(rows, blocks, any_score, anchor_blocks, positives, None)
        found = scratch.table(found.select("anchor", F.col("place").alias("target"), F.col("id").alias("positive"), F.col("score").alias("positive_score")))
        wanted = found.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("target", "positive_score"))).alias("targets"))
        wanted = anchors.join(wanted.select(F.col("anchor").alias("id"), "targets.positive_score"), "id")
        wanted = wanted.withColumnRenamed("positive_score", "targets")
        hard = _search(rows, blocks, wanted, anchor_blocks, negatives, percents)
        return scratch.result(hard.join(found, ["anchor", "target"]).selectExpr(*_RESULT))


_STORED = "id long, label long, is_anchor boolean, vector binary, length double, angles binary, region int"
_RESULT = (
    "anchor AS anchor_id",
    "positive AS positive_id",
    "place AS rank",
    "id AS negative_id",
    "positive_score",
    "score AS negative_score",
)
_NONE = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def scaled(vectors: list) -> np.ndarray:
    """The vectors as rows of whole numbers, shorter ones filled up with zeros."""
    matrix = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return np.floor(SCALE * matrix)


def _references(rows: DataFrame) -> np.ndarray:
    """Directions far apart from each other, each that of a sampled vector."""
    sample = rows.orderBy(F.xxhash64("id"), "id", "label").select("vector").limit(SAMPLE).collect()
    directions = scaled([row.vector for row in sample])
    lengths = np.linalg.norm(directions, axis=1)
    directions = directions[(lengths > 0) & (lengths < LONGEST)]
    if not len(directions):
        return np.zeros((1, 1))
    directions /= np.linalg.norm(directions, axis=1)[:, None]
    nearest = directions @ directions[0]
    chosen = [0]
    while len(chosen) < min(REFERENCES, len(directions)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, directions @ directions[chosen[-1]])
    return directions[chosen]


def _with_angles(references: np.ndarray):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = scaled(batch.column("vector").to_pylist())
            lengths = np.linalg.norm(values, axis=1)
            kept = np.flatnonzero(lengths < LONGEST)
            values, lengths = values[kept], lengths[kept]
            width = min(values.shape[1], references.shape[1])
            cosines = values[:, :width] @ references[:, :width].T / np.maximum(lengths, 1)[:, None]
            angles = np.arccos(np.clip(cosines, -1, 1)).astype("<f4")
            columns = batch.select(["id", "label", "is_anchor"]).take(pa.array(kept)).columns
            binary = lambda table: pa.array([row.tobytes() for row in table], pa.binary())
            columns += [binary(values.astype("<i4")), pa.array(lengths), binary(angles), pa.array(angles.argmin(axis=1), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, [name.split()[0] for name in _STORED.split(", ")])

    return measure


def _dealt(rows: DataFrame) -> tuple[DataFrame, int]:
    """Put the vectors nearest to one reference into blocks; also returns their number.

    At most one row for each reference direction reaches the driver.
    """
    sizes = dict(rows.groupBy("region").count().collect())
    firsts, counts, blocks = [], [], 0
    for region in range(max(sizes, default=0) + 1):
        firsts.append(F.lit(blocks))
        counts.append(F.lit(-(-sizes.get(region, 0) // ROW_BLOCK) or 1))
        blocks += -(-sizes.get(region, 0) // ROW_BLOCK)
    of_region = lambda values: F.element_at(F.array(*values), F.col("region") + 1)
    block = of_region(firsts) + F.pmod(F.xxhash64("id"), of_region(counts))
    return rows.withColumn("block", block.cast("int")), blocks


def _search(
    rows: DataFrame, blocks: int, anchors: DataFrame, anchor_blocks: int, best: int, percents: tuple[int, int] | None
) -> DataFrame:
    """The ``best`` vectors for each anchor and target score, with their ``place`` among them.

    With ``percents``, vectors of other labels whose score lies within these
    percents of the target; without, others of the anchor's label, of any score.
    """

    def search(key: tuple, block: pa.Table, asking: pa.Table) -> pa.Table:
        columns = best_in_block(Vectors(block), Vectors(asking), asking.column("targets").to_pylist(), best, percents)
        return pa.table(dict(zip(["anchor", "target", "id", "score"], columns)))

    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = anchors.withColumn("anchor_block", F.pmod(F.xxhash64("id"), F.lit(anchor_blocks)).cast("int"))
    found = (
        rows.drop("is_anchor", "region")
        .withColumn("anchor_block", every(anchor_blocks))
        .groupBy("block", "anchor_block")
        .cogroup(asked.drop("region").withColumn("block", every(blocks)).groupBy("block", "anchor_block"))
        .applyInArrow(search, "anchor long, target int, id long, score long")
    )
    first = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= best)


class Vectors:
    """Arrays of a block's ids, labels, vectors, lengths and angles."""

    def __init__(self, table: pa.Table):
        self.ids = table.column("id").to_numpy()
        self.labels = table.column("label").to_numpy()
        self.lengths = table.column("length").to_numpy()
        self.angles = np.array([np.frombuffer(row, "<f4") for row in table.column("angles").to_pylist()], np.float64)
        vectors = [np.frombuffer(row, "<i4") for row in table.column("vector").to_pylist()]
        self.values = np.zeros((len(vectors), max(map(len, vectors), default=0)))
        for row, vector in zip(self.values, vectors):
            row[: len(vector)] = vector


def windows_of(rows: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """An order of the vectors by label and angle, and where in it each window starts."""
    nearest = rows.angles.min(axis=1) if len(rows.ids) else rows.lengths
    order = np.lexsort((nearest, rows.labels))
    labels = rows.labels[order]
    changes = np.flatnonzero(np.diff(labels, prepend=labels[:1] - 1))
    ends = np.append(changes[1:], len(order))
    starts = [np.arange(start, end, WINDOW) for start, end in zip(changes, ends)]
    return order, np.concatenate(starts or [changes])


def score_bounds(anchors: Vectors, rows: Vectors, order: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score that each anchor (row) can have in each window (column)."""
    narrowest = np.zeros((len(anchors.ids), len(starts)))
    widest = np.full(narrowest.shape, np.pi)
    for reference in range(rows.angles.shape[1]):
        own = anchors.angles[:, reference, None]
        angles = rows.angles[order, reference]
        low, high = np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts)
        narrowest = np.maximum(narrowest, np.maximum(own - high, low - own))
        around = np.where(own + low >= np.pi, 2 * np.pi - own - low, np.pi)
        widest = np.minimum(widest, np.where(own + high <= np.pi, own + high, around))
    shortest, longest = (f.reduceat(rows.lengths[order], starts) for f in (np.minimum, np.maximum))
    highest = np.cos(np.clip(narrowest - ANGLE_SLACK, 0, np.pi))
    lowest = np.cos(np.clip(widest + ANGLE_SLACK, 0, np.pi))
    highest *= np.where(highest > 0, longest, shortest)
    lowest *= np.where(lowest > 0, shortest, longest)
    slack = SCORE_SLACK * longest + 1e-6
    own = anchors.lengths[:, None]
    return own * (lowest - slack), own * (highest + slack)


def best_in_block(
    rows: Vectors, anchors: Vectors, targets: list[list[int]], best: int, percents: tuple[int, int] | None
) -> list[np.ndarray]:
    """Anchor id, target's place from 1, id and score of the best vectors of a block."""
    slots = max(map(len, targets), default=0) if percents else 1
    found = [np.zeros((4, 0), np.int64)]
    if not (len(rows.ids) and len(anchors.ids) and slots):
        return list(found[0])
    floors = np.full((len(anchors.ids), slots), np.inf if percents else -np.inf)
    ceilings = -floors
    for anchor, scores in enumerate(targets if percents else []):
        floors[anchor, : len(scores)] = [-(-percents[0] * score // 100) for score in scores]
        ceilings[anchor, : len(scores)] = [percents[1] * score // 100 for score in scores]
    width = max(rows.values.shape[1], anchors.values.shape[1])
    vectors, asking = (np.pad(side.values, ((0, 0), (0, width - side.values.shape[1]))) for side in (rows, anchors))
    order, starts = windows_of(rows)
    lowest, highest = score_bounds(anchors, rows, order, starts)
    highest_wanted = ceilings.max(axis=1)
    held = 0
    for window, (start, end) in enumerate(zip(starts, np.append(starts[1:], len(order)))):
        members = order[start:end]
        fits = (anchors.labels == rows.labels[members[0]]) == (percents is None)
        fits &= (highest[:, window] >= floors.min(axis=1)) & (lowest[:, window] <= highest_wanted)
        chosen = np.flatnonzero(fits)
        if not len(chosen):
            continue
        scores = asking[chosen] @ vectors[members].T
        if percents is None:
            scores[anchors.ids[chosen, None] == rows.ids[members]] = np.nan
        for slot in range(slots):
            inside = (scores >= floors[chosen, slot, None]) & (scores <= ceilings[chosen, slot, None])
            a, b = np.nonzero(inside)
            found.append(np.stack([chosen[a], np.full(len(a), slot), rows.ids[members[b]], scores[a, b].astype(np.int64)]))
            held += len(a)
        if held > BUFFER:
            found, held = [first_of_each(np.concatenate(found, axis=1), best, floors)], 0
    anchor, slot, ids, scores = first_of_each(np.concatenate(found, axis=1), best, floors)
    return [anchors.ids[anchor], (slot + 1).astype(np.int32), ids, scores]


def first_of_each(found: np.ndarray, best: int, floors: np.ndarray) -> np.ndarray:
    """The ``best`` columns of each anchor and slot; raises ``floors`` to the last one's score."""
    found = found[:, np.lexsort((found[2], -found[3], found[1], found[0]))]
    new = np.flatnonzero((np.diff(found[:2], axis=1, prepend=-1) != 0).any(axis=0))
    place = np.arange(found.shape[1]) - np.repeat(new, np.diff(new, append=found.shape[1]))
    last = found[:, place == best - 1]
    floors[last[0], last[1]] = last[3]
    return found[:, place < best]
