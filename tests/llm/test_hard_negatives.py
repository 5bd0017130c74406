"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import hard_negatives
from revlens.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, block int, score double"


def by_brute_force(rows: list[tuple], step: int = 10) -> Counter:
    usable = {}
    for key, label, vector in sorted((r for r in rows if None not in r and None not in r[2]), key=lambda r: r[:2]):
        if all(math.isfinite(x) for x in vector):
            usable.setdefault(key, (label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    found = Counter()
    for anchor in (key for key in usable if key % step == 0):
        label, vector = usable[anchor]
        scores = {key: sum(a * b for a, b in zip(vector, other[1])) for key, other in usable.items() if key != anchor}
        order = sorted(scores, key=lambda key: (-scores[key], key))
        for positive in [key for key in order if usable[key][0] == label][:5]:
            top = scores[positive]
            hard = [k for k in order if usable[k][0] != label and 30 * top <= 100 * scores[k] <= 90 * top][:10]
            found.update((anchor, positive, i + 1, k, top, scores[k]) for i, k in enumerate(hard))
    return found


def mined(spark, rows: list[tuple], step: int = 10) -> Counter:
    table = spark.createDataFrame([(*row, "x", 1, 0.5) for row in rows], SCHEMA).repartition(3)
    result = mine_hard_negatives(table, F.col("vec_id") % step == 0)
    assert dict(result.dtypes)["rank"] == "int"
    return Counter(tuple(row) for row in result.collect())


def made_up_vectors(count: int, seed: int = 1) -> list[tuple]:
    """Vectors around a few centres, with ties, copies, zeros and various lengths."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 12))
    rows = []
    for key in range(count):
        vector = centres[key % 6] * rng.choice([0.1, 1, 3]) + rng.normal(size=12) * rng.choice([0, 0.02, 0.5])
        rows.append((key, int(rng.integers(0, 4)), (vector * (key % 17 > 0)).tolist()))
    return rows


@pytest.mark.parametrize("sizes", [{}, {"WINDOW": 3, "ANCHOR_BLOCK": 7, "ROW_BLOCK": 20, "BUFFER": 50}])
def test_equals_brute_force(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rows = made_up_vectors(300)
    expected = by_brute_force(rows)
    assert len(expected) > 500
    assert mined(spark, rows) == expected


def test_odd_rows(spark):
    rows = made_up_vectors(80, seed=2)
    rows += [(None, 1, [1.0]), (100, None, [1.0]), (110, 1, None), (120, 1, [1.0, None]), (130, 1, [float("nan")])]
    rows += [(140, 1, [float("-inf"), 1.0]), (150, 1, []), (160, 2, [1.0, -2.0]), (170, 3, [9.0] * 20), rows[20], rows[30]]
    assert mined(spark, rows) == by_brute_force(rows)


def test_no_rows_no_anchors_and_one_row(spark):
    assert not mined(spark, [])
    assert not mined(spark, [(1, 1, [1.0])])
    assert not mined(spark, [(10, 1, [1.0])])
    assert not mined(spark, [(10, 1, [2.0**20]), (20, 1, [2.0**20]), (30, 2, [2.0**19])])


def test_bounds_hold_and_spare_windows():
    import pyarrow as pa

    rng = np.random.default_rng(3)
    values = np.floor(256 * np.repeat(rng.normal(size=(40, 16)), 50, axis=0) + rng.normal(size=(2000, 16)))
    lengths = np.linalg.norm(values, axis=1)
    references = values[::500] / lengths[::500, None]
    angles = np.arccos(np.clip(values @ references.T / lengths[:, None], -1, 1)).astype("<f4")
    table = pa.table(
        {
            "id": np.arange(2000),
            "label": np.repeat(np.arange(40), 50),
            "length": lengths,
            "angles": [row.tobytes() for row in angles],
            "vector": [row.tobytes() for row in values.astype("<i4")],
        }
    )
    rows = hard_negatives.Vectors(table)
    order, starts = hard_negatives.windows_of(rows)
    lowest, highest = hard_negatives.score_bounds(rows, rows, order, starts)
    scores = (values @ values.T)[:, order]
    assert (np.minimum.reduceat(scores, starts, axis=1) >= lowest).all()
    assert (np.maximum.reduceat(scores, starts, axis=1) <= highest).all()
    assert (highest < 0.5 * lengths[:, None] * lengths.mean()).mean() > 0.15
