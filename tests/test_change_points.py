"""Score shifts against a search of all divisions, and on made-up series with known shifts."""

from __future__ import annotations

from datetime import datetime, timezone
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from revlens.operators.change_points import period_starts, rating_change_points


def cheapest_by_search(months: list[list[int]]) -> list[int]:
    found = []
    for cuts in range(len(months)):
        for starts in combinations(range(1, len(months)), cuts):
            bounds = [0, *starts, len(months)]
            cost = 10.0 * (cuts + 1)
            for a, b in zip(bounds, bounds[1:]):
                scores = [s for month in months[a:b] for s in month]
                cost += sum((s - sum(scores) / len(scores)) ** 2 for s in scores)
            found.append((cost, cuts, [0, *starts]))
    least = min(cost for cost, _, _ in found)
    return min((cuts, starts) for cost, cuts, starts in found if cost <= least + 1e-6)[1]


@given(st.lists(st.lists(st.sampled_from([1, 5, 5, 3]), min_size=1, max_size=9), min_size=1, max_size=8))
def test_division_equals_a_search(months):
    n, total, squares = (np.array([sum(s**k for s in month) for month in months], float) for k in (0, 1, 2))
    assert period_starts(n, total, squares) == cheapest_by_search(months)


def test_known_shifts_are_found(spark):
    rows = []
    for month in range(36):
        when = int(datetime(2008 + month // 12, month % 12 + 1, 15, tzinfo=timezone.utc).timestamp())
        scores = {"steady": (4.0, 5.0), "worse": (5.0, 4.0) if month < 14 else (2.0, 1.0)}
        scores["twice"] = (1.0, 1.0) if 10 <= month < 20 else (4.0, 5.0)
        rows += [(product, score, when) for product, pair in scores.items() for score in pair * 3]
    found = rating_change_points(spark.createDataFrame(rows, "product_id string, score double, review_time long").repartition(3))
    periods = {(r.product_id, r.period): (r.year, r.month, r.n_reviews, r.mean_score) for r in found.collect()}
    assert periods == {
        ("steady", 1): (2008, 1, 216, 4.5),
        ("worse", 1): (2008, 1, 84, 4.5),
        ("worse", 2): (2009, 3, 132, 1.5),
        ("twice", 1): (2008, 1, 60, 4.5),
        ("twice", 2): (2008, 11, 60, 1.0),
        ("twice", 3): (2009, 9, 96, 4.5),
    }
