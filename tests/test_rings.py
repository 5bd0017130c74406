"""Reviewer rings against all pairs, with a product that most users reviewed. Reviews are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from revlens.operators.rings import reviewer_rings

DAY = 86_400
SCHEMA = "user_id string, product_id string, score double, review_time bigint"


def by_brute_force(rows):
    facts = defaultdict(set)
    for user, product, score, time in rows:
        if user is not None and product is not None:
            facts[user].add((product, score, time))
    products = {user: {p for p, _, _ in own} for user, own in facts.items()}
    links = defaultdict(set)
    for a in facts:
        for b in facts:
            agreed = {p for p, s, t in facts[a] for q, r, u in facts[b] if (p, s) == (q, r) and abs(t - u) <= 30 * DAY}
            if a != b and len(agreed) >= 2 and 2 * len(agreed) >= max(len(products[a]), len(products[b])):
                links[a].add(b)
    found = {}
    for user in links:
        ring, edge = {user}, [user]
        while edge:
            edge = [o for u in edge for o in links[u] if o not in ring and not ring.add(o)]
        found[user] = (min(ring), len(ring), len(links[user]))
    return found


def made_up_reviews(seed: int):
    rng = random.Random(seed)
    rows = []
    for user in range(130):
        ring = user // 6
        for product in rng.sample(range(40), rng.choice([1, 1, 2, 6])):
            rows.append((f"u{user}", f"p{product}", float(rng.randint(1, 5)), rng.randrange(4000) * DAY))
        if user % 2:
            for n in range(rng.choice([3, 4, 5])):
                start = (1000 + 40 * ring + rng.choice([0, 0, 15, 29, 31])) * DAY
                rows.append((f"u{user}", f"ring{ring}-{n}", 5.0, start))
        if user % 10:
            rows.append((f"u{user}", "everybody's", 5.0, 100 * DAY + rng.randrange(40) * DAY))
    copies = [(f"copy{n}", p, s, t) for n in range(9) for p, s, t in [("x", 1.0, 0), ("y", 2.0, 0)]]
    odd = [("", "x", 1.0, 5), ("", "y", 2.0, -5), (None, "x", 1.0, 5), (None, "y", 2.0, 5), ("one", "x", 1.0, 0)]
    return rows + copies + odd + rows[::7]


@pytest.mark.parametrize("seed", [1, 2])
def test_rings_equal_brute_force(spark, seed):
    rows = made_up_reviews(seed)
    found = reviewer_rings(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    expected = by_brute_force(rows)
    assert len(expected) > 40
    assert {row.user_id: (row.ring_id, row.ring_size, row.n_links) for row in found} == expected
    assert len(found) == len(expected)


def test_the_most_reviewed_product_is_never_paired(spark):
    from revlens.operators import rings

    rows = [(f"u{n}", product, 5.0, 0) for n in range(300) for product in ("everybody's", f"own{n}", f"other{n}")]
    facts = spark.createDataFrame(rows, "user string, product string, score double, time bigint")
    groups = facts.groupBy("user").count().toDF("first", "products")
    placed = rings._rarest_first(facts, groups, 2)
    assert placed.where("place <= products - needed + 1 AND product = \"everybody's\"").count() == 0


def test_no_reviews(spark):
    assert reviewer_rings(spark.createDataFrame([], SCHEMA)).count() == 0
