"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from revlens.operators.graph import connected_components
from revlens.session import Scratch


def components_by_search(edges):
    smallest = {node: node for edge in edges for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return {node: low for node, low in smallest.items() if node != low}


def found(spark, edges, kind):
    with Scratch(spark, "graph") as scratch:
        links = connected_components(spark.createDataFrame(edges, f"a {kind}, b {kind}"), scratch)
        return {row.node: row.component for row in links.collect()}


def test_long_chains_and_random_links(spark):
    rng = random.Random(1)
    chain = [(n, n + 1) for n in range(100, 180)]
    edges = chain + [(rng.randrange(90), rng.randrange(90)) for _ in range(50)] + [(500 + n, 500) for n in range(40)]
    rng.shuffle(edges)
    assert found(spark, edges, "long") == components_by_search(edges)


def test_string_nodes_and_no_edges(spark):
    edges = [("b", "a"), ("b", "B"), ("", "z"), ("q", "q")]
    assert found(spark, edges, "string") == {"b": "B", "a": "B", "z": ""}
    assert found(spark, [(None, "a")], "string") == {}


@pytest.mark.parametrize("partitions", ["1", "50"])
def test_partitions_do_not_matter(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert found(spark, [(3, 2), (2, 1), (9, 3)], "long") == {2: 1, 3: 1, 9: 1}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
