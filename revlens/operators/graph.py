"""Connected components of link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest reachable node of every node that an edge touches.

    ``edges`` has the columns ``a`` and ``b``, of any one type that can be
    ordered; edges with a null end and from a node to itself are ignored.
    Returns ``node`` and ``component``; a component's smallest node has no row
    of its own. Each round hangs every node's larger neighbours, then its
    smaller ones, on the smallest neighbour, so the number of rounds grows with
    the logarithm of the graph's size. Only a count and a checksum reach the
    driver.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    links = scratch.table(links.where("node > component").distinct())
    before = None
    while (now := _summary(links)) != before:
        before = now
        links = scratch.table(_hang_smaller(_hang_larger(links)))
    return links


def _summary(links: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("component", "node")).toDF("centre", "other")
    smallest = both.groupBy("centre").agg(F.min("other").alias("smallest"))
    smallest = smallest.select("centre", F.least("centre", "smallest").alias("smallest"))
    return (
        both.where("other > centre")
        .join(smallest, "centre")
        .select(F.col("other").alias("node"), F.col("smallest").alias("component"))
        .distinct()
    )


def _hang_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("component").alias("smallest"))
    moved = (
        links.join(smallest, "node")
        .where("component > smallest")
        .select(F.col("component").alias("node"), F.col("smallest").alias("component"))
    )
    return moved.union(smallest).distinct()
