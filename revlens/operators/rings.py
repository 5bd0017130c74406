"""Rings of reviewers who repeatedly agree on a product at about the same time.

Linked reviewers agree on at least half of the products of either, so they also
agree on one of the rarer ones. Only the rarer products of each reviewer bring
candidates together: the most reviewed product of all is never paired, however
many reviews it has. Reviewers with the very same reviews are compared as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.graph import connected_components
from revlens.session import Scratch

#: How far apart two reviews that agree may be: 30 days.
MAX_SECONDS = 2_592_000
MIN_PRODUCTS = 2


def reviewer_rings(
    reviews: DataFrame, max_seconds: int = MAX_SECONDS, min_products: int = MIN_PRODUCTS
) -> DataFrame:
    """The ring of every reviewer who is linked to another.

    Two reviewers agree on a product if both gave it the same score within
    ``max_seconds``. They are linked if they agree on at least ``min_products``
    products (two or more) and on at least half of the products that the one
    reviewed and half of those that the other reviewed. A ring is everybody connected by
    links, over any number of others.

    Returns ``user_id``, ``ring_id`` (smallest user id of the ring),
    ``ring_size`` and ``n_links`` (reviewers directly linked to this one).
    Repeated reviews change nothing; the empty string is a reviewer, null is not.
    """
    facts = (
        reviews.where("user_id IS NOT NULL AND product_id IS NOT NULL")
        .select(F.col("user_id").alias("user"), F.col("product_id").alias("product"), "score", F.col("review_time").alias("time"))
        .distinct()
    )
    with Scratch(reviews.sparkSession, "reviewer-rings") as scratch:
        users = scratch.table(_same_reviews(facts, min_products))
        groups = scratch.table(users.groupBy("same").agg(F.min("user").alias("first"), F.count("*").alias("size"), F.first("products").alias("products")))
        placed = scratch.table(_rarest_first(facts, groups, min_products))
        links = scratch.table(_links(placed, max_seconds, scratch))
        both = links.union(links.select("b", "a")).toDF("first", "other")
        sizes = groups.select(F.col("first").alias("other"), F.col("size").alias("others"))
        n_others = both.join(sizes, "other").groupBy("first").agg(F.sum("others").alias("n_others"))
        rings = connected_components(links, scratch).withColumnRenamed("node", "first")
        found = scratch.table(
            groups.join(n_others, "first", "left")
            .join(rings, "first", "left")
            .select(
                "same",
                F.coalesce("component", "first").alias("ring_id"),
                "size",
                (F.col("size") - 1 + F.coalesce("n_others", F.lit(0))).alias("n_links"),
            )
            .where("n_links > 0")
        )
        ring_sizes = found.groupBy("ring_id").agg(F.sum("size").alias("ring_size"))
        return scratch.result(
            users.join(found.join(ring_sizes, "ring_id"), "same").select(
                F.col("user").alias("user_id"), "ring_id", "ring_size", "n_links"
            )
        )


def _needed(products: Column, min_products: int) -> Column:
    """On how many products somebody has to agree with anyone linked to them."""
    return F.greatest(F.lit(min_products), F.ceil(products / 2))


def _same_reviews(facts: DataFrame, min_products: int) -> DataFrame:
    """``user``, number of ``products``, and ``same``, equal for users with the same reviews."""
    hashes = [F.xxhash64(F.lit(salt), "product", "score", "time") for salt in (1, 2)]
    per_product = facts.groupBy("user", "product").agg(*[F.bit_xor(h).alias(f"h{i}") for i, h in enumerate(hashes)])
    users = per_product.groupBy("user").agg(F.count("*").alias("products"), F.bit_xor("h0").alias("h0"), F.bit_xor("h1").alias("h1"))
    return users.where(F.col("products") >= min_products).select("user", "products", F.struct("products", "h0", "h1").alias("same"))


def _rarest_first(facts: DataFrame, groups: DataFrame, min_products: int) -> DataFrame:
    """The reviews of one user of each group, products numbered from the least reviewed on."""
    kept = facts.join(groups.select(F.col("first").alias("user"), "products"), "user")
    reviewers = kept.groupBy("product").agg(F.count("*").alias("reviews"))
    rarest = Window.partitionBy("user").orderBy("reviews", "product")
    return (
        kept.join(reviewers, "product")
        .withColumn("place", F.dense_rank().over(rarest))
        .withColumn("needed", _needed(F.col("products"), min_products))
        .drop("reviews")
    )


def _links(placed: DataFrame, max_seconds: int, scratch: Scratch) -> DataFrame:
    """Linked users ``a`` < ``b``."""
    # Of the products that two linked users agree on, the rarest has so many behind it.
    early = placed.where("place <= products - needed + 1").withColumn("left", F.col("products") - F.col("place") + 1)
    slot = F.floor(F.col("time") / max_seconds)
    columns = ["user", "time", "needed", "left"]
    one = early.select("product", "score", slot.alias("slot"), *[F.col(c).alias(f"{c}_a") for c in columns])
    other = early.select(
        "product",
        "score",
        F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot"),
        *[F.col(c).alias(f"{c}_b") for c in columns],
    )
    near = F.abs(F.col("time_a") - F.col("time_b")) <= max_seconds
    enough = F.least("left_a", "left_b") >= F.greatest("needed_a", "needed_b")
    pairs = scratch.table(
        one.join(other, ["product", "score", "slot"])
        .where((F.col("user_a") < F.col("user_b")) & near & enough)
        .select("user_a", "user_b")
        .distinct()
    )
    facts = ["user", "product", "score", "time"]
    of_a = placed.select(*[F.col(c).alias(f"{c}_a") for c in facts], "needed")
    of_b = placed.select(*[F.col(c).alias(f"{c}_b") for c in facts], F.col("needed").alias("needed_b"))
    same = [F.col(f"{c}_a") == F.col(f"{c}_b") for c in ("product", "score")]
    return (
        pairs.join(of_a, "user_a")
        .join(of_b.withColumnRenamed("user_b", "user"), [F.col("user_b") == F.col("user"), *same])
        .where(near)
        .groupBy("user_a", "user_b", F.greatest("needed", "needed_b").alias("needed"))
        .agg(F.count_distinct("product_a").alias("agreed"))
        .where("agreed >= needed")
        .select(F.col("user_a").alias("a"), F.col("user_b").alias("b"))
    )
