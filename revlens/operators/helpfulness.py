"""Reviewer helpfulness adjusted by peers.

For a user ``u`` and a review of product ``p`` with score ``s``:

    u_mean      = mean helpfulness of all of u's reviews
    peer_mean   = mean helpfulness of all reviews of (p, s), u's own included
    adjusted    = u_mean if peer_mean <= u_mean else (u_mean + peer_mean) / 2
    result(u)   = mean of adjusted over u's reviews

A user whose reviews sit among more helpful peers is lifted halfway towards
them. Both means are aggregates joined back, never windows: partial
aggregation shrinks a popular product to one row per score before the
shuffle, and adaptive execution can split a skewed join partition, neither of
which a window over a hot key allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import round_half_up
from revlens.session import materialize

DEFAULT_THRESHOLD = 0
DEFAULT_LIMIT = 20


def _mean(total: str, count: str) -> F.Column:
    return F.col(total) / F.col(count)


def user_mean_helpfulness(reviews: DataFrame) -> DataFrame:
    """Review count and mean helpfulness per user (unvoted reviews count as 0)."""
    return (
        reviews.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("helpfulness").alias("h_sum"))
        .select("user_id", "n_reviews", _mean("h_sum", "n_reviews").alias("mean_helpfulness"))
    )


def peer_helpfulness(reviews: DataFrame) -> DataFrame:
    """Review count and mean helpfulness per product and exact score."""
    return (
        reviews.groupBy("product_id", "score")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("helpfulness").alias("h_sum"))
        .select(
            "product_id",
            "score",
            "n_reviews",
            _mean("h_sum", "n_reviews").alias("mean_helpfulness"),
        )
    )


def _lift(user_mean: F.Column, peer_mean: F.Column) -> F.Column:
    return F.when(peer_mean <= user_mean, user_mean).otherwise((user_mean + peer_mean) / 2)


def adjust_helpfulness(reviews: DataFrame) -> DataFrame:
    """Every review with its author's mean, its peers' mean and the lifted value.

    Columns: ``user_id, product_id, score, helpfulness, user_mean, peer_mean,
    adjusted``; ``adjusted >= user_mean`` always.
    """
    users = user_mean_helpfulness(reviews).select(
        "user_id", F.col("mean_helpfulness").alias("user_mean")
    )
    peers = peer_helpfulness(reviews).select(
        "product_id", "score", F.col("mean_helpfulness").alias("peer_mean")
    )
    return (
        reviews.join(peers, ["product_id", "score"])
        .join(users, "user_id")
        .select(
            "user_id",
            "product_id",
            "score",
            "helpfulness",
            "user_mean",
            "peer_mean",
            _lift(F.col("user_mean"), F.col("peer_mean")).alias("adjusted"),
        )
    )


def _user_groups(reviews: DataFrame) -> DataFrame:
    """Reviews collapsed to (user, product, score) with count and helpfulness sum."""
    return reviews.groupBy("user_id", "product_id", "score").agg(
        F.count(F.lit(1)).alias("n"), F.sum("helpfulness").alias("h_sum")
    )


def helpfulness_from_groups(groups: DataFrame) -> DataFrame:
    """Peer-adjusted helpfulness from reviews collapsed per (user, product, score).

    ``groups`` has ``user_id, product_id, score, n`` (reviews) and ``h_sum``
    (their helpfulness sum); each row stands for ``n`` reviews with the same
    peer group. Output: ``user_id, n_reviews, h_sum, user_helpfulness`` for
    every user, including users at 0.
    """
    peers = groups.groupBy("product_id", "score").agg(
        (F.sum("h_sum") / F.sum("n")).alias("peer_mean")
    )
    users = groups.groupBy("user_id").agg(
        F.sum("n").alias("n_reviews"), F.sum("h_sum").alias("user_h_sum")
    ).withColumn("user_mean", F.col("user_h_sum") / F.col("n_reviews"))
    lifted = (
        groups.join(peers, ["product_id", "score"])
        .join(users, "user_id")
        .select(
            "user_id",
            "n_reviews",
            F.col("user_h_sum").alias("h_sum"),
            (F.col("n") * _lift(F.col("user_mean"), F.col("peer_mean"))).alias("adjusted_sum"),
        )
    )
    return lifted.groupBy("user_id", "n_reviews", "h_sum").agg(
        (F.sum("adjusted_sum") / F.col("n_reviews")).alias("user_helpfulness"),
    )


def adjusted_user_helpfulness(reviews: DataFrame) -> DataFrame:
    """Peer-adjusted helpfulness of every user, including users at 0.

    The reviews are first collapsed to one row per user, product and score,
    so repeat reviews travel once, and the collapsed table is written once
    because three branches read it. Columns: ``user_id, n_reviews, h_sum,
    user_helpfulness``.
    """
    return helpfulness_from_groups(materialize(_user_groups(reviews)))


def user_helpfulness(reviews: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Peer-adjusted helpfulness of every user strictly above ``threshold``.

    Columns ``user_id, user_helpfulness``. With the default threshold of 0,
    users whose reviews nobody found helpful are left out.
    """
    return (
        adjusted_user_helpfulness(reviews)
        .where(F.col("user_helpfulness") > F.lit(threshold))
        .select("user_id", "user_helpfulness")
    )


def top_helpful_users(
    reviews: DataFrame, threshold: float = DEFAULT_THRESHOLD, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """The ``limit`` most helpful users above ``threshold``.

    Ordered and cut on the value rounded half-up to six decimals, ties to the
    smaller user id.
    """
    return (
        user_helpfulness(reviews, threshold)
        .orderBy(F.desc(round_half_up("user_helpfulness")), F.asc("user_id"))
        .limit(limit)
    )


def user_review_summary(reviews: DataFrame) -> DataFrame:
    """One profile row per reviewer.

    Columns: ``user_id, n_reviews, n_products, mean_score, mean_helpfulness,
    adjusted_helpfulness, first_review_time, last_review_time``. Users at 0
    helpfulness are kept. Built from the (user, product, score) collapse, so
    the review table is shuffled once for all of it.
    """
    groups = materialize(
        reviews.groupBy("user_id", "product_id", "score").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("helpfulness").alias("h_sum"),
            F.min("review_time").alias("t_min"),
            F.max("review_time").alias("t_max"),
        )
    )
    peers = groups.groupBy("product_id", "score").agg(
        (F.sum("h_sum") / F.sum("n")).alias("peer_mean")
    )
    users = groups.groupBy("user_id").agg(
        F.sum("n").alias("n_reviews"),
        F.countDistinct("product_id").alias("n_products"),
        (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean_score"),
        (F.sum("h_sum") / F.sum("n")).alias("mean_helpfulness"),
        F.min("t_min").alias("first_review_time"),
        F.max("t_max").alias("last_review_time"),
    )
    adjusted = (
        groups.join(peers, ["product_id", "score"])
        .join(users.select("user_id", "mean_helpfulness", "n_reviews"), "user_id")
        .groupBy("user_id", "n_reviews")
        .agg(
            (
                F.sum(F.col("n") * _lift(F.col("mean_helpfulness"), F.col("peer_mean")))
                / F.col("n_reviews")
            ).alias("adjusted_helpfulness")
        )
        .drop("n_reviews")
    )
    return users.join(adjusted, "user_id").select(
        "user_id",
        "n_reviews",
        "n_products",
        "mean_score",
        "mean_helpfulness",
        "adjusted_helpfulness",
        "first_review_time",
        "last_review_time",
    )
