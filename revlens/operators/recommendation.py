"""User-based collaborative filtering for one target user.

For the target ``t`` and every other user ``v``, each review ``t`` wrote is
paired with each review ``v`` wrote of the same product (repeat reviews
multiply). Over those pairs, with ``x`` the target's score and ``y`` the
other's:

    sim(v)  = sum(x*y) / sqrt(sum(x*x) * sum(y*y))     (undefined -> left out)
    N       = first k users by sim descending, then user id descending
    S       = sum of sim over N
    pred(p) = mean_t + sum(sim(v) * (score - mean_v)) / S

over every review of ``p`` by a neighbour, for each product ``t`` never
reviewed. Means cover all of a user's reviews.

The pair sums never need the pairs themselves: with per (user, product)
counts ``c``, sums ``sx`` and sums of squares ``sxx``, a product contributes
``sx_t * sx_v`` to ``sum(x*y)``, ``c_v * sxx_t`` to ``sum(x*x)`` and
``c_t * sxx_v`` to ``sum(y*y)``. So reviews are collapsed per user and
product first (partial aggregation on the map side), and the target's few
rows meet the collapsed co-reviews in one join on product id. Everything
stays in Spark; the only values that reach the driver are the existence
check and, for a random user, one id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import round_half_up
from revlens.session import materialize

#: Neighbourhood size.
DEFAULT_NEIGHBORS = 1000
#: Co-reviews a user needs to be compared at all (rows, not products).
DEFAULT_MIN_COMMON = 1
#: Rows in a recommendation report.
DEFAULT_LIMIT = 20


def rating_groups(reviews: DataFrame) -> DataFrame:
    """Reviews collapsed to one row per user and product.

    Columns: ``user_id, product_id, c`` (reviews), ``sx`` (score sum) and
    ``sxx`` (sum of squared scores).
    """
    return reviews.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum("score").alias("sx"),
        F.sum(F.col("score") * F.col("score")).alias("sxx"),
    )


def user_mean_score(reviews: DataFrame) -> DataFrame:
    """Review count and mean score per user."""
    return (
        reviews.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("score").alias("score_sum"))
        .select(
            "user_id",
            "n_reviews",
            (F.col("score_sum") / F.col("n_reviews")).alias("mean_score"),
        )
    )


def user_products(reviews: DataFrame, user: str) -> DataFrame:
    """Distinct products ``user`` reviewed."""
    return reviews.where(F.col("user_id") == F.lit(user)).select("product_id").distinct()


def _target_rows(reviews: DataFrame, user: str) -> DataFrame:
    return reviews.where(F.col("user_id") == F.lit(user)).select(
        "product_id", F.col("score").alias("target_score")
    )


def co_reviews(reviews: DataFrame, user: str) -> DataFrame:
    """Other users' reviews of the products ``user`` reviewed; repeats stay."""
    return (
        reviews.where(F.col("user_id") != F.lit(user))
        .join(user_products(reviews, user), "product_id", "left_semi")
        .select("user_id", "product_id", "score")
    )


def co_review_counts(
    reviews: DataFrame, user: str, min_common: int = DEFAULT_MIN_COMMON
) -> DataFrame:
    """Users with at least ``min_common`` co-review rows, with their count."""
    return (
        co_reviews(reviews, user)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_co_reviews"))
        .where(F.col("n_co_reviews") >= min_common)
    )


def co_rating_pairs(
    reviews: DataFrame, user: str, min_common: int = DEFAULT_MIN_COMMON
) -> DataFrame:
    """Every (target review, other review) pair on the same product.

    Many-to-many, so repeat reviews multiply. Columns: ``user_id,
    product_id, target_score, score``.
    """
    others = co_reviews(reviews, user)
    if min_common > 1:
        others = others.join(
            co_review_counts(reviews, user, min_common).select("user_id"), "user_id", "left_semi"
        )
    return others.join(_target_rows(reviews, user), "product_id").select(
        "user_id", "product_id", "target_score", "score"
    )


def target_groups(reviews: DataFrame, user: str) -> DataFrame:
    """The target's reviews collapsed per product: ``product_id, tc, tsx, tsxx``."""
    return (
        reviews.where(F.col("user_id") == F.lit(user))
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("tc"),
            F.sum("score").alias("tsx"),
            F.sum(F.col("score") * F.col("score")).alias("tsxx"),
        )
    )


def similarity_from_sums(sxy: F.Column, sxx: F.Column, syy: F.Column) -> F.Column:
    """Cosine over co-rated pairs; null when the denominator is zero."""
    denominator = F.sqrt(sxx * syy)
    return F.when(denominator > 0, sxy / denominator)


def user_similarity(
    reviews: DataFrame,
    user: str,
    min_common: int = DEFAULT_MIN_COMMON,
    target: DataFrame | None = None,
) -> DataFrame:
    """Cosine similarity of every co-reviewing user to ``user``.

    Columns ``user_id, similarity, n_pairs, n_shared_products``; users with an undefined
    similarity (zero denominator) are left out. One shared rating gives 1.0.
    Only reviews of the target's products are aggregated: they are cut out
    by a semi join before the per (user, product) collapse. ``target`` may
    pass the target's groups when they are already computed.
    """
    if target is None:
        target = target_groups(reviews, user)
    others = reviews.where(F.col("user_id") != F.lit(user)).join(
        target.select("product_id"), "product_id", "left_semi"
    )
    joined = rating_groups(others).join(target, "product_id")
    sums = joined.groupBy("user_id").agg(
        F.sum(F.col("tsx") * F.col("sx")).alias("sxy"),
        F.sum(F.col("c") * F.col("tsxx")).alias("sxx"),
        F.sum(F.col("tc") * F.col("sxx")).alias("syy"),
        F.sum(F.col("tc") * F.col("c")).alias("n_pairs"),
        F.sum("c").alias("n_co_reviews"),
        F.count("*").alias("n_shared_products"),
    )
    if min_common > 1:
        sums = sums.where(F.col("n_co_reviews") >= min_common)
    return (
        sums.select(
            "user_id",
            similarity_from_sums(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("similarity"),
            F.col("n_pairs").cast("long"),
            "n_shared_products",
        )
        .where(F.col("similarity").isNotNull())
    )


def _nearest(similarities: DataFrame, k: int) -> DataFrame:
    return similarities.orderBy(F.desc("similarity"), F.desc("user_id")).limit(k)


def neighbor_overlap(reviews: DataFrame, user: str, k: int = DEFAULT_NEIGHBORS) -> DataFrame:
    """Each neighbour of ``user`` with the number of products both reviewed.

    Explains a recommendation: the neighbours and similarities are those of
    ``top_neighbors``. Columns ``neighbor_id, n_shared_products, similarity``.
    """
    return _nearest(user_similarity(reviews, user), k).select(
        F.col("user_id").alias("neighbor_id"), "n_shared_products", "similarity"
    )


def top_neighbors(
    reviews: DataFrame,
    user: str,
    k: int = DEFAULT_NEIGHBORS,
    min_common: int = DEFAULT_MIN_COMMON,
    target: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` users most similar to ``user``; ties to the larger user id.

    Ordered on the unrounded similarity. Columns ``user_id, similarity``.
    """
    return _nearest(user_similarity(reviews, user, min_common, target), k).select(
        "user_id", "similarity"
    )


def neighbor_reviews(reviews: DataFrame, neighbors: DataFrame) -> DataFrame:
    """All reviews by the given neighbours, with each author's similarity.

    ``neighbors`` is a top-k table, at most ``k`` rows, so it is broadcast.
    """
    return reviews.join(F.broadcast(neighbors), "user_id").select(
        "user_id", "product_id", "score", "similarity"
    )


def center_scores(reviews: DataFrame) -> DataFrame:
    """Each review's score minus its author's mean score."""
    means = user_mean_score(reviews).select("user_id", "mean_score")
    return reviews.join(means, "user_id").select(
        "user_id",
        "product_id",
        "score",
        (F.col("score") - F.col("mean_score")).alias("deviation"),
    )


def exclude_reviewed(candidates: DataFrame, reviews: DataFrame, user: str) -> DataFrame:
    """Rows of ``candidates`` whose product ``user`` never reviewed."""
    return candidates.join(user_products(reviews, user), "product_id", "left_anti")


def predict_scores(
    reviews: DataFrame,
    user: str,
    k: int = DEFAULT_NEIGHBORS,
    min_common: int = DEFAULT_MIN_COMMON,
    target: DataFrame | None = None,
) -> DataFrame:
    """Predicted score of every product ``user`` has not reviewed but a neighbour has.

    Columns ``product_id, prediction``; empty when ``user`` has no
    neighbours. Predictions are not clamped to the score range; when every
    neighbour's similarity is 0 the prediction is undefined (null).

    The review table is read three times in all: once for the target's few
    rows (written once and reused), once for the co-reviews of the target's
    products, and once for the neighbours' reviews, which a broadcast semi
    join of the at most ``k`` neighbours cuts out before they are collapsed.
    ``target`` may pass the target's written groups.
    """
    if target is None:
        target = materialize(target_groups(reviews, user), small=True)
    neighbors = materialize(top_neighbors(reviews, user, k, min_common, target), small=True)
    total_sim = neighbors.agg(F.sum("similarity")).scalar()
    target_mean = target.agg(F.sum("tsx") / F.sum("tc")).scalar()
    theirs = reviews.join(F.broadcast(neighbors.select("user_id")), "user_id", "left_semi")
    mine = rating_groups(theirs).join(F.broadcast(neighbors), "user_id")
    means = mine.groupBy("user_id").agg((F.sum("sx") / F.sum("c")).alias("mean_v"))
    contributions = (
        mine.join(target.select("product_id"), "product_id", "left_anti")
        .join(means, "user_id")
        .select(
            "product_id",
            (F.col("similarity") * (F.col("sx") - F.col("c") * F.col("mean_v"))).alias("part"),
        )
    )
    return contributions.groupBy("product_id").agg(
        (target_mean + F.try_divide(F.sum("part"), total_sim)).alias("prediction")
    )


def recommend(
    reviews: DataFrame,
    user: str | None = None,
    k: int = DEFAULT_NEIGHBORS,
    min_common: int = DEFAULT_MIN_COMMON,
    limit: int = DEFAULT_LIMIT,
    seed: int | None = None,
) -> DataFrame:
    """The ``limit`` best predictions for ``user``; unknown users raise ``ValueError``.

    Without a user, the author of one random review is chosen (frequent
    reviewers are likelier; ``seed`` repeats the draw). Ordered and cut on
    the prediction rounded half-up to six decimals, ties to the smaller
    product id.
    """
    if user is None:
        from revlens.operators.sampling import pick_random_user

        user = pick_random_user(reviews, seed).first()["user_id"]
    target = materialize(target_groups(reviews, user), small=True)
    if target.isEmpty():
        raise ValueError(f"unknown user_id: {user!r}")
    return (
        predict_scores(reviews, user, k, min_common, target)
        .orderBy(F.desc(round_half_up("prediction")), F.asc("product_id"))
        .limit(limit)
    )
