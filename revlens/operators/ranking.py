"""Product ranking by Bayesian mean score.

A product's mean is shrunk towards the mean of all reviews with a prior of
``min_votes`` pseudo-reviews:

    bayes(p) = (s_p + m * C) / (n_p + m)

where ``n_p`` and ``s_p`` are the product's review count and score sum and
``C`` is the mean over all reviews (not the mean of product means). ``m`` is a
weight, not a cut-off: a product with one review is still ranked.

The plan is one partial-then-final aggregation per product. ``C`` comes from
the per-product aggregate through a scalar subquery, so the review table is
scanned once and no cross join or driver round trip is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.columns import round_half_up, utc_year

#: Weight of the prior in pseudo-reviews.
DEFAULT_MIN_VOTES = 150
#: Rows in a ranking report.
DEFAULT_LIMIT = 20


def product_stats(reviews: DataFrame) -> DataFrame:
    """Review count, score sum and mean score per product."""
    return (
        reviews.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("score").alias("score_sum"))
        .withColumn("mean_score", F.col("score_sum") / F.col("n_reviews"))
    )


def review_totals(reviews: DataFrame) -> DataFrame:
    """One row: number of reviews and their mean score (null when empty)."""
    return reviews.agg(
        F.count(F.lit(1)).alias("n_reviews"),
        (F.sum("score") / F.count(F.lit(1))).alias("mean_score"),
    ).select(F.col("n_reviews").cast("long"), "mean_score")


def _scored(stats: DataFrame, prior_mean, min_votes: int) -> DataFrame:
    m = F.lit(float(min_votes))
    return stats.withColumn(
        "bayes_score",
        (F.col("score_sum") + m * prior_mean) / (F.col("n_reviews") + m),
    )


def bayesian_scores(reviews: DataFrame, min_votes: int = DEFAULT_MIN_VOTES) -> DataFrame:
    """Bayesian mean score of every reviewed product.

    Columns: ``product_id, n_reviews, mean_score, bayes_score``. The score
    always lies between the product's mean and the global mean.
    """
    stats = product_stats(reviews)
    prior = stats.agg(F.sum("score_sum") / F.sum("n_reviews")).scalar()
    return _scored(stats, prior, min_votes).select(
        "product_id", "n_reviews", "mean_score", "bayes_score"
    )


def rank_products(
    reviews: DataFrame, min_votes: int = DEFAULT_MIN_VOTES, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """The ``limit`` best products by Bayesian score.

    Ordered and cut on the score rounded half-up to six decimals, ties to the
    smaller product id. Planned as a per-partition top-k merged once.
    """
    # The score reads the sum first, so the prior's aggregate must list it first to be shared.
    stats = reviews.groupBy("product_id").agg(
        F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("n_reviews")
    )
    prior = stats.agg(F.sum("score_sum") / F.sum("n_reviews")).scalar()
    return (
        _scored(stats, prior, min_votes)
        .orderBy(F.desc(round_half_up("bayes_score")), F.asc("product_id"))
        .limit(limit)
        .select("product_id", "bayes_score")
    )


def rank_products_by_year(
    reviews: DataFrame, min_votes: int = DEFAULT_MIN_VOTES, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """The ``limit`` best products of every UTC year, each year with its own prior.

    Columns: ``year, position, product_id, bayes_score``. The per-year prior
    comes from a table with one row per calendar year, which is broadcast.
    The ranking window keeps ``limit`` rows per year; Spark inserts a partial
    group limit before the shuffle, so a year with millions of products never
    lands whole in one task.
    """
    yearly = (
        reviews.withColumn("year", utc_year("review_time"))
        .groupBy("year", "product_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("score").alias("score_sum"))
    )
    priors = yearly.groupBy("year").agg(
        (F.sum("score_sum") / F.sum("n_reviews")).alias("prior_mean")
    )
    scored = _scored(yearly.join(F.broadcast(priors), "year"), F.col("prior_mean"), min_votes)
    order = Window.partitionBy("year").orderBy(
        F.desc(round_half_up("bayes_score")), F.asc("product_id")
    )
    return (
        scored.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= limit)
        .select("year", F.col("position").cast("int"), "product_id", "bayes_score")
    )
