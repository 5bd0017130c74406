"""The five command reports, each written as one CSV file.

Every report computes its rows lazily, writes them once with a header in
result order (replacing earlier output) and returns the file read back, so
the caller sees exactly what was written and nothing is computed twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import round_half_up
from revlens.operators import helpfulness, ranking, recommendation, sampling, trends
from revlens.sources.csv import read_csv, write_csv


def _written(result: DataFrame, path: str, order_by) -> DataFrame:
    write_csv(result, path, order_by=order_by)
    return read_csv(result.sparkSession, path, result.schema)


def rank_report(
    reviews: DataFrame,
    path: str,
    min_votes: int = ranking.DEFAULT_MIN_VOTES,
    limit: int = ranking.DEFAULT_LIMIT,
) -> DataFrame:
    """The best products by Bayesian score as ``product_id, bayes_score``."""
    rows = ranking.rank_products(reviews, min_votes, limit)
    return _written(rows, path, [F.desc(round_half_up("bayes_score")), F.asc("product_id")])


def recommend_report(
    reviews: DataFrame,
    user: str,
    path: str,
    k: int = recommendation.DEFAULT_NEIGHBORS,
    limit: int = recommendation.DEFAULT_LIMIT,
) -> DataFrame:
    """Top predictions for ``user`` as ``product_id, prediction``.

    An unknown user raises ``ValueError`` before anything is computed.
    """
    rows = recommendation.recommend(reviews, user, k=k, limit=limit)
    return _written(rows, path, [F.desc(round_half_up("prediction")), F.asc("product_id")])


def recommend_random_user(
    reviews: DataFrame,
    path: str,
    seed: int | None = None,
    k: int = recommendation.DEFAULT_NEIGHBORS,
    limit: int = recommendation.DEFAULT_LIMIT,
) -> DataFrame:
    """Top predictions for the author of one random review.

    Columns ``user_id, product_id, prediction``; every row carries the chosen
    user. Empty when that user has no neighbours.
    """
    user = sampling.pick_random_user(reviews, seed).first()["user_id"]
    rows = recommendation.recommend(reviews, user, k=k, limit=limit).select(
        F.lit(user).alias("user_id"), "product_id", "prediction"
    )
    return _written(rows, path, [F.desc(round_half_up("prediction")), F.asc("product_id")])


def yearly_trend_report(
    reviews: DataFrame,
    products: Sequence[str],
    folder: str,
    begin: int | None = None,
    end: int | None = None,
) -> tuple[DataFrame, str]:
    """Mean score per product and year in ``[begin, end]``, sorted by year.

    Unknown products raise ``ValueError``. The file in ``folder`` is named
    after the years, with open ends resolved to the first and last year found.
    Returns the rows and the file's path.
    """
    trends.require_ids(reviews, "product_id", products)
    first, last = trends.resolve_year_bounds(reviews, products, begin, end)
    path = f"{folder}/scores-by-year-{first}-to-{last}.csv"
    rows = trends.yearly_trend(reviews, products, begin, end)
    return _written(rows, path, ["year", "product_id"]), path


def monthly_trend_report(
    reviews: DataFrame, products: Sequence[str], year: int, path: str
) -> DataFrame:
    """Mean score per product and month of ``year``, sorted by month."""
    trends.require_ids(reviews, "product_id", products)
    rows = trends.monthly_trend(reviews, products, year)
    return _written(rows, path, ["month", "product_id"])


def helpfulness_report(
    reviews: DataFrame,
    path: str,
    threshold: float = helpfulness.DEFAULT_THRESHOLD,
    limit: int = helpfulness.DEFAULT_LIMIT,
) -> DataFrame:
    """Most helpful users above ``threshold`` as ``user_id, user_helpfulness``."""
    rows = helpfulness.top_helpful_users(reviews, threshold, limit)
    return _written(
        rows, path, [F.desc(round_half_up("user_helpfulness")), F.asc("user_id")]
    )
