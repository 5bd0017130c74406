"""Months in which a product's mean score shifts for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import utc_month, utc_year

#: What each period costs, in squared score points. Higher means fewer shifts.
PERIOD_COST = 10.0
#: Costs this close are equal.
TIE = 1e-6


def rating_change_points(reviews: DataFrame, period_cost: float = PERIOD_COST) -> DataFrame:
    """Divide every product's months into periods with a steady mean score.

    The division is the cheapest one: each period costs ``period_cost``, each review
    its squared distance from the mean of its period. Ties go to fewer periods, then to earlier
    starts. Returns a row per period: ``product_id``, ``period`` from 1, ``year`` and
    ``month`` of its first month with reviews, ``n_reviews`` and ``mean_score``.

    Reviews are summed by month before they are brought together, so a product is a few
    hundred rows at most, however many reviews it has.
    """
    months = (
        reviews.groupBy("product_id", utc_year("review_time").alias("year"), utc_month("review_time").alias("month"))
        .agg(F.count("*").alias("n"), F.sum("score").alias("total"), F.sum(F.col("score") * F.col("score")).alias("squares"))
    )

    def divide(product: pd.DataFrame) -> pd.DataFrame:
        product = product.sort_values(["year", "month"], ignore_index=True)
        n, total = product["n"].to_numpy(), product["total"].to_numpy()
        starts = period_starts(n, total, product["squares"].to_numpy(), period_cost)
        counts = np.add.reduceat(n, starts)
        first = product.loc[starts, ["product_id", "year", "month"]]
        return first.assign(period=np.arange(1, len(starts) + 1), n_reviews=counts, mean_score=np.add.reduceat(total, starts) / counts)

    schema = "product_id string, period int, year int, month int, n_reviews long, mean_score double"
    return months.groupBy("product_id").applyInPandas(divide, schema)


def period_starts(n: np.ndarray, total: np.ndarray, squares: np.ndarray, period_cost: float = PERIOD_COST) -> list[int]:
    """Where the periods of the cheapest division start, given each month's count, sum and sum of squares."""
    months = len(n)
    sums = np.zeros((3, months + 1))
    np.cumsum([n, total, squares], axis=1, out=sums[:, 1:])
    best, periods, following = np.zeros(months + 1), np.zeros(months + 1, int), np.zeros(months, int)
    for start in range(months - 1, -1, -1):
        count, score, square = sums[:, start + 1 :] - sums[:, start, None]
        costs = period_cost + square - score * score / count + best[start + 1 :]
        cheapest = np.flatnonzero(costs <= costs.min() + TIE)
        end = start + 1 + cheapest[np.argmin(periods[start + 1 + cheapest])]
        best[start], periods[start], following[start] = costs[end - start - 1], periods[end] + 1, end
    starts = [0]
    while following[starts[-1]] < months:
        starts.append(int(following[starts[-1]]))
    return starts
