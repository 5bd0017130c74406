"""Default parameters drawn from the data itself.

Jobs that analyse one user or a few products pick them from the review table
when the caller names none: the busiest reviewer (most reviews, ties to the
smaller id) and the most reviewed products. Each is one small aggregation
whose top rows are the only values brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def busiest_user(reviews: DataFrame) -> str:
    """User with the most reviews; ties go to the smaller user id."""
    row = (
        reviews.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("user_id"))
        .limit(1)
        .first()
    )
    if row is None:
        raise ValueError("the review table is empty")
    return row["user_id"]


def most_reviewed_products(reviews: DataFrame, n: int = 3) -> list[str]:
    """The ``n`` products with the most reviews; ties to the smaller id."""
    rows = (
        reviews.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("product_id"))
        .limit(n)
        .collect()
    )
    return [r["product_id"] for r in rows]
