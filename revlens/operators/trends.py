"""Mean score of products over UTC years and months.

Trends are plain means of the reviews in each product and period: not
cumulative, and an empty period has no row. Year bounds are applied as a
range on ``review_time`` so they reach the Parquet scan, and product lists as
``isin`` filters, which do too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import utc_month, utc_year, year_range_filter, year_start_epoch
from revlens.session import materialize


def with_calendar(reviews: DataFrame) -> DataFrame:
    """Reviews with the UTC ``year`` and ``month`` (1 to 12) of ``review_time``."""
    return reviews.withColumn("year", utc_year("review_time")).withColumn(
        "month", utc_month("review_time")
    )


def filter_ids(reviews: DataFrame, column: str, ids: Iterable[str]) -> DataFrame:
    """Reviews whose ``column`` is one of ``ids`` (exact match)."""
    return reviews.where(F.col(column).isin(list(ids)))


def filter_years(reviews: DataFrame, begin: int | None = None, end: int | None = None) -> DataFrame:
    """Reviews in the inclusive UTC year range ``[begin, end]``; None is open."""
    return reviews.where(year_range_filter(begin, end))


def ids_exist(reviews: DataFrame, requested: DataFrame, column: str = "user_id") -> DataFrame:
    """Which requested ids occur in ``reviews``, in one pass.

    ``requested`` holds a ``column`` of ids; nulls are left out and repeats
    collapse. Output: ``column, found``. The review side is reduced to the
    requested ids by a semi join before it is deduplicated, so only matching
    keys are shuffled.
    """
    wanted = requested.select(column).where(F.col(column).isNotNull()).distinct()
    present = (
        reviews.select(column)
        .join(wanted, column, "left_semi")
        .distinct()
        .withColumn("found", F.lit(True))
    )
    return wanted.join(present, column, "left").select(
        column, F.coalesce(F.col("found"), F.lit(False)).alias("found")
    )


def missing_ids(reviews: DataFrame, column: str, ids: Iterable[str]) -> list[str]:
    """Requested ids that do not occur in ``reviews``; one small query."""
    wanted = sorted(set(ids))
    if not wanted:
        return []
    found = {
        row[0]
        for row in filter_ids(reviews.select(column), column, wanted).distinct().collect()
    }
    return [i for i in wanted if i not in found]


def require_ids(reviews: DataFrame, column: str, ids: Iterable[str]) -> None:
    """Raise ``ValueError`` when any requested id does not occur."""
    missing = missing_ids(reviews, column, ids)
    if missing:
        raise ValueError(f"unknown {column}: {', '.join(missing)}")


def _period_means(reviews: DataFrame, keys: list[str]) -> DataFrame:
    return reviews.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        (F.sum("score") / F.count(F.lit(1))).alias("avg_score"),
    )


def yearly_trend(
    reviews: DataFrame,
    products: Iterable[str],
    begin: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Mean score per requested product and UTC year within ``[begin, end]``.

    Columns ``product_id, year, avg_score``, sorted by year then product.
    """
    chosen = filter_years(filter_ids(reviews, "product_id", products), begin, end)
    return (
        _period_means(chosen.withColumn("year", utc_year("review_time")), ["product_id", "year"])
        .select("product_id", "year", "avg_score")
        .orderBy("year", "product_id")
    )


def monthly_trend(reviews: DataFrame, products: Iterable[str], year: int) -> DataFrame:
    """Mean score per requested product and UTC month of one year.

    Columns ``product_id, month, avg_score``, sorted by month then product.
    No gap filling; a year without reviews gives no rows.
    """
    chosen = filter_years(filter_ids(reviews, "product_id", products), year, year)
    return (
        _period_means(chosen.withColumn("month", utc_month("review_time")), ["product_id", "month"])
        .select("product_id", "month", "avg_score")
        .orderBy("month", "product_id")
    )


def year_span(reviews: DataFrame, products: Iterable[str]) -> DataFrame:
    """One row: first and last UTC year among the products' reviews (nulls if none)."""
    chosen = filter_ids(reviews, "product_id", products)
    return chosen.agg(
        F.min("review_time").alias("first_time"), F.max("review_time").alias("last_time")
    ).select(
        utc_year("first_time").alias("first_year"), utc_year("last_time").alias("last_year")
    )


def resolve_year_bounds(
    reviews: DataFrame, products: Iterable[str], begin: int | None, end: int | None
) -> tuple[int | None, int | None]:
    """Replace open year bounds by the first and last year found in range."""
    if begin is not None and end is not None:
        return begin, end
    chosen = filter_years(filter_ids(reviews, "product_id", list(products)), begin, end)
    row = year_span(chosen, list(products)).first()
    return (begin if begin is not None else row["first_year"], end if end is not None else row["last_year"])


def yearly_trend_all_products(reviews: DataFrame) -> DataFrame:
    """Review count and mean score of every product in every UTC year."""
    return _period_means(
        reviews.withColumn("year", utc_year("review_time")), ["product_id", "year"]
    ).select("product_id", "year", "n_reviews", "avg_score")


def monthly_trend_all_products(reviews: DataFrame) -> DataFrame:
    """Review count and mean score of every product in every UTC calendar month."""
    return _period_means(with_calendar(reviews), ["product_id", "year", "month"]).select(
        "product_id", "year", "month", "n_reviews", "avg_score"
    )


def _request_products(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        "granularity",
        "year_from",
        "year_to",
        F.explode(F.array_distinct("product_ids")).alias("product_id"),
    )


def monthly_totals(reviews: DataFrame) -> DataFrame:
    """Number and score sum of the reviews of each product and UTC month."""
    return (
        with_calendar(reviews)
        .groupBy("product_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"))
    )


def trend_batch(
    reviews: DataFrame,
    requests: DataFrame,
    monthly: DataFrame | None = None,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, DataFrame]:
    """Answer many yearly and monthly trend requests in one job.

    ``requests`` has ``request_id, granularity ('year' or 'month'), year_from,
    year_to, product_ids``. A request naming a product without reviews is
    rejected whole. For ``year`` requests the answer has one row per listed
    product and UTC year in ``[year_from, year_to]`` (null ends open); for
    ``month`` requests one row per product and month of ``year_from``.

    Reviews are first reduced to one row per product and month, so a product
    with millions of reviews becomes at most twelve rows a year before it
    meets the requests; the request side is joined on product id. Both the
    request products and the monthly table are written once, since the
    check, the yearly and the monthly answers all read them. A caller that
    answers many batches passes a stored ``monthly_totals`` as ``monthly``;
    ``store`` writes a frame and returns it read back, as ``Scratch.table`` does.

    Returns ``(answers, rejected)``: answers ``request_id, product_id,
    period, avg_score`` and rejected ``request_id, unknown_products``.
    """
    wanted = store(_request_products(requests))
    if monthly is None:
        asked = wanted.select("product_id").distinct()
        monthly = store(monthly_totals(reviews.join(asked, "product_id", "left_semi")))
    known = monthly.select("product_id").distinct().withColumn("known", F.lit(True))
    checked = wanted.join(known, "product_id", "left")
    unknown = checked.where(F.col("known").isNull())
    rejected = unknown.groupBy("request_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("unknown_products")
    )
    accepted = checked.join(rejected.select("request_id"), "request_id", "left_anti")

    yearly_rows = (
        accepted.where(F.col("granularity") == "year")
        .join(monthly, "product_id")
        .where(
            (F.col("year_from").isNull() | (F.col("year") >= F.col("year_from")))
            & (F.col("year_to").isNull() | (F.col("year") <= F.col("year_to")))
        )
        .groupBy("request_id", "product_id", F.col("year").alias("period"))
        .agg((F.sum("s") / F.sum("n")).alias("avg_score"))
    )
    monthly_rows = (
        accepted.where(F.col("granularity") == "month")
        .join(monthly, "product_id")
        .where(F.col("year") == F.col("year_from"))
        .groupBy("request_id", "product_id", F.col("month").alias("period"))
        .agg((F.sum("s") / F.sum("n")).alias("avg_score"))
    )
    answers = yearly_rows.unionByName(monthly_rows).select(
        "request_id", "product_id", F.col("period").cast("int"), "avg_score"
    )
    return answers, rejected


__all__ = [
    "filter_ids",
    "filter_years",
    "ids_exist",
    "missing_ids",
    "monthly_totals",
    "monthly_trend",
    "monthly_trend_all_products",
    "require_ids",
    "resolve_year_bounds",
    "trend_batch",
    "with_calendar",
    "year_span",
    "year_start_epoch",
    "yearly_trend",
    "yearly_trend_all_products",
]
