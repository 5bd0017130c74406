"""Per-product and per-score summaries for catalogue and moderation pages."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.neighbors import Store
from revlens.operators.trends import with_calendar
from revlens.session import materialize

#: Related products listed for each product.
DEFAULT_RELATED = 20
#: Products of one user in a row.
USER_BLOCK = 1000
#: Pairs of products that one group of products gives, about, and that are counted at a time.
GROUP_PAIRS = 10_000_000
COUNTED_PAIRS = 2_000_000


def product_review_summary(reviews: DataFrame) -> DataFrame:
    """One row per product: activity, distinct reviewers and score spread.

    Columns: ``product_id, n_reviews, n_reviewers, mean_score, score_stddev``
    (population standard deviation), ``first_review_time, last_review_time``.
    Distinct reviewers are counted with a two-level aggregation keyed by
    (product, user), so a product reviewed by millions is spread over the
    cluster before it is counted.
    """
    per_user = reviews.groupBy("product_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("score").alias("s"),
        F.sum(F.col("score") * F.col("score")).alias("ss"),
        F.min("review_time").alias("t_min"),
        F.max("review_time").alias("t_max"),
    )
    totals = per_user.groupBy("product_id").agg(
        F.sum("n").alias("n_reviews"),
        F.count(F.lit(1)).alias("n_reviewers"),
        F.sum("s").alias("s"),
        F.sum("ss").alias("ss"),
        F.min("t_min").alias("first_review_time"),
        F.max("t_max").alias("last_review_time"),
    )
    mean = F.col("s") / F.col("n_reviews")
    variance = F.greatest(F.col("ss") / F.col("n_reviews") - mean * mean, F.lit(0.0))
    return totals.select(
        "product_id",
        "n_reviews",
        "n_reviewers",
        mean.alias("mean_score"),
        F.sqrt(variance).alias("score_stddev"),
        "first_review_time",
        "last_review_time",
    )


def helpfulness_by_score(reviews: DataFrame) -> DataFrame:
    """Mean percent helpfulness per star score, over all products.

    Columns: ``score, n_reviews, n_voted`` (reviews somebody voted on),
    ``mean_helpfulness`` (unvoted reviews count as 0) and
    ``mean_helpfulness_voted`` (voted reviews only; null if none).
    ``voted`` is read from the staged vote count when present.
    """
    voted = F.col("total_votes") > 0 if "total_votes" in reviews.columns else F.col("helpfulness") != 0
    return (
        reviews.groupBy("score")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count(F.when(voted, F.lit(1))).alias("n_voted"),
            F.sum("helpfulness").alias("h_sum"),
            F.sum(F.when(voted, F.col("helpfulness"))).alias("h_voted"),
        )
        .select(
            "score",
            "n_reviews",
            "n_voted",
            (F.col("h_sum") / F.col("n_reviews")).alias("mean_helpfulness"),
            (F.col("h_voted") / F.col("n_voted")).alias("mean_helpfulness_voted"),
        )
    )


def reviewer_activity_by_month(reviews: DataFrame) -> DataFrame:
    """Reviews per user and UTC month, for spotting bursts of activity."""
    return with_calendar(reviews).groupBy("user_id", "year", "month").agg(F.count("*").alias("n_reviews"))


def related_products(
    reviews: DataFrame, limit: int = DEFAULT_RELATED, block: int = USER_BLOCK, store: Store = materialize
) -> DataFrame:
    """The products that most of a product's reviewers also reviewed.

    Columns: ``product_id, position, related_id, n_common`` (reviewers of both)
    and ``n_reviewers`` of the related product. Ties go to the product with
    fewer reviewers, then to the smaller id. Products are dealt to groups, and
    each group gets all products of everybody who reviewed one of its own. So
    pairs are counted where they arise, and only the listed ones are shuffled.
    A heavy reviewer's products travel in rows of about ``block``.
    """
    reviewed = reviews.select("user_id", "product_id").distinct()
    # The numbers follow the order of ties.
    products = store(
        reviewed.groupBy("product_id")
        .agg(F.count("*").alias("n_reviewers"))
        .orderBy("n_reviewers", "product_id")
        .withColumn("product", F.monotonically_increasing_id())
    )
    numbered = store(reviewed.join(products, "product_id").select("user_id", "product"))
    several = numbered.groupBy("user_id").agg(F.count("*").alias("n")).where("n > 1 AND user_id IS NOT NULL")
    pairs = several.agg(F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0))).first()[0]
    groups = max(1, math.ceil(pairs / GROUP_PAIRS))
    owned = numbered.join(several, "user_id").withColumn("group", F.pmod("product", F.lit(groups)))
    part = F.pmod(F.xxhash64("product"), F.ceil(F.col("n") / F.lit(block)))
    lists = owned.groupBy("user_id", part.alias("part")).agg(F.collect_list("product").alias("products"))
    sent = owned.select("user_id", "group").distinct().join(lists, "user_id")

    def count(group: pa.Table) -> pa.Table:
        users = group.column("user_id").combine_chunks().dictionary_encode().indices.to_numpy()
        lists = group.column("products").combine_chunks()
        own = group.column("group")[0].as_py()
        found = _most_common(np.repeat(users, lists.value_lengths()), lists.flatten().to_numpy(), groups, own, limit)
        return pa.table(found, ["product", "related", "position", "n_common"])

    best = sent.groupBy("group").applyInArrow(count, "product long, related long, position int, n_common long")
    return (
        best.join(products.select("product", "product_id"), "product")
        .join(products.select(F.col("product").alias("related"), F.col("product_id").alias("related_id"), "n_reviewers"), "related")
        .select("product_id", "position", "related_id", "n_common", "n_reviewers")
    )


def _most_common(users: np.ndarray, products: np.ndarray, groups: int, own: int, limit: int) -> list[np.ndarray]:
    """For each product of group ``own``, those that most of its users also have.

    ``users`` and ``products`` are equally long and hold each pair once. Returns
    the product, the other one, its position and the number of common users.
    """
    order = np.argsort(users, kind="stable")
    users, products = users[order], products[order]
    sizes = np.bincount(users)
    first = np.cumsum(sizes) - sizes
    names, numbers = np.unique(products, return_inverse=True)
    mine = np.flatnonzero(products % groups == own)
    mine = mine[np.argsort(numbers[mine], kind="stable")]
    # Count some products at a time, each as a whole.
    before = np.cumsum(sizes[users[mine]]) - sizes[users[mine]]
    starts = np.flatnonzero(np.diff(numbers[mine], prepend=-1))
    cuts = starts[1:][np.diff(before[starts] // COUNTED_PAIRS) > 0]
    found = []
    for some in np.split(mine, cuts):
        lengths = sizes[users[some]]
        ends = np.cumsum(lengths)
        others = np.repeat(first[users[some]] - ends + lengths, lengths) + np.arange(ends[-1])
        keys, common = np.unique(np.repeat(numbers[some], lengths) * len(names) + numbers[others], return_counts=True)
        product, other = np.divmod(keys, len(names))
        product, other, common = (column[product != other] for column in (product, other, common))
        order = np.lexsort((other, -common, product))
        product, other, common = product[order], other[order], common[order]
        position = np.arange(len(product)) - np.searchsorted(product, product) + 1
        listed = position <= limit
        found.append((names[product[listed]], names[other[listed]], position[listed].astype(np.int32), common[listed]))
    return [np.concatenate(column) for column in zip(*found)]


def score_cube(reviews: DataFrame) -> DataFrame:
    """Review figures by product, UTC year and score, with all subtotals.

    One row for every combination of the three, of any two, for every single value and
    for everything; null marks a column that a row sums over. ``n_reviewers`` counts
    different people, so it does not add up. Each reviewer's reviews are summed
    first, so the eight levels are built from fewer rows.
    """
    levels = ("product_id", "year", "score")
    per_user = with_calendar(reviews).groupBy(*levels, "user_id").agg(F.count("*").alias("n"), F.sum("score").alias("total"))
    return (
        per_user.cube(*levels)
        .agg(F.sum("n").alias("n_reviews"), F.count_distinct("user_id").alias("n_reviewers"), F.sum("total").alias("total"))
        .select(*levels, "n_reviews", "n_reviewers", (F.col("total") / F.col("n_reviews")).alias("mean_score"))
    )
