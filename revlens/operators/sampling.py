"""Resizing and placing the review table: copies, samples, a random author
and even partitions.

Seeded draws hash the row content together with the seed, so the same seed
and input give the same rows however the input is split into partitions.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Copies of one distinct row expanded by a single task when sampling; a
#: larger group of identical rows is first cut into chunks of this many
#: copies, which are spread over the cluster before they are expanded.
COPY_CHUNK = 100_000
_HASH_SPAN = float(2**64)


def replicate_reviews(reviews: DataFrame, factor: float) -> DataFrame:
    """``floor(factor)`` exact copies of every row, from one scan.

    The fraction is dropped: 2.5 gives two copies. A factor below 1 is an
    error.
    """
    if factor < 1:
        raise ValueError(f"replication factor must be at least 1, got {factor}")
    copies = int(math.floor(factor))
    if copies == 1:
        return reviews
    columns = reviews.columns
    return reviews.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).select(
        *columns
    )


def resize_reviews(reviews: DataFrame, factor: float, seed: int | None = None) -> DataFrame:
    """A sample of the reviews for a factor below 1, whole copies from 1 on."""
    if factor < 1:
        return sample_reviews(reviews, factor, seed)
    return replicate_reviews(reviews, factor)


def _unit_hash(*columns) -> F.Column:
    """A value in [0, 1] from a 64-bit hash of the given columns."""
    return F.xxhash64(*columns).cast("double") / F.lit(_HASH_SPAN) + F.lit(0.5)


def sample_reviews(
    reviews: DataFrame,
    fraction: float,
    seed: int | None = None,
) -> DataFrame:
    """Bernoulli sample without replacement: each row kept with ``fraction``.

    Every row, identical copies included, gets its own draw, and the result
    depends only on the seed and the rows, never on partitions or files.
    Identical rows are counted with partial aggregation, each copy is
    numbered, and the draw hashes seed, content and copy number; a large
    group of identical rows is cut into chunks and spread before it is
    expanded, so no task holds it whole.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"sample fraction must be within [0, 1], got {fraction}")
    if seed is None:
        seed = random.randrange(2**31)
    columns = reviews.columns
    counted = reviews.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    chunk = F.lit(COPY_CHUNK)
    chunks = counted.withColumn(
        "_chunk",
        F.explode(F.sequence(F.lit(0), ((F.col("_n") - 1) / chunk).cast("long"))),
    ).repartition(F.xxhash64(*columns, "_chunk"))
    first = F.col("_chunk") * chunk + 1
    last = F.least(F.col("_n"), (F.col("_chunk") + 1) * chunk)
    copies = chunks.withColumn("_copy", F.explode(F.sequence(first, last)))
    keep = _unit_hash(F.lit(seed), *columns, "_copy") < F.lit(float(fraction))
    return copies.where(keep).select(*columns)


def pick_random_user(reviews: DataFrame, seed: int | None = None) -> DataFrame:
    """One row: the author of a review drawn uniformly at random.

    Frequent reviewers are likelier in proportion to their review count. The
    draw is an exponential race over users: user ``u`` with ``n_u`` reviews
    gets the key ``-ln(U_u) / n_u`` with ``U_u`` uniform, and the smallest key
    wins with probability ``n_u / sum(n)``. Only one row per user is
    shuffled, never the reviews, and the winner comes out of a top-1.
    """
    if seed is None:
        seed = random.randrange(2**31)
    per_user = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    u = _unit_hash(F.lit(seed), "user_id")
    uniform = F.when(u <= 0, F.lit(1e-300)).otherwise(u)
    keyed = per_user.withColumn("_key", -F.log(uniform) / F.col("n"))
    return keyed.orderBy("_key", "user_id").limit(1).select("user_id")


def rebalance(reviews: DataFrame, partitions: int = 4) -> DataFrame:
    """Spread rows evenly over ``partitions`` partitions; content unchanged.

    Round-robin placement gives partition sizes that differ by at most the
    number of input partitions.
    """
    return reviews.repartition(partitions)
