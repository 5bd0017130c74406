"""What was known at a moment: totals of the rows loaded until then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROSECONDS_PER_DAY = 86_400_000_000


def reviewer_state_at_request(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each request with its user's reviews as loaded by ``requested_at``.

    ``reviews`` has ``user_id``, ``score`` and ``loaded_at``. Adds ``n_reviews``,
    ``mean_score`` and ``last_loaded_at`` to ``request_id``, ``user_id`` and
    ``requested_at``. A review loaded at the very moment of the request is known;
    when it was written plays no part. Without known reviews, as for null or
    unknown users, the count is 0 and the rest is null.

    Both tables are merged in time order and summed as they go; no request is
    paired with reviews. Days are summed first, so a user's reviews spread over as
    many tasks as there are days.
    """
    asked = requests.select(F.col("user_id").alias("asked_user")).distinct()
    loaded = (
        reviews.join(asked, F.col("user_id") == F.col("asked_user"), "left_semi")
        .groupBy("user_id", F.col("loaded_at").alias("moment"))
        .agg(F.count("*").alias("n"), F.sum("score").alias("scores"))
        .withColumn("last", F.col("moment"))
    )
    events = (
        requests.select("request_id", "user_id", F.col("requested_at").alias("moment"), F.lit(True).alias("is_request"))
        .unionByName(loaded, allowMissingColumns=True)
        .withColumn("day", F.expr(f"unix_micros(moment) div {_MICROSECONDS_PER_DAY}"))
    )

    def totals(window: Column | None = None) -> list[Column]:
        sums = {"n": F.sum("n"), "scores": F.sum("scores"), "last": F.max("last")}
        return [(f.over(window) if window is not None else f).alias(name) for name, f in sums.items()]

    # Equal moments count as one, so reviews loaded with the request are in.
    today = Window.partitionBy("user_id", "day").orderBy("moment").rangeBetween(Window.unboundedPreceding, 0)
    answers = events.select("request_id", "user_id", "moment", "day", "is_request", *totals(today)).where("is_request")
    days = loaded.withColumn("day", F.expr(f"unix_micros(moment) div {_MICROSECONDS_PER_DAY}"))
    days = days.groupBy("user_id", "day").agg(*totals())
    asked_days = answers.select("user_id", "day").where("user_id IS NOT NULL").distinct()
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        days.unionByName(asked_days, allowMissingColumns=True)
        .groupBy("user_id", "day")
        .agg(*totals())
        .select(F.col("user_id").alias("day_user"), F.col("day").alias("same_day"), *totals(earlier))
        .withColumnsRenamed({"n": "n_before", "scores": "scores_before", "last": "last_before"})
    )
    nothing = F.lit(0)
    n = F.coalesce("n", nothing) + F.coalesce("n_before", nothing)
    scores = F.coalesce("scores", nothing) + F.coalesce("scores_before", nothing)
    return answers.join(before, (F.col("user_id") == F.col("day_user")) & (F.col("day") == F.col("same_day")), "left").select(
        "request_id",
        "user_id",
        F.col("moment").alias("requested_at"),
        n.alias("n_reviews"),
        F.when(n > 0, scores / n).alias("mean_score"),
        F.greatest("last", "last_before").alias("last_loaded_at"),
    )
