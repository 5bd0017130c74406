"""Structured Streaming jobs over arriving reviews, records and requests.

Every job reads a folder that receives Parquet files (``readStream``), keeps
its running state in Spark's state store under ``checkpoint_dir`` and writes
each micro-batch through an exactly-once sink (``revlens.streaming.sinks``).
A job stopped at any point and started again with the same checkpoint
resumes after the last committed batch: nothing is lost and nothing is
counted twice. No watermark is set on review time, because reviews may
arrive years late and must still update their own product, month or user.

Each ``run_*`` function starts the query, processes what is available
(``availableNow``) and waits for it; a long-running deployment passes a
processing-time trigger instead. The matching ``read_*`` function returns the
current result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.functions.columns import round_half_up, utc_month, utc_year
from revlens.operators import helpfulness, neighbors, ranking, trends
from revlens.operators.recommendation import rating_groups
from revlens.sources.blocks import ingest_review_blocks
from revlens.session import Scratch
from revlens.sources.reviews import complete_reviews
from revlens.streaming import sinks

PRODUCT_STATS_SCHEMA = "product_id string, n_reviews bigint, score_sum double, mean_score double"
TOTALS_SCHEMA = "n_reviews bigint, mean_score double"
MONTHLY_SCHEMA = (
    "product_id string, year int, month int, n_reviews bigint, avg_score double"
)
RANK_SCHEMA = "product_id string, bayes_score double"
HELPFULNESS_SCHEMA = "user_id string, user_helpfulness double"
REC_ANSWER_SCHEMA = "request_id bigint, position int, product_id string, prediction double"
REC_REJECT_SCHEMA = "request_id bigint, user_id string, reason string"
TREND_ANSWER_SCHEMA = "request_id bigint, product_id string, period int, avg_score double"
TREND_REJECT_SCHEMA = "request_id bigint, unknown_products array<string>"


def read_arrivals(
    spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _finish(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


#: A change log is folded into a snapshot after every this many batches.
COMPACT_EVERY = 100


def _changes_handler(out_dir: str, keys: list[str], schema: str, compact_every: int):
    def handle(df: DataFrame, batch_id: int) -> None:
        sinks.write_changes(df, out_dir, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            sinks.compact_changes(df.sparkSession, out_dir, keys, schema, batch_id)

    return handle


def _read_once(handler):
    """Keep a batch while ``handler`` reads it, so that its state is updated only once."""

    def handle(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            handler(df, batch_id)
        finally:
            df.unpersist()

    return handle


def start_stream(frame: DataFrame, checkpoint_dir: str, mode: str, handler, name: str) -> StreamingQuery:
    """Pass every available micro-batch and its number to ``handler``, and wait for the end."""
    writer = (
        frame.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(name)
        .trigger(availableNow=True)
        .foreachBatch(handler)
    )
    return _finish(writer.start())


# --- live aggregates of the review table --------------------------------------


def run_product_stats(
    reviews: DataFrame, out_dir: str, checkpoint_dir: str, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keep review count, score sum and mean per product current.

    ``reviews`` is a stream of staged review rows. The aggregation emits the
    products a batch touched (update mode) into a change log.
    """
    stats = complete_reviews(reviews).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("score").alias("score_sum")
    )
    changes = stats.withColumn("mean_score", F.col("score_sum") / F.col("n_reviews"))
    return start_stream(
        changes,
        checkpoint_dir,
        "update",
        _changes_handler(out_dir, ["product_id"], PRODUCT_STATS_SCHEMA, compact_every),
        "product_stats",
    )


def read_product_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_latest(spark, out_dir, ["product_id"], PRODUCT_STATS_SCHEMA).select(
        "product_id", "n_reviews", "score_sum", "mean_score"
    )


def run_review_totals(
    reviews: DataFrame, out_dir: str, checkpoint_dir: str, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keep the review count and mean score of the whole table current."""
    totals = complete_reviews(reviews).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("score").alias("score_sum")
    )
    changes = totals.select(
        "n_reviews", (F.col("score_sum") / F.col("n_reviews")).alias("mean_score")
    )
    return start_stream(
        changes,
        checkpoint_dir,
        "update",
        _changes_handler(out_dir, [], TOTALS_SCHEMA, compact_every),
        "review_totals",
    )


def read_review_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_latest(spark, out_dir, [], TOTALS_SCHEMA).select("n_reviews", "mean_score")


def run_monthly_trend(
    reviews: DataFrame, out_dir: str, checkpoint_dir: str, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keep count and mean score per product and UTC month current.

    A review that arrives late updates its own old month: the state has no
    watermark, so no month is ever closed.
    """
    counted = complete_reviews(reviews)
    monthly = (
        counted.withColumn("year", utc_year("review_time"))
        .withColumn("month", utc_month("review_time"))
        .groupBy("product_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("score").alias("score_sum"))
        .select(
            "product_id",
            "year",
            "month",
            "n_reviews",
            (F.col("score_sum") / F.col("n_reviews")).alias("avg_score"),
        )
    )
    return start_stream(
        monthly,
        checkpoint_dir,
        "update",
        _changes_handler(out_dir, ["product_id", "year", "month"], MONTHLY_SCHEMA, compact_every),
        "monthly_trend",
    )


def read_monthly_trend(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_latest(
        spark, out_dir, ["product_id", "year", "month"], MONTHLY_SCHEMA
    ).select("product_id", "year", "month", "n_reviews", "avg_score")


def run_rank_products(
    reviews: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    min_votes: int = ranking.DEFAULT_MIN_VOTES,
    limit: int = ranking.DEFAULT_LIMIT,
) -> StreamingQuery:
    """Publish the current top Bayesian ranking after every micro-batch.

    The global mean moves with every batch, so every product's score can
    change; the per-product counts and sums live in the state store and each
    batch re-scores them all (complete mode) and publishes the new top rows.
    """
    stats = complete_reviews(reviews).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("score").alias("score_sum")
    )

    def publish(df: DataFrame, batch_id: int) -> None:
        prior = df.agg(F.sum("score_sum") / F.sum("n_reviews")).scalar()
        m = F.lit(float(min_votes))
        scored = df.withColumn(
            "bayes_score", (F.col("score_sum") + m * prior) / (F.col("n_reviews") + m)
        )
        top = (
            scored.orderBy(F.desc(round_half_up("bayes_score")), F.asc("product_id"))
            .limit(limit)
            .select("product_id", "bayes_score")
        )
        sinks.write_snapshot(top, out_dir, batch_id)

    return start_stream(stats, checkpoint_dir, "complete", _read_once(publish), "rank_products")


def read_rank_products(spark: SparkSession, out_dir: str) -> DataFrame:
    return (
        sinks.read_snapshot(spark, out_dir, RANK_SCHEMA)
        .orderBy(F.desc(round_half_up("bayes_score")), F.asc("product_id"))
        .select("product_id", "bayes_score")
    )


def run_user_helpfulness(reviews: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Keep peer-adjusted helpfulness per user current.

    A new review can move the peer mean of its (product, score) group and so
    every user with a review in that group. The state keeps reviews collapsed
    per (user, product, score); each batch recomputes the users from that
    collapsed table, which is far smaller than the reviews.
    """
    groups = complete_reviews(reviews).groupBy("user_id", "product_id", "score").agg(
        F.count(F.lit(1)).alias("n"), F.sum("helpfulness").alias("h_sum")
    )

    def publish(df: DataFrame, batch_id: int) -> None:
        result = helpfulness.helpfulness_from_groups(df).where(
            F.col("user_helpfulness") > 0
        )
        sinks.write_snapshot(result.select("user_id", "user_helpfulness"), out_dir, batch_id)

    return start_stream(groups, checkpoint_dir, "complete", _read_once(publish), "user_helpfulness")


def read_user_helpfulness(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_snapshot(spark, out_dir, HELPFULNESS_SCHEMA).select(
        "user_id", "user_helpfulness"
    )


# --- ingest ---------------------------------------------------------------------


def run_ingest_blocks(blocks: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Parse arriving raw records and append the typed rows.

    The Parquet file sink commits each batch in its own log, so a restart
    neither loses nor repeats a record; repeats in the input stay.
    """
    typed = ingest_review_blocks(blocks)
    query = (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", out_dir)
        .queryName("ingest_blocks")
        .trigger(availableNow=True)
        .start()
    )
    return _finish(query)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)


# --- request answering ------------------------------------------------------------


def run_recommend_requests(
    requests: DataFrame, reviews: DataFrame, out_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Answer recommendation requests as they arrive against a static review table.

    Each micro-batch of requests is answered as one batch job; answers and
    rejections go to append logs keyed by batch, so a replayed batch replaces
    its own answers and no request is answered twice.
    """

    def answer(df: DataFrame, batch_id: int) -> None:
        with Scratch(df.sparkSession, "recommend-requests") as scratch:
            answers, rejected = neighbors.recommend_batch(reviews, df, groups=groups, store=scratch.table)
            sinks.write_appends(answers, f"{out_dir}/answers", batch_id)
            sinks.write_appends(rejected, f"{out_dir}/rejected", batch_id)

    with Scratch(reviews.sparkSession, "rating-groups") as tables:
        groups = tables.table(rating_groups(reviews))
        return start_stream(requests, checkpoint_dir, "append", answer, "recommend_requests")


def read_recommend_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_appends(spark, f"{out_dir}/answers", REC_ANSWER_SCHEMA)


def run_trend_requests(
    requests: DataFrame, reviews: DataFrame, out_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Answer trend requests as they arrive against a static review table.

    The reviews are reduced to monthly totals once, before the first batch.
    """

    def answer(df: DataFrame, batch_id: int) -> None:
        with Scratch(df.sparkSession, "trend-requests") as scratch:
            answers, rejected = trends.trend_batch(reviews, df, monthly, scratch.table)
            sinks.write_appends(answers, f"{out_dir}/answers", batch_id)
            sinks.write_appends(rejected, f"{out_dir}/rejected", batch_id)

    with Scratch(reviews.sparkSession, "monthly-totals") as tables:
        monthly = tables.table(trends.monthly_totals(reviews))
        return start_stream(requests, checkpoint_dir, "append", answer, "trend_requests")


def read_trend_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_appends(spark, f"{out_dir}/answers", TREND_ANSWER_SCHEMA)
