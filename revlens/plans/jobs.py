"""Runnable jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables
(``reviews.parquet``, ``review_blocks.parquet``, ``rec_requests.parquet``,
``trend_requests.parquet``, ``command_lines.parquet``), reads what it needs,
and returns its result as a DataFrame. Jobs that analyse one user or a few
products use the data's own defaults (``revlens.plans.params``): the busiest
reviewer and the three most reviewed products. Jobs that must write (reports,
ingest) write to a fresh folder under the session's shared checkpoint
directory and return what they wrote, read back.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import (
    catalogue,
    change_points,
    helpfulness,
    history,
    neighbors,
    prediction,
    ranking,
    reach,
    recommendation,
    rings,
    sampling,
    trends,
)
from revlens.plans import params, reports
from revlens.session import Scratch, configure, materialize, work_dir, write_and_read
from revlens.sources import blocks as block_source
from revlens.sources import differences, store
from revlens.sources.csv import read_csv, write_csv
from revlens.functions.columns import helpfulness_pct, year_start_epoch
from revlens.sources.reviews import (
    complete_reviews,
    drop_incomplete,
    latest_reviews as clean_latest,
    load_reviews,
    read_table,
)

logger = logging.getLogger(__name__)

#: Reviews from this year on test what was learnt from earlier ones.
HELD_OUT_YEAR = 2012
#: Year range and month year of the demonstration trend jobs.
TREND_YEARS = (2005, 2010)
MONTHLY_YEAR = 2009
#: Threshold and size of the helpfulness report job.
REPORT_THRESHOLD = 65
REPORT_LIMIT = 100
#: Share of the reviews in the sample jobs.
SAMPLE_FRACTION = 0.1
#: Seed of the jobs that draw at random, so reruns repeat.
DEFAULT_SEED = 42


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return load_reviews(spark, tables_dir)


def _keep(report: DataFrame, path: str) -> None:
    report.write.parquet(path)
    logger.info("%s written", path)


# --- typed table and ranking -------------------------------------------------


def complete_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed review table and return it read back."""
    configure(spark)
    out = work_dir(spark, "reviews")
    complete_reviews(read_table(spark, tables_dir, "reviews")).write.parquet(out)
    return spark.read.parquet(out)


def product_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.product_stats(_reviews(spark, tables_dir)).select(
        "product_id", "n_reviews", "score_sum", "mean_score"
    )


def review_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.review_totals(_reviews(spark, tables_dir))


def bayesian_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.bayesian_scores(_reviews(spark, tables_dir))


def rank_products_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.rank_products_by_year(_reviews(spark, tables_dir))


def sampled_rank_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quick top-20 ranking computed on a seeded 10% sample of the reviews.

    The prior shrinks with the sample, so scores estimate those of the full table.
    """
    prior = round(ranking.DEFAULT_MIN_VOTES * SAMPLE_FRACTION)
    return ranking.rank_products(sample_reviews(spark, tables_dir), min_votes=prior)


def reviewer_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per user and month."""
    return catalogue.reviewer_activity_by_month(_reviews(spark, tables_dir))


def latest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table with one opinion per user and product, written and read back."""
    return materialize(clean_latest(read_table(spark, tables_dir, "reviews")), "latest-reviews")


def reviewer_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of reviewers who gave the same products the same scores at about the same time."""
    return rings.reviewer_rings(_reviews(spark, tables_dir))


def reviewer_state_at_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known about the user when each recommendation was requested."""
    configure(spark)
    loaded = drop_incomplete(read_table(spark, tables_dir, "reviews"))
    return history.reviewer_state_at_request(read_table(spark, tables_dir, "rec_requests"), loaded)


def score_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review figures by product, year and score with all subtotals."""
    return catalogue.score_cube(_reviews(spark, tables_dir))


def rating_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods between lasting shifts of each product's mean score."""
    return change_points.rating_change_points(_reviews(spark, tables_dir))


def distinct_reviewers_any_period(spark: SparkSession, tables_dir: str, sketches_dir: str | None = None) -> DataFrame:
    """How many people reviewed the products of each trend request, from monthly sketches.

    The sketches are stored in ``sketches_dir``; ``reach.add_reviewers`` adds later months.
    """
    sketches_dir = sketches_dir or work_dir(spark, "monthly-reviewers")
    reach.add_reviewers(_reviews(spark, tables_dir), sketches_dir)
    return reach.distinct_reviewers(read_table(spark, tables_dir, "trend_requests"), reach.read_reviewers(spark, sketches_dir))


def store_reviews_by_year(
    spark: SparkSession, tables_dir: str, table: str = "reviews_by_year", path: str | None = None
) -> DataFrame:
    """Store the typed reviews by year and product, as a table of the session's catalogue."""
    return store.store_reviews_by_year(_reviews(spark, tables_dir), table, path or work_dir(spark, "reviews-by-year"))


def product_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product activity, distinct reviewers and score spread."""
    return catalogue.product_review_summary(_reviews(spark, tables_dir))


def related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that share most reviewers with each product, for catalogue pages."""
    with Scratch(spark, "related-products") as scratch:
        return scratch.result(catalogue.related_products(_reviews(spark, tables_dir), store=scratch.table))


def helpfulness_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean percent helpfulness per star score, with votes counted from the staged rows."""
    configure(spark)
    staged = drop_incomplete(read_table(spark, tables_dir, "reviews")).withColumn(
        "helpfulness", helpfulness_pct("helpful_votes", "total_votes")
    )
    return catalogue.helpfulness_by_score(staged)


# --- helpfulness -------------------------------------------------------------


def user_mean_helpfulness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return helpfulness.user_mean_helpfulness(_reviews(spark, tables_dir))


def peer_helpfulness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return helpfulness.peer_helpfulness(_reviews(spark, tables_dir))


def adjust_helpfulness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return helpfulness.adjust_helpfulness(_reviews(spark, tables_dir))


def user_helpfulness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return helpfulness.user_helpfulness(_reviews(spark, tables_dir))


def user_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return helpfulness.user_review_summary(_reviews(spark, tables_dir))


# --- trends ------------------------------------------------------------------


def with_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.with_calendar(_reviews(spark, tables_dir)).select(
        "user_id", "product_id", "score", "review_time", "year", "month"
    )


def filter_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = _reviews(spark, tables_dir)
    return trends.filter_ids(reviews, "product_id", params.most_reviewed_products(reviews))


def filter_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.filter_years(_reviews(spark, tables_dir), *TREND_YEARS)


def year_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = _reviews(spark, tables_dir)
    return trends.year_span(reviews, params.most_reviewed_products(reviews))


def ids_exist(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = _reviews(spark, tables_dir)
    return trends.ids_exist(reviews, read_table(spark, tables_dir, "rec_requests"), "user_id")


def yearly_trend_all_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.yearly_trend_all_products(_reviews(spark, tables_dir))


def monthly_trend_all_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_trend_all_products(_reviews(spark, tables_dir))


def trend_batch(spark: SparkSession, tables_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Answer every queued trend request; those for unknown products go to ``rejected_dir``."""
    requests = read_table(spark, tables_dir, "trend_requests")
    with Scratch(spark, "trend-batch") as scratch:
        answers, rejected = trends.trend_batch(_reviews(spark, tables_dir), requests, store=scratch.table)
        _keep(rejected, rejected_dir or work_dir(spark, "rejected-trend-requests"))
        return scratch.result(answers)


# --- recommendation for the busiest reviewer --------------------------------


def _with_target(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    reviews = _reviews(spark, tables_dir)
    return reviews, params.busiest_user(reviews)


def user_mean_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendation.user_mean_score(_reviews(spark, tables_dir))


def user_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendation.user_products(*_with_target(spark, tables_dir))


def co_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendation.co_reviews(*_with_target(spark, tables_dir))


def co_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendation.co_review_counts(*_with_target(spark, tables_dir))


def co_rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendation.co_rating_pairs(*_with_target(spark, tables_dir))


def user_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    similarities = recommendation.user_similarity(*_with_target(spark, tables_dir))
    return similarities.select("user_id", "similarity", "n_pairs")


def top_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendation.top_neighbors(*_with_target(spark, tables_dir))


def neighbor_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the busiest reviewer has in common with each of their neighbours."""
    return recommendation.neighbor_overlap(*_with_target(spark, tables_dir))


def neighbor_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews, user = _with_target(spark, tables_dir)
    return recommendation.neighbor_reviews(
        reviews, recommendation.top_neighbors(reviews, user)
    )


def center_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendation.center_scores(_reviews(spark, tables_dir))


def exclude_reviewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews, user = _with_target(spark, tables_dir)
    neighbours = recommendation.neighbor_reviews(
        reviews, recommendation.top_neighbors(reviews, user)
    )
    return recommendation.exclude_reviewed(neighbours, reviews, user).select(
        "user_id", "product_id", "score"
    )


def predict_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommendation.predict_scores(*_with_target(spark, tables_dir))


# --- many users at once -----------------------------------------------------


def recommend_batch(spark: SparkSession, tables_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Answer every queued recommendation request.

    Those without a known user go to ``rejected_dir`` with the reason.
    """
    requests = read_table(spark, tables_dir, "rec_requests")
    with Scratch(spark, "recommend-batch") as scratch:
        answers, rejected = neighbors.recommend_batch(
            _reviews(spark, tables_dir), requests, store=scratch.table
        )
        _keep(rejected, rejected_dir or work_dir(spark, "rejected-recommendation-requests"))
        return scratch.result(answers)


def _before_and_after(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    held_out = F.col("review_time") >= year_start_epoch(HELD_OUT_YEAR)
    return reviews.where(~held_out), reviews.where(held_out)


def evaluate_recommender(spark: SparkSession, tables_dir: str, errors_dir: str | None = None) -> DataFrame:
    """Predictions from the reviews before 2012 next to the scores given later.

    The errors of all predictions, and of the users' mean scores, go to ``errors_dir``.
    """
    predicted = prediction.held_out_predictions(*_before_and_after(_reviews(spark, tables_dir)))
    _keep(prediction.prediction_errors(predicted), errors_dir or work_dir(spark, "recommender-errors"))
    return predicted


def train_score_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train a score model on the reviews before 2012 and predict the later ones.

    The model is saved to ``model_dir`` (``prediction.ScoreModel.load`` reads
    it), with its root mean squared error on the later reviews beside it.
    """
    training, test = _before_and_after(_reviews(spark, tables_dir))
    model_dir = model_dir or work_dir(spark, "score-model")
    model = prediction.ScoreModel.train(training).save(model_dir)
    predicted = model.predict(test.select("user_id", "product_id", "review_time", "score"))
    error = F.col("prediction") - F.col("score")
    errors = predicted.agg(F.count("*").alias("n_rows"), F.sqrt(F.avg(error * error)).alias("rmse"))
    _keep(errors, f"{model_dir}/errors")
    return predicted


def top_neighbors_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    with Scratch(spark, "all-neighbors") as scratch:
        found = neighbors.top_neighbors_all_users(_reviews(spark, tables_dir), store=scratch.table)
        return scratch.result(found)


def recommend_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    with Scratch(spark, "all-recommendations") as scratch:
        best = neighbors.recommend_all_users(_reviews(spark, tables_dir), store=scratch.table)
        return scratch.result(best)


# --- sampling and placement --------------------------------------------------


def replicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.replicate_reviews(_reviews(spark, tables_dir), 2.5)


def sample_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 10% sample; the same rows give the same sample in any files."""
    return sampling.sample_reviews(_reviews(spark, tables_dir), SAMPLE_FRACTION, DEFAULT_SEED)


def pick_random_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.pick_random_user(_reviews(spark, tables_dir), DEFAULT_SEED)


def rebalance_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.rebalance(_reviews(spark, tables_dir), 4)


def write_csv_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Export the Bayesian scores sorted by product id and read the file back."""
    scores = ranking.bayesian_scores(_reviews(spark, tables_dir))
    out = path or work_dir(spark, "bayesian-scores-csv")
    write_csv(scores, out, order_by=["product_id"])
    return read_csv(spark, out, scores.schema)


# --- reports -----------------------------------------------------------------
# Each replaces what is at its path; without one it writes to a new folder.


def rank_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    return reports.rank_report(_reviews(spark, tables_dir), path or work_dir(spark, "best-products"))


def recommend_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    reviews, user = _with_target(spark, tables_dir)
    return reports.recommend_report(reviews, user, path or work_dir(spark, "recommended"))


def recommend_random_user(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    return reports.recommend_random_user(
        _reviews(spark, tables_dir), path or work_dir(spark, "recommended-to-random-user"), seed=DEFAULT_SEED
    )


def yearly_trend_report(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    reviews = _reviews(spark, tables_dir)
    products = params.most_reviewed_products(reviews)
    rows, _ = reports.yearly_trend_report(reviews, products, folder or work_dir(spark, "trends"), *TREND_YEARS)
    return rows


def monthly_trend_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    reviews = _reviews(spark, tables_dir)
    products = params.most_reviewed_products(reviews)
    return reports.monthly_trend_report(reviews, products, MONTHLY_YEAR, path or work_dir(spark, "scores-by-month"))


def helpfulness_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    return reports.helpfulness_report(
        _reviews(spark, tables_dir),
        path or work_dir(spark, "helpful-users"),
        REPORT_THRESHOLD,
        REPORT_LIMIT,
    )


# --- raw record ingest -------------------------------------------------------


def ingest_review_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse raw records, write kept and quarantined ones, return the kept table."""
    configure(spark)
    blocks = block_source.spread_records(read_table(spark, tables_dir, "review_blocks"))
    out = work_dir(spark, "ingest")
    block_source.ingest_with_quarantine(blocks, out)
    return block_source.read_kept(spark, out)


def validate_review_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine table of every dropped raw record with its reason."""
    configure(spark)
    blocks = block_source.spread_records(read_table(spark, tables_dir, "review_blocks"))
    out = work_dir(spark, "ingest")
    block_source.ingest_with_quarantine(blocks, out)
    return block_source.read_quarantine(spark, out)


def delivery_differences(spark: SparkSession, tables_dir: str, changes_dir: str | None = None) -> DataFrame:
    """Records added, removed and unchanged since the previous delivery of each file.

    The added and removed records themselves go to ``changes_dir``.
    """
    configure(spark)
    with Scratch(spark, "delivery-differences") as scratch:
        changes = scratch.table(differences.record_changes(read_table(spark, tables_dir, "review_blocks")))
        _keep(differences.changed_records(changes), changes_dir or work_dir(spark, "changed-records"))
        return scratch.result(differences.delivery_differences(changes))


def refresh_report_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the tables that reports read from all delivered records.

    Only the latest delivery of each record counts. Writes to ``out_dir``:
    ``records`` (typed reviews and quarantine), ``product_scores``,
    ``monthly_scores`` and ``user_helpfulness``. Returns the product scores.
    """
    configure(spark)
    out_dir = out_dir or work_dir(spark, "report-tables")
    latest = block_source.latest_records(read_table(spark, tables_dir, "review_blocks"))
    counts = block_source.ingest_with_quarantine(latest, f"{out_dir}/records")
    n_records = latest.select(*block_source.RECORD_KEY).count()
    if sum(counts.values()) != n_records:
        raise RuntimeError(f"{n_records} records gave {sum(counts.values())} kept and rejected rows")
    reviews = block_source.read_kept(spark, f"{out_dir}/records")
    _keep(trends.monthly_trend_all_products(reviews), f"{out_dir}/monthly_scores")
    _keep(helpfulness.user_helpfulness(reviews), f"{out_dir}/user_helpfulness")
    return write_and_read(ranking.bayesian_scores(reviews), f"{out_dir}/product_scores")


# --- command scripts -----------------------------------------------------------


def run_command_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every command script of ``command_lines``; returns the per-line log."""
    from revlens.plans import commands

    reviews = _reviews(spark, tables_dir)
    lines = read_table(spark, tables_dir, "command_lines")
    return commands.run_command_script(spark, lines, reviews, work_dir(spark, "reports"))


# --- timing ------------------------------------------------------------------


def benchmark_run(spark: SparkSession, tables_dir: str, factor: float = 2.0) -> DataFrame:
    """Load, resize by ``factor``, repartition, then time ranking and one recommendation.

    A factor below 1 samples the reviews. Returns one row per step: ``step,
    seconds, n_rows``. Each step is built and run to completion on the clock;
    the resized table is written once, so the analyses start from stored data.
    """
    configure(spark)
    timings = []

    def timed(step, build):
        start = time.perf_counter()
        frame = build()
        n = frame.count()
        timings.append((step, time.perf_counter() - start, n))
        return frame

    def resize():
        return materialize(sampling.rebalance(sampling.resize_reviews(reviews, factor, DEFAULT_SEED), 4))

    reviews = timed("load", lambda: load_reviews(spark, tables_dir))
    resized = timed("resize_and_repartition", resize)
    timed("rank", lambda: ranking.rank_products(resized))
    user = params.busiest_user(resized)
    timed("recommend", lambda: recommendation.recommend(resized, user))
    return spark.createDataFrame(timings, "step string, seconds double, n_rows long")


