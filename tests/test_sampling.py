"""Copies, samples, random authors and rebalancing."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens.operators import ranking, sampling
from revlens.plans import jobs
from revlens.sources.reviews import load_reviews, read_table


@pytest.fixture(scope="module")
def reviews(spark, tables):
    return load_reviews(spark, tables["odd"]).cache()


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_replicate_drops_the_fraction(reviews):
    bag = _bag(reviews)
    assert _bag(sampling.replicate_reviews(reviews, 2.5)) == Counter({k: 2 * v for k, v in bag.items()})
    with pytest.raises(ValueError):
        sampling.replicate_reviews(reviews, 0.5)


def test_sample_is_a_repeatable_submultiset(reviews):
    n = reviews.count()
    first = _bag(sampling.sample_reviews(reviews, 0.1, seed=7))
    again = _bag(sampling.sample_reviews(reviews.repartition(5), 0.1, seed=7))
    assert first == again
    assert not (first - _bag(reviews))
    size = sum(first.values())
    assert abs(size - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 10
    assert _bag(sampling.sample_reviews(reviews, 0.1, seed=8)) != first


def test_identical_copies_get_separate_draws(spark):
    # Made-up rows: one review repeated 2,000 times.
    rows = spark.createDataFrame([("U", "P", 1.0, 0, 0)] * 2000, "user_id string, product_id string, score double, review_time long, helpfulness int")
    kept = sampling.sample_reviews(rows, 0.5, seed=3).count()
    assert 800 < kept < 1200


def test_random_user_follows_review_counts(spark):
    # Made-up authors with 1, 3 and 6 reviews.
    rows = [("a", f"p{i}") for i in range(1)] + [("b", f"p{i}") for i in range(3)] + [("c", f"p{i}") for i in range(6)]
    frame = spark.createDataFrame(rows, "user_id string, product_id string").cache()
    assert sampling.pick_random_user(frame, 11).first()[0] == sampling.pick_random_user(frame, 11).first()[0]
    draws = Counter(sampling.pick_random_user(frame, seed).first()[0] for seed in range(120))
    expected = {"a": 12, "b": 36, "c": 72}
    chi2 = sum((draws.get(u, 0) - e) ** 2 / e for u, e in expected.items())
    assert chi2 < 13.8


def test_rebalance_keeps_content_and_evens_sizes(reviews):
    spread = sampling.rebalance(reviews, 4)
    assert _bag(spread) == _bag(reviews)
    sizes = spread.groupBy(F.spark_partition_id()).count().collect()
    counts = [r["count"] for r in sizes]
    assert len(counts) == 4 and max(counts) - min(counts) <= 0.01 * sum(counts)


def test_sample_is_the_same_in_any_files(spark, tables, scratch_dir):
    stored = read_table(spark, tables["odd"], "reviews")
    stored.repartition(3).write.parquet(f"{scratch_dir}/reviews.parquet")
    first, again = (_bag(jobs.sample_reviews(spark, folder)) for folder in (tables["odd"], scratch_dir))
    assert first == again and sum(first.values()) > 0


def test_benchmark_times_a_smaller_table(spark, tables):
    rows = {r.step: r for r in jobs.benchmark_run(spark, tables["small"], 0.5).collect()}
    assert set(rows) == {"load", "resize_and_repartition", "rank", "recommend"}
    assert 0 < rows["resize_and_repartition"].n_rows < rows["load"].n_rows


def test_sampled_ranking_scales_its_prior(spark, tables):
    sample = jobs.sample_reviews(spark, tables["medium"])
    expected = ranking.rank_products(sample, min_votes=15).collect()
    assert jobs.sampled_rank_products(spark, tables["medium"]).collect() == expected
