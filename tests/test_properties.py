"""Properties that hold on any review table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.operators import helpfulness, ranking, recommendation, sampling, trends
from revlens.plans.params import busiest_user
from revlens.sources.reviews import load_reviews


@pytest.fixture(scope="module")
def reviews(spark, tables):
    return load_reviews(spark, tables["odd"]).cache()


def _map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_copies_leave_means_and_similarities_unchanged(reviews):
    tripled = sampling.replicate_reviews(reviews, 3)
    user = busiest_user(reviews)
    for f, key, value in (
        (lambda r: trends.yearly_trend_all_products(r), "product_id", "avg_score"),
        (lambda r: helpfulness.user_helpfulness(r), "user_id", "user_helpfulness"),
        (lambda r: recommendation.user_similarity(r, user), "user_id", "similarity"),
    ):
        once, thrice = _map(f(reviews), key, value), _map(f(tripled), key, value)
        assert once.keys() == thrice.keys()
        for k in once:
            assert thrice[k] == pytest.approx(once[k], rel=1e-9)


def test_copies_multiply_prediction_offsets(reviews):
    user = busiest_user(reviews)
    mean = reviews.where(F.col("user_id") == user).agg(F.avg("score")).first()[0]
    once = _map(recommendation.predict_scores(reviews, user), "product_id", "prediction")
    twice = _map(
        recommendation.predict_scores(sampling.replicate_reviews(reviews, 2), user),
        "product_id",
        "prediction",
    )
    assert once.keys() == twice.keys()
    for p in once:
        assert twice[p] - mean == pytest.approx(2 * (once[p] - mean), rel=1e-6, abs=1e-9)


def test_bayesian_score_between_means(reviews):
    prior = ranking.review_totals(reviews).first()["mean_score"]
    for r in ranking.bayesian_scores(reviews).collect():
        lo, hi = sorted((r.mean_score, prior))
        assert lo - 1e-9 <= r.bayes_score <= hi + 1e-9


def test_recommendations_are_unseen(reviews):
    user = busiest_user(reviews)
    seen = {r.product_id for r in recommendation.user_products(reviews, user).collect()}
    recommended = {r.product_id for r in recommendation.predict_scores(reviews, user).collect()}
    assert recommended and not (recommended & seen)


def test_partition_count_does_not_matter(reviews):
    spread = reviews.repartition(13)
    assert [tuple(r) for r in ranking.rank_products(reviews).collect()] == [
        tuple(r) for r in ranking.rank_products(spread).collect()
    ]
    assert [tuple(r) for r in helpfulness.top_helpful_users(reviews, 0, 50).collect()] == [
        tuple(r) for r in helpfulness.top_helpful_users(spread, 0, 50).collect()
    ]
    user = busiest_user(reviews)
    assert [r.user_id for r in recommendation.top_neighbors(reviews, user).collect()] == [
        r.user_id for r in recommendation.top_neighbors(spread, user).collect()
    ]
