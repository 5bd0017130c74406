"""Hand-checked results on the 14-review golden table."""

from __future__ import annotations

import pytest

from revlens.operators import helpfulness, ranking, recommendation, sampling, trends
from revlens.sources.reviews import complete_reviews
from tests.golden import golden_staged


@pytest.fixture(scope="module")
def reviews(spark):
    return complete_reviews(golden_staged(spark)).cache()


def _pairs(df, key, value):
    return [(r[key], round(r[value], 6)) for r in df.collect()]


def test_totals(reviews):
    row = ranking.review_totals(reviews).first()
    assert (row.n_reviews, row.mean_score) == (14, 3.5)


def test_helpfulness_percentages(reviews):
    got = [r.helpfulness for r in reviews.collect()]
    assert got == [75, 0, 33, 100, 100, 0, 66, 100, 50, 0, 25, 0, 100, 0]


def test_rank(reviews):
    assert _pairs(ranking.rank_products(reviews), "product_id", "bayes_score") == [
        ("P1", 3.516129), ("P4", 3.509804), ("P5", 3.503311), ("P3", 3.5), ("P2", 3.470588),
    ]
    assert _pairs(ranking.rank_products(reviews, min_votes=2), "product_id", "bayes_score") == [
        ("P1", 3.857143), ("P4", 3.8), ("P5", 3.666667), ("P3", 3.5), ("P2", 2.6),
    ]


def test_neighbours_and_tie_break(reviews):
    assert _pairs(recommendation.top_neighbors(reviews, "U1"), "user_id", "similarity") == [
        ("U4", 1.0), ("U3", 1.0), ("U2", 0.997054), ("U6", 0.948683),
    ]
    two = recommendation.top_neighbors(reviews, "U1", min_common=2)
    assert _pairs(two, "user_id", "similarity") == [("U2", 0.997054), ("U6", 0.948683)]


def test_recommend(reviews):
    assert _pairs(recommendation.recommend(reviews, "U1"), "product_id", "prediction") == [
        ("P4", 4.591355), ("P3", 3.914525),
    ]
    assert _pairs(recommendation.recommend(reviews, "U1", k=1), "product_id", "prediction") == [
        ("P4", 6.0),
    ]
    doubled = sampling.replicate_reviews(reviews, 2)
    assert _pairs(recommendation.recommend(doubled, "U1"), "product_id", "prediction") == [
        ("P4", 5.182711), ("P3", 3.829051),
    ]
    assert recommendation.recommend(reviews, "U5").count() == 0
    with pytest.raises(ValueError):
        recommendation.recommend(reviews, "U9")


def test_helpfulness(reviews):
    assert _pairs(helpfulness.top_helpful_users(reviews), "user_id", "user_helpfulness") == [
        ("U2", 85.111111), ("U3", 64.555556), ("U6", 62.5), ("U1", 37.5), ("U4", 29.166667),
    ]
    assert _pairs(helpfulness.top_helpful_users(reviews, 65), "user_id", "user_helpfulness") == [
        ("U2", 85.111111),
    ]


def test_trends(reviews):
    assert _pairs(trends.yearly_trend(reviews, ["P1"]), "year", "avg_score") == [
        (2009, 4.5), (2010, 5.0), (2011, 3.0),
    ]
    assert _pairs(trends.yearly_trend(reviews, ["P1"], 2010, 2010), "year", "avg_score") == [(2010, 5.0)]
    monthly = [(r.product_id, r.month, r.avg_score) for r in trends.monthly_trend(reviews, ["P1", "P2"], 2009).collect()]
    assert monthly == [("P1", 1, 4.5), ("P2", 6, 3.0)]
    assert trends.monthly_trend(reviews, ["P1"], 2000).count() == 0
    with pytest.raises(ValueError):
        trends.require_ids(reviews, "product_id", ["P1", "P9"])


def test_session_time_zone_does_not_move_years(reviews, spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _pairs(trends.yearly_trend(reviews, ["P1"]), "year", "avg_score")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(2009, 4.5), (2010, 5.0), (2011, 3.0)]
