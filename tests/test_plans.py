"""Physical plans stay in the JVM, push filters down and use partial top-k."""

from __future__ import annotations

import pytest

from revlens.operators import helpfulness, ranking, recommendation, trends
from revlens.sources.reviews import load_reviews


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def reviews(spark, tables):
    return load_reviews(spark, tables["small"])


def test_no_python_evaluation(reviews):
    for df in (
        ranking.rank_products(reviews),
        helpfulness.top_helpful_users(reviews),
        recommendation.predict_scores(reviews, reviews.first()["user_id"]),
        trends.monthly_trend_all_products(reviews),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_is_take_ordered(reviews):
    for df in (ranking.rank_products(reviews), helpfulness.top_helpful_users(reviews)):
        assert "TakeOrderedAndProject" in _plan(df)


def test_year_filter_reaches_scan(spark, reviews):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(trends.filter_years(reviews, 2005, 2010))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(review_time" in plan and "LessThan(review_time" in plan


def test_scan_reads_only_needed_columns(reviews):
    plan = _plan(ranking.product_stats(reviews))
    assert "review_text" not in plan and "summary" not in plan


def test_per_year_top_k_has_partial_limit(reviews):
    plan = _plan(ranking.rank_products_by_year(reviews))
    assert "WindowGroupLimit" in plan


def test_ranking_scans_the_reviews_once(reviews):
    top = ranking.rank_products(reviews)
    top.collect()
    assert "ReusedExchange" in _plan(top)
