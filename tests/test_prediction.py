"""Held-out predictions, the score model, related products and refreshed tables."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import catalogue, recommendation
from revlens.plans import jobs
from revlens.session import Scratch, checkpoint_root
from revlens.sources.blocks import ingest_review_blocks, latest_records
from revlens.sources.reviews import load_reviews, read_table


def test_held_out_predictions_match_the_recommender(spark, tables, scratch_dir):
    rows = jobs.evaluate_recommender(spark, tables["medium"], f"{scratch_dir}/errors").collect()
    training = load_reviews(spark, tables["medium"]).where("review_time < 1325376000").cache()
    users = sorted({row.user_id for row in rows if row.prediction is not None})
    for user in (users[0], users[-1]):
        single = {row.product_id: row.prediction for row in recommendation.predict_scores(training, user).collect()}
        for row in rows:
            if row.user_id == user:
                assert row.prediction == pytest.approx(single.get(row.product_id))
    errors = spark.read.parquet(f"{scratch_dir}/errors").first()
    known = [row for row in rows if row.prediction is not None]
    assert errors.n_rows == len(rows) and errors.predicted_share == pytest.approx(len(known) / len(rows))
    assert errors.prediction_mae == pytest.approx(sum(abs(r.prediction - r.actual) for r in known) / len(known))


def test_related_products_do_not_depend_on_blocks(spark, tables):
    reviews = load_reviews(spark, tables["odd"])
    assert sorted(catalogue.related_products(reviews).collect()) == sorted(
        catalogue.related_products(reviews, block=2).collect()
    )


def test_related_products_equal_direct_counts(spark, monkeypatch):
    # Made-up reviews: u0 reviewed everything, some rows repeat, some lack an id.
    rows = [(f"u{i}", f"p{j}") for i in range(12) for j in range(15) if i == 0 or (i * j + i + j) % 4 == 0]
    rows += rows[:5] + [(None, "p1"), (None, "p2"), ("u3", None), ("alone", "only")]
    people = {}
    for user, product in rows:
        people.setdefault(product, set()).add(user)
    expected = []
    for product in people.keys() - {None}:
        common = {other: len((people[product] & people[other]) - {None}) for other in people.keys() - {None, product}}
        order = sorted((-n, len(people[other]), other) for other, n in common.items() if n)
        expected += [(product, i, other, -n, size) for i, (n, size, other) in enumerate(order[:6], 1)]
    reviews = spark.createDataFrame(rows, "user_id string, product_id string")
    for pairs in (catalogue.GROUP_PAIRS, 50):
        monkeypatch.setattr(catalogue, "GROUP_PAIRS", pairs)
        assert sorted(map(tuple, catalogue.related_products(reviews, 6, block=4).collect())) == sorted(expected)
    assert catalogue.related_products(reviews.where("false")).count() == 0


def test_related_products_in_small_portions(monkeypatch):
    users = np.repeat(np.arange(6), 5)
    products = np.array([(i + j * (i + 1)) % 11 for i in range(6) for j in range(5)])
    whole = catalogue._most_common(users, products, 2, 1, 3)
    monkeypatch.setattr(catalogue, "COUNTED_PAIRS", 7)
    assert all(map(np.array_equal, whole, catalogue._most_common(users, products, 2, 1, 3)))


def test_refreshed_tables(spark, tables, scratch_dir):
    blocks = read_table(spark, tables["odd"], "review_blocks")
    scores = jobs.refresh_report_tables(spark, tables["odd"], scratch_dir + "/tables")
    kept = ingest_review_blocks(latest_records(blocks.union(blocks))).cache()
    assert scores.agg(F.sum("n_reviews")).first()[0] == kept.count()
    assert scores.count() == kept.select("product_id").distinct().count()
    monthly = spark.read.parquet(scratch_dir + "/tables/monthly_scores")
    assert monthly.agg(F.sum("n_reviews")).first()[0] == kept.count()


def test_rejected_requests_are_written(spark, tables, scratch_dir):
    scratch = Path(checkpoint_root(spark).removeprefix("file:"), "revlens")
    scratch.mkdir(exist_ok=True)
    before = set(scratch.iterdir())
    jobs.recommend_batch(spark, tables["odd"], scratch_dir + "/users")
    jobs.trend_batch(spark, tables["odd"], scratch_dir + "/products")
    # Tables that a job writes for itself are gone once it has returned.
    left = set(scratch.iterdir()) - before
    assert {path.name.rsplit("-", 1)[0] for path in left} == {"recommend-batch-result", "trend-batch-result"}
    users = {r.user_id for r in load_reviews(spark, tables["odd"]).select("user_id").distinct().collect()}
    requests = read_table(spark, tables["odd"], "rec_requests").collect()
    rejected = spark.read.parquet(scratch_dir + "/users").collect()
    assert sorted(r.request_id for r in rejected) == sorted(r.request_id for r in requests if r.user_id not in users)
    assert "unknown_products" in spark.read.parquet(scratch_dir + "/products").columns
