"""Stored tables: reviewer sketches, reviews by year, and changed records."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens.functions.columns import utc_year
from revlens.operators import reach
from revlens.plans import jobs
from revlens.sources.reviews import load_reviews, read_table


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_sketches_come_close_to_exact_numbers(spark, tables, scratch_dir, folder):
    reviews = load_reviews(spark, tables[folder])
    # The later years are added to the stored sketches, one of them twice.
    for years in ("year < 2010", "year >= 2010", "year = 2011"):
        reach.add_reviewers(reviews.withColumn("year", utc_year("review_time")).where(years), f"{scratch_dir}/sketches")
    requests = read_table(spark, tables[folder], "trend_requests").collect()
    rows = [(r.user_id, r.product_id, r.year) for r in reviews.withColumn("year", utc_year("review_time")).collect()]
    everything = sorted({product for _, product, _ in rows})
    requests = [(r.request_id, r.product_ids, r.year_from, r.year_to) for r in requests] + [(-1, everything, None, None), (-2, ["no"], None, None)]
    table = spark.createDataFrame(requests, "request_id long, product_ids array<string>, year_from int, year_to int")
    found = {r.request_id: r.n_reviewers for r in reach.distinct_reviewers(table, reach.read_reviewers(spark, f"{scratch_dir}/sketches")).collect()}
    assert len(found) == len(requests)
    for request, products, first, last in requests:
        products = set(products)
        exact = len({u for u, p, y in rows if p in products and (first or 0) <= y <= (last if last is not None else 9999)})
        assert abs(found[request] - exact) <= max(2, 0.05 * exact)


def test_years_are_pruned_and_products_stay_together(spark, tables, scratch_dir):
    first = jobs.store_reviews_by_year(spark, tables["medium"], "reviews_for_test", f"{scratch_dir}/store").count()
    stored = jobs.store_reviews_by_year(spark, tables["medium"], "reviews_for_test", f"{scratch_dir}/store")
    assert stored.count() == first == load_reviews(spark, tables["medium"]).count()
    files = stored.where("year = 2010").select(F.input_file_name()).distinct().collect()
    assert files and all("year=2010" in row[0] for row in files)
    sums = stored.groupBy("product_id").agg(F.sum("score"), F.count("*"))
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert sums.count() == stored.select("product_id").distinct().count()
    assert "PartitionFilters: [isnotnull(year" in stored.where("year = 2010")._jdf.queryExecution().executedPlan().toString()
    spark.sql("DROP TABLE reviews_for_test")


def test_changed_records_are_listed_with_repeats(spark, scratch_dir):
    # Made-up records: file f is delivered three times, g once; one row was read twice.
    deliveries = {("f", 1): "aab", ("f", 2): "abbc", ("f", 5): "", ("f", 7): "c", ("g", 2): "a"}
    rows = [(f, i, body, at) for (f, at), bodies in deliveries.items() for i, body in enumerate(bodies)]
    table = spark.createDataFrame([*rows, rows[0]], "src_file string, src_offset long, body string, at long")
    table.withColumn("received_at", F.timestamp_seconds("at")).drop("at").write.parquet(f"{scratch_dir}/review_blocks.parquet")
    found = jobs.delivery_differences(spark, scratch_dir, f"{scratch_dir}/changes").withColumn("at", F.unix_seconds("received_at"))
    counts = {(r.src_file, r.at): (r.n_added, r.n_removed, r.n_unchanged) for r in found.collect()}
    assert counts == {("f", 1): (3, 0, 0), ("f", 2): (2, 1, 2), ("f", 7): (0, 3, 1), ("g", 2): (1, 0, 0)}
    changes = spark.read.parquet(f"{scratch_dir}/changes").withColumn("at", F.unix_seconds("received_at"))
    found = Counter((r.src_file, r.at, r.change, r.body) for r in changes.collect())
    assert found[("f", 1, "added", "a")] == 2 and found[("f", 7, "removed", "b")] == 2 and found.total() == 10
