"""CSV export survives a round trip in order, including awkward text."""

from __future__ import annotations

import os

from revlens.plans import jobs
from revlens.sources.csv import read_csv, write_csv


def test_round_trip_in_order(spark, scratch_dir):
    # Made-up rows with commas, quotes and newlines in the text field.
    rows = [(i, f'name {i}, "quoted"\nsecond line' if i % 3 == 0 else f"plain {i}") for i in range(50)]
    frame = spark.createDataFrame(rows, "id int, text string").repartition(5)
    path = os.path.join(scratch_dir, "out.csv")
    write_csv(frame, path, order_by=["id"])
    write_csv(frame, path, order_by=["id"])
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as f:
        assert f.readline().strip() == "id,text"
    back = [tuple(r) for r in read_csv(spark, path, frame.schema).collect()]
    assert back == sorted(rows)


def test_null_empty_and_padded_text_differ(spark, scratch_dir):
    # Made-up ids that only exact text handling keeps apart.
    rows = [(1, None), (2, ""), (3, " x "), (4, '"'), (5, "a,b"), (6, "\ttab"), (7, "\\N"), (8, "\\\\N"), (9, "\\"), (10, "\\N\n"), (11, "N")]
    frame = spark.createDataFrame(rows, "id int, text string")
    path = os.path.join(scratch_dir, "exact.csv")
    write_csv(frame, path, order_by=["id"])
    assert [tuple(r) for r in read_csv(spark, path, frame.schema).collect()] == rows


def test_reports_replace_what_is_at_their_path(spark, tables, scratch_dir):
    path = os.path.join(scratch_dir, "best.csv")
    first = jobs.rank_report(spark, tables["odd"], path).collect()
    assert jobs.rank_report(spark, tables["small"], path).collect() != first
    assert jobs.rank_report(spark, tables["odd"], path).collect() == first
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
