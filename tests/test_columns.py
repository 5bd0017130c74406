"""Column helpers: exact integer division, vote percentages and UTC years."""

from __future__ import annotations

from pyspark.sql import functions as F

from revlens.functions.columns import (
    helpfulness_pct,
    truncating_div,
    utc_month,
    utc_year,
    year_range_filter,
    year_start_epoch,
)


def test_truncating_division_and_percentages(spark):
    rows = [(-100, 3), (100, 3), (7, 7), (2_000_000_000, 3), (5, 0), (-1, 3), (3, 4)]
    df = spark.createDataFrame(rows, "a int, b int")
    got = df.select(
        F.when(F.col("b") != 0, truncating_div("a", "b")).alias("q"),
        helpfulness_pct("a", "b").alias("h"),
    ).collect()
    assert [r.q for r in got] == [-33, 33, 1, 666_666_666, None, 0, 0]
    assert [r.h for r in got] == [-3333, 100, 100, 100, 0, -33, 75]


def test_utc_calendar_and_year_ranges(spark):
    # Made-up instants around New Year 2010 in UTC.
    times = [year_start_epoch(2010) - 1, year_start_epoch(2010), year_start_epoch(2011) - 1]
    df = spark.createDataFrame([(t,) for t in times], "review_time long")
    got = df.select(utc_year("review_time").alias("y"), utc_month("review_time").alias("m")).collect()
    assert [(r.y, r.m) for r in got] == [(2009, 12), (2010, 1), (2010, 12)]
    assert df.where(year_range_filter(2010, 2010)).count() == 2
    assert df.where(year_range_filter(None, 2009)).count() == 1
    assert df.where(year_range_filter(2011, None)).count() == 0
    assert df.where(year_range_filter(2011, 2010)).count() == 0
    assert df.where(year_range_filter(None, None)).count() == 3
