"""Every job that has SQL returns the same rows as DuckDB running that SQL.

The SQL states each result directly from its definition (explicit co-rating
pairs, per-review adjusted values), while the Spark jobs use pre-aggregated
forms; agreement on the regular and the dirty tables checks both.
"""

from __future__ import annotations

import pytest

from revlens.plans import jobs, sql
from tests.compare import assert_same_rows, duckdb_rows

#: Job functions whose names differ from their SQL file.
JOB_FOR = {"complete_reviews": jobs.complete_reviews_job, "write_csv": jobs.write_csv_job}

#: Results whose row order is part of the answer.
ORDERED = {
    "rank_report",
    "recommend_report",
    "helpfulness_report",
    "yearly_trend_report",
    "monthly_trend_report",
    "write_csv",
}


def _job(name):
    return JOB_FOR.get(name) or getattr(jobs, name)


@pytest.mark.parametrize("folder", ["medium", "odd"])
@pytest.mark.parametrize("name", sql.available())
def test_job_matches_sql(spark, tables, folder, name):
    tables_dir = tables[folder]
    result = _job(name)(spark, tables_dir)
    columns, expected = duckdb_rows(tables_dir, sql.load(name))
    assert result.columns == columns
    actual = [tuple(r) for r in result.collect()]
    assert_same_rows(actual, expected, ordered=name in ORDERED)
