"""Command lines are checked before anything runs, and a script produces one
log row per line."""

from __future__ import annotations

import pytest

from revlens.plans import commands
from revlens.sources.reviews import complete_reviews, read_table
from tests.golden import golden_staged


def test_every_line_is_classified(spark, tables):
    lines = read_table(spark, tables["medium"], "command_lines")
    checked = commands.parse_commands(lines).collect()
    by_line = {(r.script, r.line_no): r.problem for r in checked}
    assert len(by_line) == lines.count()
    for r in checked:
        op = r.tokens[0] if r.tokens else None
        if op in ("rank", "recommend"):
            assert r.problem is None
        if op not in ("rank", "recommend", "evolutionY", "evolutionM", "helpfulness"):
            assert r.problem in ("blank", "unknown command")


def test_script_log(spark, scratch_dir):
    # A made-up script over the golden table, with one line of each kind.
    script = [
        ("s.txt", 1, "rank"),
        ("s.txt", 2, "  "),
        ("s.txt", 3, "Rank"),
        ("s.txt", 4, "recommend U1"),
        ("s.txt", 5, "recommend U9"),
        ("s.txt", 6, "evolutionY - 2010 P1"),
        ("s.txt", 7, "evolutionM year P1"),
        ("s.txt", 8, "helpfulness 65\t1"),
        ("s.txt", 9, "helpfulness ten"),
    ]
    lines = spark.createDataFrame(script, "script string, line_no int, line string")
    reviews = complete_reviews(golden_staged(spark))
    log = {r.line_no: r for r in commands.run_command_script(spark, lines, reviews, scratch_dir).collect()}
    assert [log[i].status for i in range(1, 10)] == [
        "ok", "skipped", "invalid", "ok", "failed", "ok", "invalid", "ok", "invalid",
    ]
    assert log[1].n_rows == 5 and log[4].n_rows == 2 and log[6].n_rows == 2 and log[8].n_rows == 1
    assert log[6].report.endswith("P1/scores-by-year-2009-to-2010.csv")


@pytest.mark.parametrize("token,expected", [("2009", 2009), ("-", None), ("x", None)])
def test_year_bounds(token, expected):
    assert commands.year_bound(token) == expected
