"""Raw record parsing: one changed line per case, and kept plus rejected
records always add up to the input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.sources import blocks
from revlens.sources.reviews import read_table

# A made-up raw record; each case below changes one thing in it.
BASE = (
    "product/productId: P1\nreview/userId: U1\nreview/profileName: Sample Reviewer\n"
    "review/helpfulness: 3/4\nreview/score: 5.0\nreview/time: 1231977600\n"
    "review/summary: Verdict: good\nreview/text: Arrived on time."
)

CASES = [
    ("votes 0/0", BASE.replace("3/4", "0/0"), ("U1", 5.0, 0)),
    ("votes 2/3", BASE.replace("3/4", "2/3"), ("U1", 5.0, 66)),
    ("votes 5/3", BASE.replace("3/4", "5/3"), ("U1", 5.0, 100)),
    ("votes -1/3", BASE.replace("3/4", "-1/3"), ("U1", 5.0, -33)),
    ("votes x/0", BASE.replace("3/4", "x/0"), ("U1", 5.0, 0)),
    ("votes 1/2/3", BASE.replace("3/4", "1/2/3"), ("U1", 5.0, 50)),
    ("votes beyond 64 bits", BASE.replace("3/4", "99999999999999999999/2"), ("U1", 5.0, 100)),
    ("total beyond 64 bits", BASE.replace("3/4", "1/99999999999999999999"), ("U1", 5.0, 0)),
    ("both beyond 64 bits", BASE.replace("3/4", "-33333333333333333333/+0050000000000000000000"), ("U1", 5.0, -66)),
    ("votes of 50 digits", BASE.replace("3/4", f"{'3' * 50}/{'4' * 50}"), ("U1", 5.0, 75)),
    ("anything of minus 0", BASE.replace("3/4", "99999999999999999999x/-00"), ("U1", 5.0, 0)),
    ("too low a percentage", BASE.replace("3/4", "-99999999999999999999/1"), "no_helpfulness"),
    ("votes 7", BASE.replace("3/4", "7"), "no_helpfulness"),
    ("votes 1 / 2", BASE.replace("3/4", "1 / 2"), "no_helpfulness"),
    ("no score", BASE.replace("review/score: 5.0\n", ""), "no_score"),
    ("no product", BASE.replace("product/productId: P1\n", ""), "no_product_id"),
    ("no user", BASE.replace("review/userId: U1\n", ""), "no_user_id"),
    ("no time", BASE.replace("\nreview/time: 1231977600", ""), "no_time"),
    ("later score", BASE + "\nreview/score: 2.0", ("U1", 2.0, 75)),
    ("other prefix", BASE + "\nother/score: 1.0", ("U1", 1.0, 75)),
    ("wrong case key", BASE + "\nreview/Score: 1.0", ("U1", 5.0, 75)),
    ("later bad votes", BASE + "\nreview/helpfulness: bad", ("U1", 5.0, 75)),
    ("stray line", BASE + "\nstray line without a key", ("U1", 5.0, 75)),
    ("colons in value", BASE.replace("U1", "a : b:c"), ("abc", 5.0, 75)),
    ("odd id", BASE.replace("U1", "#oc-R1"), ("#oc-R1", 5.0, 75)),
    ("empty user", BASE.replace("review/userId: U1", "review/userId:"), ("", 5.0, 75)),
    ("score abc", BASE.replace("5.0", "abc"), "bad_score"),
    ("score 4,0", BASE.replace("5.0", "4,0"), "bad_score"),
    ("time soon", BASE.replace("1231977600", "soon"), "bad_time"),
    ("crlf", BASE.replace("\n", "\r\n"), ("U1", 5.0, 75)),
    ("tab padded", BASE.replace("5.0", "  5.0\t"), ("U1", 5.0, 75)),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(name, i, body) for i, (name, body, _) in enumerate(CASES)]
    frame = spark.createDataFrame(rows, "src_file string, src_offset long, body string").withColumn(
        "received_at", F.current_timestamp()
    )
    kept = {r.src_file: (r.user_id, r.score, r.helpfulness) for r in blocks.ingest_review_blocks(frame).collect()}
    dropped = {r.src_file: r.reason for r in blocks.validate_review_blocks(frame).collect()}
    return kept, dropped


@pytest.mark.parametrize("name,body,expected", CASES, ids=[c[0] for c in CASES])
def test_case(parsed, name, body, expected):
    kept, dropped = parsed
    if isinstance(expected, str):
        assert name not in kept and dropped[name] == expected
    else:
        assert name not in dropped and kept[name] == expected


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_kept_and_dropped_cover_input(spark, tables, folder):
    raw = read_table(spark, tables[folder], "review_blocks")
    kept = blocks.ingest_review_blocks(raw).count()
    dropped = blocks.validate_review_blocks(raw).count()
    assert kept + dropped == raw.count()
