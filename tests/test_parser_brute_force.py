"""The Spark parser agrees with a direct line-by-line reading of the rules on
every raw record of the test tables."""

from __future__ import annotations

import re

import pytest

from revlens.sources import blocks
from revlens.sources.reviews import read_table

KEPT = ("productId", "userId", "score", "time", "helpfulness")
INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _trim(text: str) -> str:
    start, end = 0, len(text)
    while start < end and ord(text[start]) <= 0x20:
        start += 1
    while end > start and ord(text[end - 1]) <= 0x20:
        end -= 1
    return text[start:end]


def _votes(value: str):
    parts = value.split("/")
    if len(parts) < 2 or not INTEGER.fullmatch(parts[1]):
        return None
    b = int(parts[1])
    if b == 0:
        return 0
    if not INTEGER.fullmatch(parts[0]):
        return None
    a = int(parts[0]) * 100
    q = abs(a) // abs(b)
    q = q if (a >= 0) == (b > 0) else -q
    return min(q, 100)


def parse(body: str):
    fields = {}
    for line in body.split("\n"):
        head = line.split(":", 1)[0]
        pieces = head.split("/")
        if len(pieces) < 2 or pieces[1] not in KEPT:
            continue
        key = pieces[1]
        value = "".join(_trim(p) for p in line.split(":")[1:])
        if key == "helpfulness":
            pct = _votes(value)
            if pct is None:
                continue
            fields[key] = pct
        else:
            fields[key] = value
    for key, reason in (
        ("productId", "no_product_id"), ("userId", "no_user_id"), ("helpfulness", "no_helpfulness"),
        ("score", "no_score"), ("time", "no_time"),
    ):
        if key not in fields:
            return reason
    if not DECIMAL.fullmatch(fields["score"]):
        return "bad_score"
    if not INTEGER.fullmatch(fields["time"]):
        return "bad_time"
    return (fields["userId"], fields["productId"], float(fields["score"]), int(fields["time"]), fields["helpfulness"])


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_spark_parser_matches_rules(spark, tables, folder):
    raw = read_table(spark, tables[folder], "review_blocks")
    expected = {}
    for r in raw.collect():
        expected[(r.src_file, r.src_offset, r.received_at)] = parse(r.body)
    kept = {
        (r.src_file, r.src_offset, r.received_at): (r.user_id, r.product_id, r.score, r.review_time, r.helpfulness)
        for r in blocks.ingest_review_blocks(raw).collect()
    }
    dropped = {
        (r.src_file, r.src_offset, r.received_at): r.reason
        for r in blocks.validate_review_blocks(raw).collect()
    }
    assert set(kept) | set(dropped) == set(expected)
    for key, want in expected.items():
        assert (kept.get(key) if key in kept else dropped.get(key)) == want, key
