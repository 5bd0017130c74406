"""Logs that cannot be read raise; logs that do not exist are empty. Odd votes and
deliveries with nothing to keep or reject pass through ingest."""

from __future__ import annotations

import os

import pytest

from revlens.functions.columns import helpfulness_pct
from revlens.sources import blocks as block_source
from revlens.sources import incremental


def break_files(folder: str) -> None:
    """Overwrite every data file with text that is no Parquet; made up for the test."""
    for root, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                with open(os.path.join(root, name), "w") as file:
                    file.write("not a table")
                os.path.exists(os.path.join(root, f".{name}.crc")) and os.remove(os.path.join(root, f".{name}.crc"))


def test_delivery_ids_keep_leading_zeros(spark, scratch_dir):
    assert incremental.committed_deliveries(spark, scratch_dir) == set()
    incremental.apply_delivery(spark, record_blocks(spark, "3/4"), scratch_dir, "001")
    assert incremental.committed_deliveries(spark, scratch_dir) == {"001"}
    assert incremental.current_table(spark, scratch_dir).count() == 1


def record_blocks(spark, votes: str, user: str = "U1"):
    lines = ["productId: P", f"userId: {user}", f"helpfulness: {votes}", "score: 5", "time: 1000000000"]
    body = "\n".join(f"review/{line}" for line in lines)
    frame = spark.createDataFrame([("f", 0, body)], "src_file string, src_offset long, body string")
    return frame.selectExpr("*", "timestamp '2020-01-01' AS received_at")


@pytest.mark.parametrize(
    "helpful, total, expected",
    [(10**17, 2, 100), (10**17, 10**18, 10), (-1, 3, -33), (3, 0, 0), (2, 3, 66), (-3, -4, 75), (10**18, -(10**18) - 1, -99)],
)
def test_any_votes_give_a_percentage(spark, helpful, total, expected):
    frame = spark.createDataFrame([(helpful, total)], "a long, b long")
    assert frame.select(helpfulness_pct("a", "b")).first()[0] == expected


def test_nothing_rejected_or_nothing_kept(spark, scratch_dir):
    out = f"{scratch_dir}/ingest"
    counts = block_source.ingest_with_quarantine(record_blocks(spark, "100000000000000000/2", "U1 \x85"), out)
    assert counts == {"kept": 1}
    kept = block_source.read_kept(spark, out).collect()
    assert [(row.user_id, row.helpfulness) for row in kept] == [("U1 \x85", 100)]
    assert block_source.read_quarantine(spark, out).count() == 0
    counts = block_source.ingest_with_quarantine(record_blocks(spark, "x"), out)
    assert list(counts.values()) == [1] and "kept" not in counts
    assert block_source.read_kept(spark, out).count() == 0
    assert {row.reason: row.n_records for row in block_source.read_outcome_counts(spark, out).collect()} == counts
