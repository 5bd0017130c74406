"""A backlog of deliveries merged in one job, against the same deliveries one after the other."""

from __future__ import annotations

from pyspark.sql import functions as F

from revlens.sources import incremental
from tests.test_read_errors import record_blocks


def test_backlog_equals_single_deliveries(spark, scratch_dir):
    # Records made up for the test; the one at offset 1 is replaced, the one at offset 2 ends unreadable.
    parts = []
    for day, offset, user, votes in [(1, 0, "A", "1/2"), (1, 1, "B", "1/2"), (2, 1, "C", "3/4"), (2, 2, "D", "3/4"), (3, 2, "D", "none")]:
        moment = F.lit(f"2020-01-0{day}").cast("timestamp")
        parts.append(record_blocks(spark, votes, user).withColumns({"src_offset": F.lit(offset).cast("long"), "received_at": moment}))
    rows = parts[0]
    for part in parts[1:] + parts[:1]:
        rows = rows.union(part)
    rows = rows.withColumn("delivery", F.to_date("received_at").cast("string"))
    days = ["2020-01-01", "2020-01-02", "2020-01-03"]
    for day in days:
        incremental.apply_delivery(spark, rows.where(F.col("delivery") == day).drop("delivery"), f"{scratch_dir}/single", day)
    # The last two days come later, one of them again.
    incremental.apply_deliveries(spark, rows.where(F.col("delivery") < days[2]), f"{scratch_dir}/backlog")
    incremental.compact(spark, f"{scratch_dir}/backlog")
    incremental.apply_deliveries(spark, rows.where(F.col("delivery") > days[0]), f"{scratch_dir}/backlog")
    tables = [incremental.current_table(spark, f"{scratch_dir}/{name}").collect() for name in ("single", "backlog")]
    assert sorted(tables[0]) == sorted(tables[1])
    assert sorted((row.src_offset, row.user_id) for row in tables[1]) == [(0, "A"), (1, "C")]
    assert incremental.committed_deliveries(spark, f"{scratch_dir}/backlog") == set(days)
