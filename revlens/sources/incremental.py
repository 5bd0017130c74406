"""Incremental ingest of deliveries into a table keyed by file and offset.

Each delivery of raw records is parsed and stored in a delivery log under
its own ``delivery=<id>`` folder, written with overwrite, so applying a
delivery again replaces exactly what it wrote before. A progress table
records which deliveries are committed, so a restarted run skips them. The
keyed table is the log reduced to the newest delivery of every (file,
offset): ``max_by`` over ``received_at`` in one partial-then-final
aggregation. A newest delivery that does not parse is kept in the log as a
tombstone and removes the key from the table, and because the newest
delivery always wins, applying the deliveries again, in any order, yields the
same table.

``compact`` bounds the cost of reading the table as deliveries accumulate:
it writes the newest row of every key (tombstones included) as a numbered
snapshot together with the deliveries it covers, and ``current_table`` then
reads the newest snapshot plus only the deliveries committed after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import path_exists

from revlens.sources.blocks import SOURCE_COLUMNS, TYPED_COLUMNS, parse_blocks
from revlens.functions.records import typed_review_columns

KEY = ("src_file", "src_offset")
LOG_SCHEMA = (
    "src_file string, src_offset bigint, received_at timestamp, parsed boolean, "
    "user_id string, product_id string, score double, review_time bigint, helpfulness int"
)


def _log_rows(delivery: DataFrame, *more: str) -> DataFrame:
    parsed = parse_blocks(delivery)
    return parsed.select(
        *more,
        *SOURCE_COLUMNS,
        F.col("reason").isNull().alias("parsed"),
        *[
            F.when(F.col("reason").isNull(), c).alias(name)
            for c, name in zip(typed_review_columns(F.col("_f")), TYPED_COLUMNS)
        ],
    ).dropDuplicates()


def apply_delivery(spark: SparkSession, delivery: DataFrame, state_dir: str, delivery_id: str) -> None:
    """Merge one delivery of ``review_blocks`` rows into the keyed table."""
    _log_rows(delivery).write.mode("overwrite").parquet(
        f"{state_dir}/log/delivery={delivery_id}"
    )
    spark.createDataFrame([(delivery_id,)], "delivery string").withColumn(
        "committed_at", F.current_timestamp()
    ).write.mode("overwrite").parquet(f"{state_dir}/progress/delivery={delivery_id}")


def apply_deliveries(spark: SparkSession, rows: DataFrame, state_dir: str) -> None:
    """Merge a backlog of deliveries in one job, with the same outcome as one after the other.

    ``rows`` are ``review_blocks`` rows with a further column ``delivery``, the id of
    the delivery that each came with. Every delivery gets its own part of the log
    and its own progress entry; other deliveries stay untouched.
    """
    log = _log_rows(rows, "delivery").hint("rebalance", "delivery")
    _overwrite_deliveries(log, f"{state_dir}/log")
    committed = rows.select("delivery").distinct().coalesce(1).withColumn("committed_at", F.current_timestamp())
    _overwrite_deliveries(committed, f"{state_dir}/progress")


def _overwrite_deliveries(frame: DataFrame, path: str) -> None:
    frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(path)


def committed_deliveries(spark: SparkSession, state_dir: str) -> set[str]:
    """Ids of the deliveries already merged."""
    path = f"{state_dir}/progress"
    if not path_exists(spark, path):
        return set()
    rows = spark.read.schema("committed_at timestamp, delivery string").parquet(path).collect()
    return {r["delivery"] for r in rows}


def _read_log(spark: SparkSession, state_dir: str) -> DataFrame:
    schema = f"{LOG_SCHEMA}, delivery string"
    if not path_exists(spark, f"{state_dir}/log"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{state_dir}/log")


def _latest_snapshot(spark: SparkSession, state_dir: str) -> int | None:
    path = f"{state_dir}/snapshot_covers"
    if not path_exists(spark, path):
        return None
    return spark.read.schema("snapshot long, delivery string").parquet(path).agg(F.max("snapshot")).first()[0]


def _newest_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Newest delivery of every key, tombstones included."""
    log = _read_log(spark, state_dir)
    snapshot = _latest_snapshot(spark, state_dir)
    if snapshot is not None:
        covered = spark.read.parquet(f"{state_dir}/snapshot_covers").where(
            F.col("snapshot") == snapshot
        ).select("delivery")
        base = spark.read.parquet(f"{state_dir}/snapshot/snapshot={snapshot}")
        log = base.unionByName(
            log.join(covered, "delivery", "left_anti").drop("delivery"), allowMissingColumns=True
        )
    else:
        log = log.drop("delivery")
    values = [c for c in log.columns if c not in KEY]
    newest = log.groupBy(*KEY).agg(F.max_by(F.struct(*values), F.col("received_at")).alias("_v"))
    return newest.select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in values])


def current_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The keyed typed review table: the newest parsed delivery of every key."""
    return _newest_rows(spark, state_dir).where(F.col("parsed")).select(
        *KEY, "received_at", *TYPED_COLUMNS
    )


def compact(spark: SparkSession, state_dir: str) -> int:
    """Write a new snapshot of the keyed table; returns its number.

    The snapshot holds the newest row of every key, tombstones included, and
    lists the committed deliveries it covers. Older snapshots and the log
    stay as they are, so a reader that started earlier is not disturbed.
    """
    previous = _latest_snapshot(spark, state_dir)
    number = 0 if previous is None else previous + 1
    covered = sorted(committed_deliveries(spark, state_dir))
    _newest_rows(spark, state_dir).write.mode("overwrite").parquet(
        f"{state_dir}/snapshot/snapshot={number}"
    )
    spark.createDataFrame([(number, d) for d in covered], "snapshot long, delivery string").write.mode(
        "append"
    ).parquet(f"{state_dir}/snapshot_covers")
    return number
