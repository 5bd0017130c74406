"""Ingest of raw review records into the typed review table.

``review_blocks`` rows hold one raw record each (``body``) with the file and
byte offset it came from. Parsing is one narrow projection
(``revlens.functions.records``); completeness and the reason a record is
dropped come from the same parsed struct, so the kept and rejected outputs
always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.records import typed_review_columns, with_parsed

RECORD_KEY = ("src_file", "src_offset")
SOURCE_COLUMNS = ("src_file", "src_offset", "received_at")
TYPED_COLUMNS = ("user_id", "product_id", "score", "review_time", "helpfulness")


def parse_blocks(blocks: DataFrame, body: str = "body") -> DataFrame:
    """Attach the parsed struct ``_f`` and the drop reason ``reason`` to each record."""
    return with_parsed(blocks, body)


def typed_from_parsed(parsed: DataFrame, keep: tuple[str, ...] = SOURCE_COLUMNS) -> DataFrame:
    """Complete records of a parsed frame as typed review rows."""
    return parsed.where(F.col("reason").isNull()).select(
        *keep, *typed_review_columns(F.col("_f"))
    )


def latest_records(blocks: DataFrame) -> DataFrame:
    """The latest delivery of every record, once."""
    newest = blocks.groupBy(*RECORD_KEY).agg(F.max(F.struct("received_at", "body")).alias("newest"))
    return newest.select(*RECORD_KEY, "newest.received_at", "newest.body")


def spread_records(blocks: DataFrame) -> DataFrame:
    """Spread a narrow scan over the cluster before parsing.

    Parsing costs far more than moving the raw text, so when the scan yields
    fewer partitions than the cluster has cores (a few large files or row
    groups), the records are redistributed first. A scan of many files is
    left as it is.
    """
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    if blocks.rdd.getNumPartitions() < cores:
        return blocks.repartition(cores)
    return blocks


def ingest_review_blocks(blocks: DataFrame) -> DataFrame:
    """Typed review rows of every complete record; repeats are kept.

    Columns: ``src_file, src_offset, received_at, user_id, product_id, score,
    review_time, helpfulness``.
    """
    return typed_from_parsed(parse_blocks(blocks))


def validate_review_blocks(blocks: DataFrame) -> DataFrame:
    """Every record ingest drops, with the first reason that applies.

    Columns: ``src_file, src_offset, received_at, reason, body`` (unchanged).
    """
    return (
        parse_blocks(blocks)
        .where(F.col("reason").isNotNull())
        .select(*SOURCE_COLUMNS, "reason", "body")
    )


def reject_counts(rejected: DataFrame) -> DataFrame:
    """Number of rejected records per reason."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n_records"))


def ingest_with_quarantine(blocks: DataFrame, out_dir: str) -> dict[str, int]:
    """Parse once and write kept and rejected records in one pass.

    The output under ``out_dir`` is partitioned by ``outcome``: ``kept`` rows
    carry the typed fields, ``rejected`` rows the reason and the unchanged
    body (the quarantine). Returns the number of records per outcome and
    reason, counted from the written table, and keeps them as a table beside it
    (``read_outcome_counts``).
    """
    parsed = parse_blocks(blocks)
    rejected = F.col("reason").isNotNull()
    (
        parsed.select(
            *SOURCE_COLUMNS,
            *typed_review_columns(F.col("_f")),
            "reason",
            F.when(rejected, F.col("body")).alias("body"),
            F.when(rejected, F.lit("rejected")).otherwise(F.lit("kept")).alias("outcome"),
        )
        .write.mode("overwrite")
        .partitionBy("outcome")
        .parquet(out_dir)
    )
    spark = blocks.sparkSession
    written = spark.read.schema(_OUTCOME_SCHEMA).parquet(out_dir)
    counts = reject_counts(written.select(F.coalesce("reason", F.lit("kept")).alias("reason")))
    counts.write.mode("overwrite").parquet(_counts_path(out_dir))
    return {row["reason"]: row["n_records"] for row in read_outcome_counts(spark, out_dir).collect()}


def _counts_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}_counts"


def read_outcome_counts(spark, out_dir: str) -> DataFrame:
    """Records per reject reason, and of those kept, of one ``ingest_with_quarantine``."""
    return spark.read.schema("reason string, n_records long").parquet(_counts_path(out_dir))


_OUTCOME_SCHEMA = (
    "src_file string, src_offset long, received_at timestamp, user_id string, product_id string, "
    "score double, review_time long, helpfulness int, reason string, body string, outcome string"
)


def _read_outcome(spark, out_dir: str, outcome: str) -> DataFrame:
    return spark.read.schema(_OUTCOME_SCHEMA).parquet(out_dir).where(F.col("outcome") == outcome)


def read_kept(spark, out_dir: str) -> DataFrame:
    """Typed review rows written by ``ingest_with_quarantine``."""
    return _read_outcome(spark, out_dir, "kept").select(*SOURCE_COLUMNS, *TYPED_COLUMNS)


def read_quarantine(spark, out_dir: str) -> DataFrame:
    """Rejected records written by ``ingest_with_quarantine``."""
    return _read_outcome(spark, out_dir, "rejected").select(
        *SOURCE_COLUMNS, "reason", "body"
    )
