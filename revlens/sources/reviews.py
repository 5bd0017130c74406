"""The typed review table.

Staged review rows carry raw vote counts and free text. The analyses read
only five fields, so ``complete_reviews`` keeps the rows that have all of
them, turns the votes into a percentage and projects the rest away; column
pruning and the not-null filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import REQUIRED_STAGED_FIELDS, all_present, helpfulness_pct

#: Schema of the typed review table.
TYPED_REVIEW_SCHEMA = (
    "user_id string, product_id string, score double, review_time bigint, helpfulness int"
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def drop_incomplete(staged: DataFrame) -> DataFrame:
    """Keep the staged rows that have every field an analysis needs.

    Repeated rows and repeat reviews all stay: the table is a bag.
    """
    return staged.where(all_present(*REQUIRED_STAGED_FIELDS))


def complete_reviews(staged: DataFrame) -> DataFrame:
    """Typed review table from staged rows.

    One row per complete staged row with ``user_id``, ``product_id``,
    ``score`` and ``review_time`` unchanged (empty user ids stay) and
    ``helpfulness``, the truncated percentage of helpful votes capped at 100.
    """
    return drop_incomplete(staged).select(
        "user_id",
        "product_id",
        "score",
        "review_time",
        helpfulness_pct("helpful_votes", "total_votes").alias("helpfulness"),
    )


def load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed review table of a folder holding the staged ``reviews``."""
    return complete_reviews(read_table(spark, tables_dir, "reviews"))


def latest_reviews(staged: DataFrame) -> DataFrame:
    """One opinion per user and product: the newest complete row replaces the others.

    Ties go to the row that was loaded last, then to the higher score and the
    higher helpfulness. ``n_rows`` counts all complete rows of the pair.
    """
    order = ("review_time", "loaded_at", "score", "helpfulness")
    return (
        drop_incomplete(staged)
        .withColumn("helpfulness", helpfulness_pct("helpful_votes", "total_votes"))
        .groupBy("user_id", "product_id")
        .agg(F.max(F.struct(*order)).alias("newest"), F.count("*").alias("n_rows"))
        .select("user_id", "product_id", "newest.score", "newest.review_time", "newest.helpfulness", "n_rows")
    )
