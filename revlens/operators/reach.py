"""Numbers of different reviewers over any products and years, from stored monthly sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import utc_month, utc_year

#: Registers of a sketch, as a power of two: a standard error below 0.6%.
SKETCH_SIZE = 15
SKETCH_SCHEMA = "product_id string, month int, reviewers binary, year int"


def monthly_reviewers(reviews: DataFrame) -> DataFrame:
    """A sketch of the different reviewers of each product and UTC month."""
    return reviews.groupBy("product_id", utc_month("review_time").alias("month"), utc_year("review_time").alias("year")).agg(
        F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("reviewers")
    )


def add_reviewers(reviews: DataFrame, path: str) -> None:
    """Add the sketches of new reviews to those at ``path``.

    Older reviews are not read. Several sketches of one month count as one, so
    late reviews of a stored month can be added too, and adding reviews twice changes nothing.
    """
    monthly_reviewers(reviews).repartition("year").write.mode("append").partitionBy("year").parquet(path)


def read_reviewers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SKETCH_SCHEMA).parquet(path)


def distinct_reviewers(requests: DataFrame, sketches: DataFrame) -> DataFrame:
    """How many different people reviewed the products of each request in its years.

    ``requests`` has ``request_id``, ``product_ids``, ``year_from`` and ``year_to``, a
    null bound being open. Returns ``request_id`` and ``n_reviewers``, an estimate
    from the sketches alone; 0 without any reviews. Unknown and repeated products add nobody.
    """
    asked = requests.select("request_id", "year_from", "year_to", F.explode(F.array_distinct("product_ids")).alias("asked_product"))
    in_years = (F.col("year") >= F.coalesce("year_from", "year")) & (F.col("year") <= F.coalesce("year_to", "year"))
    found = (
        asked.join(sketches, (F.col("asked_product") == F.col("product_id")) & in_years)
        .groupBy(F.col("request_id").alias("found_request"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("reviewers")).alias("n"))
    )
    return requests.join(found, F.col("request_id") == F.col("found_request"), "left").select(
        "request_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_reviewers")
    )
