"""The review table stored by year, with each product's reviews together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import utc_year


def store_reviews_by_year(reviews: DataFrame, table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Write ``reviews`` as the table ``table`` at ``path``, replacing both, and read it back.

    Adds ``year``, the UTC year of ``review_time``. Files are partitioned by year and
    bucketed by product, so a query on some years reads only their files and sums per
    product need no shuffle. There is one file for each year and bucket; a product with
    very many reviews spreads over as many tasks as it has years. ``buckets``
    defaults to the session's shuffle partitions.
    """
    spark = reviews.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        reviews.withColumn("year", utc_year("review_time"))
        .repartition("year", F.pmod(F.hash("product_id"), F.lit(buckets)))
        .write.mode("overwrite")
        .partitionBy("year")
        .bucketBy(buckets, "product_id")
        .sortBy("product_id")
        .option("path", path)
        .saveAsTable(table)
    )
    return spark.table(table)
