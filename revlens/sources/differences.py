"""What changed between two deliveries of a file of raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def record_changes(blocks: DataFrame) -> DataFrame:
    """How often each record occurs in a delivery and in the one before.

    A delivery is all rows of one ``src_file`` and ``received_at``; rows that also
    share ``src_offset`` were read twice and count once. Records are the same if
    their ``body`` is. Returns ``src_file``, ``received_at``, ``body``, ``n_now`` and
    ``n_before``; what only an earlier delivery has is listed with 0 under the next one.

    Every count is handed on to the following delivery and the two are summed, so
    deliveries are never joined record by record.
    """
    delivery = ["src_file", "received_at"]
    counts = blocks.dropDuplicates([*delivery, "src_offset"]).groupBy(*delivery, "body").agg(F.count("*").alias("n"))
    following = F.lead("received_at").over(Window.partitionBy("src_file").orderBy("received_at"))
    next_delivery = blocks.select(*delivery).distinct().withColumn("following", following)
    now = F.struct(F.col("received_at").alias("at"), F.col("n").alias("n_now"), F.lit(0).cast("long").alias("n_before"))
    later = F.struct(F.col("following").alias("at"), F.lit(0).cast("long").alias("n_now"), F.col("n").alias("n_before"))
    return (
        counts.join(next_delivery, delivery)
        .select("src_file", "body", F.inline(F.array(now, later)))
        .where("at IS NOT NULL")
        .groupBy("src_file", F.col("at").alias("received_at"), "body")
        .agg(F.sum("n_now").alias("n_now"), F.sum("n_before").alias("n_before"))
    )


def delivery_differences(changes: DataFrame) -> DataFrame:
    """Records added, removed and unchanged in each delivery, repeats counted, from ``record_changes``."""
    more = F.col("n_now") - F.col("n_before")
    return changes.groupBy("src_file", "received_at").agg(
        F.sum(F.greatest(more, F.lit(0))).alias("n_added"),
        F.sum(F.greatest(-more, F.lit(0))).alias("n_removed"),
        F.sum(F.least("n_now", "n_before")).alias("n_unchanged"),
    )


def changed_records(changes: DataFrame) -> DataFrame:
    """Every added and removed record, repeats kept: ``src_file``, ``received_at``, ``change`` and ``body``."""
    more = F.col("n_now") - F.col("n_before")
    return (
        changes.where(more != 0)
        .withColumn("change", F.when(more > 0, "added").otherwise("removed"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.abs(more))))
        .select("src_file", "received_at", "change", "body")
    )
