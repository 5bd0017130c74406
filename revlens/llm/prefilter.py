"""A bit filter that thins out a large table before it is shuffled for a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter. Its table has one row for each 64 of them, so at most 524,288 rows.
FILTER_BITS = 1 << 25


def flag_probable_matches(frame: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add the column ``flag``: whether ``column`` is probably among ``keys``.

    ``keys`` has one column. The flag is true for every value that is among
    them and, by chance, for a share of the others that grows with the number of
    keys; equal values always get the same flag. It is false for null. The
    broadcast table's size is bounded by ``FILTER_BITS``, however many keys
    there are.
    """
    place = F.pmod(F.xxhash64(F.col(keys.columns[0]).cast("long")), F.lit(FILTER_BITS))
    marked = (
        keys.select(place.alias("place"))
        .groupBy(F.expr("place div 64").alias("filter_word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 AS int))")).alias("filter_bits"))
    )
    place = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(FILTER_BITS))
    bit = F.expr("shiftright(filter_bits, cast(filter_place % 64 AS int)) & 1")
    return (
        frame.withColumn("filter_place", place)
        .withColumn("filter_word", F.expr("filter_place div 64"))
        .join(F.broadcast(marked), "filter_word", "left")
        .withColumn(flag, F.coalesce(bit == 1, F.lit(False)) & F.col(column).isNotNull())
        .select(*frame.columns, flag)
    )


def probable_matches(frame: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows that ``flag_probable_matches`` flags; an exact join has to follow."""
    return flag_probable_matches(frame, column, keys, "may_match").where("may_match").drop("may_match")


def without(frame: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` is not among ``keys``; null stays.

    Only rows that probably match are shuffled.
    """
    flagged = flag_probable_matches(frame, column, keys, "may_match")
    keys = keys.toDF("matched_key").distinct()
    checked = flagged.where("may_match").join(keys, F.col(column) == F.col("matched_key"), "left_anti")
    return flagged.where("NOT may_match").union(checked).drop("may_match")
