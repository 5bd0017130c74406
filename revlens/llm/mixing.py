"""Mixing sources to target weights at an exact budget of words.

Every document gets a random key from its id. Within a source the documents
are sorted by key, in ranges of the key space, and running word counts are
added up over the ranges. A source's budget then cuts this order at one exact
word; a budget beyond the source's size takes it several times over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from revlens.llm.words import WORD_PATTERN
from revlens.session import Scratch

#: Documents expected in one key range of a source.
RANGE_SIZE = 2_000
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most_repeats: float = MOST_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes.

    The mix holds ``share`` times the words of all documents. ``weights`` go to
    the sources in code-point order, a null source last, and repeat. No source
    is taken more than ``most_repeats`` times; what it leaves goes to the others
    by weight. Returns one row per input row: the id, ``source``, ``size``
    (words; 0 for a null text), ``source_size``, ``target`` and ``taken``. The
    same ids and seed give the same mix. Sources are few; there is one row for
    each in the table of targets.
    """
    words = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD_PATTERN)), F.lit(0))
    sized = docs.select(
        F.col(id_column).alias("doc"), F.col(source_column).alias("source"), words.cast("long").alias("size")
    )
    with Scratch(docs.sparkSession, "mixing") as scratch:
        sized = scratch.table(sized.withColumn("key", _random_fraction(seed, "doc")))
        targets = scratch.table(source_targets(sized, weights, share, most_repeats))
        ranges = F.ceil(F.col("source_docs") / RANGE_SIZE)
        placed = sized.join(targets, sized["source"].eqNullSafe(targets["mixed_source"])).withColumn(
            "range", F.floor(F.col("key") * ranges)
        )
        in_range = W.partitionBy("source", "range").orderBy("key", "doc", "size")
        before = F.sum("size").over(in_range.rowsBetween(W.unboundedPreceding, 0)) - F.col("size")
        totals = placed.groupBy("source", "range").agg(F.sum("size").alias("words"))
        earlier = W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, 0)
        totals = totals.select(
            F.struct("source", "range").alias("place"),
            (F.sum("words").over(earlier) - F.col("words")).alias("range_start"),
        )
        position = F.col("range_start") + F.col("before")
        budget = F.round("target").cast("long")
        taken = F.expr("budget div source_size") * F.col("size") + F.greatest(
            F.lit(0), F.least("size", F.col("budget") % F.col("source_size") - position)
        )
        return scratch.result(
            placed.withColumn("before", before)
            .withColumn("budget", budget)
            .join(totals, F.struct("source", "range").eqNullSafe(F.col("place")))
            .select(
                F.col("doc").alias(id_column),
                "source",
                "size",
                "source_size",
                "target",
                F.when(F.col("source_size") > 0, taken).otherwise(0).cast("long").alias("taken"),
            )
        )


def _random_fraction(seed: int, column: str) -> F.Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(column)), 11) / float(1 << 53)


def source_targets(sized: DataFrame, weights: tuple, share: float, most_repeats: float) -> DataFrame:
    """Words to take of each source: its weight times a common level, up to its limit.

    The level follows from the sources in the order in which a rising level
    reaches their limits: the highest one that stays below the next limit.
    """
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_docs")
    )
    everything = W.partitionBy()
    number = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int")
    )
    by_limit = everything.orderBy("limit_level", "source")
    earlier = by_limit.rowsBetween(W.unboundedPreceding, -1)
    later = by_limit.rowsBetween(0, W.unboundedFollowing)
    spent = F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    total = share * F.sum("source_size").over(everything)
    level = (total - spent) / F.sum("weight").over(later)
    return (
        sources.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * float(most_repeats))
        .withColumn("limit_level", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        .withColumn(
            "level", F.max(F.when(F.col("level") <= F.col("limit_level"), F.col("level"))).over(everything)
        )
        .select(
            F.col("source").alias("mixed_source"),
            "source_size",
            "source_docs",
            F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target"),
        )
    )


def take_mix(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents as often as ``mix`` takes them, a last one cut at the budget's last word."""
    size, taken = F.col("mixed_size"), F.col("mixed_words")
    copies = F.array_repeat(size, F.expr("CAST(mixed_words div mixed_size AS int)"))
    parts = F.when(taken % size > 0, F.array_append(copies, taken % size)).otherwise(copies)
    part = F.col("mixed_part")
    words = F.regexp_extract_all(text_column, F.lit(WORD_PATTERN), F.lit(0))
    cut = F.array_join(F.slice(words, 1, part.cast("int")), " ")
    chosen = mix.where("taken > 0").select(
        F.col(id_column).alias("mixed_id"), F.col("size").alias("mixed_size"), F.col("taken").alias("mixed_words")
    )
    return (
        docs.join(chosen.dropDuplicates(["mixed_id"]), F.col(id_column).eqNullSafe(F.col("mixed_id")))
        .withColumn("mixed_part", F.explode(parts))
        .withColumn(text_column, F.when(part < size, cut).otherwise(F.col(text_column)))
        .select(*docs.columns)
    )
