"""Prepares a document table for language-model training.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it
keeps, in the columns of the input; the last one returns where the tokens of
each document lie in the training sequences. ``run`` writes every stage's
result and reads it back for the next one; only the last one's outlives it.

Null and empty texts pass all stages. Extra columns are carried along until packing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.jobs import read_documents, tokenizer_file
from revlens.llm.mixing import mix_sources, take_mix
from revlens.llm.near_dedup import near_duplicates
from revlens.llm.packing import pack_documents
from revlens.llm.prefilter import flag_probable_matches, without
from revlens.llm.substring_dedup import remove_repeats
from revlens.llm.toxicity import THRESHOLD, toxicity_of, train
from revlens.session import Scratch


def _with_text_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text; null texts keep theirs."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that a classifier trained on the labelled ones calls toxic.

    A text has to speak against itself: where many labelled documents are toxic, so that
    even an empty text scores high, null, empty and blank texts stay. Repeated rows are
    judged alike, so they stay or go together.
    """
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    weights = train(docs, labels)
    without_text = spark.range(1).select(toxicity_of(F.lit(""), weights)).first()[0]
    return docs.where(toxicity_of(F.col("text"), weights) <= max(without_text, math.nextafter(THRESHOLD, 0)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Of rows that repeat an id, only the first in the order of their columns stays.
    """
    kept = without(docs, "doc_id", near_duplicates(docs).where("NOT kept").select("doc_id"))
    repeated = kept.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    flagged = flag_probable_matches(kept, "doc_id", repeated, "may_repeat")
    firsts = flagged.where("may_repeat").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("first"))
    return flagged.where("NOT may_repeat").drop("may_repeat").union(firsts.select("first.*"))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document has.

    A text that was a repeat as a whole becomes empty; its row stays.
    """
    return _with_text_length(remove_repeats(docs).select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of each source, some of them twice, up to its share of the words.

    Rows of an equal id are documents of their own.
    """
    return _with_text_length(take_mix(docs, mix_sources(docs)))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all tokens in training sequences of 2,048 ids."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of all documents that pass the stages lie in the training sequences."""
    docs = read_documents(spark, tables_dir)
    with Scratch(spark, "corpus-pipeline") as scratch:
        for _, stage in STAGES:
            docs = scratch.table(stage(spark, docs, tables_dir))
        return scratch.result(docs)
