"""The corpus operators applied to a folder of tables.

Each job takes ``(spark, tables_dir)``, reads whole tables and returns one row
per document, or per piece or sequence where it says so.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.licenses import find_licenses
from revlens.llm.lm_scoring import score_documents
from revlens.llm.mixing import mix_sources
from revlens.llm.near_dedup import near_duplicates
from revlens.llm.packing import pack_documents
from revlens.llm.quality import judge_quality
from revlens.llm.simhash import simhash_groups
from revlens.llm.substring_dedup import remove_repeats
from revlens.llm.toxicity import score_toxicity, train
from revlens.llm.training_order import token_sequences, write_training_order
from revlens.session import work_dir


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """The tokenizer of the jobs, in the given folder or the one ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the one kept of it."""
    return near_duplicates(read_documents(spark, tables_dir))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of those that differ in two bits at most."""
    return simhash_groups(read_documents(spark, tables_dir))


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 ids."""
    return pack_documents(read_documents(spark, tables_dir), tokenizer_file(tokenizer_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mix_sources(read_documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether it passes all rules."""
    return judge_quality(read_documents(spark, tables_dir))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from three quarters of the labelled ones.

    ``held_out`` marks the quarter of all ids whose labels were not read.
    """
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    weights = train(docs, labels.where(~held_out))
    scores = score_toxicity(docs, weights)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from six sevenths of them.

    ``held_out`` marks the seventh that the model has not seen.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_documents(read_documents(spark, tables_dir), ~held_out)
    return scores.withColumn("held_out", held_out)


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, those cut as repeats, and a digest of the text that is left."""
    cut = remove_repeats(read_documents(spark, tables_dir).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents, with its place and how much of it matches."""
    return find_licenses(read_documents(spark, tables_dir))


def training_order(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token sequences in a random order, written as shards.

    Returns each sequence's slot and shard, its documents and a checksum.
    """
    sequences = token_sequences(read_documents(spark, tables_dir), tokenizer_file(tokenizer_dir))
    order = write_training_order(sequences, work_dir(spark, "training-order"))
    return order.select("slot", "shard", "n_ids", "doc_ids", F.crc32("ids").alias("ids_crc32"))
