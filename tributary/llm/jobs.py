"""The corpus operations over stored tables: functions of (spark, data_dir).

Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import (bpe, host_quality, neighbours, packing, pairwise_quality, repeats, simhash, source_audit,
                           token_counts, toxicity, whitening)
from tributary.session import read_table


#: One document in five is never learned from, so that scores can be judged on it.
HELD_OUT = "coalesce(crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0, false)"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of ids and bytes."""
    return bpe.token_digests(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, its host's record included."""
    return host_quality.judge_documents(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    scored = pairwise_quality.score_quality(read_table(spark, data_dir, "documents"),
                                            read_table(spark, data_dir, "labels"), f"NOT {HELD_OUT}")
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", "predicted")


def document_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    scored = toxicity.score_toxicity(read_table(spark, data_dir, "documents"),
                                     read_table(spark, data_dir, "labels"), f"NOT {HELD_OUT}")
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", "predicted")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the wording of every source is from the others of its language, and its most overused terms."""
    return source_audit.audit_sources(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has too: words, words removed, digest of the rest."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, span: n + span["stop"] - span["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the four strongest directions of all vectors."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings")).withColumn(
        "deviation", F.expr("try_cast(deviation AS bigint)"))
