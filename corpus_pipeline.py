"""From raw documents to packed training sequences, one stored table per stage.

Each stage is a function of (spark, docs, data_dir) that works on everything the stage
before it kept. All but the last return documents with their columns unchanged. A
document is judged by its content, so one without an id, or with an id that other texts
have too, passes like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.host_quality import judge_documents
from tributary.llm.identity import content_key
from tributary.llm.jobs import HELD_OUT, tokenizer_file
from tributary.llm.packing import pack_documents
from tributary.llm.pairwise_quality import score_quality
from tributary.llm.simhash import without_near_duplicates
from tributary.session import read_table, stored

#: Rows that agree in these and in their text get equal verdicts in every stage.
KEY = ("doc_id", "source")


def _with_keys(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return docs.withColumn("content_key", content_key(*KEY)).join(kept, "content_key", "left_semi").select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the text rules, or whose host nearly always does."""
    verdicts = judge_documents(docs.select(content_key(*KEY).alias("doc_id"), "source", "text"))
    return _with_keys(docs, verdicts.where("kept").select(F.col("doc_id").alias("content_key")))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score like those labelled as bad."""
    scores = score_quality(docs.withColumn("content_key", content_key(*KEY)), read_table(spark, data_dir, "labels"), f"NOT {HELD_OUT}",
                           carry=["content_key"])
    return _with_keys(docs, scores.where("predicted = 1").select("content_key"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs, shingle=4, radius=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
