"""Labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_rows(rows: DataFrame, labels: DataFrame, label: str, use: str) -> DataFrame:
    """``rows`` of all labelled documents, with the ``label`` as a double.

    ``use`` is an SQL condition on ``doc_id``; labels that fail it never reach a model.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.expr(use)).select("doc_id", F.col(label).cast("double").alias("label"))
    return rows.join(known, "doc_id")


def labelled_sample(rows: DataFrame, labels: DataFrame, label: str, use: str, max_rows: int) -> DataFrame:
    """``rows`` of at most ``max_rows`` labelled documents, with the ``label`` as a double.

    ``use`` is an SQL condition on ``doc_id``; labels that fail it never reach a model.
    Labels are chosen by a hash of their id, so the same input gives the same sample,
    and the chosen ones are few enough to broadcast: the documents are not shuffled.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.expr(use)).select(
        "doc_id", F.col(label).cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    return rows.join(F.broadcast(chosen), "doc_id")
