"""Search-index documents as bulk NDJSON: an action line with the document id, then the document.

Indexing under an id derived from the document's identity makes a replay
overwrite rather than duplicate. On a cluster with an Elasticsearch connector
the ``(doc_id, document)`` rows go to ``df.write.format("es")`` with the id
column mapped; the bulk files here are the same payload as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bulk_lines(docs: DataFrame, index: str, id_col: str = "doc_id", doc_col: str = "document") -> DataFrame:
    """Two NDJSON lines per document: ``{"index": {"_index": ..., "_id": ...}}`` and the document."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col(id_col).alias("_id")).alias("index")))
    return docs.select(F.concat_ws("\n", action, F.col(doc_col)).alias("value"))


def write_index(docs: DataFrame, index_path: str, index: str, id_col: str = "doc_id",
                doc_col: str = "document") -> None:
    """Write the bulk payload of ``docs`` to a folder, one file per partition."""
    bulk_lines(docs, index, id_col, doc_col).write.mode("append").text(index_path)
