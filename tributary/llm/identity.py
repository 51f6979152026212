"""Tell documents apart when their ids are missing or shared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_key(*columns: str) -> Column:
    """A key that is never null and equal only for rows with the same text and the same ``columns``."""
    return F.md5(F.to_json(F.struct(*columns, F.md5("text").alias("text"))))
