"""Word statistics over text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import TOKENIZERS


def words(lines: DataFrame, tokenizer: str = "whitespace", text_col: str = "text") -> DataFrame:
    """One row ``(word)`` per token occurrence; NULL text contributes nothing."""
    return lines.select(F.explode(TOKENIZERS[tokenizer](F.col(text_col))).alias("word"))


def word_count(lines: DataFrame, tokenizer: str = "whitespace", text_col: str = "text") -> DataFrame:
    """``(word, cnt)`` histogram under one of the tokenizers ``whitespace``, ``strip``, ``nonword``.

    Counting is a hash aggregation with map-side partial counts, so a very
    frequent word is pre-summed in every task before the shuffle.
    """
    return words(lines, tokenizer, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def top_words(counts: DataFrame, k: int = 20, min_length: int = 0) -> DataFrame:
    """The k most frequent words (of at least ``min_length`` code points); ties to the smaller word."""
    c = counts.where(F.length("word") >= min_length) if min_length else counts
    return c.orderBy(F.desc("cnt"), F.asc("word")).limit(k)
