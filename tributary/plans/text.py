"""Word-count jobs over the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import text as ops
from tributary.session import read_table, run_folder, spread
from tributary.sources.text import write_delimited


def _docs(spark, data_dir) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("text"))


def word_count_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of white-space tokens, stored as ``word<TAB>cnt`` text."""
    counts = ops.word_count(_docs(spark, data_dir), "whitespace")
    out = run_folder(spark, "word_count")
    write_delimited(counts, out, sep="\t")
    return counts


def word_count_stripped(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_count(_docs(spark, data_dir), "strip")


def word_count_nonword(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_count(_docs(spark, data_dir), "nonword")


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_words(ops.word_count(_docs(spark, data_dir), "strip"), 20)


def top_long_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_words(ops.word_count(_docs(spark, data_dir), "strip"), 20, min_length=5)


WORD_COUNT_WHITESPACE_SQL = r"""
SELECT w AS word, count(*) AS cnt FROM (
  SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS w FROM documents WHERE text IS NOT NULL)
WHERE w <> '' GROUP BY w
"""

_STRIPPED_SQL = r"""
SELECT trim(w, '.,;:?!-') AS word FROM (
  SELECT unnest(regexp_split_to_array(text,
    '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS w
  FROM documents WHERE text IS NOT NULL)
WHERE w <> ''
"""

WORD_COUNT_STRIPPED_SQL = f"SELECT word, count(*) AS cnt FROM ({_STRIPPED_SQL}) GROUP BY word"

WORD_COUNT_NONWORD_SQL = r"""
SELECT w AS word, count(*) AS cnt FROM (
  SELECT unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS w FROM documents WHERE text IS NOT NULL)
GROUP BY w
"""

TOP_WORDS_SQL = f"SELECT word, cnt FROM ({WORD_COUNT_STRIPPED_SQL}) ORDER BY cnt DESC, word LIMIT 20"

TOP_LONG_WORDS_SQL = f"""
SELECT word, cnt FROM ({WORD_COUNT_STRIPPED_SQL}) WHERE length(word) >= 5 ORDER BY cnt DESC, word LIMIT 20
"""
