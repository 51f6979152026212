"""Q&A user-dump jobs over the ``user_dump`` table (one dump line per row)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.markup import markup_to_text
from tributary.operators import users as ops
from tributary.operators.users import top_users
from tributary.session import read_table, run_folder, spread, use_utc
from tributary.sources.text import write_text_lines
from tributary.sources.user_dump import USER_COLUMNS, ingest_xml_rows, write_xml_rows


def ingest_user_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump once, store records and quarantined lines, return the records."""
    out = run_folder(spark, "user_dump")
    write_xml_rows(spread(read_table(spark, data_dir, "user_dump")), out)
    return spark.read.parquet(out).where("outcome = 'parsed'").select(*USER_COLUMNS)


def _users(spark, data_dir) -> DataFrame:
    return ingest_xml_rows(spread(read_table(spark, data_dir, "user_dump")))


def top_ten_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per each of the ten highest reputations; the records are written as text lines."""
    top = top_users(_users(spark, data_dir), 10, distinct_scores=True)
    write_text_lines(top.orderBy(F.desc("reputation")).coalesce(1), run_folder(spark, "top_ten"), "raw")
    return top


def top_users_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_users(_users(spark, data_dir), 10, distinct_scores=False)


def user_profiles(spark: SparkSession, data_dir: str,
                  clean_about: Callable[[str], str] = markup_to_text) -> DataFrame:
    """A typed, readable profile of every user; ``clean_about`` replaces the cleaning of ``about``."""
    use_utc(spark)
    return ops.user_profiles(_users(spark, data_dir), clean_about)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each month's sign-ups still seen so many months later."""
    use_utc(spark)
    return ops.user_retention(_users(spark, data_dir))


# Attribute pairs of a record line, the last value winning for a repeated name.
INGEST_USER_DUMP_SQL = r"""
WITH l AS (
  SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS raw FROM user_dump
), r AS (
  SELECT raw, regexp_extract_all(raw, '\s([A-Za-z_:][-\w.:]*)="([^"]*)"', 1) AS ks,
              regexp_extract_all(raw, '\s([A-Za-z_:][-\w.:]*)="([^"]*)"', 2) AS vs
  FROM l WHERE starts_with(raw, '<row ') AND ends_with(raw, '/>')
), m AS (
  SELECT raw, map_from_entries(list_filter(list_zip(ks, vs),
           lambda e, i: NOT list_contains(ks[i + 1:], e[1]))) AS attrs
  FROM r
)
SELECT TRY_CAST(attrs['Id'] AS BIGINT) AS id, TRY_CAST(attrs['Reputation'] AS INT) AS reputation,
       attrs, raw
FROM m
WHERE regexp_full_match(coalesce(attrs['Id'], ''), '-?\d+')
  AND regexp_full_match(coalesce(attrs['Reputation'], ''), '-?\d+')
  AND TRY_CAST(attrs['Id'] AS BIGINT) IS NOT NULL AND TRY_CAST(attrs['Reputation'] AS INT) IS NOT NULL
"""

TOP_TEN_USERS_SQL = f"""
SELECT reputation, max(id) AS id, arg_max(raw, (id, raw)) AS raw FROM ({INGEST_USER_DUMP_SQL})
GROUP BY reputation ORDER BY reputation DESC LIMIT 10
"""

TOP_USERS_RANKED_SQL = f"""
SELECT id, max(reputation) AS reputation, arg_max(raw, (reputation, raw)) AS raw
FROM ({INGEST_USER_DUMP_SQL}) GROUP BY id ORDER BY reputation DESC, id DESC LIMIT 10
"""

_ONE_PER_ID_SQL = f"(SELECT id, arg_min(reputation, raw) AS reputation, arg_min(attrs, raw) AS attrs FROM ({INGEST_USER_DUMP_SQL}) GROUP BY id)"


def _decoded_sql(text: str) -> str:
    """Cut the text into references and other pieces, decode each reference, and join the pieces."""
    return f"""array_to_string(list_transform(
      regexp_extract_all({text}, '&(?:amp|lt|gt|quot|apos|#[0-9]{{1,7}}|#x[0-9A-Fa-f]{{1,6}});|[^&]+|&'),
      lambda t: CASE t WHEN '&amp;' THEN '&' WHEN '&lt;' THEN '<' WHEN '&gt;' THEN '>' WHEN '&quot;' THEN '"' WHEN '&apos;' THEN chr(39)
                ELSE CASE WHEN regexp_full_match(t, '&#x[0-9A-Fa-f]+;') THEN chr(('0x' || t[4:-2])::INT)
                          WHEN regexp_full_match(t, '&#[0-9]+;') THEN chr(t[3:-2]::INT) ELSE t END END), '')"""


_CLEANED_SQL = _decoded_sql(f"regexp_replace({_decoded_sql("attrs['AboutMe']")}, '<[^>]*>', ' ', 'g')")

USER_PROFILES_SQL = f"""
SELECT id, reputation, TRY_CAST(attrs['CreationDate'] AS TIMESTAMP) AS created, {_decoded_sql("attrs['DisplayName']")} AS name,
       {_decoded_sql("attrs['Location']")} AS location,
       trim(regexp_replace({_CLEANED_SQL}, '[ \\t\\n\\r]+', ' ', 'g'), ' ') AS about
FROM {_ONE_PER_ID_SQL}
"""

USER_RETENTION_SQL = f"""
WITH u AS (SELECT date_trunc('month', TRY_CAST(attrs['CreationDate'] AS TIMESTAMP))::DATE AS cohort,
                  date_trunc('month', TRY_CAST(attrs['LastAccessDate'] AS TIMESTAMP))::DATE AS seen FROM {_ONE_PER_ID_SQL}),
     s AS (SELECT cohort, date_diff('month', cohort, seen) AS stay FROM u WHERE seen >= cohort),
     m AS (SELECT cohort, count(*) AS users, unnest(range(max(stay) + 1)) AS months_later FROM s GROUP BY cohort)
SELECT cohort, months_later::INT AS months_later, users,
       (SELECT count(*) FROM s WHERE s.cohort = m.cohort AND stay >= months_later) AS active
FROM m
"""
