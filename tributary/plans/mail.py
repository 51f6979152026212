"""Mailing-list jobs over the ``mails`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import mail as ops
from tributary.operators.pagerank import pagerank_weighted
from tributary.session import read_table, run_folder, use_utc
from tributary.sources.mail_records import (encode_mail_records, parse_mbox_mails, read_mail_records,
                                            split_archives, write_mail_records)
from tributary.sources.text import write_delimited


def distinct_mails(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ops.distinct_mails(read_table(spark, data_dir, "mails"))


def enrich_mails(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.enrich_mails(distinct_mails(spark, data_dir)).select("message_id", "month", "email")


def mail_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.mail_count(distinct_mails(spark, data_dir))


def reply_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.reply_graph(distinct_mails(spark, data_dir))


def member_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.member_of_month(distinct_mails(spark, data_dir))


def mail_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.term_frequency(distinct_mails(spark, data_dir))


def mail_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.document_frequency(distinct_mails(spark, data_dir))


def mail_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tf_idf(distinct_mails(spark, data_dir))


def mail_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per discussion of the archive."""
    use_utc(spark)
    return ops.mail_threads(read_table(spark, data_dir, "mails"))


def similar_mails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of mails about the same thing."""
    return ops.similar_mails(distinct_mails(spark, data_dir))


def replies_by_message(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.replies_by_message(distinct_mails(spark, data_dir))


def export_mail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as delimited records; return ``(message_id, record)`` of what was written."""
    mails = distinct_mails(spark, data_dir)
    write_mail_records(mails, run_folder(spark, "mail_records"))
    return encode_mail_records(mails)


def ingest_mail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as record files, then read the files back into typed mails."""
    path = run_folder(spark, "mail_records")
    write_mail_records(distinct_mails(spark, data_dir), path)
    return read_mail_records(spark, path)


def ingest_mbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete mails of the raw archives, each message id once."""
    use_utc(spark)
    return ops.distinct_mails(parse_mbox_mails(split_archives(read_table(spark, data_dir, "mail_archives"))))


def mbox_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the raw archives into record files, and return the mails read back from these."""
    use_utc(spark)
    path = run_folder(spark, "mbox-records")
    write_mail_records(parse_mbox_mails(split_archives(read_table(spark, data_dir, "mail_archives"))), path)
    # Every mail written has a subject, so the text "null" is one.
    return ops.distinct_mails(read_mail_records(spark, path).fillna("null", ["subject"]))


def reply_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank over the reply graph, stored as ``email<TAB>rank`` text."""
    edges = reply_graph(spark, data_dir).select(
        F.col("replier").alias("src"), F.col("author").alias("dst"), F.col("cnt").alias("weight"))
    ranks = pagerank_weighted(edges, iterations=20).select(F.col("id").alias("email"), "rank")
    out = run_folder(spark, "reply_pagerank")
    write_delimited(ranks, out, sep="\t")
    return spark.read.schema("email string, rank double").option("sep", "\t").csv(out)


def top_reply_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten members with the highest reply PageRank, ties to the smaller address."""
    edges = reply_graph(spark, data_dir).select(
        F.col("replier").alias("src"), F.col("author").alias("dst"), F.col("cnt").alias("weight"))
    ranks = pagerank_weighted(edges, iterations=20)
    return (ranks.orderBy(F.desc("rank"), F.asc("id")).limit(10)
            .select(F.col("id").alias("email"), "rank"))


DISTINCT_MAILS_SQL = """
SELECT message_id, ts, sender, subject, body, reply_to FROM mails
QUALIFY row_number() OVER (PARTITION BY message_id
  ORDER BY body, ts, sender, subject NULLS FIRST, reply_to NULLS FIRST) = 1
"""

_ENRICHED_SQL = f"""
SELECT *, strftime(ts, '%Y-%m') AS month,
  lower(regexp_replace(CASE WHEN strpos(sender, '<') > 0
        THEN split_part(string_split(sender, '<')[-1], '>', 1) ELSE sender END,
        '^\\s+|\\s+$', '', 'g')) AS email
FROM ({DISTINCT_MAILS_SQL})
"""

ENRICH_MAILS_SQL = f"SELECT message_id, month, email FROM ({_ENRICHED_SQL})"

MAIL_COUNT_SQL = f"SELECT month, email, count(*) AS cnt FROM ({_ENRICHED_SQL}) GROUP BY month, email"

REPLY_GRAPH_SQL = f"""
WITH m AS (SELECT * FROM ({_ENRICHED_SQL})
           WHERE email NOT IN ('tracker-bot@dev.example.org', 'ci-bot@dev.example.org'))
SELECT r.email AS replier, p.email AS author, count(*) AS cnt
FROM m r JOIN m p ON r.reply_to = p.message_id GROUP BY 1, 2
"""

MEMBER_OF_MONTH_SQL = f"""
WITH c AS (SELECT month, email, count(*) AS cnt FROM ({_ENRICHED_SQL})
           WHERE email NOT IN ('tracker-bot@dev.example.org', 'ci-bot@dev.example.org',
                               'no-reply@dev.example.org')
           GROUP BY month, email)
SELECT month, email FROM c WHERE cnt = (SELECT max(cnt) FROM c c2 WHERE c2.month = c.month)
"""

_TERMS_SQL = f"""
SELECT message_id, w AS word FROM (
  SELECT message_id, unnest(regexp_split_to_array(lower(body), '[ \\t\\n\\r\\f]+')) AS w
  FROM ({DISTINCT_MAILS_SQL}))
WHERE regexp_full_match(w, '[a-z]+') AND w NOT IN ('the', 'i', 'a', 'an', 'at', 'are', 'am', 'for',
  'and', 'or', 'is', 'there', 'it', 'this', 'that', 'on', 'was', 'by', 'of', 'to', 'in', 'message',
  'not', 'be', 'with', 'you', 'have', 'as', 'can')
"""

MAIL_TERM_FREQUENCY_SQL = f"SELECT message_id, word, count(*) AS tf FROM ({_TERMS_SQL}) GROUP BY 1, 2"

MAIL_DOCUMENT_FREQUENCY_SQL = f"SELECT word, count(DISTINCT message_id) AS df FROM ({_TERMS_SQL}) GROUP BY 1"

MAIL_TF_IDF_SQL = f"""
SELECT t.message_id, t.word, t.tf * ((SELECT count(*) FROM ({DISTINCT_MAILS_SQL}))::DOUBLE / d.df) AS score
FROM ({MAIL_TERM_FREQUENCY_SQL}) t JOIN ({MAIL_DOCUMENT_FREQUENCY_SQL}) d ON d.word = t.word
"""

REPLIES_BY_MESSAGE_SQL = f"""
WITH m AS ({DISTINCT_MAILS_SQL})
SELECT p.message_id, list_sort(list(DISTINCT r.message_id)) AS replies
FROM m p JOIN m r ON r.reply_to = p.message_id GROUP BY p.message_id
"""

EXPORT_MAIL_RECORDS_SQL = f"""
SELECT message_id, concat_ws('#|#', message_id, strftime(ts, '%Y-%m-%d-%H:%M:%S'), sender,
  coalesce(subject, 'null'), body, coalesce(reply_to, 'null')) || '##//##' AS record
FROM ({DISTINCT_MAILS_SQL})
WHERE NOT (contains(message_id, '#|#') OR contains(sender, '#|#') OR contains(coalesce(subject, ''), '#|#')
        OR contains(body, '#|#') OR contains(coalesce(reply_to, ''), '#|#')
        OR contains(message_id, '##//##') OR contains(sender, '##//##')
        OR contains(coalesce(subject, ''), '##//##') OR contains(body, '##//##')
        OR contains(coalesce(reply_to, ''), '##//##'))
"""

INGEST_MAIL_RECORDS_SQL = f"""
SELECT message_id, date_trunc('second', ts) AS ts, sender,
       CASE WHEN subject = 'null' THEN NULL ELSE subject END AS subject, body,
       CASE WHEN reply_to = 'null' THEN NULL ELSE reply_to END AS reply_to
FROM ({DISTINCT_MAILS_SQL}) WHERE message_id IN (SELECT message_id FROM ({EXPORT_MAIL_RECORDS_SQL}))
"""

#: For archives in which no replies run in a circle.
MAIL_THREADS_SQL = """
WITH RECURSIVE m AS (
  SELECT message_id, ts, reply_to, lower(regexp_replace(CASE WHEN strpos(sender, '<') > 0
           THEN split_part(string_split(sender, '<')[-1], '>', 1) ELSE sender END, '^\\s+|\\s+$', '', 'g')) AS email
  FROM mails QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY body, ts, sender, reply_to NULLS FIRST) = 1),
t AS (
  SELECT message_id AS thread_id, message_id, 0 AS depth FROM m
  WHERE reply_to IS NULL OR reply_to NOT IN (SELECT message_id FROM m)
  UNION ALL
  SELECT t.thread_id, m.message_id, t.depth + 1 FROM t JOIN m ON m.reply_to = t.message_id)
SELECT thread_id, count(*) AS mails, count(DISTINCT email) AS senders, max(depth) AS depth, min(ts) AS first_ts, max(ts) AS last_ts
FROM t JOIN m USING (message_id) GROUP BY thread_id
"""

SIMILAR_MAILS_SQL = f"""
WITH s AS MATERIALIZED ({MAIL_TF_IDF_SQL}),
     l AS (SELECT message_id, sqrt(sum(score * score)) AS length FROM s GROUP BY message_id),
     w AS MATERIALIZED (SELECT message_id, word, score / length AS weight FROM s JOIN l USING (message_id))
SELECT a.message_id, b.message_id AS other_id, sum(a.weight * b.weight) AS similarity
FROM w a JOIN w b ON a.word = b.word AND a.message_id < b.message_id GROUP BY 1, 2 HAVING similarity >= 0.3
"""
