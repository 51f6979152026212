"""Web-server log jobs over the ``access_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import weblogs as ops
from tributary.operators.traffic_summaries import summarize_traffic, trailing_report
from tributary.session import read_table, run_folder, spread, stored, use_utc
from tributary.sources.access_log import (ACCESS_LOG_COLUMNS, ingest_access_log,
                                          parse_access_log, write_access_log)


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ingest_access_log(spread(read_table(spark, data_dir, "access_lines")))


def ingest_access_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log once, store requests and quarantined lines, return the requests."""
    use_utc(spark)
    out = run_folder(spark, "access_log")
    write_access_log(spread(read_table(spark, data_dir, "access_lines")), out)
    return (spark.read.parquet(out).where("outcome = 'parsed'")
            .select(*ACCESS_LOG_COLUMNS))


def log_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ops.line_counts_single_pass(parse_access_log(spread(read_table(spark, data_dir, "access_lines"))))


def distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_clients(parsed_log(spark, data_dir))


def approx_daily_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_daily_clients(parsed_log(spark, data_dir))


def content_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.content_size_stats(parsed_log(spark, data_dir))


def status_code_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.status_code_share(parsed_log(spark, data_dir))


def forbidden_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.forbidden_requests(spark, parsed_log(spark, data_dir))


def enrich_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every request with weekday and section and store the result as a table."""
    out = run_folder(spark, "enriched_requests")
    ops.enrich_requests(parsed_log(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.site_visits(parsed_log(spark, data_dir))


def section_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily summaries of every section, then report the last 30 days of each date from them."""
    return trailing_report(stored(summarize_traffic(parsed_log(spark, data_dir)), "traffic-summaries"))


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_clients(parsed_log(spark, data_dir))


def weekday_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weekday_traffic(parsed_log(spark, data_dir))


def client_weekday_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.client_weekday_traffic(parsed_log(spark, data_dir))


def top_client_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_client_weekdays(parsed_log(spark, data_dir))


def top_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_sections(parsed_log(spark, data_dir))


def top_client_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_client_sections(parsed_log(spark, data_dir))


# Parsed requests in plain SQL: the request pattern, then a strict bracket time
# with an English month, then a size of '-' or digits.
PARSED_LOG_SQL = r"""
WITH m AS (
  SELECT regexp_extract(line,
    '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)\s*" (\d{3}) (\S+)',
    ['ip','identd','user_id','raw_time','method','endpoint','protocol','status_text','size_text']) AS g
  FROM access_lines
  WHERE regexp_matches(line,
    '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)\s*" (\d{3}) (\S+)')
), t AS (
  SELECT g.*, regexp_extract(g.raw_time,
    '^(\d\d)/([A-Za-z]{3})/(\d{4}):(\d\d):(\d\d):(\d\d)\s([+\-])(\d\d)(\d\d)$',
    ['d','mon','y','h','mi','s','sign','oh','om']) AS tp
  FROM m
), v AS (
  SELECT *, list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                          tp.mon) AS mo
  FROM t WHERE regexp_full_match(size_text, '-|\d+') AND tp.d <> ''
), w AS (
  SELECT *, try(make_date(tp.y::INT, mo, tp.d::INT)) AS date,
         (CASE WHEN tp.sign = '-' THEN -1 ELSE 1 END) * (tp.oh::INT * 60 + tp.om::INT) AS off_min
  FROM v WHERE mo IS NOT NULL AND tp.h::INT < 24 AND tp.mi::INT < 60 AND tp.s::INT < 60
)
SELECT ip, identd, user_id, raw_time,
       (date + make_time(tp.h::INT, tp.mi::INT, tp.s::DOUBLE)) - to_minutes(off_min) AS ts,
       date, method, endpoint, protocol, status_text::INT AS status,
       CASE WHEN size_text = '-' THEN 0 ELSE TRY_CAST(size_text AS BIGINT) END AS content_size
FROM w WHERE date IS NOT NULL
  AND (size_text = '-' OR TRY_CAST(size_text AS BIGINT) IS NOT NULL)
"""

INGEST_ACCESS_LOG_SQL = f"SELECT * FROM ({PARSED_LOG_SQL})"

LOG_LINE_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM access_lines) AS raw_lines,
       (SELECT count(*) FROM ({PARSED_LOG_SQL})) AS parsed_lines,
       (SELECT count(*) FROM access_lines) - (SELECT count(*) FROM ({PARSED_LOG_SQL})) AS failed_lines
"""

DISTINCT_CLIENTS_SQL = f"SELECT count(DISTINCT ip) AS clients FROM ({PARSED_LOG_SQL})"

# Exact distinct hosts per date; the job's estimate must lie within 5% of it.
DAILY_CLIENTS_EXACT_SQL = f"""
SELECT date, count(DISTINCT ip)::DOUBLE AS clients FROM ({PARSED_LOG_SQL}) GROUP BY date
"""

CONTENT_SIZE_STATS_SQL = f"""
SELECT min(content_size) AS min_size, avg(content_size)::DOUBLE AS avg_size,
       max(content_size) AS max_size
FROM ({PARSED_LOG_SQL})
"""

STATUS_CODE_SHARE_SQL = f"""
SELECT status, cnt, round(cnt * 100.0 / sum(cnt) OVER (), 2)::DOUBLE AS percentage
FROM (SELECT status, count(*) AS cnt FROM ({PARSED_LOG_SQL}) GROUP BY status)
"""

FORBIDDEN_REQUESTS_SQL = f"SELECT raw_time, endpoint FROM ({PARSED_LOG_SQL}) WHERE status = 403"

ENRICH_REQUESTS_SQL = f"""
SELECT ip, ts, date, endpoint, status, content_size, (isodow(date) - 1)::INT AS day_of_week,
       CASE WHEN strpos(substr(endpoint, 2), '/') = 0 THEN endpoint
            ELSE substr(endpoint, 1, strpos(substr(endpoint, 2), '/')) END AS section
FROM ({PARSED_LOG_SQL})
"""

TOP_CLIENTS_SQL = f"""
SELECT ip, count(*) AS cnt FROM ({PARSED_LOG_SQL}) GROUP BY ip ORDER BY cnt DESC, ip LIMIT 10
"""

WEEKDAY_TRAFFIC_SQL = f"""
SELECT (isodow(date) - 1)::INT AS day_of_week, count(*) AS cnt FROM ({PARSED_LOG_SQL}) GROUP BY 1
"""

CLIENT_WEEKDAY_TRAFFIC_SQL = f"""
SELECT ip, (isodow(date) - 1)::INT AS day_of_week, count(*) AS cnt
FROM ({PARSED_LOG_SQL}) GROUP BY 1, 2
"""

TOP_CLIENT_WEEKDAYS_SQL = f"""
SELECT ip, (isodow(date) - 1)::INT AS day_of_week, count(*) AS cnt
FROM ({PARSED_LOG_SQL}) WHERE ip IN (SELECT ip FROM ({TOP_CLIENTS_SQL}))
GROUP BY 1, 2
"""

TOP_SECTIONS_SQL = f"""
SELECT section, count(*) AS cnt FROM ({ENRICH_REQUESTS_SQL})
GROUP BY section ORDER BY cnt DESC, section LIMIT 10
"""

TOP_CLIENT_SECTIONS_SQL = f"""
SELECT ip, section, cnt FROM (
  SELECT ip, section, cnt,
         row_number() OVER (PARTITION BY ip ORDER BY cnt DESC, section) AS rn
  FROM (SELECT ip, section, count(*) AS cnt FROM ({ENRICH_REQUESTS_SQL})
        WHERE ip IN (SELECT ip FROM ({TOP_CLIENTS_SQL})) GROUP BY ip, section))
WHERE rn = 1
"""

SITE_VISITS_SQL = f"""
WITH r AS (SELECT *, lag(ts) OVER (PARTITION BY ip ORDER BY ts) AS before FROM ({PARSED_LOG_SQL})),
v AS (SELECT *, sum(CASE WHEN ts - before <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
             OVER (PARTITION BY ip ORDER BY ts) AS visit FROM r)
SELECT ip, min(ts) AS start_time, max(ts) AS end_time, count(*) AS requests, sum(content_size)::BIGINT AS bytes,
  arg_min(endpoint, (ts, endpoint)) AS entry, arg_max(endpoint, (ts, endpoint)) AS exit
FROM v GROUP BY ip, visit
"""

BROKEN_PAGES_SQL = f"""
WITH r AS (SELECT ip, ts, status, endpoint FROM ({INGEST_ACCESS_LOG_SQL.replace("access_lines", "(SELECT DISTINCT line FROM access_lines)")})),
     n AS (SELECT *, lead(status) OVER w AS next_status, lead(ts) OVER w AS next_ts FROM r
           WINDOW w AS (PARTITION BY ip ORDER BY ts, status, endpoint))
SELECT split_part(endpoint, '?', 1) AS page, count(*) AS failures,
       count(*) FILTER (NOT coalesce(next_status < 400 AND next_ts < ts + INTERVAL 30 MINUTE, false)) AS lost,
       count(DISTINCT ip) AS clients
FROM n WHERE status >= 400 GROUP BY 1
"""
