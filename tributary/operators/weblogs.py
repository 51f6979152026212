"""Traffic analysis over parsed web-server requests.

Inputs are the rows of :func:`tributary.sources.access_log.ingest_access_log`.
Every count is an exact ``groupBy`` with map-side partial aggregation; top-k
results use a total order (count, then key) so ties resolve the same way on
every run, and the ``top_*`` restrictions are left-semi joins against a
k-row table, which Spark broadcasts because ``limit(k)`` bounds its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.weblog import site_section, weekday
from tributary.operators.temporal import DAY, next_decides, time_bucket


def enrich_requests(log: DataFrame) -> DataFrame:
    """Add ``day_of_week`` (Monday 0, from the local date in the line) and ``section``."""
    return log.select(
        "ip", "ts", "date", "endpoint", "status", "content_size",
        weekday(F.col("date")).alias("day_of_week"),
        site_section(F.col("endpoint")).alias("section"))


def line_counts(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row: raw lines, parsed lines and failed lines."""
    raw = lines.agg(F.count(F.lit(1)).alias("raw_lines"))
    ok = parsed.agg(F.count(F.lit(1)).alias("parsed_lines"))
    return raw.crossJoin(ok).select(
        "raw_lines", "parsed_lines",
        (F.col("raw_lines") - F.col("parsed_lines")).alias("failed_lines"))


def line_counts_single_pass(parsed_flags: DataFrame) -> DataFrame:
    """The same counts from :func:`parse_access_log` output in one scan."""
    return parsed_flags.agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(F.col("parsed")).alias("parsed_lines")).select(
        "raw_lines", "parsed_lines",
        (F.col("raw_lines") - F.col("parsed_lines")).alias("failed_lines"))


def distinct_clients(log: DataFrame) -> DataFrame:
    """Exact number of distinct client hosts, compared as written."""
    return log.agg(F.count_distinct("ip").alias("clients"))


def approx_daily_clients(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts per local date.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    estimate well inside a 5% error bound while each task holds only a
    fixed-size sketch per date, however many hosts there are.
    """
    return log.groupBy("date").agg(
        F.approx_count_distinct("ip", rsd).cast("double").alias("clients"))


def content_size_stats(log: DataFrame) -> DataFrame:
    """Smallest, mean and largest response size."""
    return log.agg(F.min("content_size").alias("min_size"),
                   F.avg("content_size").cast("double").alias("avg_size"),
                   F.max("content_size").alias("max_size"))


def status_code_share(log: DataFrame) -> DataFrame:
    """Requests per status with their percentage of all requests, to two decimals.

    The grand total is summed from the per-status counts (one row per status
    code) and joined back as a broadcast one-row table; Spark reuses the
    counting exchange, so the log is scanned and shuffled once.
    """
    counts = log.groupBy("status").agg(F.count(F.lit(1)).alias("cnt"))
    total = counts.agg(F.sum("cnt").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "status", "cnt",
        F.round(F.col("cnt") * 100.0 / F.col("_total"), 2).cast("double").alias("percentage"))


def forbidden_requests(spark, log: DataFrame, view: str = "access_log") -> DataFrame:
    """Time text and endpoint of every 403 request, through SQL over a named view."""
    log.createOrReplaceTempView(view)
    return spark.sql(f"SELECT raw_time, endpoint FROM {view} WHERE status = 403")


def top_clients(log: DataFrame, k: int = 10) -> DataFrame:
    """The k hosts with the most requests; ties go to the smaller host."""
    return (log.groupBy("ip").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.desc("cnt"), F.asc("ip")).limit(k))


def weekday_traffic(log: DataFrame) -> DataFrame:
    """Requests per weekday of the server's local date."""
    return (log.select(weekday(F.col("date")).alias("day_of_week"))
            .groupBy("day_of_week").agg(F.count(F.lit(1)).alias("cnt")))


def client_weekday_traffic(log: DataFrame) -> DataFrame:
    """Requests per host and weekday."""
    return (log.select("ip", weekday(F.col("date")).alias("day_of_week"))
            .groupBy("ip", "day_of_week").agg(F.count(F.lit(1)).alias("cnt")))


def top_client_weekdays(log: DataFrame, k: int = 10) -> DataFrame:
    """Weekday counts of the k busiest hosts only.

    The k hosts form a bounded table that is broadcast into a left-semi join,
    so the log is filtered before its weekday aggregation shuffles.
    """
    top = F.broadcast(top_clients(log, k).select("ip"))
    return client_weekday_traffic(log.join(top, "ip", "left_semi"))


def top_sections(log: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested site sections; ties go to the smaller section."""
    return (log.select(site_section(F.col("endpoint")).alias("section"))
            .groupBy("section").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.desc("cnt"), F.asc("section")).limit(k))


def top_client_sections(log: DataFrame, k: int = 10) -> DataFrame:
    """For each of the k busiest hosts, its most requested section and that count."""
    top = F.broadcast(top_clients(log, k).select("ip"))
    counts = (log.join(top, "ip", "left_semi")
              .select("ip", site_section(F.col("endpoint")).alias("section"))
              .groupBy("ip", "section").agg(F.count(F.lit(1)).alias("cnt")))
    w = Window.partitionBy("ip").orderBy(F.desc("cnt"), F.asc("section"))
    return (counts.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("ip", "section", "cnt"))


def site_visits(log: DataFrame, gap_minutes: int = 30, bucket_seconds: int = DAY) -> DataFrame:
    """Visits of each client: requests no more than ``gap_minutes`` apart, with the first and last endpoint.

    Requests are first joined to visits within time buckets, then the few visits of
    each client are joined across buckets, so no task orders all requests of a
    busy client. Of requests at the same time the smallest endpoint is the entry
    and the greatest the exit.
    """
    def joined(parts: DataFrame, *keys: str) -> DataFrame:
        in_time = Window.partitionBy(*keys).orderBy("start_time", "end_time")
        near = F.unix_micros("start_time") - F.unix_micros(F.lag("end_time").over(in_time)) <= gap_minutes * 60_000_000
        begins = parts.withColumn("begins", F.when(near, 0).otherwise(1))
        return begins.withColumn("visit", F.sum("begins").over(in_time)).groupBy(*keys, "visit").agg(
            F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
            F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"),
            F.min("entry").alias("entry"), F.max("exit").alias("exit"))

    page = F.struct("ts", "endpoint")
    requests = log.select("ip", time_bucket(F.col("ts"), bucket_seconds).alias("bucket"), F.col("ts").alias("start_time"),
                          F.col("ts").alias("end_time"), F.lit(1).cast("bigint").alias("requests"),
                          F.col("content_size").alias("bytes"), page.alias("entry"), page.alias("exit"))
    return joined(joined(requests, "ip", "bucket"), "ip").select(
        "ip", "start_time", "end_time", "requests", "bytes", F.col("entry.endpoint").alias("entry"),
        F.col("exit.endpoint").alias("exit"))


#: A request fails from this status on.
FAILED = 400


def page_losses(failures: DataFrame) -> DataFrame:
    """Per page its failed requests, those that nothing made good, and the clients that met them.

    ``failures`` has ``ip``, ``endpoint`` and ``answered``; a page is the endpoint before any ``?``.
    """
    return failures.groupBy(F.substring_index("endpoint", "?", 1).alias("page")).agg(
        F.count(F.lit(1)).alias("failures"), F.count_if(~F.col("answered")).alias("lost"),
        F.count_distinct("ip").alias("clients"))


def broken_pages(log: DataFrame, limit_minutes: int = 30) -> DataFrame:
    """Pages whose failures the client's very next request did not make good within ``limit_minutes``."""
    requests = log.select("ip", "ts", "status", "endpoint")
    return page_losses(next_decides(requests, "ip", "ts", F.col("status") >= FAILED, F.col("status") < FAILED,
                                    limit_minutes * 60, ["status", "endpoint"]))
