"""Web-server log jobs over a stream of log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.weblogs import FAILED, page_losses
from tributary.sources.access_log import parse_access_log
from tributary.sources.outcome import keep_rows
from tributary.streaming.ordered import keyed_state_store, next_decides
from tributary.streaming.runner import BoundedReplay, table_stream
from tributary.streaming.sources import watermarked


def failed_requests_stream(requests: DataFrame, limit_minutes: int = 30) -> DataFrame:
    """Each failed request once, as soon as it is certain whether the client's next request made it good.

    ``requests`` is a stream of ``ip, ts, status, endpoint`` with a watermark on ``ts``.
    """
    return next_decides(requests, "ip", "ts", F.col("status") >= FAILED, F.col("status") < FAILED,
                        limit_minutes * 60, ("status", "endpoint"))


def numbered_requests(lines: DataFrame) -> DataFrame:
    """``ip, ts, status, endpoint`` of every line that parses, with a ``line_id`` that identical lines share."""
    parsed = parse_access_log(lines).withColumn("line_id", F.xxhash64("line"))
    return keep_rows(parsed, F.col("parsed"), ["ip", "ts", "status", "endpoint", "line_id"])


def run_broken_pages(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Replay the log, store the fate of every failed request, and sum them up by page. Identical lines count once."""
    replay = BoundedReplay(spark, run_dir)
    lines = spark.read.parquet(f"{data_dir.rstrip('/')}/access_lines.parquet").distinct()
    numbered_requests(lines).write.parquet(f"{run_dir}/requests/requests.parquet")
    ordered = replay.in_time_order(f"{run_dir}/requests", "requests", "ts")
    requests = watermarked(replay.mark(table_stream(spark, ordered, "requests")), "ts", "1 minute", ["line_id"]).drop("line_id")
    with keyed_state_store(spark):
        out = replay.run(failed_requests_stream(requests))
    return page_losses(spark.read.parquet(out))
