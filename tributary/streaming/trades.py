"""Low-latency as-of enrichment of a trade stream from a customer-version stream.

Both inputs carry their own event time and watermark and meet in the state of their
customer. A trade is answered at once from the versions known so far (``is_final``
false) and again, finally, once the watermark passes it. By then only the latest of the
older versions can still be an answer, so the state keeps that one and what waits.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessorHandle
from pyspark.sql.types import StructType

from tributary.operators.trades import NO_CUSTOMER_INFO
from tributary.streaming.ordered import InEventTime, keyed_state_store
from tributary.streaming.runner import BoundedReplay, drop_end_marker, table_stream

_ANSWER = Row("customer_id", "at", "trade_info", "customer_info", "is_final")


def version_lookup(versions: list[tuple[int, str]], older: str) -> Callable[[int], str]:
    """Gives the version in force at a time, or ``older`` before the first of the ``(at, info)``, by binary search."""
    versions = sorted(versions)
    starts = [at for at, _ in versions]

    def in_force(at: int) -> str:
        known = bisect_right(starts, at)
        return versions[known - 1][1] if known else older
    return in_force


class _VersionInForce(InEventTime):
    """Answers a customer's trades; rows are (at, is_trade, customer_info, trade_info), so versions come first."""

    def __init__(self, rows: StructType, default: str):
        super().__init__(rows, 3)
        self.default = default

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.latest = handle.getValueState("latest", "customer_info string")

    def _in_force(self) -> str:
        return (self.latest.get() or (self.default,))[0]

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        new = list(rows)
        yield from super().handleInputRows(key, iter(new), timerValues)
        if any(r.is_trade for r in new):
            older = self._in_force()
            in_force = version_lookup([(r[0], r[2]) for r in self.waiting_rows() if not r[1]], older)
            for trade in new:
                if trade.is_trade:
                    yield _ANSWER(*key, trade.at, trade.trade_info, in_force(trade.at), False)

    def release(self, key: Any, rows: list[tuple], watermark_ms: int) -> Iterator[Row]:
        before = info = self._in_force()
        for at, is_trade, version, trade in rows:
            if is_trade:
                yield _ANSWER(*key, at, trade, info, True)
            else:
                info = version
        if info != before:
            self.latest.update((info,))


def enrich_trades_stream(trades: DataFrame, customers: DataFrame, default: str = NO_CUSTOMER_INFO) -> DataFrame:
    """Provisional and final enrichments of a watermarked trade stream (``is_final`` marks the latter).

    Start the query with :func:`tributary.streaming.ordered.keyed_state_store`.
    """
    nothing = F.lit(None).cast("string")
    t = trades.select("ts", "customer_id", F.lit(True).alias("is_trade"), nothing.alias("customer_info"), "trade_info")
    c = customers.select("ts", "customer_id", F.lit(False).alias("is_trade"), "customer_info", nothing.alias("trade_info"))
    both = t.unionByName(c).select("customer_id", "ts", F.unix_micros("ts").alias("at"), "is_trade", "customer_info", "trade_info")
    rows = StructType([f for f in both.schema if f.name not in ("customer_id", "ts")])
    answers = both.groupBy("customer_id").transformWithState(
        _VersionInForce(rows, default),
        "customer_id bigint, at bigint, trade_info string, customer_info string, is_final boolean", "append", "eventTime")
    return answers.select(F.timestamp_micros("at").alias("ts"), "customer_id", "trade_info", "customer_info", "is_final")


def run_enrich_trades(spark: SparkSession, data_dir: str, run_dir: str, delay: str = "10 seconds") -> DataFrame:
    """Replay both tables as streams and store every enrichment; returns the stored rows."""
    r = BoundedReplay(spark, run_dir)
    trades = r.mark(table_stream(spark, r.in_time_order(data_dir, "trades", "ts"), "trades"), "end-trades")
    custs = r.mark(table_stream(spark, r.in_time_order(data_dir, "customer_updates", "ts"), "customer_updates"),
                   "end-customers")
    trades = drop_end_marker(trades.withWatermark("ts", delay), "ts")
    custs = drop_end_marker(custs.withWatermark("ts", delay), "ts")
    with keyed_state_store(spark):
        return spark.read.parquet(r.run(enrich_trades_stream(trades, custs)))
