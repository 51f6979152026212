"""Trades enriched with the customer record in force at the trade's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.temporal import DAY, HOUR, asof_join, running_sums_before

NO_CUSTOMER_INFO = "No customer info available"


def enrich_trades(trades: DataFrame, customers: DataFrame, default: str = NO_CUSTOMER_INFO,
                  bucket_seconds: int = DAY) -> DataFrame:
    """``ts, customer_id, trade_info, customer_info`` for every trade (repeats kept).

    The customer version is the latest one at or before the trade; versions
    sharing that instant resolve to the greatest text.
    """
    t = trades.select("ts", "customer_id", "trade_info")
    c = customers.select("ts", "customer_id", "customer_info")
    return asof_join(t, c, "customer_id", "ts", "ts", "customer_info", default, "customer_info", bucket_seconds)


def parse_trades(trades: DataFrame) -> DataFrame:
    """Trades that read like ``BUY 120 XQZT @ 43.17``, with ``quantity``, ``ticker`` and ``price``."""
    deal = r"^(?:BUY|SELL) ([0-9]+) (\S+) @ ([0-9]+(?:\.[0-9]+)?)$"
    return trades.where(F.col("trade_info").rlike(deal)).select(
        "*", F.regexp_extract("trade_info", deal, 1).cast("bigint").alias("quantity"),
        F.regexp_extract("trade_info", deal, 2).alias("ticker"), F.regexp_extract("trade_info", deal, 3).cast("double").alias("price"))


def daily_limit_breaches(trades: DataFrame, customers: DataFrame) -> DataFrame:
    """Trades that take the customer's traded value of the UTC day above the limit then in force.

    ``traded`` counts every trade of the day up to and at the same instant, whichever
    side it is on. Trades whose text does not read ``BUY 120 XQZT @ 43.17``, and
    those without a known limit, are left out.
    """
    def part(text: str, pattern: str, group: int, kind: str):
        return F.regexp_extract(text, pattern, group).try_cast(kind)

    deal = r"^(?:BUY|SELL) ([0-9]+) \S+ @ ([0-9]+(?:\.[0-9]+)?)$"
    valued = enrich_trades(trades, customers).select(
        "ts", "customer_id", "trade_info", F.to_date("ts").alias("day"),
        (part("trade_info", deal, 1, "decimal(18,0)") * part("trade_info", deal, 2, "decimal(18,6)")).alias("value"),
        part("customer_info", r"limit=([0-9]+)", 1, "bigint").alias("credit_limit")).where("value IS NOT NULL")
    so_far = running_sums_before(valued, ["customer_id", "day"], "ts", [F.col("ts")], {"earlier": F.col("value")},
                                 HOUR, strict_time=True)
    now = F.sum("value").over(Window.partitionBy("customer_id", "ts"))
    return so_far.withColumn("traded", F.col("earlier") + now).where("traded > credit_limit").select(
        "ts", "customer_id", "trade_info", F.col("traded").cast("double").alias("traded"), "credit_limit")
