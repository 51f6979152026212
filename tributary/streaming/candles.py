"""Hourly price candles over a trade stream, with a table of late trades and corrected candles.

Each micro-batch is reduced to partial candles, which merge with those of other batches.
Event time is the latest trade seen, less ``delay``. Once it passes the end of an hour, the hour's
candles are issued. A trade that comes after that is stored as late, and its candle is
issued again. Everything a batch writes lies in a folder of its own, so a batch that
runs again after a failure replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators.trades import parse_trades
from tributary.streaming.runner import BoundedReplay, run_foreach_batch, table_stream

_PARTIAL = ("ticker string, hour timestamp, first struct<ts: timestamp, price: double>, "
            "last struct<ts: timestamp, price: double>, high double, low double, volume bigint, trades bigint")


def partial_candles(trades: DataFrame) -> DataFrame:
    """Mergeable candles of parsed trades: with the times of the first and last price."""
    at = F.struct("ts", "price")
    return trades.groupBy("ticker", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.sum("quantity").alias("volume"), F.count(F.lit(1)).alias("trades"))


def merge_candles(partials: DataFrame) -> DataFrame:
    """``ticker, hour, open, high, low, close, volume, trades`` from all partial candles of each hour."""
    return partials.groupBy("ticker", "hour").agg(
        F.min("first")["price"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max("last")["price"].alias("close"), F.sum("volume").alias("volume"), F.sum("trades").alias("trades"))


class CandleTables:
    """The tables of one run: ``partials``, ``clock``, ``late`` trades, and issued ``candles``."""

    def __init__(self, spark: SparkSession, folder: str, delay: str = "10 minutes"):
        self.spark, self.folder, self.delay = spark, folder, F.expr(f"INTERVAL {delay}")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, batch bigint").option("basePath", f"{self.folder}/{name}").parquet(
            f"{self.folder}/{name}")

    def _write(self, df: DataFrame, name: str, batch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={batch}")

    def take(self, trades: DataFrame, batch: int) -> None:
        """Handle one micro-batch of ``ts, customer_id, trade_info``."""
        self._write(trades.agg(F.max("ts").alias("latest")), "clock", batch)
        clock = self._read("clock", "latest timestamp")
        before, now = clock.agg(F.max(F.when(F.col("batch") < batch, F.col("latest"))) - self.delay,
                                F.max(F.when(F.col("batch") <= batch, F.col("latest"))) - self.delay).first()
        if now is None:
            return
        over = F.col("hour") + F.expr("INTERVAL 1 HOUR")
        issued = F.coalesce(over <= F.lit(before).cast("timestamp"), F.lit(False))
        parsed = parse_trades(trades).withColumn("hour", F.date_trunc("hour", "ts"))
        self._write(parsed.where(issued).select(*trades.columns), "late", batch)
        self._write(partial_candles(parsed), "partials", batch)
        partials = self._read("partials", _PARTIAL).where(F.col("batch") <= batch)
        late = partials.where((F.col("batch") == batch) & issued).select("ticker", "hour")
        earliest = late.agg(F.min("hour")).first()[0]
        corrected = partials.where(issued & (F.col("hour") >= F.lit(earliest))).join(late, ["ticker", "hour"], "left_semi")
        due = partials.where(~issued & (over <= F.lit(now)))
        self._write(merge_candles(due).withColumn("corrected", F.lit(False)).unionByName(
            merge_candles(corrected).withColumn("corrected", F.lit(True))), "candles", batch)

    def late_trades(self) -> DataFrame:
        return self._read("late", "ts timestamp, customer_id bigint, trade_info string").drop("batch")

    def candles(self) -> DataFrame:
        """The candles in force: of each hour the one issued last."""
        issued = self._read("candles", "ticker string, hour timestamp, open double, high double, low double, close double, "
                                       "volume bigint, trades bigint, corrected boolean")
        latest = F.row_number().over(Window.partitionBy("ticker", "hour").orderBy(F.desc("batch")))
        return issued.withColumn("_n", latest).where("_n = 1").drop("_n", "batch", "corrected")


def run_price_candles(spark: SparkSession, data_dir: str, run_dir: str, delay: str = "10 minutes",
                      max_files_per_trigger: int | None = 64) -> CandleTables:
    """Replay the trades in the order of their files, whatever their times, and close all hours at the end."""
    replay, tables = BoundedReplay(spark, run_dir), CandleTables(spark, run_dir, delay)
    trades = table_stream(spark, data_dir, "trades", max_files_per_trigger=max_files_per_trigger)
    replay.run(replay.mark(trades.select("ts", "customer_id", "trade_info")), "append", handler=tables.take)
    return tables
