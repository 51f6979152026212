"""Trade enrichment jobs over ``trades`` and ``customer_updates`` (batch form)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators.trades import daily_limit_breaches as find_breaches
from tributary.operators.trades import enrich_trades
from tributary.session import read_table, use_utc


def asof_enrich_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return enrich_trades(read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "customer_updates"))


def daily_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return find_breaches(read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "customer_updates"))


ASOF_ENRICH_TRADES_SQL = """
SELECT t.ts, t.customer_id, t.trade_info,
  coalesce((SELECT arg_max(c.customer_info, (c.ts, c.customer_info)) FROM customer_updates c
            WHERE c.customer_id = t.customer_id AND c.ts <= t.ts), 'No customer info available') AS customer_info
FROM trades t
"""

DAILY_LIMIT_BREACHES_SQL = rf"""
WITH t AS (SELECT *, regexp_extract(trade_info, '^(BUY|SELL) ([0-9]+) \S+ @ ([0-9]+(\.[0-9]+)?)$', ['side', 'n', 'x', 'rest']) AS p,
             TRY_CAST(regexp_extract(customer_info, 'limit=([0-9]+)', 1) AS BIGINT) AS credit_limit
           FROM ({ASOF_ENRICH_TRADES_SQL})),
s AS (SELECT *, sum(p.n::DECIMAL(12, 0) * p.x::DECIMAL(12, 6)) OVER (
        PARTITION BY customer_id, ts::DATE ORDER BY ts RANGE UNBOUNDED PRECEDING) AS traded FROM t WHERE p.n <> '')
SELECT ts, customer_id, trade_info, traded::DOUBLE AS traded, credit_limit FROM s WHERE traded > credit_limit
"""

PRICE_CANDLES_SQL = """
WITH t AS (SELECT ts, regexp_extract(trade_info, '^(BUY|SELL) ([0-9]+) (\\S+) @ ([0-9]+([.][0-9]+)?)$', ['side', 'n', 'ticker', 'price']) AS p
           FROM trades WHERE regexp_matches(trade_info, '^(BUY|SELL) [0-9]+ \\S+ @ [0-9]+([.][0-9]+)?$')),
     v AS (SELECT ts, date_trunc('hour', ts) AS hour, p.ticker AS ticker, p.n::BIGINT AS n, p.price::DOUBLE AS price FROM t)
SELECT ticker, hour, first(price ORDER BY ts, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, price) AS close, sum(n)::BIGINT AS volume, count(*) AS trades
FROM v GROUP BY ticker, hour
"""
