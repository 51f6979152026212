"""Daily summaries of site traffic that merge into any range of dates without reading the log again.

A summary holds the requests of one section and date as a count, a sketch of the client
hosts and a sketch of the response sizes. Sketches have a bounded size, however many
requests they describe, and merge without loss of accuracy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.weblog import site_section

#: Sizes of the sketches: about 1 % standard error for clients, and 0.3 % of rank for sizes.
CLIENT_SKETCH, SIZE_SKETCH = 14, 1000


def summarize_traffic(log: DataFrame) -> DataFrame:
    """``section, date, requests, clients, sizes``: one summary per section and local date with requests."""
    return log.select(site_section(F.col("endpoint")).alias("section"), "date", "ip", "content_size").groupBy(
        "section", "date").agg(F.count(F.lit(1)).alias("requests"),
                               F.hll_sketch_agg("ip", CLIENT_SKETCH).alias("clients"),
                               F.kll_sketch_agg_bigint("content_size", SIZE_SKETCH).alias("sizes"))


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    merged = summaries.groupBy(*keys).agg(
        F.sum("requests").alias("requests"), F.hll_sketch_estimate(F.hll_union_agg("clients")).cast("double").alias("clients"),
        F.kll_merge_agg_bigint("sizes").alias("sizes"))
    return merged.select(*keys, "requests", "clients",
                         F.kll_sketch_get_quantile_bigint("sizes", F.lit(0.5)).alias("median_size"),
                         F.kll_sketch_get_quantile_bigint("sizes", F.lit(0.99)).alias("p99_size"))


def traffic_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Requests, clients and typical sizes per section from ``first`` to ``last``, both included."""
    return _merged(summaries.where(F.col("date").between(first, last)), "section")


def trailing_report(summaries: DataFrame, days: int = 30) -> DataFrame:
    """The same per section and date with requests, over the ``days`` dates that end with it."""
    dates = summaries.select("section", "date")
    reached = F.explode(F.sequence("date", F.date_add("date", days - 1))).alias("until")
    spans = summaries.select("section", reached, "requests", "clients", "sizes").withColumnRenamed("until", "date")
    return _merged(spans.join(dates, ["section", "date"]), "section", "date")
