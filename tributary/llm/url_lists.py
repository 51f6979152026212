"""Filter crawled pages by dated URL lists: what counts is the list as it was at fetch time.

A list is a history: on one day a host or path is entered, on another it is taken
off. The history of each entry becomes validity intervals, and an as-of join finds
for every capture the entries that were in force when it was fetched.

Everything is a column expression, so Spark runs it without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.skew import lookup
from tributary.session import stored


def list_intervals(entries: DataFrame) -> DataFrame:
    """Validity intervals ``(pattern, list_name, valid_from, valid_to)`` of dated list entries.

    ``entries`` has ``list_name``, ``pattern``, ``listed`` (false: taken off) and
    ``effective``, the time of the change. ``valid_to`` is exclusive, and null while the
    entry is in force. Of two changes at one time the removal is the last. Patterns are
    a host with all its subdomains (``example.com``) or a folder of one host
    (``example.com/ads/``); case does not matter. Rows with a null are left out.
    """
    known = entries.select("list_name", F.lower("pattern").alias("pattern"), "listed", "effective").dropna().distinct()
    history = Window.partitionBy("list_name", "pattern").orderBy("effective", F.desc("listed"))
    return (known.withColumn("valid_to", F.lead("effective").over(history))
            .where("listed AND (valid_to IS NULL OR valid_to > effective)")
            .select("pattern", "list_name", F.col("effective").alias("valid_from"), "valid_to"))


def url_patterns(url: Column) -> Column:
    """Every pattern that would match a URL: its host, the host's parent domains, and its folders."""
    rest = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^?#]*)", 1)
    host = F.lower(F.regexp_extract(rest, r"^([^/:]*)", 1))
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.concat_ws(".", F.slice(labels, i + 1, F.size(labels))))
    folders = F.split(F.lower(F.regexp_extract(rest, r"^[^/]*/(.*)/", 1)), "/")
    paths = F.transform(folders, lambda _, i: F.concat(host, F.lit("/"), F.concat_ws("/", F.slice(folders, F.lit(1), i + 1)),
                                                       F.lit("/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture with the entries in force when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. Returns these with ``lists``
    (names of the lists that had it, sorted), ``pattern`` (the longest that matched, or
    null) and ``kept`` (no list had it). A capture without a URL, host or fetch time
    matches nothing and is kept. One row per input row; other columns are ignored.
    """
    pages = captures.select("page_id", "url", "fetched_at")
    asked = (pages.where("url IS NOT NULL AND fetched_at IS NOT NULL")
             .withColumn("pattern", F.explode(url_patterns(F.col("url")))))
    # One row per pattern with its whole history: as many intervals as the lists changed their mind.
    histories = list_intervals(entries).groupBy("pattern").agg(
        F.collect_list(F.struct("list_name", "valid_from", "valid_to")).alias("history"))
    asked_for = asked.groupBy("pattern").agg(F.count(F.lit(1)).alias("n"))
    table = stored(histories.join(asked_for, "pattern"), "asked-histories")
    in_force = F.filter("history", lambda i: (i["valid_from"] <= F.col("fetched_at")) &
                        (i["valid_to"].isNull() | (F.col("fetched_at") < i["valid_to"])))
    hits = (lookup(asked, table, "pattern", "n").select("page_id", "url", "fetched_at", "pattern",
                                                        F.explode(in_force).alias("entry"))
            .groupBy("page_id", "url", "fetched_at")
            .agg(F.sort_array(F.collect_set("entry.list_name")).alias("lists"),
                 F.max(F.struct(F.length("pattern").alias("length"), "pattern"))["pattern"].alias("pattern")))
    p, h = pages.alias("p"), hits.alias("h")
    same = F.col("p.page_id").eqNullSafe(F.col("h.page_id")) & (F.col("p.url") == F.col("h.url")) & (
        F.col("p.fetched_at") == F.col("h.fetched_at"))
    return p.join(h, same, "left").select(
        "p.page_id", "p.url", "p.fetched_at", F.coalesce("h.lists", F.array().cast("array<string>")).alias("lists"),
        "h.pattern", F.col("h.pattern").isNull().alias("kept"))
