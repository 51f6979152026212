"""Common Log Format lines to typed request rows.

A line parses when it matches the request pattern, its bracket time is a real
``dd/MMM/yyyy:HH:mm:ss ±hhmm`` instant with an English month abbreviation, and
its size is ``-`` or digits. The pattern is evaluated once per line: the groups
are packed into one string by a single regex replacement and split apart, with
a per-group fallback only for the rare line whose fields contain the packing
character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.sources.outcome import keep_rows

# Request pattern: host, identd, user, [time], "method endpoint protocol", status, size.
REQUEST_PATTERN = (r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] '
                   r'"(\S+) (\S+)\s*(\S*)\s*" (\d{3}) (\S+)')

# Bracket time: day, month abbreviation, year, hour, minute, second, offset sign, hours, minutes.
TIME_PATTERN = r'^(\d\d)/([A-Za-z]{3})/(\d{4}):(\d\d):(\d\d):([0-5]\d)\s([+\-])(\d\d)(\d\d)$'

# English month abbreviations in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

GROUPS = ["ip", "identd", "user_id", "raw_time", "method", "endpoint", "protocol",
          "status_text", "size_text"]

ACCESS_LOG_COLUMNS = ["ip", "identd", "user_id", "raw_time", "ts", "date", "method",
                      "endpoint", "protocol", "status", "content_size"]

_SEP = "\u0000"


def _time_fields(raw_time: Column) -> dict[str, Column]:
    """Instant and local date of a bracket time; NULL unless it is a real calendar time.

    The text has a fixed layout once it matches :data:`TIME_PATTERN`, so the
    fields are cut by position after one pattern test.
    """
    def part(pos: int, length: int) -> Column:
        return F.substring(raw_time, pos, length)

    ok = raw_time.rlike(TIME_PATTERN)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), part(4, 3)).cast("int")
    day, year = part(1, 2).cast("int"), part(8, 4).cast("int")
    hour, minute = part(13, 2).cast("int"), part(16, 2).cast("int")
    second = part(19, 2).cast("decimal(8,6)")
    offset = F.concat(part(22, 3), F.lit(":"), part(25, 2))
    ts = F.when(ok & (month > 0), F.try_make_timestamp(year, month, day, hour, minute, second, offset))
    return {"ts": ts, "year": year, "month": month, "day": day}


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every input line with the parsed request columns and ``parsed`` (bool).

    Columns: the eleven request columns (NULL when the line did not parse),
    ``parsed`` and the original ``line``. Use :func:`ingest_access_log` for the
    parsed requests only and :func:`quarantined_lines` for the rest.

    The work is staged in successive projections so that each regular
    expression runs once per line (Catalyst keeps a projection separate rather
    than repeat an expensive expression in several places).
    """
    line = F.col(line_col)
    s1 = lines.select(line.alias("line"),
                      F.coalesce(line.rlike(REQUEST_PATTERN), F.lit(False)).alias("_m"))
    packed = F.regexp_replace(F.col("line"), REQUEST_PATTERN + r"(?s:.*)$",
                              _SEP.join(f"${i}" for i in range(1, 10)))
    s2 = s1.select("line", "_m", F.when(F.col("_m"), F.split(packed, _SEP)).alias("_p"))
    clean = F.size("_p") == len(GROUPS)
    s3 = s2.select("line", "_m", *[
        F.when(F.col("_m"), F.when(clean, F.col("_p").getItem(i))
               .otherwise(F.regexp_extract(F.col("line"), REQUEST_PATTERN, i + 1))).alias(n)
        for i, n in enumerate(GROUPS)])
    t = _time_fields(F.col("raw_time"))
    size = F.when(F.col("size_text") == "-", F.lit(0).cast("bigint")) \
        .otherwise(F.col("size_text").try_cast("bigint"))
    s4 = s3.select("line", "ip", "identd", "user_id", "raw_time", "method", "endpoint", "protocol",
                   F.col("status_text").cast("int").alias("status"), size.alias("content_size"),
                   (F.col("_m") & F.col("size_text").rlike(r"^(-|\d+)$")).alias("_ok"),
                   t["ts"].alias("ts"), t["year"].alias("_y"), t["month"].alias("_mo"), t["day"].alias("_d"))
    parsed = F.coalesce(F.col("_ok") & F.col("ts").isNotNull() & F.col("content_size").isNotNull(),
                        F.lit(False))
    s5 = s4.select("*", parsed.alias("parsed"))
    date = F.when(F.col("parsed"), F.make_date("_y", "_mo", "_d")).alias("date")
    cols = {c: F.when(F.col("parsed"), F.col(c)).alias(c) for c in ACCESS_LOG_COLUMNS if c != "date"}
    cols["date"] = date
    return s5.select(*[cols[c] for c in ACCESS_LOG_COLUMNS], "parsed", "line")


def ingest_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parsed requests: one row per line that parses, repeats included."""
    return keep_rows(parse_access_log(lines, line_col), F.col("parsed"), ACCESS_LOG_COLUMNS)


def quarantined_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that do not parse, with their text."""
    return keep_rows(parse_access_log(lines, line_col), ~F.col("parsed"), ["line"])


def write_access_log(lines: DataFrame, path: str, mode: str = "errorifexists",
                     line_col: str = "line") -> None:
    """Parse once and write requests and quarantine in one pass.

    The table is partitioned by ``outcome``: ``outcome=parsed`` holds the request
    columns, ``outcome=quarantined`` the raw ``line`` of every line that failed.
    """
    staged = parse_access_log(lines, line_col)
    out = staged.select(
        *ACCESS_LOG_COLUMNS,
        F.when(~F.col("parsed"), F.col("line")).alias("line"),
        F.when(F.col("parsed"), "parsed").otherwise("quarantined").alias("outcome"))
    out.write.mode(mode).partitionBy("outcome").parquet(path)
