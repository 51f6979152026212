"""Line-per-record XML dumps (``<row Attr="value" ... />``) to typed user rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.sources.outcome import keep_rows

ATTRIBUTE_PATTERN = r'\s([A-Za-z_:][-\w.:]*)="([^"]*)"'
USER_COLUMNS = ["id", "reputation", "attrs", "raw"]


def parse_xml_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every input line with ``id, reputation, attrs, raw`` and ``parsed`` (bool).

    A line is a record when, trimmed, it starts with ``<row `` and ends with
    ``/>`` and its attributes hold an integer ``Id`` (64-bit) and an integer
    ``Reputation`` (32-bit). Attribute values stay entity-encoded; a repeated
    attribute name keeps its last value.
    """
    raw = F.regexp_replace(F.col(line_col), r"^\s+|\s+$", "")
    staged = lines.select(F.col(line_col).alias("line"), raw.alias("raw"))
    shaped = F.col("raw").startswith("<row ") & F.col("raw").endswith("/>")
    names = F.regexp_extract_all(F.col("raw"), F.lit(ATTRIBUTE_PATTERN), 1)
    values = F.regexp_extract_all(F.col("raw"), F.lit(ATTRIBUTE_PATTERN), 2)
    staged = staged.select("line", "raw", F.when(shaped, F.arrays_zip(names.alias("k"), values.alias("v")))
                           .alias("kv"))
    last = F.filter("kv", lambda e, i: ~F.array_contains(
        F.slice(F.col("kv.k"), i + 2, F.greatest(F.size("kv"), F.lit(1))), e["k"]))
    staged = staged.select("line", "raw", F.map_from_entries(last).alias("attrs"))
    id_text, rep_text = F.col("attrs")["Id"], F.col("attrs")["Reputation"]
    uid = F.when(id_text.rlike(r"^-?\d+$"), id_text.try_cast("bigint"))
    rep = F.when(rep_text.rlike(r"^-?\d+$"), rep_text.try_cast("int"))
    out = staged.select("line", "raw", "attrs", uid.alias("id"), rep.alias("reputation"))
    ok = F.coalesce(F.col("attrs").isNotNull() & F.col("id").isNotNull() & F.col("reputation").isNotNull(),
                    F.lit(False))
    return out.select(*[F.when(ok, F.col(c)).alias(c) for c in USER_COLUMNS], ok.alias("parsed"), "line")


def ingest_xml_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """User records only: ``(id, reputation, attrs, raw)``, one per record line, repeats kept."""
    return keep_rows(parse_xml_rows(lines, line_col), F.col("parsed"), USER_COLUMNS)


def write_xml_rows(lines: DataFrame, path: str, mode: str = "errorifexists", line_col: str = "line") -> None:
    """Parse once; store records under ``outcome=parsed`` and other lines under ``outcome=quarantined``."""
    staged = parse_xml_rows(lines, line_col)
    staged.select(*USER_COLUMNS, F.when(~F.col("parsed"), F.col("line")).alias("line"),
                  F.when(F.col("parsed"), "parsed").otherwise("quarantined").alias("outcome")) \
        .write.mode(mode).partitionBy("outcome").parquet(path)
