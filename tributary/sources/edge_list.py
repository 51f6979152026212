"""Edge lists as text: one ``src dst [weight]`` line per edge, ``#`` lines are comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.outcome import keep_rows


def parse_edge_lines(lines: DataFrame, weighted: bool = False, line_col: str = "line") -> DataFrame:
    """Every non-comment, non-blank line with ``src, dst`` (and ``weight``) and ``parsed``.

    Fields are split on runs of spaces or tabs; the first two must be 64-bit
    integers (and the third a number when ``weighted``).
    """
    line = F.col(line_col)
    body = lines.where(~line.startswith("#") & (F.trim(line) != "") & line.isNotNull())
    parts = F.split(F.regexp_replace(line, r"^[ \t]+", ""), r"[ \t]+")
    src = parts.getItem(0).try_cast("bigint")
    dst = F.when(F.size(parts) >= 2, parts.getItem(1).try_cast("bigint"))
    cols = {"src": src, "dst": dst}
    ok = src.isNotNull() & dst.isNotNull()
    if weighted:
        cols["weight"] = F.when(F.size(parts) >= 3, parts.getItem(2).try_cast("double"))
        ok = ok & cols["weight"].isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    return body.select(*[F.when(ok, c).alias(n) for n, c in cols.items()], ok.alias("parsed"),
                       line.alias("line"))


def read_edge_list(spark: SparkSession, path: str, weighted: bool = False,
                   quarantine: str | None = None) -> DataFrame:
    """Edges of the text files under ``path``.

    Lines that do not parse are written as text to the folder ``quarantine`` if one is given.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    out = parse_edge_lines(lines, weighted)
    if quarantine is not None:
        keep_rows(out, ~F.col("parsed"), ["line"]).write.text(quarantine)
    return keep_rows(out, F.col("parsed"), [c for c in out.columns if c not in ("parsed", "line")])


def read_weighted_string_edges(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """Edges of tab-separated lines ``src<TAB>dst<TAB>weight`` with string ids.

    A line needs exactly three fields, both ids and a finite weight above zero, written
    in digits with an optional fraction and exponent;
    other lines are written as text to the folder ``quarantine`` if one is given.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_weighted_string_edges(lines, quarantine)


def parse_weighted_string_edges(lines: DataFrame, quarantine: str | None = None) -> DataFrame:
    """The edges of a column ``line``; see :func:`read_weighted_string_edges`."""
    fields = F.split("line", "\t")
    number = F.get(fields, F.lit(2))
    weight = F.when(number.rlike(r"^[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), number.try_cast("double"))
    good = ((F.size(fields) == 3) & (F.get(fields, F.lit(0)) != "")
            & (F.get(fields, F.lit(1)) != "") & (weight > 0) & (weight < float("inf")))
    rows = lines.select("line", F.get(fields, F.lit(0)).alias("src"), F.get(fields, F.lit(1)).alias("dst"),
                        weight.alias("weight"), F.coalesce(good, F.lit(False)).alias("parsed"))
    if quarantine is not None:
        keep_rows(rows, ~F.col("parsed"), ["line"]).write.text(quarantine)
    return keep_rows(rows, F.col("parsed"), ["src", "dst", "weight"])
