"""Car telemetry text lines (23 fields split by ',' or ';') to typed car events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.sources.outcome import keep_rows

CAR_EVENT_COLUMNS = ["id", "car_id", "ts", "lon", "lat", "consumption", "speed", "throttle", "engine_load"]

# Positions of the kept fields in a telemetry line.
FIELD_POSITIONS = {"car_id": 0, "id": 1, "consumption": 7, "speed": 9, "throttle": 12, "engine_load": 19,
                   "lon": 20, "lat": 21, "ts": 22}

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS][XXX][XX]"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_car_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with the nine event columns and ``parsed``.

    A line parses when it has exactly 23 fields, a readable time and finite decimal
    numbers (or empty fields, read as 0.0) in the numeric positions. White space after
    a separator is ignored. Fields and values are columns of their own before they are
    used, so that each line is split and each value read once.
    """
    split = lines.select(F.col(line_col).alias("line"), F.split(F.col(line_col), r"[,;]\s*", -1).alias("fields"))

    def f(name):
        return F.get("fields", F.lit(FIELD_POSITIONS[name]))

    def num(name):
        value = F.when(f(name).rlike(_NUMBER), f(name).try_cast("float"))
        return F.when(f(name) == "", F.lit(0.0).cast("float")).when(F.abs(value) < float("inf"), value)

    ts = F.try_to_timestamp(f("ts"), F.lit(TIME_FORMAT))
    cols = {"id": f("id"), "car_id": f("car_id"), "ts": ts,
            **{n: num(n) for n in ("lon", "lat", "consumption", "speed", "throttle", "engine_load")}}
    read = split.select("line", F.size("fields").alias("n_fields"), *[cols[c].alias(c) for c in CAR_EVENT_COLUMNS])
    ok = F.col("n_fields") == 23
    for n in ("ts", "lon", "lat", "consumption", "speed", "throttle", "engine_load"):
        ok = ok & F.col(n).isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    return read.select(*[F.when(ok, F.col(c)).alias(c) for c in CAR_EVENT_COLUMNS], ok.alias("parsed"), "line")


def ingest_car_events(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed events from the lines that parse."""
    return keep_rows(parse_car_lines(lines, line_col), F.col("parsed"), CAR_EVENT_COLUMNS)


def write_car_events(lines: DataFrame, path: str, mode: str = "errorifexists", line_col: str = "line",
                     keep_lines: bool = False, fail_on_bad: bool = False) -> None:
    """Parse once; events under ``outcome=parsed``, malformed lines under ``outcome=quarantined``.

    ``keep_lines`` stores the text of good lines too; ``fail_on_bad`` stops the job at a
    malformed line instead of setting it aside.
    """
    staged = parse_car_lines(lines, line_col)
    bad = F.raise_error(F.concat(F.lit("malformed telemetry line: "), "line")) if fail_on_bad else F.lit("quarantined")
    staged.select(*CAR_EVENT_COLUMNS, F.when(F.lit(keep_lines) | ~F.col("parsed"), F.col("line")).alias("line"),
                  F.when(F.col("parsed"), F.lit("parsed")).otherwise(bad.cast("string")).alias("outcome")) \
        .write.mode(mode).partitionBy("outcome").parquet(path)
