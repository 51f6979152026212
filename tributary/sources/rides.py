"""Ride messages (comma-separated text) back to typed ride events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.rides import RIDE_COLUMNS
from tributary.sources.outcome import keep_rows

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Text of a missing end time.
MISSING_TIME = "1970-01-01 00:00:00"


def parse_ride_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Every message with the nine ride columns and ``parsed`` (bool).

    Field 1 is ``START`` or ``END``; field 2 is the event's own time (start
    time for START, end time for END) and field 3 the other time. An end time
    that is the missing-time text is NULL. Empty coordinate or passenger
    fields are NULL. A message parses when it has nine fields, an integer id, a
    kind, two readable times and numbers where numbers are due.
    """
    v = F.col(value_col)
    p = F.split(v, ",", -1)

    def f(i):
        return p.getItem(i)

    kind = f(1)
    is_start = F.when(kind == "START", F.lit(True)).when(kind == "END", F.lit(False))
    own = F.try_to_timestamp(f(2), F.lit(TIME_FORMAT))
    other = F.try_to_timestamp(f(3), F.lit(TIME_FORMAT))
    end_text = F.when(is_start, f(3)).otherwise(f(2))

    def num(i, t):
        return F.when(f(i) != "", f(i).try_cast(t))

    def num_ok(i, t):
        return (f(i) == "") | f(i).try_cast(t).isNotNull()

    cols = {
        "ride_id": f(0).try_cast("bigint"),
        "is_start": is_start,
        "start_time": F.when(is_start, own).otherwise(other),
        "end_time": F.when(end_text != MISSING_TIME, F.when(is_start, other).otherwise(own)),
        "start_lon": num(4, "float"), "start_lat": num(5, "float"),
        "end_lon": num(6, "float"), "end_lat": num(7, "float"),
        "passengers": num(8, "smallint"),
    }
    ok = ((F.size(p) == 9) & cols["ride_id"].isNotNull() & is_start.isNotNull() & own.isNotNull()
          & other.isNotNull()
          & num_ok(4, "float") & num_ok(5, "float") & num_ok(6, "float") & num_ok(7, "float")
          & num_ok(8, "smallint"))
    ok = F.coalesce(ok, F.lit(False))
    return messages.select(*[F.when(ok, cols[c]).alias(c) for c in RIDE_COLUMNS], ok.alias("parsed"),
                           v.alias("value"))


def ingest_taxi_rides(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed ride events from the messages that parse."""
    return keep_rows(parse_ride_messages(messages, value_col), F.col("parsed"), RIDE_COLUMNS)


def write_taxi_rides(messages: DataFrame, path: str, value_col: str = "value", fail_on_bad: bool = False) -> None:
    """Parse once; events under ``outcome=parsed``, the text of bad messages under ``outcome=quarantined``.

    ``fail_on_bad`` stops the job at a message that does not parse instead of setting it aside.
    """
    bad = F.raise_error(F.concat(F.lit("malformed ride message: "), "value")) if fail_on_bad else F.lit("quarantined")
    (parse_ride_messages(messages, value_col)
     .select(*RIDE_COLUMNS, F.when(~F.col("parsed"), F.col("value")).alias("value"),
             F.when(F.col("parsed"), F.lit("parsed")).otherwise(bad.cast("string")).alias("outcome"))
     .write.partitionBy("outcome").parquet(path))
