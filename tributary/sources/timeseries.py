"""Time-series points in line protocol: ``measurement,key=<tag> value=<v> <epoch ms>``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.numbers import shortest_float_text


def point_text(measurement: str, value: Column, ts: Column, key: Column | None = None,
               field: str = "value") -> Column:
    """One point: the value as the shortest decimal reading back as the same float, time in epoch ms."""
    head = F.lit(measurement) if key is None else F.concat(F.lit(f"{measurement},key="), key)
    return F.concat(head, F.lit(f" {field}="), shortest_float_text(value.cast("float")), F.lit(" "),
                    F.unix_millis(ts).cast("string"))


def write_points(points: DataFrame, store_path: str, column: str = "point", mode: str = "append") -> None:
    """Append points to a store folder as text batches of line protocol, one file per partition."""
    points.select(F.col(column).alias("value")).write.mode(mode).text(store_path)
