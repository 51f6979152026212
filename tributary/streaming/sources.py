"""Watermarked, de-duplicated event streams for the stream jobs.

Each opener returns events with an ``event_time`` column bounded by a
watermark. Repeated deliveries are dropped by a streaming de-duplication keyed
on the event identity plus its event time, so its state expires with the
watermark. The end-of-input marker passes the watermark and the
de-duplication (which also keeps later filters from being pushed below the
watermark) and is removed right after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.rides import RIDE_COLUMNS, event_time
from tributary.streaming.runner import REPLAY_FILES_PER_TRIGGER, BoundedReplay, drop_end_marker, table_stream


def watermarked(df: DataFrame, time_col: str, delay: str, keys: list[str]) -> DataFrame:
    """Watermark on ``time_col``, de-duplicate on ``keys + [time_col]``, drop the end marker."""
    w = df.withWatermark(time_col, delay).dropDuplicates([*keys, time_col])
    return drop_end_marker(w, time_col)


def ride_events(spark: SparkSession, data_dir: str, replay: BoundedReplay | None, delay: str = "60 seconds",
                table: str = "taxi_rides", max_files_per_trigger: int | None = REPLAY_FILES_PER_TRIGGER) -> DataFrame:
    """Ride events of a table as a stream, each once, with ``event_time`` and a watermark.

    With a ``replay`` the stream carries an end-of-input marker stream that
    lets the replay drain completely; without one it stays open for new files.
    """
    src = table_stream(spark, data_dir, table, max_files_per_trigger=max_files_per_trigger).select(*RIDE_COLUMNS)
    if replay is not None:
        src = replay.mark(src)
    return watermarked(src.withColumn("event_time", event_time()), "event_time", delay, ["ride_id", "is_start"])


def car_events(spark: SparkSession, data_dir: str, replay: BoundedReplay | None, delay: str = "30 seconds",
               table: str = "car_events", max_files_per_trigger: int | None = REPLAY_FILES_PER_TRIGGER) -> DataFrame:
    """Car readings of a table as a stream, each id once, watermarked on ``ts``."""
    src = table_stream(spark, data_dir, table, max_files_per_trigger=max_files_per_trigger)
    if replay is not None:
        src = replay.mark(src)
    return watermarked(src, "ts", delay, ["id"])
