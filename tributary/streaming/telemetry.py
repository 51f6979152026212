"""Streaming telemetry jobs: sessions, stop-to-stop segments, ordered release."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessorHandle

from tributary.operators.telemetry import driving_sessions, style_of
from tributary.streaming.ordered import PART, keyed_state_store
from tributary.streaming.packed import PackedInEventTime, packed_by, unpacked
from tributary.streaming.runner import BoundedReplay
from tributary.streaming.sources import car_events

_SEGMENT = Row("car_id", "start", "events", "max_speed", "erraticness")


class _Segments(PackedInEventTime):
    """Sums up a car's readings since its last stop: start, number, top speed, and throttle mean and spread."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.driven = handle.getValueState("driven", "start bigint, n bigint, top double, mean double, spread double")

    def release(self, key: Any, rows: pa.Table, watermark_ms: int) -> Iterator[Row]:
        before = driven = self.driven.get()
        readings = chain.from_iterable(zip(*(c.to_pylist() for c in part.columns)) for part in rows.to_batches(max_chunksize=PART))
        for at, readings in groupby(readings, key=lambda r: r[0]):
            readings = list(readings)
            if any(speed == 0 for _, speed, _ in readings):  # a stop leaves out all readings of its instant
                if driven is not None:
                    start, n, top, _, spread = driven
                    yield _SEGMENT(*key, start, n, int(top), (spread / n) ** 0.5)
                driven = None
                continue
            for _, speed, throttle in readings:
                start, n, top, mean, spread = driven or (at, 0, speed, 0.0, 0.0)
                off = throttle - mean
                mean += off / (n + 1)
                driven = start, n + 1, max(top, speed), mean, spread + off * (throttle - mean)
        if driven is not None:
            self.driven.update(tuple(driven))
        elif before is not None:
            self.driven.clear()


def driving_segments_stream(events: DataFrame) -> DataFrame:
    """Per car, each stop-to-stop segment, emitted once the watermark passes its closing stop.

    A car's state holds the readings that wait for the watermark and one row that sums up
    its open segment, however long that is. Start the query with
    :func:`tributary.streaming.ordered.keyed_state_store`.
    """
    def number(name: str):
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name)

    staged = events.select("car_id", F.unix_micros("ts").alias("at"), number("speed"), number("throttle"))
    segments = packed_by(staged, "car_id").groupBy("car_id").transformWithState(
        _Segments("at"), "car_id string, start bigint, events bigint, max_speed int, erraticness double", "append", "eventTime")
    return segments.select("car_id", F.timestamp_micros("start").alias("start_time"), "events", "max_speed", "erraticness",
                           style_of(F.col("erraticness")).alias("style"))


class _Numbered(PackedInEventTime):
    """Counts the readings that a car has released."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.released = handle.getValueState("released", "n bigint")

    def release(self, key: Any, rows: pa.Table, watermark_ms: int) -> Iterator[Row]:
        before = (self.released.get() or (0,))[0]
        after = before + rows.num_rows
        self.released.update((after,))
        return self.packs(rows.append_column("car_id", pa.repeat(key[0], rows.num_rows))
                          .append_column("seq", pa.array(np.arange(before + 1, after + 1))))


def sort_events_stream(events: DataFrame) -> DataFrame:
    """Each car's readings released in ``(ts, id)`` order once the watermark passes them, numbered from 1.

    Start the query with :func:`tributary.streaming.ordered.keyed_state_store`.
    """
    staged = events.select("car_id", F.unix_micros("ts").alias("at"), "id", "speed")
    numbered = packed_by(staged, "car_id").groupBy("car_id").transformWithState(
        _Numbered("at", "id"), "rows binary", "append", "eventTime")
    return unpacked(numbered, "at bigint, id string, speed float, car_id string, seq bigint").select(
        "id", "car_id", F.timestamp_micros("at").alias("ts"), "speed", "seq")


def _ordered_events(spark: SparkSession, data_dir: str, replay: BoundedReplay) -> DataFrame:
    return car_events(spark, replay.in_time_order(data_dir, "car_events", "ts"), replay)


def run_driving_sessions(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Sessions over the replayed telemetry stream.

    Sessions are pre-merged inside each input partition before the shuffle, so
    a car that sends many readings per batch ships session fragments rather
    than every reading to its state partition.
    """
    setting = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        r = BoundedReplay(spark, run_dir)
        return spark.read.parquet(r.run(driving_sessions(_ordered_events(spark, data_dir, r))))
    finally:
        spark.conf.set(setting, before)


def run_driving_segments(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    r = BoundedReplay(spark, run_dir)
    with keyed_state_store(spark):
        return spark.read.parquet(r.run(driving_segments_stream(_ordered_events(spark, data_dir, r))))


def run_sort_events(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    r = BoundedReplay(spark, run_dir)
    with keyed_state_store(spark):
        return spark.read.parquet(r.run(sort_events_stream(_ordered_events(spark, data_dir, r))))
