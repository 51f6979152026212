"""Car telemetry: driving sessions, stop-to-stop segments and per-car ordering.

Input rows follow the ``car_events`` schema ``(id, car_id, ts, lon, lat,
consumption, speed, throttle, engine_load)``. A NULL speed or throttle counts
as 0, as it would in the raw text format. One car may produce a large share
of all readings, so nothing here orders a whole car inside one task: sessions
are merged by Spark's session-window aggregation (which pre-merges per input
partition), and segments and sequence numbers use the time-bucketed running
totals of :mod:`tributary.operators.temporal`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.skew import lookup
from tributary.operators.temporal import HOUR, next_times, running_sums_before, sequence_numbers, time_bucket
from tributary.session import stored

SEGMENT_COLUMNS = ["car_id", "start_time", "events", "max_speed", "erraticness", "style"]


def distinct_events(events: DataFrame) -> DataFrame:
    """Each event id once (repeated deliveries are exact copies, so ``ts`` is part of the key)."""
    return events.dropDuplicates(["id", "ts"])


def style_of(erraticness: Column) -> Column:
    """``calm`` below 2.5, ``busy`` below 5, otherwise ``crazy``."""
    return F.when(erraticness < 2.5, "calm").when(erraticness < 5, "busy").otherwise("crazy")


def _summary() -> list[Column]:
    return [F.min("ts").alias("start_time"), F.count(F.lit(1)).alias("events"),
            F.max(F.coalesce(F.col("speed"), F.lit(0.0))).cast("int").alias("max_speed"),
            F.stddev_pop(F.coalesce(F.col("throttle"), F.lit(0.0)).cast("double")).alias("erraticness")]


def driving_sessions(events: DataFrame, gap: str = "15 seconds") -> DataFrame:
    """Per car, sessions of readings no more than ``gap`` apart, each summarised.

    Works on tables and on watermarked streams; on a stream a session is
    emitted once the watermark passes its end.
    """
    s = (events.groupBy("car_id", F.session_window("ts", gap)).agg(*_summary()))
    return s.select("car_id", "start_time", "events", "max_speed", "erraticness",
                    style_of(F.col("erraticness")).alias("style"))


def driving_sessions_bucketed(events: DataFrame, gap_seconds: int = 15, bucket_seconds: int = HOUR) -> DataFrame:
    """Batch sessions with the same result as :func:`driving_sessions`, split by time bucket.

    A reading starts a session when the car's previous distinct timestamp is
    more than ``gap_seconds`` earlier (or there is none). The previous
    timestamp comes from a window inside each (car, hour) bucket, falling
    back to the last reading of the car's previous bucket; the session number
    is a bucketed running count of starts. No task ever orders a whole car.
    """
    us = F.unix_micros(F.col("ts"))
    e = events.withColumn("_us", us).withColumn("_b", time_bucket(F.col("ts"), bucket_seconds))
    within = Window.partitionBy("car_id", "_b").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    e = e.withColumn("_prev", F.max("_us").over(within))
    last = e.groupBy("car_id", "_b").agg(F.max("_us").alias("_bmax"))
    carry = last.select("car_id", "_b", F.lag("_bmax").over(Window.partitionBy("car_id").orderBy("_b"))
                        .alias("_prevb"))
    e = e.join(carry, ["car_id", "_b"]).withColumn("_prev", F.coalesce("_prev", "_prevb"))
    new = F.col("_prev").isNull() | (F.col("_us") - F.col("_prev") > F.lit(gap_seconds * 1_000_000))
    e = e.withColumn("_new", new.cast("bigint"))
    first_at_ts = F.row_number().over(Window.partitionBy("car_id", "_us").orderBy("id")) == 1
    e = e.withColumn("_once", (F.col("_new") == 1) & first_at_ts)
    base = e.drop("_b", "_prev", "_prevb")
    counted = running_sums_before(base, ["car_id"], "ts", [F.col("ts")], {"_sb": F.col("_once").cast("bigint")},
                                  bucket_seconds, strict_time=True)
    sid = F.col("_sb") + F.col("_new")
    s = counted.groupBy("car_id", sid.alias("_sid")).agg(*_summary())
    return s.select("car_id", "start_time", "events", "max_speed", "erraticness",
                    style_of(F.col("erraticness")).alias("style"))


def driving_segments(events: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """Per car, the stretches of driving between stops (``speed = 0``), each summarised.

    A segment holds the non-stop readings after one stop (or the car's first
    reading) and before the next, leaving out readings that share a stop's
    timestamp; only segments closed by a stop are returned. The segment of a
    reading is the number of stops strictly before it, so the whole job is a
    running count and an aggregation, neither of which gathers a busy car in one task.
    """
    e = events.withColumn("_stop", (F.coalesce(F.col("speed"), F.lit(0.0)) == 0).cast("bigint"))
    ranked = running_sums_before(e, ["car_id"], "ts", [F.col("ts")], {"_before": F.col("_stop")},
                                 bucket_seconds, strict_time=True)
    # A reading that shares its instant with a stop is left out.
    ranked = ranked.withColumn("_stop_here", F.max("_stop").over(Window.partitionBy("car_id", "ts")))
    seg = stored(ranked.where(F.col("_stop_here") == 0).groupBy("car_id", "_before").agg(*_summary()), "segments")
    # Only now look at how many stops the car makes in all: there are far fewer segments than readings.
    stops = stored(e.groupBy("car_id").agg(F.sum("_stop").alias("_total")).withColumn("_most", F.col("_total") + 1), "stops")
    closed = lookup(seg, stops, "car_id", "_most").where("_total > _before")
    return closed.select("car_id", "start_time", "events", "max_speed", "erraticness",
                         style_of(F.col("erraticness")).alias("style"))


def sort_events(events: DataFrame, bucket_seconds: int = HOUR) -> DataFrame:
    """``id, car_id, ts, speed, seq``: each car's readings numbered by ``(ts, id)`` from 1."""
    base = events.select("id", "car_id", "ts", "speed")
    return sequence_numbers(base, ["car_id"], "ts", [F.col("ts"), F.col("id")], "seq", bucket_seconds)


def speed_points(events: DataFrame, measurement: str = "speed") -> DataFrame:
    """``id, point``: each reading with a speed as a line-protocol time-series point tagged by car."""
    from tributary.sources.timeseries import point_text
    e = events.where(F.col("speed").isNotNull())
    return e.select("id", point_text(measurement, F.col("speed"), F.col("ts"), F.col("car_id")).alias("point"))


def fleet_daily_report(events: DataFrame, gap_seconds: int = 15) -> DataFrame:
    """Per car and UTC date: ``readings``, ``max_speed``, ``avg_consumption`` and the ``km`` driven.

    A reading's speed holds until the car's next reading; pauses longer than
    ``gap_seconds`` add no distance. A gap across midnight belongs to the earlier date.
    """
    timed = next_times(events.select("id", "car_id", "ts", "speed", "consumption"), "car_id", "ts",
                       [F.col("ts"), F.col("id")])
    seconds = (F.unix_micros("next_time") - F.unix_micros("ts")) / F.lit(1e6)
    km = F.when(seconds <= gap_seconds, F.col("speed").cast("double") * seconds / 3600).otherwise(0.0)
    return timed.groupBy("car_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.max("speed").alias("max_speed"),
        F.avg("consumption").alias("avg_consumption"), F.sum(km).alias("km"))
