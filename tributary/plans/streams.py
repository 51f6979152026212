"""Streaming jobs replayed over tables: each runs to completion and returns its stored result.

A run gets a fresh folder below the session's shared folder holding its
file-sink output and its checkpoint (source offsets and operator state);
starting the same run folder again resumes instead of recomputing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import rides as ride_ops
from tributary.plans.rides import events as ride_events
from tributary.session import run_folder, stored, use_utc
from tributary.sources.search_index import write_index
from tributary.sources.topic import publish
from tributary.streaming import candles, rides, telemetry, trades, travel, weblogs, words


def _run_dir(spark: SparkSession, name: str) -> str:
    use_utc(spark)
    return run_folder(spark, name)


def popular_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.run_popular_places(spark, data_dir, _run_dir(spark, "popular_places"))


def popular_places_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.run_popular_places_sql(spark, data_dir, _run_dir(spark, "popular_places_sql"))


def popular_places_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the city ride messages to a topic, then count popular places from the topic stream."""
    run = _run_dir(spark, "popular_places_topic")
    msgs = ride_ops.encode_ride_messages(ride_ops.cleanse_rides(ride_events(spark, data_dir)))
    publish(msgs.select(F.col("ride_id").cast("string").alias("key"), "value"), f"{run}/topic")
    return rides.run_popular_places_from_topic(spark, f"{run}/topic", run)


def popular_place_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index one document per popular place and window into the ``nyc-places`` index folder."""
    run = _run_dir(spark, "popular_place_documents")
    docs = stored(rides.place_documents(rides.run_popular_places(spark, data_dir, f"{run}/places")), "place-documents")
    write_index(docs, f"{run}/nyc-places", "nyc-places")
    return docs


def terminal_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.run_terminal_hourly_counts(spark, data_dir, _run_dir(spark, "terminal_hourly"))


def busiest_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.run_busiest_terminal(spark, data_dir, _run_dir(spark, "busiest_terminal"))


def long_ride_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.run_long_ride_alerts(spark, data_dir, _run_dir(spark, "long_ride_alerts"))


def ride_timeout_matches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence-timeout rule over the ride stream (same result as the batch form)."""
    return rides.run_ride_timeouts(spark, data_dir, _run_dir(spark, "ride_timeouts"))


def travel_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.run_travel_time_prediction(spark, data_dir, _run_dir(spark, "travel_time"))


def driving_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.run_driving_sessions(spark, data_dir, _run_dir(spark, "driving_sessions"))


def driving_segments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.run_driving_segments(spark, data_dir, _run_dir(spark, "driving_segments"))


def sort_car_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.run_sort_events(spark, data_dir, _run_dir(spark, "sort_car_events"))


def asof_enrich_trades_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final enrichments of the two-stream as-of join (the provisional ones stay in the stored output)."""
    out = trades.run_enrich_trades(spark, data_dir, _run_dir(spark, "asof_trades"))
    return out.where("is_final").drop("is_final")


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.run_running_word_count(spark, data_dir, _run_dir(spark, "running_word_count"))


def broken_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages by the failed requests that nothing made good in time, judged over the stream of requests."""
    return weblogs.run_broken_pages(spark, data_dir, _run_dir(spark, "broken_pages"))


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candles per ticker after the last correction."""
    return candles.run_price_candles(spark, data_dir, _run_dir(spark, "price_candles")).candles()
