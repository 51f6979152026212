"""Travel-time jobs over the ``taxi_rides`` table (batch forms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import travel as ops
from tributary.plans.rides import events


def travel_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.travel_time_backtest(events(spark, data_dir))


def travel_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.travel_time_model(events(spark, data_dir))


def travel_time_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.travel_time_accuracy(events(spark, data_dir))


_INPUTS_SQL = """
SELECT ride_id, is_start, CASE WHEN is_start THEN start_time ELSE end_time END AS event_time,
  (floor((74.05::DOUBLE - abs(end_lon::DOUBLE)) / 0.0014::DOUBLE)
   + 250 * floor((41.0::DOUBLE - end_lat::DOUBLE) / 0.00125::DOUBLE))::INT AS cell,
  110.25 * sqrt(((start_lat - end_lat)::DOUBLE) ** 2
                + ((start_lon - end_lon)::DOUBLE * cos(end_lat::DOUBLE)) ** 2) AS distance,
  trunc((trunc(degrees(atan2((start_lat - end_lat)::DOUBLE,
                             (start_lon - end_lon)::DOUBLE * cos(end_lat::DOUBLE)))) + 179) / 45)::INT AS bucket,
  CASE WHEN NOT is_start THEN (epoch_ms(end_time) - epoch_ms(start_time)) / 60000.0 END AS minutes
FROM (SELECT DISTINCT * FROM taxi_rides)
WHERE start_lon::DOUBLE BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE
  AND start_lat::DOUBLE BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE
  AND end_lon::DOUBLE BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE
  AND end_lat::DOUBLE BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE
"""

TRAVEL_TIME_BACKTEST_SQL = f"""
WITH s AS (
  SELECT *,
    coalesce(sum(CASE WHEN NOT is_start THEN 1 ELSE 0 END) OVER w, 0) AS n,
    coalesce(sum(CASE WHEN NOT is_start THEN distance * distance ELSE 0 END) OVER w, 0) AS sxx,
    coalesce(sum(CASE WHEN NOT is_start THEN distance * minutes ELSE 0 END) OVER w, 0) AS sxy
  FROM ({_INPUTS_SQL}) WHERE event_time IS NOT NULL
  WINDOW w AS (PARTITION BY cell, bucket ORDER BY event_time, is_start DESC, ride_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT ride_id, CASE WHEN n < 2 OR sxx = 0 THEN -1 ELSE trunc(distance * sxy / sxx)::INT END AS minutes
FROM s WHERE is_start
"""

TRAVEL_TIME_MODEL_SQL = f"""
SELECT cell, bucket, count(*) AS n,
  CASE WHEN count(*) < 2 OR sum(distance * distance) = 0 THEN NULL
       ELSE sum(distance * minutes) / sum(distance * distance) END AS slope
FROM ({_INPUTS_SQL}) WHERE NOT is_start GROUP BY cell, bucket
"""

TRAVEL_TIME_ACCURACY_SQL = f"""
WITH p AS ({TRAVEL_TIME_BACKTEST_SQL}),
e AS (SELECT s.start_time::DATE AS day, CASE WHEN p.minutes <> -1 THEN p.minutes - i.minutes END AS error
      FROM p JOIN (SELECT DISTINCT ride_id, start_time FROM taxi_rides WHERE is_start) s ON s.ride_id = p.ride_id
      LEFT JOIN (SELECT * FROM ({_INPUTS_SQL}) WHERE NOT is_start) i ON i.ride_id = p.ride_id)
SELECT day, count(*) AS starts, count(error) AS scored, avg(abs(error)) AS mean_abs_error, avg(error) AS bias
FROM e GROUP BY day
"""
