"""Taxi ride jobs over the ``taxi_rides`` table (batch forms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import fleet_demand
from tributary.operators import relational as rel
from tributary.operators import rides as ops
from tributary.session import read_table, run_folder, use_utc
from tributary.sources.rides import write_taxi_rides


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride event once."""
    use_utc(spark)
    return ops.distinct_events(read_table(spark, data_dir, "taxi_rides"))


def ride_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """City events, stored as a table and returned from it."""
    out = run_folder(spark, "cleansed_rides")
    ops.cleanse_rides(events(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def ride_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.assign_grid_cells(ops.cleanse_rides(events(spark, data_dir)))


def completed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.completed_trips(events(spark, data_dir))


def trip_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.trip_geometry(events(spark, data_dir))


def route_cell_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.route_cell_traffic(events(spark, data_dir))


def passenger_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    starts = events(spark, data_dir).where("is_start")
    return rel.expand_rows(starts, "passengers", ["ride_id"], "seat")


def passenger_seat_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    starts = events(spark, data_dir).where("is_start")
    return rel.expand_nested(starts, "passengers", ["ride_id", "passengers"], "seats")


def passengers_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.passengers_by_hour(events(spark, data_dir))


def rides_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """City events encoded as messages, published to a topic folder and returned."""
    from tributary.sources.topic import publish
    msgs = ops.encode_ride_messages(ops.cleanse_rides(events(spark, data_dir)))
    publish(msgs.select(F.col("ride_id").cast("string").alias("key"), "value"),
            run_folder(spark, "topic-rides"))
    return msgs


def ingest_taxi_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of :func:`rides_to_topic` parsed back into ride events; failures are quarantined."""
    from tributary.sources.topic import publish, read_topic
    topic = run_folder(spark, "topic-rides")
    msgs = ops.encode_ride_messages(ops.cleanse_rides(events(spark, data_dir)))
    publish(msgs.select(F.col("ride_id").cast("string").alias("key"), "value"), topic)
    out = run_folder(spark, "ingested_rides")
    write_taxi_rides(read_topic(spark, topic), out)
    return spark.read.parquet(out).where("outcome = 'parsed'").select(*ops.RIDE_COLUMNS)


def trips_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished trips as START and END events, written in event-time order (START first on ties)."""
    ev = ops.trips_to_events(ops.completed_trips(events(spark, data_dir)))
    out = run_folder(spark, "trip_events")
    (ev.orderBy("event_time", F.desc("is_start"), "ride_id").drop("event_time").write.parquet(out))
    return spark.read.parquet(out)


def terminal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.tag_terminals(events(spark, data_dir))


def terminal_hourly_counts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.terminal_hourly_counts(ops.tag_terminals(events(spark, data_dir)))


def busiest_terminal_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.busiest_terminal(terminal_hourly_counts_batch(spark, data_dir))


def popular_places_batch(spark: SparkSession, data_dir: str, min_count: int = 20) -> DataFrame:
    cells = ops.assign_grid_cells(ops.cleanse_rides(events(spark, data_dir)))
    return ops.popular_places(cells, min_count)


def long_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.long_rides(events(spark, data_dir))


def ride_timeout_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.timeout_matches(events(spark, data_dir))


def rides_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most rides under way at once in every hour, since when, and the average."""
    return fleet_demand.rides_under_way(completed_trips(spark, data_dir))


def shared_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of rides that could have shared one taxi."""
    return fleet_demand.shared_rides(events(spark, data_dir))


# --- the same results in plain SQL ------------------------------------------------

EVENTS_SQL = "SELECT DISTINCT * FROM taxi_rides"

_CITY = """
  start_lon::DOUBLE BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND start_lat::DOUBLE BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE
  AND end_lon::DOUBLE BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND end_lat::DOUBLE BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE
"""

RIDE_CLEANSING_SQL = f"SELECT * FROM ({EVENTS_SQL}) WHERE {_CITY}"

_OWN = """
  CASE WHEN is_start THEN start_lon ELSE end_lon END AS olon,
  CASE WHEN is_start THEN start_lat ELSE end_lat END AS olat,
  CASE WHEN is_start THEN start_time ELSE end_time END AS event_time
"""

_CELL = """(floor((74.05::DOUBLE - abs(olon::DOUBLE)) / 0.0014::DOUBLE)
            + 250 * floor((41.0::DOUBLE - olat::DOUBLE) / 0.00125::DOUBLE))::INT"""

RIDE_GRID_CELLS_SQL = f"""
SELECT ride_id, is_start, event_time, cell,
  (-(74.05::DOUBLE - 0.0014::DOUBLE * (cell % 250) - 0.0007::DOUBLE))::FLOAT AS cell_lon,
  (41.0::DOUBLE - 0.00125::DOUBLE * floor(cell / 250) - 0.000625::DOUBLE)::FLOAT AS cell_lat
FROM (SELECT ride_id, is_start, event_time, {_CELL} AS cell
      FROM (SELECT *, {_OWN} FROM ({RIDE_CLEANSING_SQL})))
"""

COMPLETED_TRIPS_SQL = f"""
WITH e AS ({EVENTS_SQL})
SELECT ride_id, start_time, end_time, start_lon, start_lat, end_lon, end_lat, passengers
FROM e WHERE NOT is_start AND ride_id IN (SELECT ride_id FROM e WHERE is_start)
"""

TRIP_GEOMETRY_SQL = f"""
SELECT ride_id, distance, direction, (trunc(direction / 45))::INT AS bucket, minutes FROM (
  SELECT ride_id,
    110.25 * sqrt(((start_lat - end_lat)::DOUBLE) ** 2
                  + ((start_lon - end_lon)::DOUBLE * cos(end_lat::DOUBLE)) ** 2) AS distance,
    (trunc(degrees(atan2((start_lat - end_lat)::DOUBLE,
                         (start_lon - end_lon)::DOUBLE * cos(end_lat::DOUBLE)))) + 179)::INT AS direction,
    (epoch_ms(end_time) - epoch_ms(start_time)) / 60000.0 AS minutes
  FROM ({RIDE_CLEANSING_SQL}) WHERE NOT is_start)
"""

PASSENGER_SEATS_SQL = f"""
SELECT ride_id, unnest(range(0, passengers::INT)) AS seat FROM ({EVENTS_SQL})
WHERE is_start AND passengers >= 1
"""

PASSENGER_SEAT_LISTS_SQL = f"""
SELECT ride_id, passengers,
  CASE WHEN passengers >= 1 THEN range(0, passengers::INT)::INT[] ELSE []::INT[] END AS seats
FROM ({EVENTS_SQL}) WHERE is_start
"""

PASSENGERS_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', start_time) AS hour, count(*) AS rides, sum(coalesce(passengers, 0))::BIGINT AS passengers
FROM ({EVENTS_SQL}) WHERE is_start GROUP BY 1
"""

TRIPS_TO_EVENTS_SQL = f"""
WITH t AS ({COMPLETED_TRIPS_SQL})
SELECT ride_id, true AS is_start, start_time, NULL::TIMESTAMPTZ AS end_time, start_lon, start_lat, end_lon,
       end_lat, passengers FROM t
UNION ALL
SELECT ride_id, false, start_time, end_time, start_lon, start_lat, end_lon, end_lat, passengers FROM t
"""

TERMINAL_EVENTS_SQL = f"""
SELECT ride_id, is_start, terminal, event_time FROM (
  SELECT *, CASE {_CELL} WHEN 71436 THEN 1 WHEN 71688 THEN 2 WHEN 71191 THEN 3 WHEN 70945 THEN 4
                  WHEN 70190 THEN 5 WHEN 70686 THEN 6 END AS terminal
  FROM (SELECT *, {_OWN} FROM ({EVENTS_SQL}))
  WHERE olon::DOUBLE BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE AND olat::DOUBLE BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE)
WHERE terminal IS NOT NULL
"""

TERMINAL_HOURLY_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start, terminal, count(*) AS cnt,
       hour(timezone('America/New_York', date_trunc('hour', event_time)))::INT AS hour
FROM ({TERMINAL_EVENTS_SQL}) WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

BUSIEST_TERMINAL_SQL = f"""
SELECT window_start, terminal, cnt, hour FROM ({TERMINAL_HOURLY_COUNTS_SQL})
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, terminal) = 1
"""

_WINDOWED_SQL = f"""
SELECT cell_lon AS lon, cell_lat AS lat, ws AS window_start, ws + INTERVAL 15 MINUTE AS window_end, is_start,
       count(*) AS cnt
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - i * INTERVAL 5 MINUTE AS ws
      FROM ({RIDE_GRID_CELLS_SQL}), (SELECT unnest([0, 1, 2]) AS i))
GROUP BY cell, cell_lon, cell_lat, ws, is_start
"""

POPULAR_PLACES_SQL = f"SELECT lon, lat, window_end, is_start, cnt FROM ({_WINDOWED_SQL}) WHERE cnt >= 20"

POPULAR_PLACES_SQL_SQL = f"""
SELECT lon, lat, window_start, window_end, is_start, cnt FROM ({_WINDOWED_SQL}) WHERE cnt > 20
"""

LONG_RIDES_SQL = f"""
WITH e AS ({EVENTS_SQL})
SELECT s.ride_id, s.start_time, s.start_lon, s.start_lat, s.passengers FROM e s
WHERE s.is_start AND NOT EXISTS (
  SELECT 1 FROM e x WHERE NOT x.is_start AND x.ride_id = s.ride_id
    AND x.end_time >= s.start_time AND x.end_time <= s.start_time + INTERVAL 2 HOUR)
"""

RIDE_TIMEOUT_MATCHES_SQL = f"""
WITH e AS ({EVENTS_SQL})
SELECT s.ride_id, s.start_time, s.start_lon, s.start_lat, s.passengers FROM e s
WHERE s.is_start AND NOT EXISTS (
  SELECT 1 FROM e x WHERE NOT x.is_start AND x.ride_id = s.ride_id
    AND x.end_time >= s.start_time AND x.end_time < s.start_time + INTERVAL 2 HOUR)
"""

RIDES_UNDER_WAY_SQL = f"""
WITH r AS (SELECT start_time AS s, end_time AS e FROM ({EVENTS_SQL}) WHERE NOT is_start AND end_time > start_time
             AND ride_id IN (SELECT ride_id FROM taxi_rides WHERE is_start)),
     h AS (SELECT s, e, unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM r),
     a AS (SELECT hour, sum(epoch(least(e, hour + INTERVAL 1 HOUR)) - epoch(greatest(s, hour))) / 3600 AS average FROM h GROUP BY hour),
     m AS (SELECT DISTINCT hour, greatest(s, hour) AS t FROM h),
     n AS (SELECT m.hour, m.t, count(*) AS n FROM m JOIN h ON h.hour = m.hour AND h.s <= m.t AND h.e > m.t GROUP BY ALL)
SELECT hour, max(n) AS peak, arg_min(t, (-n, t)) AS peak_time, any_value(average) AS average FROM n JOIN a USING (hour) GROUP BY hour
"""

SHARED_RIDES_SQL = f"""
WITH r AS (SELECT ride_id, start_time AS t, passengers::INT AS p,
                  floor((74.05::DOUBLE - abs(start_lon::DOUBLE)) / 0.0014::DOUBLE) AS sx, floor((41.0::DOUBLE - start_lat::DOUBLE) / 0.00125::DOUBLE) AS sy,
                  floor((74.05::DOUBLE - abs(end_lon::DOUBLE)) / 0.0014::DOUBLE) AS ex, floor((41.0::DOUBLE - end_lat::DOUBLE) / 0.00125::DOUBLE) AS ey
           FROM ({RIDE_CLEANSING_SQL}) WHERE NOT is_start)
SELECT a.ride_id, b.ride_id AS other_id, a.p + b.p AS passengers
FROM r a JOIN r b ON a.ride_id < b.ride_id AND b.t BETWEEN a.t - INTERVAL 5 MINUTE AND a.t + INTERVAL 5 MINUTE
WHERE abs(a.sx - b.sx) <= 1 AND abs(a.sy - b.sy) <= 1 AND abs(a.ex - b.ex) <= 1 AND abs(a.ey - b.ey) <= 1
"""
