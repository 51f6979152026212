"""Car telemetry jobs over the ``car_events`` table (batch forms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import telemetry as ops
from tributary.session import read_table, run_folder, stored, use_utc
from tributary.sources.car_events import CAR_EVENT_COLUMNS, write_car_events
from tributary.sources.timeseries import write_points


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ops.distinct_events(read_table(spark, data_dir, "car_events"))


def driving_sessions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions over the table, computed per time bucket (see ``driving_sessions_bucketed``)."""
    return ops.driving_sessions_bucketed(events(spark, data_dir))


def driving_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.driving_segments(events(spark, data_dir))


def sort_car_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sort_events(events(spark, data_dir))


def car_speed_points(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Speed points tagged by car, appended to the folder ``store`` (default: a new one) and returned."""
    points = stored(ops.speed_points(events(spark, data_dir)), "speed-points")
    write_points(points, store or run_folder(spark, "timeseries-speed"))
    return points


def fleet_daily_report(spark: SparkSession, data_dir: str, fail_on_bad: bool = False) -> DataFrame:
    """Daily figures of every car from raw lines; malformed lines are set aside with their text.

    Of the lines that share an event id the smallest one counts. ``fail_on_bad`` stops
    the job at a malformed line.
    """
    use_utc(spark)
    out = run_folder(spark, "telemetry-lines")
    write_car_events(read_table(spark, data_dir, "telemetry_lines"), out, keep_lines=True, fail_on_bad=fail_on_bad)
    good = spark.read.parquet(out).where("outcome = 'parsed'")
    once = good.groupBy("id").agg(F.min(F.struct("line", *(c for c in CAR_EVENT_COLUMNS if c != "id"))).alias("e"))
    return ops.fleet_daily_report(once.select("id", "e.*"))


_EVENTS_SQL = "SELECT DISTINCT * FROM car_events"

_SUMMARY = """
  min(ts) AS start_time, count(*) AS events, trunc(max(coalesce(speed, 0)))::INT AS max_speed,
  stddev_pop(coalesce(throttle, 0)::DOUBLE) AS erraticness
"""

_STYLE = "CASE WHEN erraticness < 2.5 THEN 'calm' WHEN erraticness < 5 THEN 'busy' ELSE 'crazy' END AS style"

DRIVING_SESSIONS_SQL = f"""
WITH e AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY car_id ORDER BY ts) > INTERVAL 15 SECOND
                          THEN 1 ELSE 0 END AS brk FROM ({_EVENTS_SQL})),
     s AS (SELECT *, sum(brk) OVER (PARTITION BY car_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM e)
SELECT car_id, start_time, events, max_speed, erraticness, {_STYLE}
FROM (SELECT car_id, sid, {_SUMMARY} FROM s GROUP BY car_id, sid)
"""

DRIVING_SEGMENTS_SQL = f"""
WITH e AS (SELECT *, (coalesce(speed, 0) = 0)::INT AS stop FROM ({_EVENTS_SQL})),
     r AS (SELECT *,
             coalesce(sum(stop) OVER (PARTITION BY car_id ORDER BY ts
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
             - sum(stop) OVER (PARTITION BY car_id, ts) AS before,
             max(stop) OVER (PARTITION BY car_id, ts) AS stop_here,
             sum(stop) OVER (PARTITION BY car_id) AS total
           FROM e)
SELECT car_id, start_time, events, max_speed, erraticness, {_STYLE}
FROM (SELECT car_id, before, {_SUMMARY} FROM r WHERE stop_here = 0 AND total > before GROUP BY car_id, before)
"""

SORT_CAR_EVENTS_SQL = f"""
SELECT id, car_id, ts, speed, row_number() OVER (PARTITION BY car_id ORDER BY ts, id) AS seq FROM ({_EVENTS_SQL})
"""

FLEET_DAILY_REPORT_SQL = r"""
WITH f AS (SELECT line, regexp_split_to_array(line, '[,;]\s*') AS f FROM telemetry_lines),
n AS (SELECT line, f[1] AS car_id, f[2] AS id, try_strptime(f[23], '%Y-%m-%dT%H:%M:%S%z') AS ts,
        CASE WHEN f[10] = '' THEN 0 ELSE TRY_CAST(f[10] AS FLOAT) END AS speed,
        CASE WHEN f[8] = '' THEN 0 ELSE TRY_CAST(f[8] AS FLOAT) END AS consumption
      FROM f WHERE len(f) = 23 AND len(list_filter([f[8], f[10], f[13], f[20], f[21], f[22]],
        lambda v: v <> '' AND NOT regexp_full_match(v, '[+-]?[0-9]*\.?[0-9]+'))) = 0),
e AS (SELECT * FROM n WHERE ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY line) = 1),
g AS (SELECT *, epoch_us(lead(ts) OVER (PARTITION BY car_id ORDER BY ts, id)) / 1e6 - epoch_us(ts) / 1e6 AS gap FROM e)
SELECT car_id, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS readings, max(speed) AS max_speed,
  avg(consumption::DOUBLE) AS avg_consumption,
  sum(CASE WHEN gap <= 15 THEN speed::DOUBLE * gap / 3600 ELSE 0 END) AS km
FROM g GROUP BY 1, 2
"""
