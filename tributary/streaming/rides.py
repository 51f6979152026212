"""Streaming ride jobs: popular places (three ways), terminal counts, long-ride alerts.

Each ``*_stream`` function turns a watermarked ride-event stream into a
result stream; the ``run_*`` functions replay a table through it into a file
sink and return the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.geo import NYC, Grid
from tributary.operators import rides as ops
from tributary.sources.rides import parse_ride_messages
from tributary.sources.topic import read_topic
from tributary.streaming.runner import END_OF_INPUT, BoundedReplay
from tributary.streaming.sources import ride_events, watermarked


def popular_places_stream(events: DataFrame, min_count: int = 20, with_start: bool = False) -> DataFrame:
    """Cleansed events per cell and kind in 15-minute windows every 5 minutes, at ``min_count`` or above."""
    cells = ops.assign_grid_cells(ops.cleanse_rides(events))
    return ops.popular_places(cells, min_count, with_start=with_start)


def register_geo_functions(spark: SparkSession, grid: Grid = NYC) -> None:
    """SQL functions ``is_in_nyc(lon, lat)``, ``to_cell_id(lon, lat)``, ``cell_lon(cell)``, ``cell_lat(cell)``.

    They are SQL-bodied functions, so queries that call them are planned like
    any other expression (no Python at run time).
    """
    stmts = [
        f"""CREATE OR REPLACE TEMPORARY FUNCTION is_in_nyc(lon FLOAT, lat FLOAT) RETURNS BOOLEAN
            RETURN coalesce(CAST(lon AS DOUBLE) BETWEEN CAST({grid.lon_west} AS DOUBLE) AND CAST({grid.lon_east} AS DOUBLE)
                   AND CAST(lat AS DOUBLE) BETWEEN CAST({grid.lat_south} AS DOUBLE) AND CAST({grid.lat_north} AS DOUBLE)
                   AND NOT isnan(lon) AND NOT isnan(lat), false)""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION to_cell_id(lon FLOAT, lat FLOAT) RETURNS INT
            RETURN CAST(floor((CAST({-grid.lon_west} AS DOUBLE) - abs(CAST(lon AS DOUBLE))) / CAST({grid.cell_lon} AS DOUBLE))
                 + {grid.cells_per_row} * floor((CAST({grid.lat_north} AS DOUBLE) - CAST(lat AS DOUBLE))
                                             / CAST({grid.cell_lat} AS DOUBLE)) AS INT)""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION cell_lon(cell INT) RETURNS FLOAT
            RETURN CAST(-(CAST({-grid.lon_west} AS DOUBLE) - CAST({grid.cell_lon} AS DOUBLE) * CAST(pmod(cell, {grid.cells_per_row}) AS DOUBLE)
                          - CAST({grid.cell_lon / 2} AS DOUBLE)) AS FLOAT)""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION cell_lat(cell INT) RETURNS FLOAT
            RETURN CAST(CAST({grid.lat_north} AS DOUBLE) - CAST({grid.cell_lat} AS DOUBLE) * CAST(floor(cell / {grid.cells_per_row}) AS DOUBLE)
                        - CAST({grid.cell_lat / 2} AS DOUBLE) AS FLOAT)""",
    ]
    for s in stmts:
        spark.sql(s)


POPULAR_PLACES_QUERY = """
SELECT cell_lon(place) AS lon, cell_lat(place) AS lat, window.start AS window_start, window.end AS window_end,
       is_start, count(*) AS cnt
FROM {view}
GROUP BY window(event_time, '15 minutes', '5 minutes'), place, is_start
HAVING cnt > {threshold}
"""


def popular_places_sql_stream(spark: SparkSession, events: DataFrame, view: str = "city_events",
                              threshold: int = 20) -> DataFrame:
    """The popular-places count as SQL over a streaming view.

    The view has one row per event inside the city: its time, its kind and the grid
    cell (``place``) where it happened.
    """
    register_geo_functions(spark)
    happened = ops.assign_grid_cells(ops.cleanse_rides(events))
    happened.select("event_time", "is_start", F.col("cell").alias("place")).createOrReplaceTempView(view)
    return spark.sql(POPULAR_PLACES_QUERY.format(view=view, threshold=threshold))


def topic_ride_events(spark: SparkSession, topic_path: str, replay: BoundedReplay | None,
                      delay: str = "60 seconds") -> DataFrame:
    """Ride events decoded from a topic folder read as a stream from the earliest offset.

    For a bounded replay the end of input is an ordinary message, a START
    stamped with the end-of-input time, published to a second topic after the
    data has drained.
    """
    msgs = read_topic(spark, topic_path, stream=True)
    if replay is not None:
        msgs = replay.mark_with_row(msgs, "end-of-topic",
                                    ("", f"0,START,{END_OF_INPUT:%Y-%m-%d %H:%M:%S},1970-01-01 00:00:00,,,,,"))
    decoded = parse_ride_messages(msgs).withColumn("event_time", ops.event_time())
    ev = watermarked(decoded, "event_time", delay, ["ride_id", "is_start"])
    return ev.where("parsed").drop("parsed", "value")


def terminal_hourly_counts_stream(events: DataFrame) -> DataFrame:
    return ops.terminal_hourly_counts(ops.tag_terminals(events))


def busiest_terminal_stream(events: DataFrame) -> DataFrame:
    """Per hour the busiest terminal, as a second windowed aggregation chained on the hourly counts."""
    hourly = (ops.tag_terminals(events).groupBy(F.window("event_time", "1 hour").alias("w"), "terminal")
              .agg(F.count(F.lit(1)).alias("cnt")))
    best = F.max(F.struct(F.col("cnt"), (-F.col("terminal")).alias("neg"), F.col("terminal")))
    top = hourly.groupBy(F.window("w", "1 hour").alias("h")).agg(best.alias("b"))
    return top.select(F.col("h.start").alias("window_start"), F.col("b.terminal").alias("terminal"),
                      F.col("b.cnt").alias("cnt"),
                      F.hour(F.from_utc_timestamp(F.col("h.start"), "America/New_York")).alias("hour"))


def long_ride_alerts_stream(events: DataFrame, limit: str = "2 hours", inclusive: bool = True) -> DataFrame:
    """START events with no END of the same ride within ``limit`` of event time.

    A stream-stream left outer join with the time range in its condition: the
    START waits in join state until the watermark passes its deadline and is
    emitted once if no END matched; state expires with the watermark. With
    ``inclusive=False`` an END exactly at the deadline is too late, which is
    the sequence-timeout rule: a ride has one END, so "the next event is an
    END in under ``limit``" is "some END lies in [start, start + limit)".
    """
    starts = events.where(F.col("is_start")).select(
        "ride_id", F.col("event_time").alias("s_time"), "start_lon", "start_lat", "passengers").alias("s")
    ends = events.where(~F.col("is_start")).select(
        F.col("ride_id").alias("e_ride"), F.col("event_time").alias("e_time")).alias("e")
    cond = ((F.col("ride_id") == F.col("e_ride")) & (F.col("e_time") >= F.col("s_time"))
            & ((F.col("e_time") <= F.col("s_time") + F.expr(f"INTERVAL {limit}")) if inclusive
               else (F.col("e_time") < F.col("s_time") + F.expr(f"INTERVAL {limit}"))))
    joined = starts.join(ends, cond, "leftOuter")
    return joined.where(F.col("e_ride").isNull()).select(
        "ride_id", F.col("s_time").alias("start_time"), "start_lon", "start_lat", "passengers")


def place_documents(places: DataFrame, grid: Grid = NYC) -> DataFrame:
    """One search-index document per popular place, window and kind, with a replay-safe id.

    ``doc_id`` is ``<cell>-<window end in epoch ms>-<start|end>``; the document
    has string fields ``time``, ``location`` (``lat,lon``), ``isStart`` and ``cnt``.
    """
    from tributary.functions.geo import cell_id
    from tributary.functions.numbers import shortest_float_text
    ms = F.unix_millis("window_end").cast("string")
    doc = F.to_json(F.struct(
        ms.alias("time"),
        F.concat(shortest_float_text(F.col("lat")), F.lit(","), shortest_float_text(F.col("lon"))).alias("location"),
        F.when(F.col("is_start"), "true").otherwise("false").alias("isStart"),
        F.col("cnt").cast("string").alias("cnt")))
    doc_id = F.concat_ws("-", cell_id(F.col("lon"), F.col("lat"), grid).cast("string"), ms,
                         F.when(F.col("is_start"), "start").otherwise("end"))
    return places.select("lon", "lat", "window_end", "is_start", doc_id.alias("doc_id"), doc.alias("document"))


# --- replay runners -------------------------------------------------------------

def _run(spark: SparkSession, replay: BoundedReplay, result: DataFrame) -> DataFrame:
    return spark.read.parquet(replay.run(result))


def _ordered_events(spark: SparkSession, data_dir: str, replay: BoundedReplay) -> DataFrame:
    return ride_events(spark, replay.in_time_order(data_dir, "taxi_rides", ops.event_time()), replay)


def run_popular_places(spark: SparkSession, data_dir: str, run_dir: str, min_count: int = 20) -> DataFrame:
    r = BoundedReplay(spark, run_dir)
    return _run(spark, r, popular_places_stream(_ordered_events(spark, data_dir, r), min_count))


def run_popular_places_sql(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    r = BoundedReplay(spark, run_dir)
    return _run(spark, r, popular_places_sql_stream(spark, _ordered_events(spark, data_dir, r)))


def run_popular_places_from_topic(spark: SparkSession, topic_path: str, run_dir: str) -> DataFrame:
    r = BoundedReplay(spark, run_dir)
    return _run(spark, r, popular_places_stream(topic_ride_events(spark, topic_path, r)))


def run_terminal_hourly_counts(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    r = BoundedReplay(spark, run_dir)
    return _run(spark, r, terminal_hourly_counts_stream(_ordered_events(spark, data_dir, r)))


def run_busiest_terminal(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    r = BoundedReplay(spark, run_dir)
    return _run(spark, r, busiest_terminal_stream(_ordered_events(spark, data_dir, r)))


def run_long_ride_alerts(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    r = BoundedReplay(spark, run_dir)
    return _run(spark, r, long_ride_alerts_stream(_ordered_events(spark, data_dir, r)))


def run_ride_timeouts(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    r = BoundedReplay(spark, run_dir)
    return _run(spark, r, long_ride_alerts_stream(_ordered_events(spark, data_dir, r), inclusive=False))
