"""Taxi ride events: cleansing, grid cells, trips, geometry, routes, terminals, long rides.

Input rows follow the ``taxi_rides`` schema: ``ride_id, is_start, start_time,
end_time, start_lon, start_lat, end_lon, end_lat, passengers``; a START row has
no ``end_time``. The event time is ``start_time`` for a START and
``end_time`` for an END. Every function here works on batch DataFrames; those
without an ordering step also work unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.geo import (NYC, Grid, cell_center_lat, cell_center_lon, cell_id, cell_x,
                                     cell_y, direction_bucket, in_box, trip_direction, trip_distance)
from tributary.functions.numbers import shortest_float_text

RIDE_COLUMNS = ["ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat",
                "end_lon", "end_lat", "passengers"]

# Airport terminal number -> grid cell of the terminal.
TERMINAL_CELLS = [(1, 71436), (2, 71688), (3, 71191), (4, 70945), (5, 70190), (6, 70686)]


def event_time() -> F.Column:
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


def distinct_events(rides: DataFrame) -> DataFrame:
    """One row per ``(ride_id, is_start)``; repeated deliveries are exact copies.

    Since copies are identical, a full-row ``distinct`` is the same as keeping
    one row per key, and unlike a keyed de-duplication it lets later filters
    (the city box) move below it, down to the Parquet scan.
    """
    return rides.select(*RIDE_COLUMNS).distinct()


def with_event_time(rides: DataFrame) -> DataFrame:
    return rides.withColumn("event_time", event_time())


def in_city(grid: Grid = NYC) -> F.Column:
    """Both the start and the end point lie in the grid's box."""
    return in_box(F.col("start_lon"), F.col("start_lat"), grid) & in_box(F.col("end_lon"), F.col("end_lat"), grid)


def cleanse_rides(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Events whose start and end points both lie in the city box."""
    return rides.where(in_city(grid))


def own_point_cell(grid: Grid = NYC) -> F.Column:
    """Cell of the event's own point: the start point for START, the end point for END."""
    lon = F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))
    lat = F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))
    return cell_id(lon, lat, grid)


def assign_grid_cells(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """``ride_id, is_start, event_time, cell, cell_lon, cell_lat`` of the event's own point."""
    et = F.col("event_time") if "event_time" in rides.columns else event_time()
    return (rides.select("ride_id", "is_start", et.alias("event_time"),
                         own_point_cell(grid).alias("cell"))
            .withColumn("cell_lon", cell_center_lon(F.col("cell"), grid))
            .withColumn("cell_lat", cell_center_lat(F.col("cell"), grid)))


def completed_trips(rides: DataFrame) -> DataFrame:
    """One row per ride with both a START and an END, taken from the END event."""
    ends = rides.where(~F.col("is_start"))
    starts = rides.where(F.col("is_start")).select("ride_id")
    return ends.join(starts, "ride_id", "left_semi").select(
        "ride_id", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat", "passengers")


def trips_to_events(trips: DataFrame) -> DataFrame:
    """Each trip as a START event (no end time) and an END event, with ``event_time``."""
    ev = trips.select(F.inline(F.array(
        F.struct(F.col("ride_id"), F.lit(True).alias("is_start"), F.col("start_time"),
                 F.lit(None).cast("timestamp").alias("end_time"), "start_lon", "start_lat", "end_lon",
                 "end_lat", "passengers"),
        F.struct(F.col("ride_id"), F.lit(False).alias("is_start"), F.col("start_time"), F.col("end_time"),
                 "start_lon", "start_lat", "end_lon", "end_lat", "passengers"))))
    return with_event_time(ev)


def trip_geometry(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Distance, direction, bucket and minutes of every ride whose END event is in the city."""
    ends = cleanse_rides(rides.where(~F.col("is_start")), grid)
    args = (F.col("start_lon"), F.col("start_lat"), F.col("end_lon"), F.col("end_lat"))
    return ends.select(
        "ride_id", trip_distance(*args).alias("distance"), trip_direction(*args).alias("direction"),
        direction_bucket(trip_direction(*args)).alias("bucket"),
        ((F.unix_millis("end_time") - F.unix_millis("start_time")) / F.lit(60000.0)).alias("minutes"))


def _floor_div(n: F.Column, d: F.Column) -> F.Column:
    return ((n - F.pmod(n, d)) / d).cast("long")


def route_cell_traffic(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Rides whose straight route, centre of start cell to centre of end cell, crosses each cell.

    A cell counts when the segment meets its open square (touching only a corner
    does not count). Work is exact integer arithmetic in half-cell units: for
    each grid column the segment spans, the rows it crosses form one interval,
    so each ride explodes into exactly the cells it passes and a cell count is
    an ordinary aggregation.
    """
    ends = cleanse_rides(rides.where(~F.col("is_start")), grid).select(
        "ride_id",
        cell_x(F.col("start_lon"), grid).alias("sx"), cell_y(F.col("start_lat"), grid).alias("sy"),
        cell_x(F.col("end_lon"), grid).alias("ex"), cell_y(F.col("end_lat"), grid).alias("ey"))
    left = F.col("sx") <= F.col("ex")
    seg = ends.select(
        "ride_id",
        F.when(left, F.col("sx")).otherwise(F.col("ex")).alias("x0"),
        F.when(left, F.col("sy")).otherwise(F.col("ey")).alias("y0"),
        F.when(left, F.col("ex")).otherwise(F.col("sx")).alias("x1"),
        F.when(left, F.col("ey")).otherwise(F.col("sy")).alias("y1"))
    cols = seg.select("*", F.explode(F.sequence("x0", "x1")).alias("x"))
    dx, dy = F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")
    lo2 = F.greatest(F.col("x") * 2, F.col("x0") * 2 + 1)
    hi2 = F.least(F.col("x") * 2 + 2, F.col("x1") * 2 + 1)

    def num(xb2):  # 2*dx*y at doubled abscissa xb2
        return (F.col("y0") * 2 + 1) * dx + (xb2 - F.col("x0") * 2 - 1) * dy

    d = dx * 2
    n_lo, n_hi = F.least(num(lo2), num(hi2)), F.greatest(num(lo2), num(hi2))
    row_lo = F.when(dx == 0, F.least("y0", "y1")).otherwise(_floor_div(n_lo, d))
    row_hi = F.when(dx == 0, F.greatest("y0", "y1")).otherwise(-_floor_div(-n_hi, d) - 1)
    row_hi = F.when((dx != 0) & (dy == 0), F.col("y0")).otherwise(row_hi)
    row_lo = F.when((dx != 0) & (dy == 0), F.col("y0")).otherwise(row_lo)
    cells = cols.select("ride_id", "x", F.explode(F.sequence(row_lo, row_hi)).alias("y"))
    return (cells.select((F.col("x") + F.lit(grid.cells_per_row) * F.col("y")).cast("int").alias("cell"))
            .groupBy("cell").agg(F.count(F.lit(1)).alias("rides")))


def tag_terminals(rides: DataFrame, grid: Grid = NYC, terminals=TERMINAL_CELLS) -> DataFrame:
    """``ride_id, is_start, terminal, event_time`` of events whose own point is a terminal cell.

    The own point must lie in the city box. The six-row terminal table is a
    literal, so the match is a constant lookup inside the projection rather
    than a join.
    """
    lon = F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))
    lat = F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))
    cell = cell_id(lon, lat, grid)
    terminal = F.lit(None).cast("int")
    for t, c in reversed(terminals):
        terminal = F.when(cell == F.lit(c), F.lit(t)).otherwise(terminal)
    et = F.col("event_time") if "event_time" in rides.columns else event_time()
    out = rides.where(in_box(lon, lat, grid)).select(
        "ride_id", "is_start", terminal.alias("terminal"), et.alias("event_time"))
    return out.where(F.col("terminal").isNotNull())


def terminal_hourly_counts(terminal_events: DataFrame) -> DataFrame:
    """Events per terminal per UTC hour, with the hour of day in New York."""
    return (terminal_events.groupBy(F.window("event_time", "1 hour"), "terminal")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("window.start").alias("window_start"), "terminal", "cnt",
                    F.hour(F.from_utc_timestamp(F.col("window.start"), "America/New_York")).alias("hour")))


def busiest_terminal(hourly: DataFrame) -> DataFrame:
    """Per hour, the terminal with the most events; ties go to the smaller terminal number."""
    best = F.max(F.struct(F.col("cnt"), (-F.col("terminal")).alias("neg_terminal"), F.col("terminal"),
                          F.col("hour")))
    return (hourly.groupBy("window_start").agg(best.alias("b"))
            .select("window_start", F.col("b.terminal").alias("terminal"), F.col("b.cnt").alias("cnt"),
                    F.col("b.hour").alias("hour")))


def popular_places(cells: DataFrame, min_count: int = 20, size: str = "15 minutes",
                   slide: str = "5 minutes", with_start: bool = False) -> DataFrame:
    """Events per cell and kind in sliding windows, kept at ``min_count`` or above.

    Works on batch and streaming input alike; on a stream the count of a
    window is emitted once the watermark passes the window's end.
    """
    counts = (cells.groupBy(F.window("event_time", size, slide), "cell", "cell_lon", "cell_lat", "is_start")
              .agg(F.count(F.lit(1)).alias("cnt"))
              .where(F.col("cnt") >= min_count))
    bounds = [F.col("window.start").alias("window_start")] if with_start else []
    return counts.select(F.col("cell_lon").alias("lon"), F.col("cell_lat").alias("lat"), *bounds,
                         F.col("window.end").alias("window_end"), "is_start", "cnt")


def long_rides(rides: DataFrame, limit_seconds: int = 7200) -> DataFrame:
    """START events with no END of the same ride at or within ``limit`` after the start.

    A left-anti join on the ride id with the time range in the join condition.
    """
    starts = rides.where(F.col("is_start")).alias("s")
    ends = rides.where(~F.col("is_start")).select("ride_id", F.col("end_time").alias("e_end")).alias("e")
    cond = ((F.col("s.ride_id") == F.col("e.ride_id")) & (F.col("e_end") >= F.col("s.start_time")) &
            (F.col("e_end") <= F.col("s.start_time") + F.expr(f"INTERVAL {limit_seconds} SECONDS")))
    return starts.join(ends, cond, "left_anti").select(
        "ride_id", "start_time", "start_lon", "start_lat", "passengers")


def timeout_matches(rides: DataFrame, limit_seconds: int = 7200) -> DataFrame:
    """STARTs whose ride's next event (by event time) is not an END less than ``limit`` later.

    Rides have at most one event of each kind, so the "next event" of a START
    is the ride's END when that END does not come earlier; this is a left join
    of STARTs with ENDs on the ride id, with no per-ride sort.
    """
    starts = rides.where(F.col("is_start")).alias("s")
    ends = rides.where(~F.col("is_start")).select("ride_id", F.col("end_time").alias("e_end"))
    j = starts.join(ends, "ride_id", "left")
    after = F.col("e_end") >= F.col("start_time")
    matched = after & (F.col("e_end") < F.col("start_time") + F.expr(f"INTERVAL {limit_seconds} SECONDS"))
    return j.where(~F.coalesce(matched, F.lit(False))).select(
        "ride_id", "start_time", "start_lon", "start_lat", "passengers")


def encode_ride_messages(rides: DataFrame) -> DataFrame:
    """``ride_id, is_start, value``: each event as ``id,START|END,own time,other time,coords,passengers``.

    Times are ``yyyy-MM-dd HH:mm:ss`` (UTC session); a missing end time is
    ``1970-01-01 00:00:00``; coordinates are written as the shortest decimal
    that reads back as the same float; NULL values are empty fields.
    """
    fmt = "yyyy-MM-dd HH:mm:ss"
    start = F.date_format("start_time", fmt)
    end = F.coalesce(F.date_format("end_time", fmt), F.lit("1970-01-01 00:00:00"))
    own = F.when(F.col("is_start"), start).otherwise(end)
    other = F.when(F.col("is_start"), end).otherwise(start)
    fields = [F.col("ride_id").cast("string"), F.when(F.col("is_start"), "START").otherwise("END"), own, other,
              *[F.coalesce(shortest_float_text(F.col(c)), F.lit("")) for c in
                ("start_lon", "start_lat", "end_lon", "end_lat")],
              F.coalesce(F.col("passengers").cast("string"), F.lit(""))]
    return rides.select("ride_id", "is_start", F.concat_ws(",", *fields).alias("value"))


def passengers_by_hour(rides: DataFrame) -> DataFrame:
    """STARTs and passengers (NULL as 0) per UTC hour of the start time."""
    starts = rides.where(F.col("is_start"))
    return (starts.groupBy(F.date_trunc("hour", "start_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.sum(F.coalesce(F.col("passengers").cast("bigint"), F.lit(0))).cast("bigint").alias("passengers")))
