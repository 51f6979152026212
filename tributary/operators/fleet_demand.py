"""How many taxis a city needs: rides under way at once, and rides that could share a taxi."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.geo import NYC, Grid, cell_x, cell_y
from tributary.operators.rides import cleanse_rides
from tributary.operators.skew import join_all_pairs
from tributary.operators.temporal import HOUR, running_sums_before
from tributary.session import stored

HOUR_MICROS = HOUR * 1_000_000


def rides_under_way(trips: DataFrame) -> DataFrame:
    """Per hour the most ``trips`` under way at once (``peak``), since when (``peak_time``), and the ``average``.

    A trip is under way from ``start_time`` to just before ``end_time``; trips that do not end
    after they start are left out. Every hour with a trip under way has a row. Starts and ends
    are summed per moment, then counted up inside each hour minute by minute, so one busy
    hour is split over tasks; only one row per hour takes part in the total over all hours.
    """
    ends_later = trips.where("end_time > start_time")
    changes = ends_later.select(F.inline(F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).cast("bigint").alias("change")),
        F.struct(F.col("end_time").alias("at"), F.lit(-1).cast("bigint").alias("change")),
        F.struct(F.date_trunc("hour", "start_time").alias("at"), F.lit(0).cast("bigint").alias("change")),
        F.struct(F.date_trunc("hour", "end_time").alias("at"), F.lit(0).cast("bigint").alias("change")))))
    moments = changes.groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", F.date_trunc("hour", "at"))
    level = F.col("before") + F.col("change")
    rest_of_hour = F.unix_micros("hour") + HOUR_MICROS - F.unix_micros("at")
    hours = (running_sums_before(moments, ["hour"], "at", [F.col("at")], {"before": F.col("change")}, bucket_seconds=60)
             .groupBy("hour").agg(F.max(F.struct(level.alias("level"), (-F.unix_micros("at")).alias("sooner"))).alias("top"),
                                  F.sum("change").alias("change"), F.sum(F.col("change") * rest_of_hour).alias("ridden")))
    in_order = Window.orderBy("hour")
    carried = hours.select("*", F.coalesce(F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
                                           F.lit(0)).alias("carried"), F.lead("hour").over(in_order).alias("next"))
    busy = carried.select("hour", (F.col("carried") + F.col("top.level")).alias("peak"),
                          F.timestamp_micros(-F.col("top.sooner")).alias("peak_time"),
                          (F.col("carried") + F.col("ridden") / HOUR_MICROS).alias("average")).where("peak > 0")
    # Hours in which nothing starts or ends while trips go on.
    staying = F.col("carried") + F.col("change")
    one_hour = F.expr("INTERVAL 1 HOUR")
    quiet = (carried.where((staying > 0) & (F.col("next") > F.col("hour") + one_hour))
             .select(F.explode(F.sequence(F.col("hour") + one_hour, F.col("next") - one_hour, one_hour)).alias("hour"),
                     staying.alias("peak"))
             .select("hour", "peak", F.col("hour").alias("peak_time"), F.col("peak").cast("double").alias("average")))
    return busy.unionByName(quiet)


def _near_blocks(cell: Column, width: int) -> Column:
    """The one or two blocks of ``width`` cells that hold the cell and its two neighbours."""
    return F.array_distinct(F.array(F.floor((cell - 1) / width), F.floor((cell + 1) / width)))


def shared_rides(rides: DataFrame, minutes: float = 5, grid: Grid = NYC, block: int = 4,
                 pairs_per_task: int = 5_000_000) -> DataFrame:
    """Pairs of rides with near starts, near ends and start times at most ``minutes`` apart.

    Points are near when their grid cells are equal or touch. Rides are those whose END event
    lies in the city. Returns ``ride_id`` (the smaller), ``other_id`` and the ``passengers`` of
    both together (null if either is unknown).

    Every ride is filed once under its block of start cells, block of end cells and span of
    time, and looks for greater ids under the few keys that its surroundings touch. So each
    pair meets exactly once, and a busy key is dealt to several tasks.
    """
    limit = int(minutes * 60_000_000)
    span = max(4 * limit, 1)
    ends = stored(cleanse_rides(rides.where(~F.col("is_start")), grid).select(
        "ride_id", F.unix_micros("start_time").alias("at"), F.col("passengers").cast("int").alias("passengers"),
        cell_x(F.col("start_lon"), grid).alias("sx"), cell_y(F.col("start_lat"), grid).alias("sy"),
        cell_x(F.col("end_lon"), grid).alias("ex"), cell_y(F.col("end_lat"), grid).alias("ey")), "city-rides")
    cells = ["sx", "sy", "ex", "ey"]
    keys = [*[f"{c}_block" for c in cells], "span"]
    filed = ends.select(*[F.col(c).alias(f"other_{c}") for c in ends.columns],
                        *[F.floor(F.col(c) / block).alias(f"{c}_block") for c in cells], F.floor(F.col("at") / span).alias("span"))
    asking = ends
    for c in cells:
        asking = asking.withColumn(f"{c}_block", F.explode(_near_blocks(F.col(c), block)))
    asking = asking.withColumn("span", F.explode(F.array_distinct(F.array(
        F.floor((F.col("at") - limit) / span), F.floor((F.col("at") + limit) / span)))))
    near = F.abs(F.col("at") - F.col("other_at")) <= limit
    for c in cells:
        near &= F.abs(F.col(c) - F.col(f"other_{c}")) <= 1
    return (join_all_pairs(asking, filed, keys, pairs_per_task).where((F.col("ride_id") < F.col("other_ride_id")) & near)
            .select("ride_id", F.col("other_ride_id").alias("other_id"),
                    (F.col("passengers") + F.col("other_passengers")).alias("passengers")))
