"""Travel-time prediction: a no-intercept least-squares line per destination cell and heading.

For finished rides, ``x`` is the trip distance and ``y`` its minutes. A model
holds ``n``, ``sum(x^2)`` and ``sum(x*y)`` per (destination cell, direction
bucket); the prediction for distance ``x`` is ``trunc(x * sum_xy / sum_xx)``,
or -1 while fewer than two rides were seen or ``sum_xx`` is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.geo import NYC, Grid, cell_id, direction_bucket, trip_direction, trip_distance
from tributary.operators.rides import cleanse_rides, event_time, trip_geometry
from tributary.operators.temporal import DAY, running_sums_before


def model_inputs(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """City events with ``event_time, cell`` (of the end point), ``distance``, ``bucket``, ``minutes`` (ENDs)."""
    args = (F.col("start_lon"), F.col("start_lat"), F.col("end_lon"), F.col("end_lat"))
    minutes = (F.unix_millis("end_time") - F.unix_millis("start_time")) / F.lit(60000.0)
    et = F.col("event_time") if "event_time" in rides.columns else event_time()
    return cleanse_rides(rides, grid).select(
        "ride_id", "is_start", et.alias("event_time"),
        cell_id(F.col("end_lon"), F.col("end_lat"), grid).alias("cell"),
        trip_distance(*args).alias("distance"), direction_bucket(trip_direction(*args)).alias("bucket"),
        F.when(~F.col("is_start"), minutes).alias("minutes"))


def predict(distance, n, sxx, sxy):
    """The model's prediction as an INT column, -1 when undefined."""
    return F.when((n < 2) | (sxx == 0), F.lit(-1)).otherwise(
        (distance * sxy / sxx).cast("int")).cast("int")


def travel_time_backtest(rides: DataFrame, grid: Grid = NYC, bucket_seconds: int = DAY) -> DataFrame:
    """``ride_id, minutes``: for every START, the prediction from the ENDs before it.

    Events are ordered by (event time, STARTs first, ride id); an END without
    an end time has no place in that order and is left out. The model sums
    of each (cell, bucket) are running totals split by day, so a busy cell
    is not trained inside a single task.
    """
    ev = model_inputs(rides, grid).where(F.col("event_time").isNotNull())
    is_end = (~F.col("is_start")).cast("long")
    x = F.when(~F.col("is_start"), F.col("distance")).otherwise(F.lit(0.0))
    y = F.when(~F.col("is_start"), F.col("minutes")).otherwise(F.lit(0.0))
    order = [F.col("event_time"), F.col("is_start").desc(), F.col("ride_id")]
    sums = running_sums_before(ev, ["cell", "bucket"], "event_time", order,
                               {"n": is_end, "sxx": x * x, "sxy": x * y}, bucket_seconds)
    return sums.where("is_start").select(
        "ride_id", predict(F.col("distance"), F.col("n"), F.col("sxx"), F.col("sxy")).alias("minutes"))


def travel_time_model(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """``cell, bucket, n, slope`` fitted on every finished city ride."""
    ends = model_inputs(rides, grid).where(~F.col("is_start"))
    m = ends.groupBy("cell", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("distance") * F.col("distance")).alias("sxx"),
        F.sum(F.col("distance") * F.col("minutes")).alias("sxy"))
    return m.select("cell", "bucket", "n", F.when((F.col("n") < 2) | (F.col("sxx") == 0), F.lit(None))
                    .otherwise(F.col("sxy") / F.col("sxx")).cast("double").alias("slope"))


def travel_time_accuracy(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Per UTC date of the starts: predictions made, predictions scored, and their errors in minutes.

    A prediction is scored when the model had one and the ride's END is known;
    ``bias`` is the mean of prediction minus duration.
    """
    starts = rides.where("is_start").select("ride_id", F.to_date("start_time").alias("day"))
    taken = trip_geometry(rides, grid).select("ride_id", F.col("minutes").alias("taken"))
    error = F.when(F.col("minutes") != -1, F.col("minutes") - F.col("taken"))
    return (travel_time_backtest(rides, grid).join(starts, "ride_id").join(taken, "ride_id", "left").groupBy("day")
            .agg(F.count(F.lit(1)).alias("starts"), F.count(error).alias("scored"),
                 F.avg(F.abs(error)).alias("mean_abs_error"), F.avg(error).alias("bias")))
