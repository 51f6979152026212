"""Online travel-time prediction: END events train, START events are answered, in event-time order."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessorHandle

from tributary.operators.rides import event_time
from tributary.operators.travel import model_inputs
from tributary.streaming.ordered import keyed_state_store
from tributary.streaming.packed import PackedInEventTime, packed_by, unpacked
from tributary.streaming.runner import BoundedReplay
from tributary.streaming.sources import ride_events


class _CellModel(PackedInEventTime):
    """The model of one destination cell: per direction the number of rides, sum(x * x) and sum(x * y)."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.sums = handle.getMapState("sums", "bucket int", "n bigint, xx double, xy double")

    def release(self, key: Any, rows: pa.Table, watermark_ms: int) -> Iterator[Row]:
        is_end, ride_id, buckets, distance = (rows[c].to_numpy() for c in ("is_end", "ride_id", "bucket", "distance"))
        minutes = rows["minutes"].fill_null(0.0).to_numpy()
        answers = np.full(len(buckets), -1, np.int32)
        for bucket in np.unique(buckets).tolist():
            at = np.flatnonzero(buckets == bucket)
            end, x = is_end[at] == 1, distance[at]
            before = self.sums.getValue((bucket,)) or (0, 0.0, 0.0)
            n, xx, xy = (np.cumsum(np.append(start, np.where(end, added, 0)))[1:]  # one by one, in event-time order
                         for start, added in zip(before, (1, x * x, x * minutes[at])))
            known = ~end & (n >= 2) & (xx != 0)
            answers[at[known]] = np.clip(np.trunc(x[known] * xy[known] / xx[known]), -2**31, 2**31 - 1)
            if end.any():
                self.sums.updateValue((bucket,), (int(n[-1]), float(xx[-1]), float(xy[-1])))
        asked = is_end == 0
        if asked.any():
            yield from self.packs(pa.table({"ride_id": ride_id[asked], "minutes": answers[asked]}))


def travel_time_prediction_stream(events: DataFrame) -> DataFrame:
    """``ride_id, minutes`` for every START, from the model of its destination cell and direction.

    Each destination cell keeps its own model and its own events that wait for the
    watermark. Events are applied in (event time, STARTs first, ride id) order, so the
    answer does not depend on arrival order. Start the query with
    :func:`tributary.streaming.ordered.keyed_state_store`.
    """
    inputs = model_inputs(events).where(F.col("bucket").isNotNull() & F.col("event_time").isNotNull())
    staged = inputs.select("cell", F.unix_micros("event_time").alias("at"), (~F.col("is_start")).cast("int").alias("is_end"),
                           "ride_id", F.col("bucket").cast("int").alias("bucket"), F.col("distance").cast("double").alias("distance"),
                           F.col("minutes").cast("double").alias("minutes"))
    answers = packed_by(staged, "cell").groupBy("cell").transformWithState(
        _CellModel("at", "is_end", "ride_id"), "rows binary", "append", "eventTime")
    return unpacked(answers, "ride_id bigint, minutes int")


def run_travel_time_prediction(spark: SparkSession, data_dir: str, run_dir: str, finish: bool = True) -> DataFrame:
    """Replay the rides. With ``finish=False`` the last events wait for more input, and a later run in ``run_dir`` goes on."""
    r = BoundedReplay(spark, run_dir)
    rides = ride_events(spark, r.in_time_order(data_dir, "taxi_rides", event_time()), r)
    with keyed_state_store(spark):
        return spark.read.schema("ride_id bigint, minutes int").parquet(r.run(travel_time_prediction_stream(rides), finish=finish))
