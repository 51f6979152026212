"""Rides under way at once, and rides that could share a taxi."""

import datetime as dt
import random

from tests.oracle import assert_same
from tributary.operators import fleet_demand, skew
from tributary.operators.rides import RIDE_COLUMNS
from tributary.plans import rides

DAY = dt.datetime(2025, 12, 1)


def test_under_way_equals_sql(spark, duck, data_dir):
    assert_same(rides.rides_under_way(spark, data_dir), duck, rides.RIDES_UNDER_WAY_SQL)


def test_hours_add_up_to_all_rides(spark, data_dir):
    total = rides.completed_trips(spark, data_dir).where("end_time > start_time").selectExpr(
        "sum(unix_micros(end_time) - unix_micros(start_time)) / 3.6e9").first()[0]
    assert abs(rides.rides_under_way(spark, data_dir).selectExpr("sum(average)").first()[0] - total) < 1e-6


def test_under_way_at_edges(spark):
    def at(hours):
        return DAY + dt.timedelta(hours=hours)
    trips = spark.createDataFrame([(at(0.5), at(4.5)), (at(1), at(1.5)), (at(1.5), at(2)), (at(7), at(6)), (at(9), at(9)), (at(10.25), at(11))],
                                  "start_time timestamp, end_time timestamp")
    found = sorted(map(tuple, fleet_demand.rides_under_way(trips).collect()))
    assert found == [(at(0), 1, at(0.5), 0.5), (at(1), 2, at(1), 2.0), (at(2), 1, at(2), 1.0), (at(3), 1, at(3), 1.0),
                     (at(4), 1, at(4), 0.5), (at(10), 1, at(10.25), 0.75)]


def test_shared_rides_equal_sql(spark, duck, data_dir):
    assert_same(rides.shared_rides(spark, data_dir), duck, rides.SHARED_RIDES_SQL, allow_empty=True)


def test_shared_rides_in_a_crowd(spark):
    rng = random.Random(4)
    rows = [(n, False, DAY + dt.timedelta(seconds=60 * rng.randrange(40)), DAY + dt.timedelta(hours=2),
             -74.0 + 0.0014 * rng.randrange(9), 40.7 + 0.00125 * rng.randrange(5), -73.9, 40.8 + 0.00125 * rng.randrange(5),
             rng.choice([1, 2, None])) for n in range(700)]
    events = spark.createDataFrame(rows, "ride_id bigint, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, "
                                         "start_lat float, end_lon float, end_lat float, passengers smallint").select(*RIDE_COLUMNS)
    cells = {r.ride_id: r for r in events.select("ride_id", "start_time", "passengers", *[
        f(events[c]).alias(c) for f, c in ((fleet_demand.cell_x, "start_lon"), (fleet_demand.cell_y, "start_lat"),
                                           (fleet_demand.cell_x, "end_lon"), (fleet_demand.cell_y, "end_lat"))]).collect()}
    want = {(a, b, None if None in (p.passengers, q.passengers) else p.passengers + q.passengers)
            for a, p in cells.items() for b, q in cells.items()
            if a < b and abs((p.start_time - q.start_time).total_seconds()) <= 300 and all(abs(x - y) <= 1 for x, y in zip(p[3:], q[3:]))}
    found = [tuple(r) for r in fleet_demand.shared_rides(events, pairs_per_task=500).collect()]
    assert set(found) == want and len(found) == len(want) > 1000


def test_busy_keys_are_dealt_out(spark):
    left = spark.range(3000).selectExpr("id % 3 AS k", "id AS a")
    right = spark.range(900).selectExpr("id % 4 AS k", "id AS b")
    found = skew.join_all_pairs(left, right, ["k"], pairs_per_task=10_000)
    assert found.exceptAll(left.join(right, "k")).count() == 0 and found.count() == 3 * 1000 * 225
