"""Stream jobs against their batch forms, over several micro-batches and across a restart."""

import pickle
import time
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.oracle import assert_same
from tributary.operators import rides as ride_ops
from tributary.operators import telemetry as car_ops
from tributary.operators.travel import travel_time_backtest
from tributary.plans import rides as rides_plan
from tributary.plans import streams
from tributary.plans import telemetry as telemetry_plan
from tributary.plans import trades as trades_plan
from tributary.plans import travel as travel_plan
from tributary.session import read_table, run_folder
from tributary.streaming import rides as sr
from tributary.streaming import telemetry as st
from tributary.streaming.ordered import PART, InEventTime, keyed_state_store
from tributary.streaming.packed import PackedInEventTime, from_packs, packed_by, unpacked
from tributary.streaming.runner import BoundedReplay
from tributary.streaming.sources import car_events, ride_events
from tributary.streaming.travel import travel_time_prediction_stream


def _bag(df, cols=None):
    rows = df.select(*(cols or df.columns)).collect()
    return Counter(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows)


def _write_chunks(df, time_expr, path, parts, first=0, last=None):
    """Write ``df`` as one file per time slice, rows shuffled inside each slice, oldest slice first."""
    ranked = df.withColumn("_q", F.ntile(parts).over(Window.orderBy(time_expr)))
    for q in range(first + 1, (last or parts) + 1):
        (ranked.where(F.col("_q") == q).drop("_q").orderBy(F.rand(7)).coalesce(1)
         .write.mode("append").parquet(path))
        time.sleep(0.05)


@pytest.fixture(autouse=True)
def state_store(spark):
    with keyed_state_store(spark):
        yield


@pytest.fixture(scope="module")
def cars(spark, data_dir):
    return car_ops.distinct_events(read_table(spark, data_dir, "car_events"))


@pytest.fixture(scope="module")
def rides(spark, data_dir):
    return ride_ops.distinct_events(read_table(spark, data_dir, "taxi_rides"))


def test_segments_and_order_over_many_batches(spark, cars):
    src = run_folder(spark, "cars-src")
    _write_chunks(cars, F.col("ts"), f"{src}/car_events.parquet", 4)
    r = BoundedReplay(spark, run_folder(spark, "segments"))
    out = r.run(st.driving_segments_stream(car_events(spark, src, r, max_files_per_trigger=1)))
    want = car_ops.driving_segments(cars)
    assert _bag(spark.read.parquet(out), want.columns) == _bag(want)
    r = BoundedReplay(spark, run_folder(spark, "sorted"))
    out = r.run(st.sort_events_stream(car_events(spark, src, r, max_files_per_trigger=1)))
    want = car_ops.sort_events(cars)
    assert _bag(spark.read.parquet(out), want.columns) == _bag(want)


def test_segments_resume_after_restart(spark, cars):
    src = run_folder(spark, "cars-restart")
    run = run_folder(spark, "segments-restart")
    _write_chunks(cars, F.col("ts"), f"{src}/car_events.parquet", 4, 0, 2)
    r = BoundedReplay(spark, run)
    out = r.run(st.driving_segments_stream(car_events(spark, src, r)), finish=False)
    partial = spark.read.parquet(out).count()
    _write_chunks(cars, F.col("ts"), f"{src}/car_events.parquet", 4, 2, 4)
    r = BoundedReplay(spark, run)
    out = r.run(st.driving_segments_stream(car_events(spark, src, r)))
    want = car_ops.driving_segments(cars)
    got = spark.read.parquet(out)
    assert 0 < partial < got.count()
    assert _bag(got, want.columns) == _bag(want)


def test_ride_streams_over_many_batches(spark, rides):
    src = run_folder(spark, "rides-src")
    _write_chunks(rides, ride_ops.event_time(), f"{src}/taxi_rides.parquet", 4)
    r = BoundedReplay(spark, run_folder(spark, "travel"))
    out = r.run(travel_time_prediction_stream(ride_events(spark, src, r, max_files_per_trigger=1)))
    assert _bag(spark.read.parquet(out)) == _bag(travel_time_backtest(rides))
    r = BoundedReplay(spark, run_folder(spark, "places"))
    out = r.run(sr.popular_places_stream(ride_events(spark, src, r, max_files_per_trigger=1)))
    want = ride_ops.popular_places(ride_ops.assign_grid_cells(ride_ops.cleanse_rides(rides)))
    assert _bag(spark.read.parquet(out), want.columns) == _bag(want)
    r = BoundedReplay(spark, run_folder(spark, "alerts"))
    out = r.run(sr.long_ride_alerts_stream(ride_events(spark, src, r, max_files_per_trigger=1)))
    want = ride_ops.long_rides(rides)
    assert _bag(spark.read.parquet(out), want.columns) == _bag(want)
    r = BoundedReplay(spark, run_folder(spark, "timeouts"))
    out = r.run(sr.long_ride_alerts_stream(ride_events(spark, src, r, max_files_per_trigger=1), inclusive=False))
    want = ride_ops.timeout_matches(rides)
    assert _bag(spark.read.parquet(out), want.columns) == _bag(want)


def test_travel_time_and_alerts_resume_after_restart(spark, rides):
    src = run_folder(spark, "rides-restart")
    jobs = [(travel_time_prediction_stream, run_folder(spark, "travel-restart"), travel_time_backtest(rides)),
            (sr.long_ride_alerts_stream, run_folder(spark, "alerts-restart"), ride_ops.long_rides(rides))]
    partial = {}
    for first, last in ((0, 2), (2, 4)):
        _write_chunks(rides, ride_ops.event_time(), f"{src}/taxi_rides.parquet", 4, first, last)
        for job, run, want in jobs:
            r = BoundedReplay(spark, run)
            got = spark.read.schema(want.schema).parquet(r.run(job(ride_events(spark, src, r)), finish=last == 4))
            if last == 4:
                assert 0 < partial[run] < got.count()
                assert _bag(got, want.columns) == _bag(want)
            partial[run] = got.count()


def test_trade_stream_scenario(spark):
    """Provisional answers use the versions known on arrival; final ones those in force."""
    import datetime as dt
    from tributary.streaming.trades import enrich_trades_stream
    from tributary.streaming.runner import drop_end_marker, table_stream
    base = dt.datetime(2025, 10, 1)
    ms = lambda x: base + dt.timedelta(milliseconds=x)
    src = run_folder(spark, "fin")
    arrivals = [("C", 0), ("T", 1000), ("C", 500), ("C", 1500), ("T", 1200), ("T", 1500), ("T", 1700),
                ("T", 1800), ("T", 2000), ("C", 1600), ("C", 2100)]
    # Each arrival is its own file, so each is its own micro-batch, in this order.
    for kind, t in arrivals:
        if kind == "C":
            spark.createDataFrame([(ms(t), 1, f"v{t}")], "ts timestamp, customer_id bigint, customer_info string") \
                .write.mode("append").parquet(f"{src}/customer_updates.parquet")
            spark.createDataFrame([], "ts timestamp, customer_id bigint, trade_info string") \
                .write.mode("append").parquet(f"{src}/trades.parquet")
        else:
            spark.createDataFrame([(ms(t), 1, f"t{t}")], "ts timestamp, customer_id bigint, trade_info string") \
                .write.mode("append").parquet(f"{src}/trades.parquet")
            spark.createDataFrame([], "ts timestamp, customer_id bigint, customer_info string") \
                .write.mode("append").parquet(f"{src}/customer_updates.parquet")
        time.sleep(0.05)
    r = BoundedReplay(spark, run_folder(spark, "fin-run"))
    t_s = r.mark(table_stream(spark, src, "trades", max_files_per_trigger=1), "e1")
    c_s = r.mark(table_stream(spark, src, "customer_updates", max_files_per_trigger=1), "e2")
    t_s = drop_end_marker(t_s.withWatermark("ts", "0 seconds"), "ts")
    c_s = drop_end_marker(c_s.withWatermark("ts", "0 seconds"), "ts")
    out = spark.read.parquet(r.run(enrich_trades_stream(t_s, c_s))).collect()
    final = {r.trade_info: r.customer_info for r in out if r.is_final}
    assert final == {"t1000": "v500", "t1200": "v500", "t1500": "v1500", "t1700": "v1600", "t1800": "v1600",
                     "t2000": "v1600"}
    provisional = {r.trade_info: r.customer_info for r in out if not r.is_final}
    assert set(provisional) == set(final)


@pytest.fixture(scope="module")
def scattered(spark, data_dir):
    """The stream tables, each dealt at random over 320 files: five micro-batches without any time order."""
    src = run_folder(spark, "scattered")
    for name in ("taxi_rides", "car_events", "trades", "customer_updates"):
        read_table(spark, data_dir, name).repartition(320, F.rand(3)).write.parquet(f"{src}/{name}.parquet")
    return src


@pytest.mark.parametrize("job, sql", [
    (streams.terminal_hourly_counts, rides_plan.TERMINAL_HOURLY_COUNTS_SQL),
    (streams.long_ride_alerts, rides_plan.LONG_RIDES_SQL),
    (streams.popular_places_sql, rides_plan.POPULAR_PLACES_SQL_SQL),
    (streams.travel_time_prediction, travel_plan.TRAVEL_TIME_BACKTEST_SQL),
    (streams.driving_sessions, telemetry_plan.DRIVING_SESSIONS_SQL),
    (streams.driving_segments_stream, telemetry_plan.DRIVING_SEGMENTS_SQL),
    (streams.asof_enrich_trades_stream, trades_plan.ASOF_ENRICH_TRADES_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_results_do_not_depend_on_how_files_are_cut(spark, duck, scattered, job, sql):
    assert_same(job(spark, scattered), duck, sql)


def test_busy_keys_are_taken_in_by_parts():
    # Made-up readings of one car, more than are taken in at a time.
    entries, timers = [], []
    keyed = InEventTime(StructType().add("at", "long").add("speed", "double"), 1)
    keyed.waiting = SimpleNamespace(appendValue=entries.append)
    keyed.handle = SimpleNamespace(registerTimer=timers.append)
    rows = (Row(car="a", at=at * 1000, speed=1.0) for at in range(2 * PART + 5, 0, -1))
    assert list(keyed.handleInputRows(("a",), rows, SimpleNamespace(getCurrentWatermarkInMs=lambda: 0))) == []
    parts = [pickle.loads(entry) for (entry,) in entries]
    assert [len(part) for part in parts] == [PART, PART, 5]
    assert parts[-1][-1] == (1000, 1.0) and timers == [1]


def test_rows_are_packed_by_key(spark):
    # Made-up readings of three cars; every seventh lacks its speed.
    readings = spark.range(0, 3000, 1, 2).selectExpr(
        "concat('car', id % 3) AS car", "id AS at", "CASE WHEN id % 7 > 0 THEN id / 2 END AS speed")
    packs = packed_by(readings, "car")
    assert Counter(r.car for r in packs.collect()) == {"car0": 2, "car1": 2, "car2": 2}
    assert _bag(unpacked(packs.select("rows"), "at bigint, speed double")) == _bag(readings.select("at", "speed"))


@pytest.mark.parametrize("job, opener", [
    (st.sort_events_stream, car_events), (st.driving_segments_stream, car_events),
    (travel_time_prediction_stream, ride_events)], ids=lambda x: getattr(x, "__name__", ""))
def test_no_single_readings_reach_the_state(spark, data_dir, job, opener):
    plan = job(opener(spark, data_dir, None))._jdf.queryExecution().analyzed().toString()
    below = plan[plan.index("TransformWithState"):]
    assert below.index("MapInArrow pack(") < below.index("Deduplicate")


def test_packed_rows_leave_in_order_once_due():
    # Made-up readings of one car in no order of time; two of them come after the watermark.
    state, timers, released = [], [], []

    class Kept(PackedInEventTime):
        def release(self, key, rows, watermark_ms):
            released.extend(rows.to_pylist())
            return iter(())

    keyed = Kept("at", "id")
    keyed.waiting = SimpleNamespace(appendValue=state.append, get=lambda: iter(list(state)), clear=state.clear,
                                    put=lambda rows: state.__setitem__(slice(None), rows))
    keyed.handle = SimpleNamespace(registerTimer=timers.append)
    packs = [pa.table({"at": [9000, 2000], "id": ["c", "b"]}), pa.table({"at": [2000, 7000, 1000], "id": ["a", "d", None]})]
    rows = [row for pack in packs for row in PackedInEventTime.packs(pack)]
    assert list(keyed.handleInputRows(("x",), iter(rows), SimpleNamespace(getCurrentWatermarkInMs=lambda: 0))) == []
    assert list(keyed.handleExpiredTimer(("x",), SimpleNamespace(getCurrentWatermarkInMs=lambda: 5), None)) == []
    assert [(r["at"], r["id"]) for r in released] == [(1000, None), (2000, "a"), (2000, "b")]
    assert sorted(from_packs([pack for (pack,) in state])["at"].to_pylist()) == [7000, 9000] and timers == [1, 7]
