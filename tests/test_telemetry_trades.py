import datetime as dt
import random

import numpy as np
import pytest

from tributary.operators import telemetry as telemetry_ops
from tributary.plans import telemetry as tplan
from tributary.plans import trades as trplan
from tributary.plans import travel as tvplan
from tests.oracle import assert_same, duck_rows

CASES = [
    (tplan.driving_sessions_batch, tplan.DRIVING_SESSIONS_SQL),
    (tplan.driving_segments, tplan.DRIVING_SEGMENTS_SQL),
    (tplan.sort_car_events, tplan.SORT_CAR_EVENTS_SQL),
    (trplan.asof_enrich_trades, trplan.ASOF_ENRICH_TRADES_SQL),
    (tvplan.travel_time_backtest, tvplan.TRAVEL_TIME_BACKTEST_SQL),
    (tvplan.travel_time_model, tvplan.TRAVEL_TIME_MODEL_SQL),
    (tvplan.travel_time_accuracy, tvplan.TRAVEL_TIME_ACCURACY_SQL),
    (tplan.fleet_daily_report, tplan.FLEET_DAILY_REPORT_SQL),
    (trplan.daily_limit_breaches, trplan.DAILY_LIMIT_BREACHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck, sql)


def test_speed_points(spark, duck, data_dir):
    got = {r.id: r.point for r in tplan.car_speed_points(spark, data_dir).collect()}
    rows = duck.sql("SELECT DISTINCT id, car_id, speed, epoch_ms(ts) FROM car_events WHERE speed IS NOT NULL").fetchall()
    assert len(got) == len(rows)
    for i, car, speed, ms in rows:
        assert got[i] == f"speed,key={car} value={str(np.float32(speed))} {ms}"


def _cars(spark, rows):
    return spark.createDataFrame(
        [(f"e{i}", "c1", ts, 0.0, 0.0, 0.0, sp, th, 0.0) for i, (ts, sp, th) in enumerate(rows)],
        "id string, car_id string, ts timestamp, lon float, lat float, consumption float, speed float,"
        " throttle float, engine_load float")


def test_session_gap_boundary(spark):
    from tributary.operators.telemetry import driving_sessions
    t0 = dt.datetime(2025, 10, 1)
    df = _cars(spark, [(t0, 50.0, 10.0), (t0 + dt.timedelta(seconds=15), 50.0, 15.0),
                       (t0 + dt.timedelta(seconds=31), 50.0, 10.0)])
    got = sorted((r.events, r.erraticness, r.style) for r in driving_sessions(df).collect())
    assert got == [(1, 0.0, "calm"), (2, 2.5, "busy")]
    from tributary.operators.telemetry import driving_sessions_bucketed
    got = sorted((r.events, r.erraticness, r.style) for r in driving_sessions_bucketed(df).collect())
    assert got == [(1, 0.0, "calm"), (2, 2.5, "busy")]


def test_stop_segments(spark):
    from tributary.operators.telemetry import driving_segments
    t0 = dt.datetime(2025, 10, 1)
    speeds = [10, 20.9, 0, 0, 5, 0, 30]
    df = _cars(spark, [(t0 + dt.timedelta(seconds=i), float(s), 1.0) for i, s in enumerate(speeds)])
    got = sorted((r.events, r.max_speed) for r in driving_segments(df).collect())
    assert got == [(1, 5), (2, 20)]


def test_asof_small_scenario(spark):
    from tributary.operators.trades import enrich_trades
    base = dt.datetime(2025, 10, 1)
    ms = lambda x: base + dt.timedelta(milliseconds=x)
    cust = spark.createDataFrame([(ms(t), 1, f"v{t}") for t in (0, 500, 1500, 1600, 2100)],
                                 "ts timestamp, customer_id bigint, customer_info string")
    trades = spark.createDataFrame([(ms(t), 1, f"t{t}") for t in (1000, 1200, 1500, 1700, 1800, 2000)] +
                                   [(ms(5), 2, "t-other")], "ts timestamp, customer_id bigint, trade_info string")
    got = {r.trade_info: r.customer_info for r in enrich_trades(trades, cust).collect()}
    assert got == {"t1000": "v500", "t1200": "v500", "t1500": "v1500", "t1700": "v1600", "t1800": "v1600",
                   "t2000": "v1600", "t-other": "No customer info available"}


def test_asof_carries_across_days(spark):
    from tributary.operators.trades import enrich_trades
    d = dt.datetime(2025, 10, 1)
    cust = spark.createDataFrame([(d, 1, "a"), (d, 1, "b"), (d + dt.timedelta(days=3), 1, "c")],
                                 "ts timestamp, customer_id bigint, customer_info string")
    trades = spark.createDataFrame([(d + dt.timedelta(days=2), 1, "x"), (d + dt.timedelta(days=3), 1, "y"),
                                    (d - dt.timedelta(days=1), 1, "z")],
                                   "ts timestamp, customer_id bigint, trade_info string")
    got = {r.trade_info: r.customer_info for r in enrich_trades(trades, cust).collect()}
    assert got == {"x": "b", "y": "c", "z": "No customer info available"}


def test_travel_time_small(spark):
    from tributary.operators.travel import predict
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(3.4, 2, 5.0, 10.0), (3.4, 1, 1.0, 2.0)], "d double, n long, sxx double, sxy double")
    got = [r[0] for r in df.select(predict(F.col("d"), F.col("n"), F.col("sxx"), F.col("sxy"))).collect()]
    assert got == [6, -1]


def test_malformed_telemetry_can_stop_the_job(spark, data_dir):
    with pytest.raises(Exception, match="malformed telemetry line"):
        tplan.fleet_daily_report(spark, data_dir, fail_on_bad=True)


def test_segments_of_one_busy_car(spark):
    """Most readings belong to one car, over several hours; a plain scan gives the same segments."""
    rng = random.Random(8)
    start = dt.datetime(2025, 12, 1)
    rows = sorted({("busy" if rng.random() < 0.8 else f"car{rng.randrange(30)}", start + dt.timedelta(seconds=7 * rng.randrange(3000)))
                   for _ in range(3000)})
    rows = [(n, car, ts, float(rng.choice([0, 10, 20, 30, 40, 50])), float(rng.randrange(20))) for n, (car, ts) in enumerate(rows)]
    want, driven = [], {}
    for _, car, ts, speed, _ in rows:
        if speed:
            driven.setdefault(car, []).append((ts, speed))
        elif driven.get(car):
            part = driven.pop(car)
            want.append((car, part[0][0], len(part), int(max(s for _, s in part))))
    events = spark.createDataFrame(rows, "id bigint, car_id string, ts timestamp, speed float, throttle float")
    found = [tuple(r)[:4] for r in telemetry_ops.driving_segments(events).collect()]
    assert sorted(found) == sorted(want) and len(want) > 300


class _Counted(int):
    """A time that counts how often it is compared."""
    compared = 0

    def __le__(self, other):
        _Counted.compared += 1
        return int(self) <= int(other)

    def __lt__(self, other):
        _Counted.compared += 1
        return int(self) < int(other)

    def __gt__(self, other):
        _Counted.compared += 1
        return int(self) > int(other)


def test_busy_customer_does_not_compare_every_trade_with_every_version():
    from tributary.streaming.trades import version_lookup
    in_force = version_lookup([(_Counted(at), f"v{at}") for at in range(10, 20_010, 10)] + [(_Counted(50), "v50b")], "none")
    assert [in_force(at) for at in (9, 10, 55, 20_000, 99_999)] == ["none", "v10", "v50b", "v20000", "v20000"]
    _Counted.compared = 0
    assert [in_force(_Counted(at)) for at in range(60, 10_000)] == [f"v{at // 10 * 10}" for at in range(60, 10_000)]
    assert _Counted.compared < 9_940 * 15
