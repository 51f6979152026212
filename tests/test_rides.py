import datetime as dt

import numpy as np
import pytest

from tributary.plans import rides as plan
from tests.oracle import assert_same, duck_rows, spark_rows

CASES = [
    (plan.ride_cleansing, plan.RIDE_CLEANSING_SQL),
    (plan.ride_grid_cells, plan.RIDE_GRID_CELLS_SQL),
    (plan.completed_trips, plan.COMPLETED_TRIPS_SQL),
    (plan.trip_geometry, plan.TRIP_GEOMETRY_SQL),
    (plan.passenger_seats, plan.PASSENGER_SEATS_SQL),
    (plan.passenger_seat_lists, plan.PASSENGER_SEAT_LISTS_SQL),
    (plan.passengers_by_hour, plan.PASSENGERS_BY_HOUR_SQL),
    (plan.trips_to_events, plan.TRIPS_TO_EVENTS_SQL),
    (plan.terminal_events, plan.TERMINAL_EVENTS_SQL),
    (plan.terminal_hourly_counts_batch, plan.TERMINAL_HOURLY_COUNTS_SQL),
    (plan.busiest_terminal_batch, plan.BUSIEST_TERMINAL_SQL),
    (plan.popular_places_batch, plan.POPULAR_PLACES_SQL),
    (plan.long_rides, plan.LONG_RIDES_SQL),
    (plan.ride_timeout_matches, plan.RIDE_TIMEOUT_MATCHES_SQL),
    (plan.ingest_taxi_rides, plan.RIDE_CLEANSING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck, sql)


def test_messages_use_shortest_float_text(spark, duck, data_dir):
    rows = plan.rides_to_topic(spark, data_dir).collect()
    src = {(r[0], r[1]): r for r in duck_rows(duck, plan.RIDE_CLEANSING_SQL)}
    assert len(rows) == len(src)
    for r in rows[:500]:
        e = src[(r.ride_id, r.is_start)]
        f = r.value.split(",")
        assert f[0] == str(r.ride_id) and f[1] == ("START" if r.is_start else "END")
        own, other = (e[2], e[3]) if r.is_start else (e[3], e[2])
        assert f[2] == own.strftime("%Y-%m-%d %H:%M:%S")
        assert f[3] == (other.strftime("%Y-%m-%d %H:%M:%S") if other else "1970-01-01 00:00:00")
        assert f[4:8] == [str(np.float32(x)) for x in e[4:8]]
        assert f[8] == ("" if e[8] is None else str(e[8]))


def _brute_route_cells(sx, sy, ex, ey):
    """Cells whose open square the centre-to-centre segment meets (exact, in half units)."""
    from fractions import Fraction as Q
    ax, ay, bx, by = Q(2 * sx + 1, 2), Q(2 * sy + 1, 2), Q(2 * ex + 1, 2), Q(2 * ey + 1, 2)
    out = set()
    for x in range(min(sx, ex), max(sx, ex) + 1):
        for y in range(min(sy, ey), max(sy, ey) + 1):
            lo, hi = Q(0), Q(1)
            ok = True
            for a, b, c in ((ax, bx, x), (ay, by, y)):
                d = b - a
                if d == 0:
                    ok = ok and c < a < c + 1
                    continue
                t1, t2 = (c - a) / d, (c + 1 - a) / d
                t1, t2 = min(t1, t2), max(t1, t2)
                lo, hi = max(lo, t1), min(hi, t2)
            if ok and (lo < hi or (lo == hi and False)):
                # open intervals: need some t in (t1, t2) of both axes and in [0, 1]
                out.add(x + 250 * y)
    return out


def test_route_cells_against_brute_force(spark):
    from tributary.operators.rides import route_cell_traffic
    rng = np.random.default_rng(5)
    pts = [(int(a), int(b), int(c), int(d)) for a, b, c, d in rng.integers(0, 40, size=(60, 4))]
    pts += [(3, 3, 3, 9), (2, 5, 9, 5), (0, 0, 6, 6), (0, 6, 6, 0), (4, 4, 4, 4), (1, 1, 4, 2)]
    lon = lambda x: -74.05 + 0.0014 * (x + 0.5)
    lat = lambda y: 41.0 - 0.00125 * (y + 0.5)
    t = dt.datetime(2025, 10, 1)
    rows = [(i, False, t, t, lon(a), lat(b), lon(c), lat(d), 1) for i, (a, b, c, d) in enumerate(pts)]
    df = spark.createDataFrame(rows, "ride_id bigint, is_start boolean, start_time timestamp, end_time timestamp,"
                                     " start_lon float, start_lat float, end_lon float, end_lat float,"
                                     " passengers smallint")
    want = {}
    for a, b, c, d in pts:
        for cell in _brute_route_cells(a, b, c, d):
            want[cell] = want.get(cell, 0) + 1
    got = {r.cell: r.rides for r in route_cell_traffic(df).collect()}
    assert got == want


def test_grid_and_terminal_cases(spark):
    from tributary.operators.rides import assign_grid_cells, cleanse_rides, tag_terminals
    t = dt.datetime(2024, 1, 1, 12, 30)
    rows = [(1, True, t, None, -73.7889, 40.643125, -73.9, 40.7, 1),
            (2, True, t, None, -74.05, 40.7, -73.9, 40.7, 1),
            (3, True, t, None, None, None, -73.9, 40.7, 1),
            (4, True, t, None, -73.9, 41.0, -73.9, 40.7, 1)]
    df = spark.createDataFrame(rows, "ride_id bigint, is_start boolean, start_time timestamp, end_time timestamp,"
                                     " start_lon float, start_lat float, end_lon float, end_lat float,"
                                     " passengers smallint")
    assert sorted(r.ride_id for r in cleanse_rides(df).collect()) == [1, 4]
    cells = {r.ride_id: r.cell for r in assign_grid_cells(cleanse_rides(df)).collect()}
    assert cells[1] == 71436
    assert [(r.ride_id, r.terminal) for r in tag_terminals(df).collect()] == [(1, 1)]
