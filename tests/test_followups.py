"""Decisions by the next event, price candles with late trades, and merged traffic summaries."""

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tributary.operators import temporal
from tributary.operators.traffic_summaries import summarize_traffic, traffic_between
from tributary.plans import streams, trades, weblogs
from tributary.session import read_table, run_folder, stored
from tributary.streaming import ordered
from tributary.streaming.candles import run_price_candles
from tributary.streaming.runner import BoundedReplay, table_stream
from tributary.streaming.sources import watermarked
from tributary.streaming.weblogs import numbered_requests

START = dt.datetime(2025, 12, 1)


def _plain_scan(rows, limit):
    out = []
    by_key = {}
    for row in sorted(rows, key=lambda r: (r[1], r[2], r[3])):
        by_key.setdefault(row[0], []).append(row)
    for key, events in by_key.items():
        for event, following in zip(events, [*events[1:], None]):
            if event[2] == "ask":
                soon = following is not None and following[2] == "tell" and (following[1] - event[1]).total_seconds() < limit
                out.append((*event, soon))
    return sorted(out)


def test_next_event_decides(spark):
    rng = random.Random(6)
    rows = [(f"k{min(rng.randrange(9), 5)}", START + dt.timedelta(seconds=30 * rng.randrange(2000)), rng.choice(["ask", "tell", "other"]), n)
            for n in range(1500)]
    events = spark.createDataFrame(rows, "key string, ts timestamp, kind string, n int")
    asks, tells = F.col("kind") == "ask", F.col("kind") == "tell"
    want = _plain_scan(rows, 300)
    batch = temporal.next_decides(events, "key", "ts", asks, tells, 300, ["kind", "n"], bucket_seconds=600)
    assert sorted(map(tuple, batch.collect())) == want
    src, run = run_folder(spark, "events"), run_folder(spark, "next-decides")
    found = []
    for half, finish in ((events.where(F.col("ts") < START + dt.timedelta(hours=8)), False),
                         (events.where(F.col("ts") >= START + dt.timedelta(hours=8)), True)):
        half.coalesce(1).write.mode("append").parquet(f"{src}/events.parquet")
        replay = BoundedReplay(spark, run)  # the second one goes on where the first has stopped
        stream = watermarked(replay.mark(table_stream(spark, src, "events")), "ts", "1 second", ["n"])
        with ordered.keyed_state_store(spark):
            out = replay.run(ordered.next_decides(stream, "key", "ts", asks, tells, 300, ("kind", "n")), finish=finish)
        found.append(sorted(map(tuple, spark.read.parquet(out).collect())))
    assert found[1] == want and 0 < len(found[0]) < len(want)


def test_broken_pages(spark, duck, data_dir):
    assert_same(streams.broken_pages(spark, data_dir), duck, weblogs.BROKEN_PAGES_SQL)


def test_requests_of_a_log_stream_are_parsed_once_per_line(spark):
    # Made-up log lines for the test; the last four are deliberately broken.
    good = 'h - - [03/Feb/2020:23:30:00 -0400] "GET /a?b HTTP/1.0" 404 -'
    rows = [good, good, good + " ", 'h - - [03/Feb/2020:23:30:00 -0400] "GET / HTTP/1.0" 2x0 12',
            'h - - [31/Feb/2020:23:30:00 -0400] "GET / HTTP/1.0" 200 12', "", None]
    requests = numbered_requests(spark.createDataFrame([(line,) for line in rows], "line string").distinct())
    assert [(r.ip, str(r.ts), r.status, r.endpoint) for r in requests.collect()] == [("h", "2020-02-04 03:30:00", 404, "/a?b")] * 2
    assert requests.select("line_id").distinct().count() == 2
    assert requests._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") == 1


def test_candles(spark, duck, data_dir):
    assert_same(streams.price_candles(spark, data_dir), duck, trades.PRICE_CANDLES_SQL)


def test_late_trades_correct_their_candles(spark, duck, data_dir):
    table, src = read_table(spark, data_dir, "trades").where("ts < '2025-10-20'"), run_folder(spark, "trades-src")
    parts = table.randomSplit([0.6, 0.3, 0.1], 3)  # live files that overlap in time
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{src}/trades.parquet")
        time.sleep(0.05)
    tables = run_price_candles(spark, src, run_folder(spark, "candles"), max_files_per_trigger=1)
    assert_same(tables.candles(), duck, trades.PRICE_CANDLES_SQL.replace("FROM trades", "FROM (SELECT * FROM trades WHERE ts < '2025-10-20')"))
    first = spark.read.parquet(f"{tables.folder}/candles").where("NOT corrected")
    late = tables.late_trades()
    assert first.agg(F.sum("trades")).first()[0] + late.count() == table.count()
    assert late.exceptAll(table).count() == 0 and late.count() > 0.3 * table.count()


@pytest.fixture(scope="module")
def exact_sizes(duck):
    return duck.sql(f"SELECT section, date, ip, content_size FROM ({weblogs.ENRICH_REQUESTS_SQL})").fetchall()


def _agrees(row, rows):
    sizes = sorted(r[3] for r in rows)
    clients = len({r[2] for r in rows})
    assert row.requests == len(rows) and abs(row.clients - clients) <= 0.05 * clients
    for p, size in ((0.5, row.median_size), (0.99, row.p99_size)):
        assert size in sizes
        assert sum(s < size for s in sizes) <= (p + 0.01) * len(sizes) and sum(s <= size for s in sizes) >= (p - 0.01) * len(sizes)


def test_month_report_from_summaries(spark, data_dir, exact_sizes):
    report = weblogs.section_month_report(spark, data_dir).collect()
    assert {(r.section, r.date) for r in report} == {(r[0], r[1]) for r in exact_sizes} and len(report) > 300
    for row in report[::7]:
        _agrees(row, [r for r in exact_sizes if r[0] == row.section and 0 <= (row.date - r[1]).days < 30])


def test_any_range_from_summaries(spark, data_dir, exact_sizes):
    summaries = stored(summarize_traffic(weblogs.parsed_log(spark, data_dir)), "summaries")
    for first, last in ((dt.date(2025, 10, 5), dt.date(2025, 12, 24)), (dt.date(2026, 1, 1), dt.date(2026, 1, 1))):
        rows = [r for r in exact_sizes if first <= r[1] <= last]
        found = traffic_between(summaries, first, last).collect()
        assert {r.section for r in found} == {r[0] for r in rows}
        for row in found:
            _agrees(row, [r for r in rows if r[0] == row.section])
