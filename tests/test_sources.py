"""Round trips and quarantines of the file formats, on small inputs that include broken records."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from tributary.session import run_folder


def test_access_log_write_splits_parsed_and_quarantined(spark):
    from tributary.sources.access_log import write_access_log
    # Made-up log lines for the test, two of them broken.
    lines = spark.createDataFrame([
        ('h1 - - [03/Feb/2020:23:30:00 -0400] "GET /a HTTP/1.0" 200 12',),
        ('h2 - - [03/Feb/2020:23:30:00 -0400] "GET /b" 404 -',),
        ('h3 - - [03/Feb/20',),
        ('\x00\x1b garbage',)], "line string")
    out = run_folder(spark, "log-test")
    write_access_log(lines, out)
    t = spark.read.parquet(out)
    assert sorted(r.ip for r in t.where("outcome = 'parsed'").collect()) == ["h1", "h2"]
    assert sorted(r.line for r in t.where("outcome = 'quarantined'").collect()) == \
        sorted(['h3 - - [03/Feb/20', '\x00\x1b garbage'])


def test_text_lines_reader_and_writer(spark):
    from tributary.sources.text import read_text_lines, write_text_lines
    out = run_folder(spark, "text-test")
    write_text_lines(spark.createDataFrame([("a b",), ("c",)], "line string"), out)
    assert sorted(r.line for r in read_text_lines(spark, out).collect()) == ["a b", "c"]


def test_mail_records_round_trip_with_field_mask(spark):
    from tributary.sources.mail_records import read_mail_records, read_mail_records_with_errors, write_mail_records
    t = dt.datetime(2025, 10, 1, 12, 0, 5)
    # Made-up mails for the test: a multi-line body, a missing subject, and one holding a delimiter.
    mails = spark.createDataFrame([
        ("<1@x>", t, "A <a@x>", "hi", "line one\nline two", None),
        ("<2@x>", t, "b@x", None, "reply", "<1@x>"),
        ("<3@x>", t, "c@x", "s", "bad #|# body", None)],
        "message_id string, ts timestamp, sender string, subject string, body string, reply_to string")
    out = run_folder(spark, "mail-test")
    write_mail_records(mails, out)
    back = {r.message_id: r for r in read_mail_records(spark, out).collect()}
    assert set(back) == {"<1@x>", "<2@x>"}
    assert back["<1@x>"].body == "line one\nline two" and back["<1@x>"].reply_to is None
    assert back["<2@x>"].subject is None and back["<2@x>"].ts == t
    masked = read_mail_records(spark, out, fields=["message_id", "sender"])
    assert masked.columns == ["message_id", "sender"]
    assert read_mail_records_with_errors(spark, out).where("NOT parsed").count() == 0


def test_ride_message_round_trip_and_quarantine(spark):
    from tributary.operators.rides import encode_ride_messages
    from tributary.sources.rides import parse_ride_messages
    t0, t1 = dt.datetime(2025, 10, 1, 8, 0, 0), dt.datetime(2025, 10, 1, 8, 20, 0)
    rides = spark.createDataFrame([
        (1, True, t0, None, -73.99, 40.75, -73.95, 40.78, 2),
        (1, False, t0, t1, -73.99, 40.75, -73.95, 40.78, 2),
        (2, False, t0, None, -73.99, 40.75, -73.95, 40.78, None)],
        "ride_id bigint, is_start boolean, start_time timestamp, end_time timestamp, start_lon float,"
        " start_lat float, end_lon float, end_lat float, passengers smallint")
    msgs = encode_ride_messages(rides).select("value")
    # Made-up broken messages for the test.
    broken = spark.createDataFrame([("x,START,2025-10-01 08:00:00",), ("3,MIDDLE,2025-10-01 08:00:00,,,,,,",)],
                                   "value string")
    parsed = parse_ride_messages(msgs.unionByName(broken))
    assert parsed.where("NOT parsed").count() == 2
    back = sorted(parsed.where("parsed").drop("parsed", "value").collect())
    assert back == sorted(rides.collect())


def test_ride_end_times_and_bad_messages(spark):
    from tributary.sources.rides import parse_ride_messages, write_taxi_rides
    from tributary.session import run_folder
    # Made-up messages for the test; the last has an unreadable end time.
    texts = ["1,START,2025-10-01 08:00:00,2025-10-01 08:20:00,,,,,", "2,START,2025-10-01 08:00:00,1970-01-01 00:00:00,,,,,",
             "3,END,1970-01-01 00:00:00,2025-10-01 08:00:00,,,,,", "4,START,2025-10-01 08:00:00,soon,,,,,"]
    messages = spark.createDataFrame([(t,) for t in texts], "value string")
    rows = {r.ride_id: str(r.end_time) for r in parse_ride_messages(messages).where("parsed").collect()}
    assert rows == {1: "2025-10-01 08:20:00", 2: "None", 3: "None"}
    out = run_folder(spark, "rides")
    write_taxi_rides(messages, out)
    assert [r.value for r in spark.read.parquet(out).where("outcome = 'quarantined'").collect()] == texts[3:]
    write_taxi_rides(messages.where("value NOT LIKE '4%'"), run_folder(spark, "rides"), fail_on_bad=True)
    with pytest.raises(Exception, match="malformed ride message"):
        write_taxi_rides(messages, run_folder(spark, "rides"), fail_on_bad=True)


def test_car_lines_quarantine(spark):
    from tributary.sources.car_events import parse_car_lines
    good = ",".join(["car1", "e1"] + ["f"] * 5 + ["1.5", "f", "30.0", "f", "f", "12.0"] + ["f"] * 6 +
                    ["", "11.5", "48.1", "2025-10-01T08:00:00.123+00:00"])
    semi = good.replace(",", ";")
    # Made-up broken lines for the test: too few fields, and an unreadable time.
    short = "car1,e2,1,2"
    bad_time = good.replace("2025-10-01T08:00:00.123+00:00", "yesterday")
    rows = parse_car_lines(spark.createDataFrame([(good,), (semi,), (short,), (bad_time,)], "line string")).collect()
    ok = [r for r in rows if r.parsed]
    assert len(ok) == 2 and ok[0].engine_load == 0.0 and ok[0].speed == 30.0
    assert str(ok[0].ts) == "2025-10-01 08:00:00.123000"


def test_edge_list_with_comments_and_bad_lines(spark):
    from tributary.sources.edge_list import parse_edge_lines
    lines = spark.createDataFrame([("# comment",), ("1\t2",), ("3  4 extra",), ("",), ("x 5",), ("6",)],
                                  "line string")
    rows = parse_edge_lines(lines).collect()
    assert sorted((r.src, r.dst) for r in rows if r.parsed) == [(1, 2), (3, 4)]
    assert sorted(r.line for r in rows if not r.parsed) == ["6", "x 5"]


def test_delimited_reader_quarantines_bad_numbers(spark):
    from tributary.sources.text import read_delimited
    out = run_folder(spark, "csv-test")
    spark.createDataFrame([("1, Ann , 30",), ("2, Bob, x",)], "v string").write.text(out)
    rows = read_delimited(spark, out, "id bigint, name string, age int").collect()
    good = [r for r in rows if r._bad is None]
    assert [(r.id, r.name, r.age) for r in good] == [(1, "Ann ", 30)]


def test_search_documents_and_points(spark):
    from tributary.sources.search_index import bulk_lines
    from tributary.sources.timeseries import point_text
    docs = spark.createDataFrame([("d1", '{"a":"1"}')], "doc_id string, document string")
    line = bulk_lines(docs, "nyc-places").first().value
    assert line == '{"index":{"_index":"nyc-places","_id":"d1"}}\n{"a":"1"}'
    pts = spark.createDataFrame([(dt.datetime(1970, 1, 1, 0, 0, 1), 49.4, "c1")], "ts timestamp, v float, k string")
    assert pts.select(point_text("speed", F.col("v"), F.col("ts"), F.col("k"))).first()[0] == \
        "speed,key=c1 value=49.4 1000"


def test_every_finite_float_reads_back(spark):
    import numpy as np
    from tributary.functions.numbers import shortest_float_text
    values = [1e-38, 1e-20, 0.00012345678, 0.1, 1.0, -40.7, 16777216.0, 1.5e20, 3e38, 0.0]
    df = spark.createDataFrame([(float(np.float32(v)),) for v in values], "v float")
    for r in df.select("v", shortest_float_text(F.col("v")).alias("t")).collect():
        assert np.float32(r.t) == np.float32(r.v), r


def test_lines_with_faulty_fields_are_set_aside(spark, tmp_path):
    from tributary.operators.mail import body_terms
    from tributary.sources.access_log import parse_access_log
    from tributary.sources.edge_list import read_edge_list, read_weighted_string_edges
    from tributary.sources.text import read_delimited
    line = 'h - - [01/Oct/2025:23:30:{} -0400] "GET /a HTTP/1.0" 200 5'
    log = spark.createDataFrame([(line.format("59"),), (line.format("60"),)], "line string")
    assert sorted(r.parsed for r in parse_access_log(log).collect()) == [False, True]
    mails = spark.createDataFrame([("a", "word word\u0085 word\u2028 w1")], "message_id string, body string")
    assert [r.word for r in body_terms(mails).collect()] == ["word"]
    people = str(tmp_path / "people")
    spark.createDataFrame([("1, Ann, 30",), (", Bob, 4",), ("2, Cy,",), ("3,, 9",)], "v string").write.text(people)
    assert sorted(r.id for r in read_delimited(spark, people, "id bigint, name string, age int")
                  .where("_bad IS NULL").collect()) == [1, 3]
    edges, bad = str(tmp_path / "edges"), str(tmp_path / "bad")
    spark.createDataFrame([("1\t2",), ("x 3",), ("# note",)], "v string").write.text(edges)
    assert read_edge_list(spark, edges, quarantine=bad).collect() == [(1, 2)]
    assert [r.value for r in spark.read.text(bad).collect()] == ["x 3"]
    named = str(tmp_path / "named")
    spark.createDataFrame([("a b\tB\t1.250e+00",), ("a\tb",), ("a\tb\t0",), ("\tb\t1",), ("a\tb\t1\t2",)],
                          "v string").write.text(named)
    assert read_weighted_string_edges(spark, named).collect() == [("a b", "B", 1.25)]


def test_telemetry_lines_are_split_once(spark):
    from tributary.sources.car_events import parse_car_lines
    lines = spark.range(3).selectExpr("string(id) AS line")
    assert parse_car_lines(lines)._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
