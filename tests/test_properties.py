"""Properties: tokenizers against plain Python, partition independence, JVM-only plans."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.operators.text import word_count

# Made-up text for the test: letters, punctuation and several kinds of white space.
ALPHABET = st.sampled_from(list("abcAB .,;:?!-\t\n\r\f\u00e9_1\u00a0\u2003x\u0085\x0b"))
TEXTS = st.lists(st.text(ALPHABET, max_size=30), min_size=1, max_size=12)

PUNCT = ".,;:?!-"
WHITE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def _expected(texts, mode):
    out = {}
    for t in texts:
        if mode == "whitespace":
            toks = [w for w in re.split(r"[ \t\n\r\f]+", t) if w]
        elif mode == "strip":
            toks = [w.strip(PUNCT) for w in re.split("[" + re.escape(WHITE) + "]+", t) if w]
        else:
            toks = re.findall(r"[a-z0-9_]+", t.lower())
        for w in toks:
            out[w] = out.get(w, 0) + 1
    return out


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_tokenizers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for mode in ("whitespace", "strip", "nonword"):
        got = {r.word: r.cnt for r in word_count(df, mode).collect()}
        assert got == _expected(texts, mode), mode


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from tributary.operators import telemetry as car_ops
    from tributary.operators.trades import enrich_trades
    from tributary.session import read_table
    cars = car_ops.distinct_events(read_table(spark, data_dir, "car_events"))
    shuffled = cars.repartition(13, F.rand(3))
    a = sorted(car_ops.driving_segments(cars).collect())
    b = sorted(car_ops.driving_segments(shuffled, bucket_seconds=600).collect())
    assert a == b
    trades = read_table(spark, data_dir, "trades")
    custs = read_table(spark, data_dir, "customer_updates")
    a = sorted(enrich_trades(trades, custs).collect())
    b = sorted(enrich_trades(trades.repartition(5), custs.repartition(3), bucket_seconds=3600).collect())
    assert a == b


def test_batch_plans_stay_in_the_jvm(spark, data_dir):
    from tributary.plans import graph, mail, rides, telemetry, text, trades, travel, users, weblogs
    jobs = [weblogs.top_client_sections, mail.mail_tf_idf, rides.route_cell_traffic, rides.popular_places_batch,
            telemetry.driving_segments, telemetry.driving_sessions_batch, trades.asof_enrich_trades,
            travel.travel_time_backtest, text.word_count_stripped, users.top_ten_users, graph.graph_triplets]
    for job in jobs:
        plan = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__
