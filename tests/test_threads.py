"""Threads and similar mails of an archive, and suggestions in a follow graph."""

import datetime as dt
import pathlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tributary.operators.forest import forest_roots
from tributary.operators.graph import follow_suggestions
from tributary.plans import graph, mail
from tributary.session import shared_dir


def _climb(parents):
    """Root and distance of every node, one node at a time."""
    out = {}
    for node in parents:
        path = [node]
        while parents.get(path[-1]) in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        after = parents.get(path[-1])
        root = min(path[path.index(after):]) if after in parents else path[-1]
        out[node] = root, path.index(root) if root in path else None
    return out


def _roots(spark, parents):
    nodes = spark.createDataFrame(list(parents.items()), "id string, parent string").repartition(3)
    rows = forest_roots(nodes).collect()
    assert len(rows) == len(parents)
    return {r.id: (r.root, r.depth) for r in rows}


def test_forest_with_circles(spark):
    rng = random.Random(3)
    parents = {f"n{k}": f"n{rng.randrange(140)}" for k in range(120)}  # some parents are no nodes
    parents |= {f"t{k}": f"t{rng.randrange(k)}" if k else None for k in range(60)}
    parents |= {"self": "self", "below": "self", "b": "a", "a": "b", "tail0": "tail1", "tail1": "b"}
    assert _roots(spark, parents) == _climb(parents)


def test_chain_of_ten_thousand(spark):
    chain = {f"m{k:05}": f"m{k - 1:05}" if k else None for k in range(10_000)}
    assert _roots(spark, chain) == {m: ("m00000", int(m[1:])) for m in chain}


def test_threads(spark, duck, data_dir):
    assert_same(mail.mail_threads(spark, data_dir), duck, mail.MAIL_THREADS_SQL)


def test_threads_of_replies_in_a_circle(spark):
    at = [dt.datetime(2025, 11, 1, k) for k in range(4)]
    mails = spark.createDataFrame(  # made-up mails: b and c answer each other, d answers c
        [("c", at[0], "Ann <ann@x.org>", "b"), ("b", at[1], "ANN@x.org", "c"), ("d", at[2], "bob@x.org", "c"),
         ("d", at[2], "bob@x.org", "c"), ("e", at[3], "bob@x.org", "gone")],
        "message_id string, ts timestamp, sender string, reply_to string").withColumn("body", F.lit("")).withColumn("subject", F.lit(None))
    assert sorted(map(tuple, mail.ops.mail_threads(mails).collect())) == [
        ("b", 3, 2, 2, at[0], at[2]), ("e", 1, 1, 0, at[3], at[3])]


def test_similar_mails(spark, duck, data_dir):
    assert_same(mail.similar_mails(spark, data_dir), duck, mail.SIMILAR_MAILS_SQL)


def test_similar_mails_store_no_pairs_that_are_compared(spark, duck):
    rng = random.Random(3)
    words = [a + b for a in "bdfgklmnprst" for b in ("eno", "iru", "ola")]
    at = dt.datetime(2025, 11, 1)
    mails = [(f"m{k:03}", at, "ann@x.org", "s", " ".join(rng.choices(words, k=6)), None) for k in range(300)]  # made-up mails
    duck.execute("CREATE OR REPLACE TEMP TABLE alike (message_id VARCHAR, ts TIMESTAMP, sender VARCHAR, subject VARCHAR, body VARCHAR, reply_to VARCHAR)")
    duck.executemany("INSERT INTO alike VALUES (?, ?, ?, ?, ?, ?)", mails)
    rows = spark.createDataFrame(mails, "message_id string, ts timestamp, sender string, subject string, body string, reply_to string")
    folder = pathlib.Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    similar = mail.ops.similar_mails(rows, block=40)
    assert_same(similar, duck, mail.SIMILAR_MAILS_SQL.replace("FROM mails", "FROM alike"))
    stored = [spark.read.parquet(str(f)).count() for f in set(folder.iterdir()) - before if any(f.glob("*.parquet"))]
    assert 0 < sum(stored) < 3 * 6 * len(mails)



def test_mails_go_only_to_words_where_they_can_be_similar(spark, monkeypatch):
    at = dt.datetime(2025, 11, 1)
    bodies = [f"{rare} common common" for rare in ("red", "green", "blue", "white", "black") for _ in range(2)] + ["", None]  # made-up mails
    mails = spark.createDataFrame([(f"m{k:02}", at, "ann@x.org", "s", body, None) for k, body in enumerate(bodies)],
                                  "message_id string, ts timestamp, sender string, subject string, body string, reply_to string")
    pairs = mail.ops.similar_mails(mails).collect()
    assert sorted((r.message_id, r.other_id, round(r.similarity, 9)) for r in pairs) == [
        (f"m{k:02}", f"m{k + 1:02}", 1.0) for k in range(0, 10, 2)]
    monkeypatch.setattr(mail.ops, "_compare_finders", lambda threshold: lambda met: pa.table(
        {"message_id": met["message_id"], "other_id": met["message_id"], "similarity": [1.0] * met.num_rows}))
    assert sorted(r.message_id for r in mail.ops.similar_mails(mails).collect()) == [f"m{k:02}" for k in range(10)]


def test_suggestions(spark, duck, data_dir):
    assert_same(graph.follow_suggestions(spark, data_dir), duck, graph.FOLLOW_SUGGESTIONS_SQL)


def test_suggestions_through_a_split_hub(spark, duck):
    rng = random.Random(8)
    links = [(k, 1) for k in range(2, 90)] + [(1, k) for k in range(2, 60)] + [(rng.randrange(100), rng.randrange(100)) for _ in range(300)]
    persons, edges = spark.range(95), spark.createDataFrame(links, "src long, dst long")
    duck.execute("CREATE OR REPLACE TEMP TABLE hub_links (src BIGINT, dst BIGINT)")
    duck.executemany("INSERT INTO hub_links VALUES (?, ?)", links)
    sql = graph.FOLLOW_SUGGESTIONS_SQL.replace("person_links", "hub_links").replace("SELECT id FROM persons", "SELECT range FROM range(95)")
    assert_same(follow_suggestions(persons, edges, pairs_per_task=40), duck, sql)
