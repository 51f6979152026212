import collections

import pytest

from tributary.plans import mail as plan
from tests.oracle import assert_same

CASES = [
    (plan.enrich_mails, plan.ENRICH_MAILS_SQL),
    (plan.mail_count, plan.MAIL_COUNT_SQL),
    (plan.reply_graph, plan.REPLY_GRAPH_SQL),
    (plan.member_of_month, plan.MEMBER_OF_MONTH_SQL),
    (plan.mail_term_frequency, plan.MAIL_TERM_FREQUENCY_SQL),
    (plan.mail_document_frequency, plan.MAIL_DOCUMENT_FREQUENCY_SQL),
    (plan.mail_tf_idf, plan.MAIL_TF_IDF_SQL),
    (plan.replies_by_message, plan.REPLIES_BY_MESSAGE_SQL),
    (plan.export_mail_records, plan.EXPORT_MAIL_RECORDS_SQL),
    (plan.ingest_mail_records, plan.INGEST_MAIL_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck, sql)


def _brute_weighted(edges, rounds=20):
    ids = sorted({x for a, b, _ in edges for x in (a, b)})
    n = len(ids)
    tot = collections.Counter()
    for a, _, w in edges:
        tot[a] += w
    r = {v: 1.0 / n for v in ids}
    for _ in range(rounds):
        s = collections.defaultdict(float)
        for a, b, w in edges:
            s[b] += w / tot[a] * r[a]
        r = {v: 0.85 * s[v] + 0.15 / n for v in ids}
    return r


def test_reply_pagerank_and_top_members(spark, duck, data_dir):
    edges = duck.sql(plan.REPLY_GRAPH_SQL).fetchall()
    want = _brute_weighted(edges)
    got = {r.email: r.rank for r in plan.reply_pagerank(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)
    top = [r.email for r in plan.top_reply_members(spark, data_dir).collect()]
    assert top == [k for k, _ in sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))][:10]


def test_tf_idf_small_case(spark):
    from tributary.operators.mail import tf_idf
    # Made-up mail bodies for the test.
    docs = spark.createDataFrame([("d1", "Cat cat dog,"), ("d2", "the cat dog"), ("d3", "123")],
                                 "message_id string, body string")
    got = {(r.message_id, r.word): r.score for r in tf_idf(docs).collect()}
    assert got == {("d1", "cat"): 3.0, ("d2", "cat"): 1.5, ("d2", "dog"): 3.0}


def test_member_of_month_keeps_ties(spark):
    import datetime as dt
    from tributary.operators.mail import member_of_month
    t = dt.datetime(2025, 10, 3)
    # Made-up senders for the test.
    rows = [("1", t, "A <a@x.org>", "s", "b", None), ("2", t, "B <b@x.org>", "s", "b", None)] + \
        [(f"c{i}", t, "ci-bot@dev.example.org", "s", "b", None) for i in range(3)]
    mails = spark.createDataFrame(rows, "message_id string, ts timestamp, sender string, subject string,"
                                        " body string, reply_to string")
    assert sorted(r.email for r in member_of_month(mails).collect()) == ["a@x.org", "b@x.org"]
