import pytest

from tributary.plans import weblogs as plan
from tests.oracle import assert_same, duck_rows, spark_rows

CASES = [
    (plan.ingest_access_log_table, plan.INGEST_ACCESS_LOG_SQL),
    (plan.log_line_counts, plan.LOG_LINE_COUNTS_SQL),
    (plan.distinct_clients, plan.DISTINCT_CLIENTS_SQL),
    (plan.content_size_stats, plan.CONTENT_SIZE_STATS_SQL),
    (plan.status_code_share, plan.STATUS_CODE_SHARE_SQL),
    (plan.forbidden_requests, plan.FORBIDDEN_REQUESTS_SQL),
    (plan.enrich_requests, plan.ENRICH_REQUESTS_SQL),
    (plan.top_clients, plan.TOP_CLIENTS_SQL),
    (plan.site_visits, plan.SITE_VISITS_SQL),
    (plan.weekday_traffic, plan.WEEKDAY_TRAFFIC_SQL),
    (plan.client_weekday_traffic, plan.CLIENT_WEEKDAY_TRAFFIC_SQL),
    (plan.top_client_weekdays, plan.TOP_CLIENT_WEEKDAYS_SQL),
    (plan.top_sections, plan.TOP_SECTIONS_SQL),
    (plan.top_client_sections, plan.TOP_CLIENT_SECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck, sql)


def test_approx_daily_clients_within_five_percent(spark, duck, data_dir):
    got = dict(spark_rows(plan.approx_daily_clients(spark, data_dir)))
    want = dict(duck_rows(duck, plan.DAILY_CLIENTS_EXACT_SQL))
    assert got.keys() == want.keys()
    for d, exact in want.items():
        assert abs(got[d] - exact) <= 0.05 * exact


def test_local_date_and_dash_size(spark):
    from tributary.operators.weblogs import enrich_requests
    from tributary.sources.access_log import ingest_access_log, quarantined_lines
    # Made-up log lines for the test; the last five are deliberately broken.
    lines = spark.createDataFrame(
        [('h - - [03/Feb/2020:23:30:00 -0400] "GET /a/b/c HTTP/1.0" 304 -',),
         ('h - - [03/Feb/2020:23:30:00 -0400] "OPTIONS *" 200 12',),
         ('h - - [03/Okt/2020:23:30:00 -0400] "GET / HTTP/1.0" 200 12',),
         ('h - - [31/Feb/2020:23:30:00 -0400] "GET / HTTP/1.0" 200 12',),
         ('h - - [03/Feb/2020:23:30:00 -0400] "GET / HTTP/1.0" 200 12k',),
         ('',), (None,)], "line string")
    rows = enrich_requests(ingest_access_log(lines)).orderBy("section").collect()
    assert [r.section for r in rows] == ["*", "/a"]
    r = rows[1]
    assert str(r.date) == "2020-02-03" and r.day_of_week == 0 and r.content_size == 0
    assert str(r.ts) == "2020-02-04 03:30:00"
    assert [r.protocol for r in ingest_access_log(lines).where("method = 'OPTIONS'").collect()] == [""]
    assert quarantined_lines(lines).count() == 5
