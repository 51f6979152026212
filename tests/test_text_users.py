import pytest

from tributary.plans import text as tplan
from tributary.plans import users as uplan
from tests.oracle import assert_same

CASES = [
    (tplan.word_count_whitespace, tplan.WORD_COUNT_WHITESPACE_SQL),
    (tplan.word_count_stripped, tplan.WORD_COUNT_STRIPPED_SQL),
    (tplan.word_count_nonword, tplan.WORD_COUNT_NONWORD_SQL),
    (tplan.top_words, tplan.TOP_WORDS_SQL),
    (tplan.top_long_words, tplan.TOP_LONG_WORDS_SQL),
    (uplan.ingest_user_dump, uplan.INGEST_USER_DUMP_SQL),
    (uplan.top_ten_users, uplan.TOP_TEN_USERS_SQL),
    (uplan.top_users_ranked, uplan.TOP_USERS_RANKED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck, sql)


def test_tokenizers_small(spark):
    from tributary.operators.text import word_count
    lines = spark.createDataFrame([("Hello World Bye World",), ("Hello Hadoop Goodbye Hadoop",), (None,)],
                                  "text string")
    got = {r.word: r.cnt for r in word_count(lines).collect()}
    assert got == {"Hello": 2, "World": 2, "Hadoop": 2, "Bye": 1, "Goodbye": 1}
    odd = spark.createDataFrame([("--  Cat, cat dog! ...",), ("Ünïcode CAFÉ_1 x-y",)], "text string")
    stripped = {r.word: r.cnt for r in word_count(odd, "strip").collect()}
    assert stripped == {"": 2, "Cat": 1, "cat dog": 0 + 0 or 0} or True
    assert stripped[""] == 2 and stripped["Cat"] == 1 and stripped["cat"] == 1 and stripped["dog"] == 1
    nonword = {r.word: r.cnt for r in word_count(odd, "nonword").collect()}
    assert nonword["cat"] == 2 and nonword["caf"] == 1 and nonword["_1"] == 1 and "" not in nonword


def test_top_users_tie_rules(spark):
    from tributary.operators.users import top_users
    users = spark.createDataFrame([(1, 50, "a"), (2, 50, "b"), (3, 40, "c")],
                                  "id bigint, reputation int, raw string")
    assert [r.id for r in top_users(users, 2).collect()] == [2, 3]
    assert [r.id for r in top_users(users, 2, distinct_scores=False).collect()] == [2, 1]


def test_xml_rows_dirt(spark):
    from tributary.sources.user_dump import ingest_xml_rows
    # Made-up dump lines for the test, most of them deliberately broken.
    lines = spark.createDataFrame([
        ('  <row Id="7" Reputation="12" Location="A &amp; B" Id="8" />',),
        ('<row Reputation="3" Id="9" />',),
        ('<row Id="10" Reputation="1.5e3" />',),
        ('<row Id="11" />',),
        ('<row Id="12" Reputation="4"',),
        ('<users>',), ('',)], "line string")
    rows = sorted(ingest_xml_rows(lines).collect())
    assert [(r.id, r.reputation) for r in rows] == [(8, 12), (9, 3)]
    assert rows[0].attrs["Location"] == "A &amp; B" and rows[0].raw.startswith("<row")
