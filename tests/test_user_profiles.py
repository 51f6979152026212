"""Readable user profiles and the retention of sign-ups."""

import pytest

from tests.oracle import assert_same
from tributary.functions.markup import decode_references, markup_to_text
from tributary.operators import users as ops
from tributary.plans import users
from tributary.sources.user_dump import ingest_xml_rows


@pytest.mark.parametrize("written,read", [
    ("&amp;lt;", "&lt;"),
    ("caf&#233; &#xE9; &#0000233;", "café é é"),
    ("&nbsp; &#xD800; &#0; &#9999999; &#x110000; &#99999999999; &#XE9; &amp", "&nbsp; &#xD800; &#0; &#9999999; &#x110000; &#99999999999; &#XE9; &amp"),
    ("&quot;&apos;&gt;&#128512;", "\"'>\N{GRINNING FACE}"),
])
def test_references_are_decoded_once(written, read):
    assert decode_references(written) == read


def test_markup_to_text():
    assert markup_to_text("<p>1 &lt; 2</p>\r\n\t<a href='x'\n>Mixed  CASE</a> <b") == "1 < 2 Mixed CASE <b"
    assert markup_to_text("<p></p>") == "" and markup_to_text("\u00a0x\u00a0") == "\u00a0x\u00a0"


def test_profiles_equal_sql(spark, duck, data_dir):
    assert_same(users.user_profiles(spark, data_dir), duck, users.USER_PROFILES_SQL)


def test_retention_equals_sql(spark, duck, data_dir):
    assert_same(users.user_retention(spark, data_dir), duck, users.USER_RETENTION_SQL)


def _dump(spark, *attributes):  # users made up for the test
    return ingest_xml_rows(spark.createDataFrame([(f"<row {a} />",) for a in attributes], "line string"))


def test_caller_cleans_about(spark):
    rows = _dump(spark, 'Id="1" Reputation="5" AboutMe="&lt;b&gt;Hi&lt;/b&gt;" CreationDate="2020-02-30T00:00:00.000"',
                 'Id="2" Reputation="1" DisplayName="&amp;lt;" CreationDate="2020-01-14T15:15:59.084"',
                 'Id="2" Reputation="0" DisplayName="first in order"')
    found = {r.id: r for r in ops.user_profiles(rows, lambda text: text.upper()).collect()}
    assert found[1].about == "<B>HI</B>" and found[1].created is None and found[1].name is None
    assert found[2].reputation == 0 and found[2].name == "first in order" and found[2].about is None and len(found) == 2


def test_retention_of_a_small_cohort(spark):
    def user(n, joined, seen):
        return f'Id="{n}" Reputation="1" CreationDate="{joined}T10:00:00.000" LastAccessDate="{seen}T09:00:00.000"'
    rows = _dump(spark, user(1, "2020-12-31", "2020-12-01"), user(2, "2020-12-01", "2021-02-28"), user(3, "2020-12-05", "2021-01-01"),
                 user(4, "2021-03-01", "2021-02-28"), 'Id="5" Reputation="1" CreationDate="2020-12-05T10:00:00.000"')
    found = sorted((str(r.cohort), r.months_later, r.users, r.active) for r in ops.user_retention(rows).collect())
    assert found == [("2020-12-01", 0, 3, 3), ("2020-12-01", 1, 3, 2), ("2020-12-01", 2, 3, 1)]
