"""Users of a Q&A site: the best by reputation, readable profiles, and how long users stay."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.markup import decode_references, markup_to_text
from tributary.operators.relational import apply_python_udf


def top_users(users: DataFrame, k: int = 10, distinct_scores: bool = True) -> DataFrame:
    """The k best users by reputation, highest first.

    With ``distinct_scores`` (the default) each reputation value yields one
    record - the one with the largest id - and the k highest values are kept;
    columns ``reputation, id, raw``. Otherwise users (ids) are ranked by their
    best record, ties to the larger id; columns ``id, reputation, raw``.
    Both are a partial aggregation followed by a bounded top-k, so the many
    users sharing a low score never meet in one task.
    """
    if distinct_scores:
        best = users.groupBy("reputation").agg(F.max(F.struct("id", "raw")).alias("b"))
        return (best.orderBy(F.desc("reputation")).limit(k)
                .select("reputation", F.col("b.id").alias("id"), F.col("b.raw").alias("raw")))
    per_user = users.groupBy("id").agg(F.max(F.struct("reputation", "raw")).alias("b"))
    return (per_user.select("id", F.col("b.reputation").alias("reputation"), F.col("b.raw").alias("raw"))
            .orderBy(F.desc("reputation"), F.desc("id")).limit(k))


def one_per_id(users: DataFrame) -> DataFrame:
    """One record per user id: the one whose ``raw`` line comes first in code-point order."""
    first = users.groupBy("id").agg(F.min_by(F.struct("reputation", "attrs", "raw"), "raw").alias("u"))
    return first.select("id", "u.reputation", "u.attrs", "u.raw")


def dump_time(text: Column) -> Column:
    """Time of a text like ``2020-01-14T15:15:59.084`` in the session time zone; null if it is none."""
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?$"), text.try_cast("timestamp"))


def user_profiles(users: DataFrame, clean_about: Callable[[str], str] = markup_to_text) -> DataFrame:
    """``id, reputation, created, name, location, about`` per user, in readable text.

    Character references are decoded once in the three texts. ``clean_about`` is a Python
    function that then turns the decoded ``AboutMe``, which is HTML, into the text to keep; it
    gets no nulls, runs in batches in Python workers, and by default drops the tags. A user
    without an attribute has null there.
    """
    attrs = F.col("attrs")
    rows = one_per_id(users).select(
        "id", "reputation", dump_time(attrs["CreationDate"]).alias("created"), attrs["DisplayName"].alias("display_name"),
        attrs["Location"].alias("place"), attrs["AboutMe"].alias("about_me"))

    def decoded(text):
        return None if text is None else decode_references(text)

    def cleaned(text):
        return None if text is None else clean_about(decode_references(text))

    rows = apply_python_udf(rows, "name", decoded, "string", "display_name")
    rows = apply_python_udf(rows, "location", decoded, "string", "place")
    rows = apply_python_udf(rows, "about", cleaned, "string", "about_me")
    return rows.select("id", "reputation", "created", "name", "location", "about")


def user_retention(users: DataFrame) -> DataFrame:
    """How many users of each month's sign-ups were still seen a number of months later.

    Returns ``cohort`` (first day of the month), ``months_later`` from 0 to the longest stay of
    the cohort, ``users`` (size of the cohort) and ``active``. Users without a readable
    sign-up or last visit, or last seen in a month before they joined, are left out. Users are
    counted per cohort and length of stay first, so only those few counts are spread over months.
    """
    joined, seen = (dump_time(F.col("attrs")[name]) for name in ("CreationDate", "LastAccessDate"))
    months = (F.year("seen") - F.year("joined")) * 12 + F.month("seen") - F.month("joined")
    stays = (one_per_id(users).select(joined.alias("joined"), seen.alias("seen"))
             .select(F.trunc("joined", "month").alias("cohort"), months.alias("stay")).where("stay >= 0")
             .groupBy("cohort", "stay").agg(F.count(F.lit(1)).alias("n")))
    sized = stays.withColumn("users", F.sum("n").over(Window.partitionBy("cohort")))
    return (sized.select("cohort", "users", "n", F.explode(F.sequence(F.lit(0), "stay")).alias("months_later"))
            .groupBy("cohort", "months_later").agg(F.first("users").alias("users"), F.sum("n").alias("active")))
