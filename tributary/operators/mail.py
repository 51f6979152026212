"""Mailing-list archive analysis: activity, reply graph, member of the month, TF-IDF.

Input rows follow the ``mails`` schema ``(message_id, ts, sender, subject,
body, reply_to)``. :func:`distinct_mails` keeps one row per ``message_id``
(the one with the smallest body) and every other job starts from it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.mail import month_of, sender_address
from tributary.operators.forest import forest_roots
from tributary.operators.relational import dedup_by_key
from tributary.session import stored

# Automated senders left out of the reply graph.
REPLY_GRAPH_BOTS = ["tracker-bot@dev.example.org", "ci-bot@dev.example.org"]

# Automated senders left out of the member-of-the-month ranking.
MEMBER_OF_MONTH_BOTS = ["tracker-bot@dev.example.org", "ci-bot@dev.example.org",
                        "no-reply@dev.example.org"]

# Stop words removed from mail bodies before term statistics.
STOP_WORDS = ["the", "i", "a", "an", "at", "are", "am", "for", "and", "or", "is", "there", "it",
              "this", "that", "on", "was", "by", "of", "to", "in", "message", "not", "be", "with",
              "you", "have", "as", "can"]

MAIL_COLUMNS = ["message_id", "ts", "sender", "subject", "body", "reply_to"]


def distinct_mails(mails: DataFrame) -> DataFrame:
    """One row per message id: the copy with the smallest body in code-point order."""
    return dedup_by_key(mails.select(*MAIL_COLUMNS), ["message_id"], ["body"])


def enrich_mails(mails: DataFrame) -> DataFrame:
    """Add ``month`` (``yyyy-MM``) and ``email`` (the sender's plain address)."""
    return mails.withColumn("month", month_of(F.col("ts"))).withColumn(
        "email", sender_address(F.col("sender")))


def exclude_senders(mails: DataFrame, bots: Sequence[str], column: str = "email") -> DataFrame:
    """Drop mails whose address is in ``bots``."""
    return mails.where(~F.col(column).isin(list(bots)))


def mail_count(mails: DataFrame) -> DataFrame:
    """Mails per month and sender address, automated senders included."""
    return (enrich_mails(mails).groupBy("month", "email")
            .agg(F.count(F.lit(1)).alias("cnt")))


def reply_graph(mails: DataFrame, bots: Sequence[str] = REPLY_GRAPH_BOTS) -> DataFrame:
    """``(replier, author, cnt)``: replies between human senders, self-replies included.

    A self-join of replies to their parents on ``reply_to = message_id``; both
    sides lose their bots first so the join only sees human mail.
    """
    m = exclude_senders(enrich_mails(mails), bots)
    replies = m.where(F.col("reply_to").isNotNull()).select(
        F.col("reply_to").alias("parent_id"), F.col("email").alias("replier"))
    parents = m.select(F.col("message_id").alias("parent_id"), F.col("email").alias("author"))
    return (replies.join(parents, "parent_id")
            .groupBy("replier", "author").agg(F.count(F.lit(1)).alias("cnt")))


def member_of_month(mails: DataFrame, bots: Sequence[str] = MEMBER_OF_MONTH_BOTS) -> DataFrame:
    """The most active human sender(s) of each month; every tie is kept.

    The rank runs over the per-(month, sender) counts, a table far smaller than
    the archive, and Spark limits each month's window to its top group.
    """
    counts = (exclude_senders(enrich_mails(mails), bots)
              .groupBy("month", "email").agg(F.count(F.lit(1)).alias("cnt")))
    w = Window.partitionBy("month").orderBy(F.desc("cnt"))
    return counts.withColumn("_r", F.rank().over(w)).where("_r = 1").select("month", "email")


def replies_by_message(mails: DataFrame) -> DataFrame:
    """For each mail with answers, the sorted distinct ids of its direct replies."""
    replies = mails.where(F.col("reply_to").isNotNull()).select(
        F.col("reply_to").alias("message_id"), F.col("message_id").alias("reply_id"))
    return (replies.join(mails.select("message_id"), "message_id", "left_semi")
            .groupBy("message_id").agg(F.array_sort(F.collect_set("reply_id")).alias("replies")))


def mail_threads(mails: DataFrame) -> DataFrame:
    """Size, senders, depth and time span of every discussion.

    Mails joined by replies, however far, form a thread named after its first mail; where
    replies run in a circle, after the smallest message id in it. A reply to a mail that
    is not in the archive starts a thread. Repeated ids count once.
    """
    once = stored(enrich_mails(dedup_by_key(mails.select("message_id", "body", "ts", "sender", "reply_to"), ["message_id"],
                                            ["body", "ts", "sender", "reply_to"])).drop("body", "month"), "mail-headers")
    roots = forest_roots(once.select(F.col("message_id").alias("id"), F.col("reply_to").alias("parent")))
    return (once.join(roots.withColumnRenamed("id", "message_id"), "message_id").groupBy(F.col("root").alias("thread_id"))
            .agg(F.count(F.lit(1)).alias("mails"), F.count_distinct("email").alias("senders"), F.max("depth").alias("depth"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def body_terms(mails: DataFrame, stop_words: Sequence[str] = STOP_WORDS,
               id_col: str = "message_id", text_col: str = "body") -> DataFrame:
    """``(id, word)`` for every term occurrence of a body.

    Bodies split on space, tab, line feed, carriage return and form feed; tokens
    are lower-cased and kept only when made wholly of ASCII letters and not a
    stop word.
    """
    tokens = mails.select(id_col, F.explode(F.split(F.lower(F.col(text_col)), r"[ \t\n\r\f]+")).alias("word"))
    return tokens.where(F.col("word").rlike(r"^[a-z]+\z") & ~F.col("word").isin(list(stop_words)))


def term_frequency(mails: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``(message_id, word, tf)``: occurrences of each term in each body."""
    return (body_terms(mails, stop_words).groupBy("message_id", "word")
            .agg(F.count(F.lit(1)).alias("tf")))


def document_frequency_from_tf(tf: DataFrame) -> DataFrame:
    """``(word, df)`` from a term-frequency table: one (mail, word) row per mail containing it."""
    return tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))


def document_frequency(mails: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``(word, df)``: number of mails whose body contains each term."""
    return document_frequency_from_tf(term_frequency(mails, stop_words))


def tf_idf(mails: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``(message_id, word, score)`` with ``score = tf * (N / df)`` and no logarithm.

    ``N`` counts every mail, also those without terms; it is a one-row table
    joined to every term row.
    """
    tf = term_frequency(mails, stop_words)
    df = document_frequency_from_tf(tf)
    n = mails.agg(F.count(F.lit(1)).cast("double").alias("_n"))
    return (tf.join(df, "word").crossJoin(F.broadcast(n))
            .select("message_id", "word",
                    (F.col("tf") * (F.col("_n") / F.col("df"))).cast("double").alias("score")))


def _products(rows: np.ndarray, words: np.ndarray, values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of the sparse vectors ``left`` and ``right``, whose entries are ``values`` at (row, word)."""
    shared = np.bincount(words) > 1
    keep = shared[words]
    rows, words, values = rows[keep], (np.cumsum(shared) - 1)[words[keep]], values[keep]
    total, size = np.zeros((len(left), len(right))), max(left.max(), right.max()) + 1
    for start in range(0, shared.sum(), 2048):  # some columns at a time, which bounds the dense part
        part = (words >= start) & (words < start + 2048)
        dense = np.zeros((size, min(2048, shared.sum() - start)))
        dense[rows[part], words[part] - start] = values[part]
        total += dense[left] @ dense[right].T
    return total


def _compare_finders(threshold: float):
    """Compares the mails that one word brings together; a pair counts only at the first word that both hold."""
    def compare(mails: pa.Table) -> pa.Table:
        mails = mails.sort_by("message_id").combine_chunks()
        low, high, own = (mails[c].to_numpy() for c in ("low", "high", "own"))
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        a = b = np.zeros(0, int)
        similarity = np.zeros(0)
        if len(left) and len(right):
            lists = mails["words"].combine_chunks()
            sizes = pc.list_value_length(lists).to_numpy()
            rows = np.repeat(np.arange(len(sizes)), sizes)
            places = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            words = lists.flatten().dictionary_encode().indices.to_numpy()
            rarer = places < mails["place"].to_numpy()[rows]
            similar = _products(rows[~rarer], words[~rarer], mails["weights"].combine_chunks().flatten().to_numpy(), left, right)
            met = _products(rows[rarer], words[rarer], np.ones(rarer.sum()), left, right) if rarer.any() else 0
            i, j = np.nonzero((similar >= threshold) & (met == 0))
            a, b, similarity = left[i], right[j], similar[i, j]
            if low[0] == high[0]:
                once = a < b
                a, b, similarity = a[once], b[once], similarity[once]
        ids = mails["message_id"]
        return pa.table({"message_id": ids.take(pa.array(np.minimum(a, b))), "other_id": ids.take(pa.array(np.maximum(a, b))),
                         "similarity": similarity})
    return compare


def similar_mails(mails: DataFrame, threshold: float = 0.3, stop_words: Sequence[str] = STOP_WORDS,
                  block: int = 1000) -> DataFrame:
    """Pairs of mails whose TF-IDF vectors have a cosine of at least ``threshold``.

    Returns ``message_id`` (the smaller), ``other_id`` and ``similarity``. The words of every
    mail are ordered from rare to common. The words at the end whose weights together have
    a length below the threshold cannot make a pair similar alone, so a similar pair shares a
    word before them. Each mail is sent to the words before them and compared there with the
    others; only similar pairs leave the task. What is shuffled thus grows with the mails and
    not with the pairs compared. A word that brings together more than ``block`` mails is dealt
    to several tasks.

    A pair counts at the first word that both hold, where its similarity is at most the product
    of the lengths that both vectors have from there on. So a mail is left out at a word where
    even the longest rest of a vector is too short for it, and takes along only the weights from
    that word on.
    """
    scores = stored(tf_idf(mails, stop_words), "mail-scores")
    lengths = scores.groupBy("message_id").agg(F.sqrt(F.sum(F.col("score") * F.col("score"))).alias("length"))
    # A word of one mail only is part of its length but of no pair. Numbers take less room in the vectors than words.
    holders = stored(scores.groupBy("word").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1").withColumn(
        "number", F.monotonically_increasing_id()), "mail-words")
    # The length from each word on, summed up from the last word, as a running total costs one step for a word.
    onwards = Window.partitionBy("message_id").orderBy(F.desc("holders"), F.desc("number")).rowsBetween(Window.unboundedPreceding, 0)
    enough = threshold - 1e-9
    weights = stored(scores.join(holders, "word").join(lengths, "message_id").select(
        "message_id", "number", "holders", (F.col("score") / F.col("length")).alias("weight")).withColumn(
        "rest", F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(onwards))).withColumn(
        "rest", F.when(F.col("rest") >= enough, F.col("rest"))), "mail-weights")
    blocks = weights.where("rest IS NOT NULL").groupBy("number").agg(
        F.count(F.lit(1)).alias("n"), F.max("rest").alias("longest")).where("n > 1").select(
        "number", "longest", F.ceil(F.col("n") / block).alias("blocks"))
    telling = F.col("rest") * F.col("longest") >= enough
    vectors = weights.join(blocks, "number", "left").groupBy("message_id").agg(F.array_sort(F.collect_list(
        F.struct("holders", "number", "weight", F.when(telling, F.col("blocks")).alias("blocks")))).alias("v"))
    finders = vectors.select("message_id", F.col("v.number").alias("words"), F.col("v.weight").alias("weights"),
                             F.posexplode("v.blocks").alias("place", "blocks")).where("blocks IS NOT NULL").withColumn(
        "weights", F.slice("weights", F.col("place") + 1, F.size("weights")))
    own = F.pmod(F.xxhash64("message_id"), F.col("blocks"))
    dealt = finders.select("*", F.get("words", F.col("place")).alias("word"), own.alias("own"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("met"))
    return (dealt.select("word", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "own", "message_id",
                         "words", "weights", "place")
            .groupBy("word", "low", "high").applyInArrow(_compare_finders(threshold), "message_id string, other_id string, similarity double"))
