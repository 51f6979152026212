"""Quality rules for documents, and for the hosts that publish them.

Each document is tested alone first: too few words, or too many words inside
repeated five-word windows. The failures are then counted by host. A host with few
documents says little about itself, so its failure rate is drawn towards the rate of
all hosts with a beta prior, whose strength is estimated from how much the hosts
differ. Documents of a host that fails nearly always are rejected with it.

Everything is a column expression, so Spark runs it without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.skew import lookup
from tributary.session import stored

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame, *carry: str) -> DataFrame:
    """Word and repetition counts of every whole text, beside ``doc_id`` and the columns to ``carry``.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters
    ``#*$%&|<>``; ``n_dup_lines``, the lines with a word that equal an earlier line;
    ``n_repeat_words``, the words inside five-word windows that occur twice or more in
    the text. All are zero for a null or blank text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counted = docs.select("doc_id", *carry, _words(text).alias("words"), lines.alias("lines"),
                          _length_without(text, BLANKS).cast("bigint").alias("word_chars"),
                          (F.length(text) - _length_without(text, SYMBOLS)).cast("bigint").alias("n_symbols"))
    base = ["doc_id", *carry, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    windows = F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW)))))
    hashed = counted.select("doc_id", *carry, F.size("words").cast("bigint").alias("n_words"), "word_chars", "n_symbols",
                            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
                            windows.alias("windows"))
    # Equal windows stand side by side once sorted; a text without any skips the sort.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.select(*base, F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).alias("ordered"))
    found = ordered.select(*base, F.sort_array(F.array_compact(F.transform("ordered", lambda w, i: F.when(
        (w["hash"] == F.get("ordered", i - 1)["hash"]) | (w["hash"] == F.get("ordered", i + 1)["hash"]),
        w["at"])))).alias("found"))
    # Each repeated window adds its words up to where the next one begins.
    covered = F.aggregate(F.transform("found", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("found", i + 1) - at, F.lit(WINDOW)))), F.lit(0), lambda total, n: total + n)
    return found.select(*base, F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def host_failure_rates(tested: DataFrame, host: str = "source", failed: str = "base_failed") -> DataFrame:
    """Failure rate of every host, drawn towards the common rate: ``(host, n, failures, rate)``.

    The beta prior comes from the hosts themselves by the method of moments: the less
    the hosts' rates differ beyond chance, the stronger it is. With one host, or hosts
    that all agree, the prior weighs as much as all documents together. Rows without
    a host are left out.
    """
    hosts = (tested.where(F.col(host).isNotNull()).groupBy(host)
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(failed).cast("bigint")).alias("failures")))
    t = hosts.agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("n"), F.sum("failures").alias("f"),
                  F.sum(F.col("n").cast("double") * F.col("n")).alias("n2"),
                  F.sum(F.col("failures").cast("double") * F.col("failures") / F.col("n")).alias("f2n")).first()
    n, f = t["n"] or 1, t["f"] or 0
    mean = (f + 0.5) / (n + 1)
    chance = mean * (1 - mean)
    spread = n - (t["n2"] or 0) / n
    between = ((t["f2n"] or 0) - f * f / n - ((t["k"] or 1) - 1) * chance) / spread if spread else 0.0
    strength = min(max(chance / between - 1, 1.0), float(n)) if between > 0 else float(n)
    return hosts.withColumn("rate", (F.col("failures") + F.lit(mean * strength)) / (F.col("n") + F.lit(strength)))


def judge_documents(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20,
                    max_host_rate: float = 0.75) -> DataFrame:
    """Text statistics and verdict of every document.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent``
    percent of them in repeated windows. ``kept``: passed, and its host's shrunken
    failure rate is at most ``max_host_rate``. A document without a source is judged
    by its text alone. One row per input row.
    """
    failed = ((F.col("n_words") < min_words) |
              (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    tested = stored(text_statistics(docs, "source").withColumn("base_failed", failed), "text-statistics")
    hosts = stored(host_failure_rates(tested), "host-rates").select(
        "source", "n", (F.col("rate") > max_host_rate).alias("host_failed"))
    judged = lookup(tested.where("source IS NOT NULL"), hosts, "source", "n").drop("n").unionByName(
        tested.where("source IS NULL").withColumn("host_failed", F.lit(False)))
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
