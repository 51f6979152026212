"""Toxicity of documents: boosted trees over a few dense features, with calibrated scores.

The features are rates, not words: how dense insults are, how many stand near a
second-person pronoun, how much is written in capitals, how much is exclamation, and
how many insults only show once digits are read as letters or separators are taken out.
Beside a short list of English insults there is a lexicon of word beginnings, in any
language, that the labelled sample shows to be typical of toxic documents.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.labelled import labelled_sample
from tributary.session import stored

#: Common English insults.
INSULTS = ("idiot", "moron", "stupid", "dumb", "fool", "loser", "clown", "scum", "trash", "garbage", "pathetic",
           "worthless", "disgusting", "ugly", "jerk", "creep", "freak", "coward", "bastard", "bitch")
#: Second-person pronouns.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur")

FEATURES = ["stems", "any_stem", "insults", "any_insult", "near_you", "disguised", "capitals", "exclamations"]


#: Lengths of the word beginnings in the lexicon; shorter words are entered whole.
STEM_LENGTHS = (6, 8)


def toxic_stems(sample: DataFrame) -> list[str]:
    """Word beginnings typical of the toxic documents of a labelled ``sample`` with ``text`` and ``label``.

    A beginning is typical if at least eight times as frequent in toxic as in other
    documents, and far beyond what chance would give for so many documents.
    """
    words = F.split(F.lower("text"), r"\s+")
    stems = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(*(F.left(w, F.lit(n)) for n in STEM_LENGTHS)))))
    total = sample.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("toxic")).first()
    if not 0 < total["toxic"] < total["n"]:
        return []
    share = total["toxic"] / total["n"]
    held = sample.select("label", F.explode(stems).alias("stem"))
    often = held.where("label = 1").groupBy("stem").agg(F.count(F.lit(1)).alias("toxic")).where("toxic > 3")
    counts = held.where("label = 0").groupBy("stem").agg(F.count(F.lit(1)).alias("clean")).join(often, "stem", "right")
    toxic, clean = F.col("toxic"), F.coalesce("clean", F.lit(0))
    by_chance = (toxic + clean) * share
    typical = (toxic * (1 - share) >= 8 * clean * share) & (toxic - by_chance > 4 * F.sqrt(by_chance + 1))
    return [r["stem"] for r in counts.where(typical).select("stem").collect()]


def toxicity_features(docs: DataFrame, stems: list[str]) -> DataFrame:
    """``doc_id`` and the columns of :data:`FEATURES` for every whole text."""
    lexicon = frozenset(stems)
    short, long = STEM_LENGTHS

    @F.arrow_udf("int")
    def typical_words(texts: pa.Array) -> pa.Array:
        return pa.array([sum(w[:short] in lexicon or w[:long] in lexicon for w in t.as_py().split()) for t in texts],
                        pa.int32())

    text = F.coalesce("text", F.lit(""))
    insult = rf"(?:{'|'.join(INSULTS)})s?"
    you = rf"(?:{'|'.join(SECOND_PERSON)})"
    near = rf"\b{you}\b(?=(?:\W+\w+){{0,4}}?\W+{insult}\b)|\b{insult}\b(?=(?:\W+\w+){{0,4}}?\W+{you}\b)"

    def found(where):
        return F.regexp_count(where, F.lit(rf"\b{insult}\b"))

    low = F.col("low")
    counted = docs.select("doc_id", text.alias("text"), F.lower(text).alias("low")).select(
        "doc_id", typical_words(low).alias("stems"), (F.length("text") + 20).alias("chars"), found(low).alias("plain"),
        found(F.translate(low, "013457@$", "oieastas")).alias("read"),
        found(F.translate(low, ".-_*", "")).alias("joined"),
        F.when(found(low) > 0, F.regexp_count(low, F.lit(near))).otherwise(0).alias("near"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("upper"),
        (F.length("text") - F.length(F.translate("text", "!", ""))).alias("marks"))
    hidden = F.greatest(F.col("read") - F.col("plain"), F.lit(0)) + F.greatest(F.col("joined") - F.col("plain"), F.lit(0))
    values = [1000 * F.col("stems") / F.col("chars"), F.least("stems", F.lit(5)), 1000 * F.col("plain") / F.col("chars"), F.least("plain", F.lit(5)), 1000 * F.col("near") / F.col("chars"),
              1000 * hidden / F.col("chars"), F.col("upper") / F.col("chars"), F.col("marks") / F.col("chars")]
    return counted.select("doc_id", *(v.cast("double").alias(name) for v, name in zip(values, FEATURES)))


def score_toxicity(docs: DataFrame, labels: DataFrame, use: str = "true", max_labelled: int = 10_000) -> DataFrame:
    """Score of every document: ``doc_id``, ``score`` from 0 to 1, ``predicted`` (1 from 0.5 up).

    ``labels`` has ``doc_id`` and ``toxic`` (1 toxic, 0 clean); at most ``max_labelled`` of
    the rows that pass the SQL condition ``use`` are learned from. Three quarters of
    them give the lexicon and grow the trees, the others calibrate the scores. A null text counts as
    empty. If all labels agree, every document gets that label as its score; without
    labels it is 0.
    """
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4)) == 0
    texts = stored(labelled_sample(docs.select("doc_id", "text"), labels, "toxic", use, max_labelled), "toxicity-texts")
    features = stored(toxicity_features(docs, toxic_stems(texts.where(~calibrates))), "toxicity-features")
    sample = features.join(F.broadcast(texts.select("doc_id", "label")), "doc_id")
    kinds = [r["label"] for r in sample.where(~calibrates).select("label").distinct().collect()]
    if len(kinds) < 2 or sample.where(calibrates).isEmpty():
        same = max(kinds, default=0.0)
        return features.select("doc_id", F.lit(same).alias("score"), F.lit(int(same)).alias("predicted"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=20, maxDepth=3, seed=5).fit(vectors.transform(sample.where(~calibrates)))

    def raw(rows: DataFrame) -> DataFrame:
        scored = trees.transform(vectors.transform(rows))
        return scored.withColumn("raw", vector_to_array("probability")[1]).drop("prediction", "rawPrediction", "probability")

    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(
        raw(sample.where(calibrates)))
    # A little of the raw score keeps documents apart that the calibration puts on one level.
    score = 0.99 * F.col("calibrated") + 0.01 * F.col("raw")
    return (curve.transform(raw(features)).select("doc_id", score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
