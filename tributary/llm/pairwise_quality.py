"""Document quality learned from preferences: a Bradley-Terry model on text features.

Every pair of a good and a bad document says that the first is preferred. The model
gives each document the score w . x and the preference the probability
sigmoid(w . (x1 - x2)), so it is fitted by logistic regression on the feature
differences of all pairs, without an intercept. Scores have no natural zero; the border between
bad and good is the score quantile that cuts off the share of bad documents among
those with labels.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.host_quality import text_statistics
from tributary.llm.labelled import labelled_rows
from tributary.session import stored

#: The score at the border between bad and good documents.
BORDER = 0.3


def quality_features(docs: DataFrame, *carry: str) -> DataFrame:
    """``(doc_id, x array<double>)`` and the columns to ``carry``: rates of noise and repetition in every whole text."""
    text = F.coalesce("text", F.lit(""))

    def count(characters: str):
        return F.length(text) - F.length(F.translate(text, characters, ""))

    counted = text_statistics(
        docs.select("doc_id", "text", *carry, F.length(text).alias("chars"), count("!?").alias("marks"), count("|").alias("bars"),
                    count("0123456789").alias("digits"), F.regexp_count(text, F.lit(r"\p{Lu}")).alias("capitals"),
                    F.regexp_count(text, F.lit(r"(?<![^ ])([^ ]+)(?= \1(?![^ ]))")).alias("echoes")),
        "chars", "marks", "bars", "digits", "capitals", "echoes", *carry)
    words = F.col("n_words") + 5
    rates = [F.col("n_symbols") / words, F.col("marks") / words, F.col("bars") / words, F.col("digits") / words,
             F.col("capitals") / words, F.col("echoes") / words, F.col("n_repeat_words") / words,
             F.col("n_dup_lines") / words, 1 / words, F.col("word_chars") / words / 10]
    return counted.select("doc_id", *carry, F.array(*(F.log1p(10 * r) for r in rates)).alias("x"))


def compare_all(known: DataFrame, weights: np.ndarray, bins: int = 1000) -> tuple[int, float, np.ndarray, np.ndarray]:
    """How well ``weights`` explain that every good document is preferred to every bad one.

    Returns the number of pairs and, as means over all of them, the logistic loss, its gradient
    and its matrix of second derivatives. The pairs are never listed: documents
    of one label with nearly the same score are summed up, at most ``bins`` + 1 groups for each
    label, and each group meets all groups of the other label.
    """
    width = len(weights)
    x = [F.get("x", F.lit(i)) for i in range(width)]
    score = sum((F.lit(float(w)) * v for w, v in zip(weights, x)), F.lit(0.0))
    low, high = known.agg(F.min(score), F.max(score)).first()
    upper = np.triu_indices(width)
    rows = known.groupBy("label", F.floor((score - F.lit(low)) * F.lit(bins / ((high - low) or 1.0))).alias("bin")).agg(
        F.count(F.lit(1)), *(F.sum(v) for v in x), *(F.sum(x[i] * x[j]) for i, j in zip(*upper))).collect()

    def group(label: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sums = np.array([r[2:] for r in rows if r["label"] == label], dtype=float)
        squares = np.zeros((len(sums), width, width))
        squares[:, upper[0], upper[1]] = squares[:, upper[1], upper[0]] = sums[:, 1 + width:]
        return sums[:, 0], sums[:, 1:1 + width], squares

    (n_good, good, good_squares), (n_bad, bad, bad_squares) = group(1.0), group(0.0)
    pairs = n_good.sum() * n_bad.sum()
    lead = (good @ weights / n_good)[:, None] - (bad @ weights / n_bad)
    loss = n_good @ np.logaddexp(0, -lead) @ n_bad
    wrong = np.exp(-np.logaddexp(0, lead))
    slope = (wrong.T @ n_good) @ bad - (wrong @ n_bad) @ good
    doubt = wrong * (1 - wrong)
    mixed = good.T @ doubt @ bad
    curve = np.tensordot(doubt @ n_bad, good_squares, 1) + np.tensordot(doubt.T @ n_good, bad_squares, 1) - mixed - mixed.T
    return int(pairs), loss / pairs, slope / pairs, curve / pairs


def preference_weights(known: DataFrame, ridge: float = 1e-3, rounds: int = 50) -> list[float]:
    """Bradley-Terry weights from all pairs of a good and a bad document in ``known``, by Newton's method.

    ``ridge`` keeps the weights finite where the labels can be told apart without error.
    Without both kinds of label there is no preference to learn, and all weights are zero.
    """
    width = len(first["x"]) if (first := known.first()) else 0
    if known.select("label").distinct().count() < 2:
        return [0.0] * width
    weights, step, least = np.zeros(width), np.zeros(width), np.inf
    penalty = None
    for _ in range(rounds):
        _, loss, slope, curve = compare_all(known, weights + step)
        if penalty is None:  # with zero weights every pair is in doubt by 1/4, so this is the mean square of the differences
            penalty = ridge * 4 * np.diag(curve)
        loss += penalty @ (weights + step) ** 2 / 2
        if loss > least + 1e-9:  # too far
            step = step / 2
        else:
            weights, least = weights + step, loss
            step = -np.linalg.pinv(curve + np.diag(penalty), hermitian=True) @ (slope + penalty * weights)
        if np.abs(step).max() <= 1e-4 * max(1.0, np.abs(weights).max()):
            break
    return weights.tolist()


def score_quality(docs: DataFrame, labels: DataFrame, use: str = "true",
                  carry: Sequence[str] = ()) -> DataFrame:
    """Score of every document: ``doc_id``, ``score`` from 0 to 1, ``predicted`` (1 from :data:`BORDER` up).

    The columns to ``carry`` stand between ``doc_id`` and ``score``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); all rows that pass the SQL
    condition ``use`` are learned from. A null text counts as empty. If the labels show no preference, every document scores 0.5.
    """
    features = stored(quality_features(docs, *carry), "quality-features")
    known = stored(labelled_rows(features.select("doc_id", "x"), labels, "quality", use), "quality-known")
    weights = preference_weights(known)
    if not any(weights):
        return features.select("doc_id", *carry, F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    strength = sum((F.lit(w) * F.get("x", F.lit(i)) for i, w in enumerate(weights)), F.lit(0.0))
    bad = known.agg(F.avg(1 - F.col("label"))).first()[0]
    # Rounded, so that the values to sort stay few however many documents have labels.
    levels = known.groupBy(F.round(strength, 4).alias("level")).agg(F.count(F.lit(1)).alias("n"))
    border = levels.agg(F.percentile("level", F.lit(bad), F.col("n"))).first()[0]
    odds = F.exp(F.least(strength - F.lit(border), F.lit(500.0))) * (BORDER / (1 - BORDER))
    return (features.select("doc_id", *carry, (odds / (1 + odds)).alias("score"))
            .withColumn("predicted", (F.col("score") >= BORDER).cast("int")))
