import random

import numpy as np
import pytest

from tributary.llm import pairwise_quality
from tributary.llm.pairwise_quality import score_quality
from tributary.llm.toxicity import score_toxicity

WORDS = [a + b + c for a in ("ba", "lo", "mi") for b in ("ren", "tos", "kal", "vun") for c in ("a", "e", "is", "ot")]
LABELS = "doc_id long, quality int, toxic int, label string"


def _corpus(spark):
    """Made-up documents: every fourth is noise, every fifth insults the reader or uses words of a foreign insult."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(900):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(30, 200))]
        if i % 5 == 0:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["you idiot", "moron", "grumpfi" + rng.choice(WORDS)]))
        if i % 4 == 0:
            words = [w + rng.choice(["###", "$$$"]) for w in words] if i % 8 else [words[0]] * len(words)
        docs.append((i, " ".join(words), "x", 0.5))
        labels.append((i, int(i % 4 != 0), int(i % 5 == 0), "clash"))
    return (spark.createDataFrame(docs, "doc_id long, text string, lang string, label double").repartition(4),
            spark.createDataFrame(labels + [(5000, None, None, ""), (None, 1, 1, "")], LABELS))


def _accuracy(rows, truth, held_out):
    judged = [r.predicted == truth(r.doc_id) for r in rows if held_out(r.doc_id)]
    assert all(0 <= r.score <= 1 for r in rows)
    return sum(judged) / len(judged)


def test_held_out_documents_are_judged_well(spark):
    docs, labels = _corpus(spark)
    quality = score_quality(docs, labels, "doc_id % 3 <> 0").collect()
    assert len(quality) == 900
    assert _accuracy(quality, lambda i: int(i % 4 != 0), lambda i: i % 3 == 0) > 0.95
    toxic = score_toxicity(docs, labels, "doc_id % 3 <> 0").collect()
    assert len(toxic) == 900
    assert _accuracy(toxic, lambda i: int(i % 5 == 0), lambda i: i % 3 == 0) > 0.95


def test_odd_documents_and_labels(spark, odd_docs, odd_texts, no_docs):
    labels = spark.createDataFrame([(i, i % 2, i % 2, "") for i in range(0, 100, 3)], LABELS)
    same = labels.where("quality = 1")
    for score, alike in ((score_quality, 0.5), (score_toxicity, 1.0)):
        rows = score(odd_docs, labels).collect()
        assert len(rows) == len(odd_texts) + 9
        assert all(r.score is not None and 0 <= r.score <= 1 for r in rows)
        assert {r.score for r in score(odd_docs, same).collect()} == {alike}
        assert score(odd_docs, labels.limit(0)).count() == len(rows)
        assert score(no_docs, labels).count() == 0


def test_quality_is_learned_from_all_labels(spark, monkeypatch):
    # Made-up documents: every seventh is noise.
    docs = spark.range(21_000).selectExpr("id AS doc_id", "repeat(if(id % 7 = 0, '## ', 'word '), 12 + int(id % 5)) AS text")
    learned = []
    weigh = pairwise_quality.preference_weights
    monkeypatch.setattr(pairwise_quality, "preference_weights", lambda known: learned.append(known.count()) or weigh(known))
    rows = score_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 7 <> 0) AS quality"))
    assert learned == [21_000]
    assert rows.where("predicted = int(doc_id % 7 <> 0)").count() == 21_000


def test_every_labelled_document_has_its_partners(spark):
    known = spark.range(900).selectExpr("id AS doc_id", "array(id / 900, double(id % 7)) AS x", "double(id % 30 > 0) AS label")
    x = np.array([[i / 900, i % 7] for i in range(900)])
    is_good = np.arange(900) % 30 > 0
    apart = (x[is_good][:, None] - x[~is_good]).reshape(-1, 2)  # every good document beside every bad one
    weights = np.array([0.8, -0.3])
    wrong = 1 / (1 + np.exp(apart @ weights))
    pairs, loss, slope, curve = pairwise_quality.compare_all(known, weights)
    assert pairs == len(apart) == 870 * 30
    assert loss == pytest.approx(-np.log(1 - wrong).mean(), rel=1e-5)
    assert slope == pytest.approx(-(wrong[:, None] * apart).mean(axis=0), abs=1e-4)
    assert curve == pytest.approx((apart.T * wrong * (1 - wrong)) @ apart / len(apart), abs=1e-4)


def test_weights_fit_all_pairs(spark):
    # Made-up features: the second one alone tells good from bad, with errors; the third never changes.
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=400), rng.normal(size=400), np.ones(400)])
    is_good = x[:, 1] + rng.normal(size=400) > 0.5
    known = spark.createDataFrame([(i, v.tolist(), float(g)) for i, (v, g) in enumerate(zip(x, is_good))],
                                  "doc_id long, x array<double>, label double")
    weights = np.array(pairwise_quality.preference_weights(known))
    apart = (x[is_good][:, None] - x[~is_good]).reshape(-1, 3)
    slope = -(apart / (1 + np.exp(apart @ weights))[:, None]).mean(axis=0) + 1e-3 * (apart ** 2).mean(axis=0) * weights
    assert np.abs(slope).max() < 1e-3 and weights[1] > 1 and abs(weights[2]) < 1e-9
