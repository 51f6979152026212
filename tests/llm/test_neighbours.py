import numpy as np

from tributary.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def _frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "clash")
                                  for i, v in vectors], SCHEMA).repartition(3)


def _exact(vectors, query, k):
    q = np.float32(dict(vectors)[query]).astype(float)
    scores = [(-float(np.float32(v).astype(float) @ q), i) for i, v in vectors if i != query]
    return [i for _, i in sorted((round(s, 12), i) for s, i in scores)[:k]]


def _recall(spark, vectors, every, k, **blocks):
    rows = nearest_neighbours(_frame(spark, vectors), f"vec_id % {every} = 0", k=k, **blocks).collect()
    found = {}
    for r in rows:
        found.setdefault(r.query_id, {})[r.rank] = r
    assert sorted(found) == list(range(0, len(vectors), every))
    hits = 0
    for q, ranked in found.items():
        assert sorted(ranked) == list(range(1, k + 1))
        order = [(-ranked[i].score, ranked[i].vec_id) for i in range(1, k + 1)]
        assert order == sorted(order)
        hits += len({r.vec_id for r in ranked.values()} & set(_exact(vectors, q, k)))
    return hits / (k * len(found))


def test_recall_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = list(enumerate(rng.standard_normal((3000, 32)) * rng.uniform(0.5, 2, (3000, 1))))
    assert _recall(spark, vectors, 50, 10, block_rows=1000, query_rows=30) >= 0.9


def test_recall_for_equal_and_mixed_lengths(spark):
    rng = np.random.default_rng(3)
    equal = rng.standard_normal((2000, 64))
    equal /= np.linalg.norm(equal, axis=1, keepdims=True)
    one_long = equal.copy()
    one_long[7] *= 3
    for vectors in (equal[:500], equal, one_long, equal * rng.lognormal(0, 1, (2000, 1))):
        assert _recall(spark, list(enumerate(vectors)), 20, 20) >= 0.95


def test_odd_vectors_and_ties(spark):
    same = [1.0, 2.0, 0.0]
    vectors = [(0, same), *((i, same) for i in range(30, 5, -1)), (1, None), (2, [0.0, 0.0, 0.0]), (3, [1.0, None, 2.0]),
               (4, [float("nan"), 1.0, 1.0]), (5, [float("inf"), 1.0, 1.0]), (40, [1.0, 1.0])]
    rows = nearest_neighbours(_frame(spark, vectors), "vec_id IN (0, 1, 2, 3, 40)", k=4).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in sorted(rows)] == [(0, k, 5 + k, 5.0) for k in range(1, 5)]
    assert nearest_neighbours(_frame(spark, vectors).limit(0), "true").count() == 0
