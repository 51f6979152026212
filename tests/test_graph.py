import collections

import numpy as np
import pytest

from tributary.operators import graph as g
from tributary.operators import pagerank as pr
from tributary.plans import graph as plan
from tests.oracle import assert_same

CASES = [
    (plan.edge_vertices, plan.EDGE_VERTICES_SQL),
    (plan.graph_triplets, plan.GRAPH_TRIPLETS_SQL),
    (plan.graph_degrees, plan.GRAPH_DEGREES_SQL),
    (plan.subgraph_filter, plan.SUBGRAPH_FILTER_SQL),
    (plan.degree_join, plan.DEGREE_JOIN_SQL),
    (plan.neighbor_lists, plan.NEIGHBOR_LISTS_SQL),
    (plan.transition_weights, plan.TRANSITION_WEIGHTS_SQL),
    (plan.follower_age_stats, plan.FOLLOWER_AGE_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck, sql)


def _links(duck):
    return duck.sql("SELECT src, dst FROM person_links").fetchall()


def _brute_ranks(edges, rounds, mode):
    ids = sorted({x for e in edges for x in e})
    out = collections.Counter(s for s, _ in edges)
    if mode == "converged":
        r = {v: 1.0 for v in ids}
        for _ in range(2000):
            s = collections.defaultdict(float)
            for a, b in edges:
                s[b] += r[a] / out[a]
            r = {v: 0.15 + 0.85 * s[v] for v in ids}
        tot = sum(r.values())
        return {v: x * len(ids) / tot for v, x in r.items()}
    if mode == "pregel":
        r = {v: 0.15 for v in ids}
        active = set(ids)
        for _ in range(rounds):
            s = collections.defaultdict(float)
            got = set()
            for a, b in edges:
                if a in active:
                    s[b] += r[a] / out[a]
                    got.add(b)
            for v in got:
                r[v] = 0.15 + 0.85 * s[v]
            active = got
            if not got:
                break
        return r
    r = {v: 1.0 for v in ids}
    for _ in range(rounds):
        s = collections.defaultdict(float)
        for a, b in edges:
            if a in r:
                s[b] += r[a] / out[a]
        r = {v: 0.15 + 0.85 * x for v, x in s.items()}
    return r


@pytest.mark.parametrize("mode,job,rounds,rel", [
    ("converged", plan.pagerank_converged, None, 0.01),
    ("pregel", plan.pagerank_pregel, 20, 1e-9),
    ("iterative", plan.pagerank_iterative, 21, 1e-9),
])
def test_pagerank_against_brute_force(spark, duck, data_dir, mode, job, rounds, rel):
    want = _brute_ranks(_links(duck), rounds, mode)
    got = {r.id: r.rank for r in job(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= rel * abs(v) + 1e-12


def test_top_ranked_persons(spark, duck, data_dir):
    want = _brute_ranks(_links(duck), None, "converged")
    got = plan.top_ranked_persons(spark, data_dir).collect()
    assert len(got) == 10
    top = sorted(want.items(), key=lambda kv: (-kv[1], -kv[0]))[:10]
    assert {r.id for r in got} == {k for k, _ in top}
    names = dict(duck.sql("SELECT id, name FROM persons").fetchall())
    assert all(r.name == names.get(r.id) for r in got)


def test_connected_components_against_union_find(spark, duck, data_dir):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (i,) in duck.sql("SELECT id FROM persons").fetchall():
        find(i)
    for a, b in _links(duck):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: min(ms) for ms in members.values() for v in ms}
    got = {r.id: r.component for r in plan.connected_components(spark, data_dir).collect()}
    assert got == want


def test_small_social_graph(spark):
    v = spark.createDataFrame([(i, f"p{i}", a) for i, a in zip(range(1, 7), [28, 27, 35, 42, 53, 40])],
                              "id bigint, name string, age int")
    e = spark.createDataFrame([(2, 1, 7), (2, 4, 2), (3, 2, 4), (3, 6, 3), (4, 1, 1), (5, 2, 2), (5, 3, 8),
                               (5, 6, 3)], "src bigint, dst bigint, weight int")
    deg = {r.id: (r.in_degree, r.out_degree) for r in g.join_degrees(v, e).collect()}
    assert [deg[i] for i in range(1, 7)] == [(2, 0), (2, 2), (1, 2), (1, 1), (0, 3), (2, 0)]
    kept, edges = g.subgraph(v, e, "age > 30", "weight > 0")
    assert sorted((r.src, r.dst) for r in edges.collect()) == [(3, 6), (5, 3), (5, 6)]
    comp = {r.id: r.component for r in g.connected_components(kept, edges).collect()}
    assert comp == {3: 3, 4: 4, 5: 3, 6: 3}


def test_rank_graph_and_chain(spark):
    e = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (3, 4), (4, 1), (4, 3)], "src bigint, dst bigint")
    one = {r.id: r.rank for r in pr.pagerank_iterative(e, iterations=1).collect()}
    assert one == pytest.approx({1: 0.575, 2: 0.575, 3: 1.85, 4: 1.0})
    one = {r.id: r.rank for r in pr.pagerank_pregel(e, iterations=1).collect()}
    assert one == pytest.approx({1: 0.21375, 2: 0.21375, 3: 0.405, 4: 0.2775})
    fix = {r.id: r.rank for r in pr.pagerank_converged(e).collect()}
    assert np.allclose([fix[i] for i in range(1, 5)], [0.7324, 0.4613, 1.4358, 1.3704], atol=1e-3)
    chain = spark.createDataFrame([(1, 2), (2, 3)], "src bigint, dst bigint")
    assert {r.id: r.rank for r in pr.pagerank_iterative(chain, iterations=2).collect()} == {3: 1.0}
    assert pr.pagerank_iterative(chain, iterations=3).count() == 0


def test_long_chain_components(spark):
    n = 300
    e = spark.createDataFrame([(i + 1, i) for i in range(1, n)], "src bigint, dst bigint")
    v = spark.range(1, n + 1).withColumnRenamed("id", "id")
    comp = {r.id: r.component for r in g.connected_components(v, e).collect()}
    assert set(comp.values()) == {1} and len(comp) == n


def test_triangles_equal_sql(spark, duck, data_dir):
    from tests.oracle import assert_same
    from tributary.plans import graph as jobs
    assert_same(jobs.triangle_counts(spark, data_dir), duck, jobs.TRIANGLE_COUNTS_SQL)


def test_weighted_pagerank_of_text_edges(spark, data_dir):
    import re
    from tributary.plans.graph import weighted_edge_pagerank
    edges = []
    for (line,) in spark.read.parquet(f"{data_dir}/edge_lines.parquet").select("line").collect():
        f = line.split("\t")
        if len(f) == 3 and f[0] and f[1] and re.fullmatch(r"\d+(\.\d+)?([eE][+-]?\d+)?", f[2], re.A) and float(f[2]) > 0:
            edges.append((f[0], f[1], float(f[2])))
    total, ids = {}, {x for e in edges for x in e[:2]}
    for u, _, w in edges:
        total[u] = total.get(u, 0.0) + w
    rank = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(20):
        new = dict.fromkeys(ids, 0.15 / len(ids))
        for u, v, w in edges:
            new[v] += 0.85 * w / total[u] * rank[u]
        rank = new
    got = {r.id: r["rank"] for r in weighted_edge_pagerank(spark, data_dir).collect()}
    assert got.keys() == ids
    assert all(abs(got[i] - rank[i]) < 1e-9 for i in ids)


def test_converged_ranks_skip_ahead_to_the_fixpoint(spark):
    # Two made-up circles of 50; ten of the first also follow someone in the second, so rank seeps over for long.
    edges = [(v + c, (v + k) % 50 + c) for c in (0, 50) for v in range(50) for k in (1, 4, 9, 16, 25)] + [(v, v + 50) for v in range(10)]
    found = pr.pagerank_converged(spark.createDataFrame(edges, "src bigint, dst bigint"), max_iter=30)  # plain rounds need more
    src, dst = np.array(edges).T
    ranks = np.ones(100)
    for _ in range(200):
        ranks = 0.15 + 0.85 * np.bincount(dst, (ranks / np.bincount(src))[src])
    want = ranks * 100 / ranks.sum()
    assert found.count() == 100 and all(abs(r["rank"] - want[r.id]) < 1e-3 * want[r.id] for r in found.collect())
