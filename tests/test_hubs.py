"""Graph jobs on graphs in which one vertex holds a large share of the edges, and communities."""

import collections
import re

import pytest
from pyspark.sql import functions as F

from tributary.operators import graph as g
from tributary.operators import pagerank as pr
from tributary.plans import graph as jobs


@pytest.fixture(scope="module")
def star(spark):
    """A third of all edges leave vertex 0."""
    ring = [(n, n % 2000 + 1) for n in range(1, 2001)] + [(n, (n * 7) % 2000 + 1) for n in range(1, 2001)]
    return spark.createDataFrame([(0, n) for n in range(1, 2001)] + ring + [(5, 0)], "src bigint, dst bigint").repartition(4).persist()


def test_hub_edges_are_spread_over_tasks(star):
    placed = g.place_edges(star, hub_size=500)
    assert [r.src for r in placed.hubs.collect()] == [0]
    for part, edges in ((placed.usual, 4001), (placed.hub_edges, 2000)):
        sizes = sorted(r["count"] for r in part.groupBy(F.spark_partition_id()).count().collect())
        assert sum(sizes) == edges and len(sizes) == 8 and sizes[-1] < 1.5 * sizes[4]


@pytest.mark.parametrize("rank", [pr.pagerank_converged, pr.pagerank_pregel, pr.pagerank_iterative])
def test_ranks_do_not_depend_on_hub_size(star, rank):
    split, whole = ({r.id: r["rank"] for r in rank(star, hub_size=size).collect()} for size in (500, 10**9))
    assert len(split) == 2001 and split.keys() == whole.keys()
    assert all(abs(split[i] - whole[i]) < 1e-9 * whole[i] for i in whole)


def test_components_of_a_star(spark, star):
    vertices = spark.range(0, 2003)
    found = {r.id: r.component for r in g.connected_components(vertices, star).collect()}
    assert found == {**dict.fromkeys(range(2001), 0), 2001: 2001, 2002: 2002}


def _propagated(ids, edges, rounds=20):
    near = {i: set() for i in ids}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    label = {i: i for i in ids}
    for _ in range(rounds):
        votes = {i: collections.Counter([label[i], *(label[n] for n in near[i])]) for i in ids}
        label = {i: min(votes[i], key=lambda x: (-votes[i][x], x)) for i in ids}
    members = collections.Counter(label.values())
    return sorted((i, label[i], members[label[i]], sum(label[n] == label[i] for n in near[i])) for i in ids)


def test_communities_of_the_follow_graph(spark, duck, data_dir):
    edges = duck.sql("SELECT src, dst FROM person_links").fetchall()
    ids = {i for (i,) in duck.sql("SELECT id FROM persons").fetchall()} | {i for e in edges for i in e}
    assert sorted(map(tuple, jobs.communities(spark, data_dir).collect())) == _propagated(ids, edges)


def test_communities_with_a_hub(spark, star):
    edges = [tuple(r) for r in star.collect()]
    found = g.communities(spark.range(0, 2002), star, rounds=5, hub_size=500)
    assert sorted(map(tuple, found.collect())) == _propagated(range(2002), edges, 5)


def test_message_rounds_do_not_sort_the_edges_again(spark):
    placed = g.place_edges(spark.range(1000).selectExpr("id % 50 AS src", "id AS dst", "1.0D AS w"))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        sent = g.aggregate_messages(placed, spark.range(50).selectExpr("id", "1.0D AS rank"), "left", s=F.sum("w"))
        plan = sent._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
        placed.unpersist()
    assert "SortMergeJoin" in plan
    assert not re.search(r"Sort \[src[^\n]*\n(?:[^\n]*Filter[^\n]*\n)?[^\n]*InMemoryTableScan", plan)
