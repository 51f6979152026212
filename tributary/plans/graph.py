"""Follow-graph jobs over ``persons`` (vertices) and ``person_links`` (edges)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import graph as g
from tributary.operators import pagerank as pr
from tributary.session import read_table, run_folder, stored
from tributary.sources.edge_list import parse_weighted_string_edges
from tributary.sources.text import write_delimited


def _persons(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "persons").select("id", "name", "age")


def _links(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "person_links").select("src", "dst", "weight")


def edge_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex set from link endpoints, each starting at 1.0."""
    return g.graph_from_edges(_links(spark, data_dir), 1.0)


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link with both endpoints' names and ages."""
    return g.graph_triplets(_persons(spark, data_dir), _links(spark, data_dir))


def graph_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree of every id with at least one link."""
    return g.graph_degrees(_links(spark, data_dir))


def subgraph_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons over 30 and links of weight over 5 between them; the kept persons are stored."""
    kept, edges = g.subgraph(_persons(spark, data_dir), _links(spark, data_dir),
                             F.col("age") > 30, F.col("weight") > 5)
    kept.write.parquet(run_folder(spark, "subgraph_vertices"))
    return edges


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected component (smallest member id) of every person and link endpoint."""
    links = _links(spark, data_dir)
    vertices = g.complete_vertices(_persons(spark, data_dir), links)
    return g.connected_components(vertices, links).select("id", "component", "name")


def degree_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with both degrees attached, keeping those with incoming links."""
    return (g.join_degrees(_persons(spark, data_dir), _links(spark, data_dir))
            .where("in_degree > 0").select("id", "name", "age", "in_degree", "out_degree"))


def neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted out-neighbour ids of every vertex, empty when it links to nobody."""
    links = _links(spark, data_dir)
    return g.neighbor_lists(g.complete_vertices(_persons(spark, data_dir), links), links)


def transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each link's weight over the total weight leaving its source."""
    return g.transition_weights(_links(spark, data_dir), "weight")


def follower_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming links of each followed vertex and the mean age behind them."""
    return g.follower_age_stats(_persons(spark, data_dir), _links(spark, data_dir))


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.pagerank_converged(_links(spark, data_dir))


def pagerank_pregel(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.pagerank_pregel(_links(spark, data_dir))


def pagerank_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.pagerank_iterative(_links(spark, data_dir))


def top_ranked_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest converged ranks, ties to the larger id, with names."""
    ranks = pr.pagerank_converged(_links(spark, data_dir))
    return pr.top_ranked(ranks, 10, _persons(spark, data_dir).select("id", "name"))


def weighted_edge_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank over ``edge_lines``, text lines of source, target and weight.

    Lines that are no edges and the ranks as tab-separated text are stored beside each other.
    """
    run = run_folder(spark, "weighted-edge-pagerank")
    edges = stored(parse_weighted_string_edges(read_table(spark, data_dir, "edge_lines"), f"{run}/faulty"), "weighted-edges")
    ranks = stored(pr.pagerank_weighted(edges), "weighted-ranks")
    write_delimited(ranks, f"{run}/ranks")
    return ranks


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten people for each person to follow."""
    return g.follow_suggestions(_persons(spark, data_dir), _links(spark, data_dir))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours, triangles and clustering of every person and link endpoint."""
    links = _links(spark, data_dir)
    return g.triangle_counts(g.complete_vertices(_persons(spark, data_dir), links), links)


def communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circles of people who are mostly linked among themselves."""
    links = _links(spark, data_dir)
    return g.communities(g.complete_vertices(_persons(spark, data_dir), links), links)


_VERTICES_SQL = """
(SELECT id, name, age FROM persons
 UNION ALL
 SELECT e.id, NULL, NULL FROM (SELECT src AS id FROM person_links UNION SELECT dst FROM person_links) e
 WHERE e.id NOT IN (SELECT id FROM persons))
"""

EDGE_VERTICES_SQL = "SELECT src AS id, 1.0::DOUBLE AS value FROM person_links UNION SELECT dst, 1.0 FROM person_links"

GRAPH_TRIPLETS_SQL = """
SELECT l.src, l.dst, l.weight, s.name AS src_name, s.age AS src_age, d.name AS dst_name, d.age AS dst_age
FROM person_links l LEFT JOIN persons s ON s.id = l.src LEFT JOIN persons d ON d.id = l.dst
"""

GRAPH_DEGREES_SQL = """
SELECT id, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree FROM (
  SELECT src AS id, 0 AS i, 1 AS o FROM person_links UNION ALL SELECT dst, 1, 0 FROM person_links)
GROUP BY id
"""

SUBGRAPH_FILTER_SQL = """
SELECT src, dst, weight FROM person_links
WHERE weight > 5 AND src IN (SELECT id FROM persons WHERE age > 30)
  AND dst IN (SELECT id FROM persons WHERE age > 30)
"""

DEGREE_JOIN_SQL = f"""
SELECT p.id, p.name, p.age, d.in_degree, d.out_degree
FROM persons p JOIN ({GRAPH_DEGREES_SQL}) d ON d.id = p.id WHERE d.in_degree > 0
"""

NEIGHBOR_LISTS_SQL = f"""
SELECT v.id, coalesce(n.neighbors, []::BIGINT[]) AS neighbors
FROM {_VERTICES_SQL} v
LEFT JOIN (SELECT src AS id, list_sort(list(dst)) AS neighbors FROM person_links GROUP BY src) n ON n.id = v.id
"""

TRANSITION_WEIGHTS_SQL = """
SELECT src, dst, weight::DOUBLE / sum(weight) OVER (PARTITION BY src) AS p FROM person_links
"""

FOLLOWER_AGE_STATS_SQL = """
SELECT l.dst AS id, count(*) AS in_edges, avg(p.age)::DOUBLE AS mean_follower_age
FROM person_links l LEFT JOIN persons p ON p.id = l.src GROUP BY l.dst
"""

TRIANGLE_COUNTS_SQL = f"""
WITH n AS (SELECT src AS u, dst AS v FROM person_links WHERE src <> dst UNION SELECT dst, src FROM person_links WHERE src <> dst),
     k AS (SELECT u AS id, count(*) AS neighbors FROM n GROUP BY u),
     t AS (SELECT a.u AS id, count(*) // 2 AS triangles
           FROM n a JOIN n b ON b.u = a.u JOIN n c ON c.u = a.v AND c.v = b.v GROUP BY a.u)
SELECT id, coalesce(neighbors, 0) AS neighbors, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbors > 1 THEN coalesce(triangles, 0) / (neighbors * (neighbors - 1) / 2) END AS clustering
FROM {_VERTICES_SQL} v LEFT JOIN k USING (id) LEFT JOIN t USING (id)
"""

FOLLOW_SUGGESTIONS_SQL = """
WITH f AS (SELECT DISTINCT src, dst FROM person_links
           WHERE src <> dst AND src IN (SELECT id FROM persons) AND dst IN (SELECT id FROM persons)),
     c AS (SELECT a.src AS id, b.dst AS suggested, count(*) AS common FROM f a JOIN f b ON b.src = a.dst AND b.dst <> a.src
           WHERE (a.src, b.dst) NOT IN (SELECT (src, dst) FROM f) GROUP BY 1, 2)
SELECT id, suggested, common, row_number() OVER (PARTITION BY id ORDER BY common DESC, suggested) AS place
FROM c QUALIFY place <= 10
"""
