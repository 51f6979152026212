"""Property graphs as two DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``.

Every graph algorithm here is a loop of joins and aggregations. Loops keep
the edge table persisted, bring only a scalar (a change count or the largest
rank movement) back to the driver, and cut the growing lineage with
``checkpoint()`` into the session's shared checkpoint folder, so a lost
executor recomputes at most a few rounds.

Hot vertices (one person followed by a large share of all edges) appear as
keys of the aggregations, where map-side partial aggregation splits them. Joins
on a vertex leave the edges of the heaviest ones where they are and broadcast the
few values those need (:func:`place_edges`, :func:`tributary.operators.skew.lookup`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.skew import HEAVY_PART, lookup
from tributary.session import shared_dir, stored


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct ids appearing as ``src`` or ``dst``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def graph_from_edges(edges: DataFrame, initial: float = 1.0) -> DataFrame:
    """Vertex set of an edge list, each with the start value ``initial``."""
    return endpoint_ids(edges).select("id", F.lit(float(initial)).alias("value"))


def complete_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """All vertices: the given ones plus edge endpoints they lack, with NULL attributes."""
    missing = endpoint_ids(edges).join(vertices.select("id"), "id", "left_anti")
    return vertices.unionByName(missing, allowMissingColumns=True)


def graph_triplets(vertices: DataFrame, edges: DataFrame,
                   attrs: tuple[str, ...] = ("name", "age")) -> DataFrame:
    """Each edge with both endpoints' attributes (NULL for endpoints without a vertex row)."""
    v = vertices.select("id", *attrs)
    src = v.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst = v.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return (edges.join(src, "src", "left").join(dst, "dst", "left")
            .select(*edges.columns, *[f"src_{a}" for a in attrs], *[f"dst_{a}" for a in attrs]))


def graph_degrees(edges: DataFrame) -> DataFrame:
    """In- and out-degree of every vertex with at least one edge, in one aggregation.

    Each edge contributes one row to its source and one to its destination, so a
    self-link adds one to each degree.
    """
    sides = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))))
    return sides.groupBy("id").agg(F.sum("i").cast("bigint").alias("in_degree"),
                                   F.sum("o").cast("bigint").alias("out_degree"))


def subgraph(vertices: DataFrame, edges: DataFrame, vertex_pred: Column | str,
             edge_pred: Column | str) -> tuple[DataFrame, DataFrame]:
    """Vertices passing ``vertex_pred`` and edges passing ``edge_pred`` whose endpoints both survive."""
    kept = vertices.where(vertex_pred)
    ids = kept.select("id")
    e = (edges.where(edge_pred)
         .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
         .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return kept, e.select(*edges.columns)


def join_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices with both degrees attached, 0 where a vertex has no such edge."""
    deg = graph_degrees(edges)
    return (vertices.join(deg, "id", "left")
            .withColumn("in_degree", F.coalesce("in_degree", F.lit(0).cast("bigint")))
            .withColumn("out_degree", F.coalesce("out_degree", F.lit(0).cast("bigint"))))


def neighbor_lists(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """For every vertex, the sorted ids of its out-neighbours; parallel edges repeat an id."""
    lists = edges.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
    return (vertices.select("id").join(lists, "id", "left")
            .select("id", F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors")))


def transition_weights(edges: DataFrame, weight: str | None = "weight") -> DataFrame:
    """Each edge's weight over the total weight leaving its source (``1/outdeg`` unweighted).

    Totals are aggregated per source and looked up rather than computed in a window,
    so the edges of a busy source never meet in one task.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    e = edges.select("src", "dst", w.alias("_w"))
    totals = e.groupBy("src").agg(F.sum("_w").alias("_t"), F.count(F.lit(1)).alias("_n"))
    return lookup(e, totals, "src", "_n").select("src", "dst", (F.col("_w") / F.col("_t")).alias("p"))


@dataclass(frozen=True)
class PlacedEdges:
    """Edges laid out for repeated message rounds; see :func:`place_edges`."""

    usual: DataFrame
    hub_edges: DataFrame | None = None
    hubs: DataFrame | None = None

    def unpersist(self) -> None:
        for part in (self.usual, self.hub_edges, self.hubs):
            if part is not None:
                part.unpersist()


def place_edges(edges: DataFrame, hub_size: int = 100_000) -> PlacedEdges:
    """Keep ``edges`` (``src``, ``dst``, ...) where message rounds need them, hubs spread over all tasks.

    Edges are partitioned and sorted by source, so that values partitioned by id meet them
    without a shuffle and no round sorts the edges again. A hub is a source with more than ``hub_size`` edges and more than one in a
    thousand of all edges; there are never more than 1,000. Its edges are dealt out by both
    ends instead, and each round broadcasts the hubs' values, at most 1,000 rows.
    """
    width = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    hubs = sizes.where((F.col("n") > hub_size) & (F.col("n") * HEAVY_PART > total)).select("src")
    hubs = edges.sparkSession.createDataFrame(hubs.collect(), hubs.schema)
    sizes.unpersist()
    if hubs.isEmpty():
        return PlacedEdges(edges.repartition(width, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK))
    usual = edges.join(F.broadcast(hubs), "src", "left_anti").repartition(width, "src").sortWithinPartitions("src")
    spread_out = edges.join(F.broadcast(hubs), "src", "left_semi").repartition(width, "src", "dst")
    return PlacedEdges(usual.persist(StorageLevel.MEMORY_AND_DISK), spread_out.persist(StorageLevel.MEMORY_AND_DISK), hubs)


def _sent(edges: PlacedEdges, values: DataFrame, how: str = "inner") -> DataFrame:
    """Every edge with its source's row of ``values``."""
    sources = values.withColumnRenamed("id", "src")
    sent = edges.usual.join(sources, "src", how)
    if edges.hubs is None:
        return sent
    known = sources.join(F.broadcast(edges.hubs), "src", "left_semi")
    return sent.unionByName(edges.hub_edges.join(F.broadcast(known), "src", how))


def aggregate_messages(edges: PlacedEdges, values: DataFrame, how: str = "inner", **combined: Column) -> DataFrame:
    """One message round: every edge sees its source's row of ``values``, and receivers combine.

    ``values`` has one row per ``id``. Each keyword names a column of the result and gives
    an aggregate over the columns of edges and values, such as ``s=F.sum(F.col("rank") * F.col("w"))``.
    Returns ``id`` and these columns for vertices that some source with a value points to;
    with ``how="left"`` the sources without a value count too, with nulls.
    """
    return _sent(edges, values, how).groupBy(F.col("dst").alias("id")).agg(*[value.alias(name) for name, value in combined.items()])


def follower_age_stats(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """For each vertex with incoming edges: their number and the mean age of their sources."""
    ages = vertices.select(F.col("id").alias("src"), "age")
    return (edges.select("src", "dst").join(ages, "src", "left")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.count(F.lit(1)).alias("in_edges"),
                 F.avg("age").cast("double").alias("mean_follower_age")))


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex its distinct neighbours, the triangles it is part of, and its clustering coefficient.

    Direction, repeated edges and self-links do not matter. Every link is pointed
    from its end with fewer neighbours to the other, so that even a vertex linked to
    everyone starts few pairs of links, and each triangle is found once.
    ``clustering`` is null with fewer than two neighbours.
    """
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    degrees = _both_ways(links).groupBy(F.col("u").alias("id")).agg(F.count(F.lit(1)).alias("neighbors"))
    ranked = (links.join(degrees.toDF("a", "na"), "a").join(degrees.toDF("b", "nb"), "b"))
    first = F.struct("na", "a") < F.struct("nb", "b")
    pointed = stored(ranked.select(F.when(first, F.col("a")).otherwise(F.col("b")).alias("u"),
                                   F.when(first, F.col("b")).otherwise(F.col("a")).alias("v")), "pointed-links")
    wedges = pointed.join(pointed.toDF("u", "w"), "u").where("v < w")
    closing = pointed.select(F.least("u", "v").alias("v"), F.greatest("u", "v").alias("w"))
    found = (wedges.join(closing, ["v", "w"]).select(F.explode(F.array("u", "v", "w")).alias("id"))
             .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    n, t = F.coalesce("neighbors", F.lit(0)), F.coalesce("triangles", F.lit(0))
    return (vertices.select("id").join(degrees, "id", "left").join(found, "id", "left")
            .select("id", n.alias("neighbors"), t.alias("triangles"), F.when(n > 1, t / (n * (n - 1) / 2)).alias("clustering")))


def follow_suggestions(vertices: DataFrame, edges: DataFrame, top: int = 10, pairs_per_task: int = 5_000_000) -> DataFrame:
    """For every vertex the ``top`` others it does not follow that most of those it follows do.

    Only edges between two different rows of ``vertices`` count, each pair once. Returns
    ``id``, ``suggested``, ``common`` (how many of those followed) and ``place`` from 1;
    ties go to the smaller id. A popular middle vertex joins all its followers with all it
    follows; its followers are dealt into slots, so that no task lists more than about
    ``pairs_per_task`` pairs of one vertex. What is already followed enters the same count
    as a marker, and each task passes on only its best ``top`` rows per vertex.
    """
    ids = vertices.select("id")
    follows = stored(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
                     .join(ids.toDF("src"), "src", "left_semi").join(ids.toDF("dst"), "dst", "left_semi"), "follows")
    followers = follows.groupBy(F.col("dst").alias("middle")).agg(F.count(F.lit(1)).alias("n"))
    followed = follows.groupBy(F.col("src").alias("middle")).agg(F.count(F.lit(1)).alias("m"))
    slots = stored(followers.join(followed, "middle").select(
        "middle", F.least("n", F.ceil(F.col("n") * F.col("m") / pairs_per_task)).alias("slots")), "follow-slots")
    near = follows.select(F.col("src").alias("id"), F.col("dst").alias("middle")).join(slots, "middle").select(
        "id", "middle", F.pmod(F.xxhash64("id"), "slots").alias("slot"))
    far = follows.select(F.col("src").alias("middle"), F.col("dst").alias("suggested")).join(slots, "middle").select(
        "middle", "suggested", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slots") - 1)).alias("slot"))
    reached = near.join(far, ["middle", "slot"]).where("id <> suggested").select("id", "suggested", F.lit(1).alias("common"))
    known = follows.select(F.col("src").alias("id"), F.col("dst").alias("suggested"), F.lit(None).cast("int").alias("common"))
    counted = (reached.unionByName(known).groupBy("id", "suggested")
               .agg(F.sum("common").alias("common"), F.count_if(F.col("common").isNull()).alias("known")).where("known = 0"))
    best = Window.partitionBy("id").orderBy(F.desc("common"), "suggested")
    return counted.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top).select(
        "id", "suggested", "common", "place")


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Weakly connected components labelled by their smallest vertex id.

    Alternates large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) until the edge set stops
    changing; the number of rounds grows with the logarithm of the component
    size rather than with its diameter, so long chains converge quickly. Each
    round is a few shuffles on the edge table; no component, and no vertex that
    much of the graph is linked to, is gathered in one task. Edge sets are compared by
    their size and two sums of 64-bit hashes. Raises if ``max_rounds`` is reached
    without convergence.
    """
    e = (edges.where(F.col("src") != F.col("dst"))
         .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
         .distinct())
    e = _checkpoint(e)
    before = _edge_digest(e)
    for _ in range(max_rounds):
        large = _large_star(e, before[0]).persist(StorageLevel.MEMORY_AND_DISK)
        e = _checkpoint(_small_star(large, before[0]))  # a large-star round adds no edges
        large.unpersist()
        after = _edge_digest(e)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    label = (e.select(F.col("b").alias("id"), F.col("a").alias("component"))
             .groupBy("id").agg(F.min("component").alias("component")))
    return (vertices.join(label, "id", "left")
            .withColumn("component", F.least(F.coalesce("component", "id"), F.col("id"))))


def communities(vertices: DataFrame, edges: DataFrame, rounds: int = 20, hub_size: int = 100_000,
                checkpoint_every: int = 4) -> DataFrame:
    """Circles of vertices that are mostly linked among themselves, by label propagation.

    Every vertex starts with its id as label. In each round all take, at once, the label most
    frequent among themselves and their neighbours, ties to the smallest. Returns per vertex
    ``id``, ``community`` (its last label), ``members`` of that community and how many of its
    neighbours are ``inside``. Direction, repeated edges and self-links do not matter.
    Labels are counted per receiver before they are compared, so no neighbourhood is gathered.
    """
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    ids = vertices.select("id").distinct()
    both = stored(_both_ways(links).toDF("src", "dst").unionByName(ids.select(F.col("id").alias("src"), F.col("id").alias("dst"))),
                  "community-links")
    placed = place_edges(both, hub_size)
    labels = ids.select("id", F.col("id").alias("label"))
    for rnd in range(rounds):
        votes = _sent(placed, labels).groupBy(F.col("dst").alias("id"), "label").agg(F.count(F.lit(1)).alias("n"))
        labels = votes.groupBy("id").agg(F.max_by("label", F.struct("n", (-F.col("label")).alias("small"))).alias("label"))
        if (rnd + 1) % checkpoint_every == 0:
            labels = _checkpoint(labels)
    labels = stored(labels, "community-labels")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("members"))
    # What a vertex hears of its own label, itself excepted, are its neighbours inside.
    heard = _sent(placed, labels).groupBy(F.col("dst").alias("id"), "label").agg(F.count(F.lit(1)).alias("n"))
    inside = heard.join(labels, ["id", "label"]).select("id", "label", (F.col("n") - 1).alias("inside"))
    found = stored(lookup(inside, sizes, "label", "members").select("id", F.col("label").alias("community"), "members", "inside"),
                   "communities")
    placed.unpersist()
    return found


def _edge_digest(e: DataFrame) -> tuple:
    def total(seed):
        return F.sum(F.xxhash64(F.lit(seed), "a", "b").cast("decimal(20,0)"))
    return tuple(e.agg(F.count(F.lit(1)), total(1), total(2)).first())


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(e: DataFrame, count: int) -> DataFrame:
    """Connect every larger neighbour of u to the smallest vertex of u's neighbourhood."""
    d = _both_ways(e)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("n"))
    out = (lookup(d.where(F.col("v") > F.col("u")), m, "u", "n", 2 * count)
           .select(F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def _small_star(e: DataFrame, count: int) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    d = e.select(F.col("b").alias("u"), F.col("a").alias("v"))  # v < u
    m = d.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    nb = lookup(d, m, "u", "n", count).select(F.col("v").alias("x"), "m")
    me = m.select(F.col("u").alias("x"), "m")
    out = nb.unionByName(me).select(F.least("x", "m").alias("a"), F.greatest("x", "m").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()
