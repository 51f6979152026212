"""PageRank in four variants, each a loop of one join and one aggregation per round.

* :func:`pagerank_converged` - iterate ``r = reset + (1 - reset) * sum(r(u) / outdeg(u))``
  from 1.0 until no rank moves more than ``tol``, then scale to sum to N.
* :func:`pagerank_pregel` - vertex-program form: only vertices that received a
  message in the previous round send in the next.
* :func:`pagerank_iterative` - join-and-reduce form in which vertices that receive
  nothing drop out and rank sent by dead ends is lost.
* :func:`pagerank_weighted` - transition probabilities from edge weights, start at
  ``1/N``, ``r = damping * sum(p * r(u)) + (1 - damping) / N``.

The per-edge factor (``1/outdeg`` or ``p``) is computed once and the edges are placed
for message rounds (:func:`tributary.operators.graph.place_edges`), those of heavy sources
spread over all tasks; each round ships only ``(id, rank)`` and combines
messages per receiver with map-side partial sums. Lineage is cut with
``checkpoint()`` into the shared checkpoint folder every few rounds.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.graph import PlacedEdges, aggregate_messages, endpoint_ids, place_edges, transition_weights
from tributary.session import shared_dir


def _cut(df: DataFrame, rnd: int, every: int) -> DataFrame:
    if (rnd + 1) % every == 0:
        shared_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _weighted_edges(edges: DataFrame, weight: str | None) -> DataFrame:
    """Edges with their transition factor ``w``."""
    return transition_weights(edges, weight).select("src", "dst", F.col("p").alias("w"))


def _by_id(df: DataFrame) -> DataFrame:
    return df.repartition(_partitions(df), "id")


def _received(e: PlacedEdges, ranks: DataFrame) -> DataFrame:
    return aggregate_messages(e, ranks.select("id", "rank"), s=F.sum(F.col("rank") * F.col("w")))


def _with_self_edges(e: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges plus one zero-weight self edge per vertex, marked ``own``.

    Through its self edge every vertex meets its own current rank in the same
    aggregation that sums its messages, so a round that tests the change needs one
    join and one aggregation, and references the ranks before it once.
    """
    own = vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("w"),
                          F.lit(True).alias("own"))
    return e.select("src", "dst", "w", F.lit(False).alias("own")).unionByName(own)


def _without_self_edges(ext: PlacedEdges) -> PlacedEdges:
    return replace(ext, usual=ext.usual.where("NOT own"), hub_edges=ext.hub_edges and ext.hub_edges.where("NOT own"))


def _round(e: PlacedEdges, ranks: DataFrame, reset: float) -> DataFrame:
    """The next rank of every vertex with incoming edges; a source without a row in ``ranks`` holds ``reset``."""
    got = aggregate_messages(e, ranks, "left", s=F.sum(F.coalesce("rank", F.lit(reset)) * F.col("w")))
    return got.select("id", (F.lit(reset) + F.lit(1.0 - reset) * F.col("s")).alias("rank"))


def _round_with_change(ext: PlacedEdges, ranks: DataFrame, reset: float) -> DataFrame:
    """The next rank of every vertex and its change."""
    rank = F.coalesce("rank", F.lit(reset))
    agg = aggregate_messages(ext, ranks, "left", s=F.sum(F.when(~F.col("own"), rank * F.col("w"))),
                             old=F.max(F.when(F.col("own"), rank)))
    new = F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("s", F.lit(0.0))
    return agg.select("id", new.alias("rank"), (new - F.col("old")).alias("change"))


def _pace(block: DataFrame, before: DataFrame, rounds: int, reset: float) -> float:
    """The factor by which changes shrink from round to round, judged by those of two rounds that lie ``rounds`` apart.

    0 if they do not shrink steadily in one direction. No factor can stay above ``1 - reset``.
    """
    earlier = F.col("earlier")
    both = block.join(before.select("id", F.col("change").alias("earlier")), "id")
    kept = both.agg(F.try_divide(F.sum(F.col("change") * earlier), F.sum(earlier * earlier))).first()[0] or 0.0
    return min(max(kept, 0.0) ** (1 / rounds), 1.0 - reset)


def pagerank_converged(edges: DataFrame, tol: float = 1e-4, reset: float = 0.15,
                       max_iter: int = 500, check_every: int = 3, hub_size: int = 100_000) -> DataFrame:
    """Ranks to a fixpoint within ``tol``, scaled to sum to the number of vertices.

    Every endpoint is a vertex; weights are ignored. A vertex without incoming edges
    holds ``reset`` from the first round on, so only the last round of a block passes on
    ranks for all vertices, with the old ones beside them. Rounds run in blocks of
    ``check_every`` inside one Spark job; after each block the ranks are
    checkpointed and the largest change of the block's last round is the
    stopping test, so at most ``check_every - 1`` extra rounds run past the
    first round that meets ``tol``. After every other block the ranks skip ahead to where
    steadily shrinking changes would lead them, which saves about half of the rounds; they
    do so only if the largest change has halved since the last time, so the plain rounds
    between always bring them to the fixpoint. Raises if ``max_iter`` rounds pass without
    convergence.
    """
    e = _weighted_edges(edges, None)
    vertices = endpoint_ids(edges)
    ext = place_edges(_with_self_edges(e, vertices), hub_size)
    plain = _without_self_edges(ext)
    ranks = _by_id(vertices.select("id", F.lit(1.0).alias("rank")))
    done, before, skipped_at = 0, None, float("inf")
    while done < max_iter:
        block, rounds = ranks, min(check_every, max_iter - done)
        for _ in range(rounds - 1):
            block = _round(plain, block, reset)
        block = _round_with_change(ext, block, reset)
        done += rounds
        shared_dir(block.sparkSession)
        block = block.checkpoint(eager=True)
        moved = block.agg(F.max(F.abs("change"))).first()[0]
        ranks = block.select("id", "rank")
        if moved is None or moved <= tol:
            break
        if before is None or moved > skipped_at / 2:
            before = block
            continue
        pace = _pace(block, before, rounds, reset)
        ranks = block.select("id", (F.col("rank") + F.col("change") * F.lit(pace / (1.0 - pace))).alias("rank"))
        before, skipped_at = None, moved
    else:
        raise RuntimeError(f"PageRank did not converge within {max_iter} rounds")
    total = ranks.agg(F.sum("rank"), F.count(F.lit(1))).first()
    scale = (total[1] / total[0]) if total[0] else 1.0
    return ranks.select("id", (F.col("rank") * F.lit(scale)).alias("rank"))


def pagerank_pregel(edges: DataFrame, iterations: int = 20, reset: float = 0.15,
                    checkpoint_every: int = 4, hub_size: int = 100_000) -> DataFrame:
    """Vertex-program PageRank: start at ``reset``; only vertices that just received send.

    A vertex that receives messages takes ``reset + (1 - reset) * sum`` and stays
    active; the others keep their rank and fall silent. Stops early once no
    vertex is active, which leaves every rank unchanged.
    """
    e = place_edges(_weighted_edges(edges, None), hub_size)
    state = endpoint_ids(edges).select("id", F.lit(reset).alias("rank"), F.lit(True).alias("active"))
    state = _by_id(state).persist()
    for rnd in range(iterations):
        got = _received(e, state.where("active"))
        state = (state.join(got, "id", "left")
                 .select("id",
                         F.when(F.col("s").isNotNull(), F.lit(reset) + F.lit(1.0 - reset) * F.col("s"))
                         .otherwise(F.col("rank")).alias("rank"),
                         F.col("s").isNotNull().alias("active")))
        state = _cut(state, rnd, checkpoint_every)
        if (rnd + 1) % checkpoint_every == 0 and state.where("active").limit(1).count() == 0:
            break
    return state.select("id", "rank")


def pagerank_iterative(edges: DataFrame, iterations: int = 21, reset: float = 0.15,
                       checkpoint_every: int = 4, hub_size: int = 100_000) -> DataFrame:
    """Join-and-reduce PageRank from 1.0: each round only receivers stay ranked."""
    e = place_edges(_weighted_edges(edges, None), hub_size)
    ranks = endpoint_ids(edges).select("id", F.lit(1.0).alias("rank"))
    for rnd in range(iterations):
        ranks = _received(e, ranks).select(
            "id", (F.lit(reset) + F.lit(1.0 - reset) * F.col("s")).alias("rank"))
        ranks = _cut(ranks, rnd, checkpoint_every)
    return ranks


def pagerank_weighted(edges: DataFrame, iterations: int = 20, damping: float = 0.85,
                      weight: str = "weight", checkpoint_every: int = 4, hub_size: int = 100_000) -> DataFrame:
    """PageRank over weight-proportional transition probabilities, any id type.

    Start at ``1/N``; every round ``r(v) = damping * sum(p(u, v) * r(u)) + (1 - damping) / N``,
    so a vertex without incoming edges holds ``(1 - damping) / N``.
    """
    e = place_edges(_weighted_edges(edges, weight), hub_size)
    vertices = _by_id(endpoint_ids(edges)).persist()
    n = vertices.count()
    base = (1.0 - damping) / n if n else 0.0
    ranks = vertices.select("id", F.lit(1.0 / n if n else 0.0).alias("rank"))
    for rnd in range(iterations):
        ranks = (vertices.join(_received(e, ranks), "id", "left")
                 .select("id", (F.lit(damping) * F.coalesce("s", F.lit(0.0)) + F.lit(base)).alias("rank")))
        ranks = _cut(ranks, rnd, checkpoint_every)
    return ranks


def top_ranked(ranks: DataFrame, k: int = 10, names: DataFrame | None = None,
               larger_id_first: bool = True) -> DataFrame:
    """The k highest ranks; ties go to the larger id (or the smaller one), optionally named.

    The k-row result is broadcast into the join with ``names``: its size is
    bounded by ``k`` whatever the size of the graph.
    """
    tie = F.desc("id") if larger_id_first else F.asc("id")
    top = ranks.orderBy(F.desc("rank"), tie).limit(k)
    if names is None:
        return top
    return names.join(F.broadcast(top), "id", "right").select("id", *[c for c in names.columns if c != "id"], "rank")
