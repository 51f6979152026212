"""Approximate nearest neighbours by inner product, with query-centred collision counting.

Every vector is projected on a few random lines, and a band of vectors keeps its
projections as one sorted array per line. A query opens a window around its own
projection on every line and counts in how many windows each vector lies; vectors
that collide often enough are verified with the exact inner product. The k-th best
product so far tells how wide the windows must be for a better vector to collide
almost surely: they widen to there (virtual rehashing), and only the new parts are
counted.

Largest inner product becomes nearest distance once every vector gets one more
component that lifts it to the greatest length of its band. A band holds vectors of
similar length, so a few very long vectors do not press all others together. Bands
are searched from the longest vectors down, until none can hold a better product.

Queries are a stated part of the rows and meet all rows block by block, so a task
holds one block of each, whatever the size of the table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The shortest vector of a band has at least this part of the length of its longest.
BAND_RATIO = 0.8
#: Bands of so few vectors are verified whole, which costs less than counting.
SMALL_BAND = 256


def window_reach(lines: int, share: float, miss: float) -> float:
    """Half the window width, per unit of distance, at which a vector stays below the threshold with chance ``miss``.

    The projections of two points at distance 1 differ by a standard normal number on
    every line, so the collisions of a vector follow a binomial distribution.
    """
    needed = math.ceil(share * lines)

    def missed(reach: float) -> float:
        p = math.erf(reach / math.sqrt(2))
        return sum(math.comb(lines, i) * p ** i * (1 - p) ** (lines - i) for i in range(needed))

    low, high = 0.0, 8.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if missed(middle) > miss else (low, middle)
    return high


class ProjectionBand:
    """Vectors of similar length, searchable through their sorted projections."""

    def __init__(self, vectors: np.ndarray, longest: float, directions: np.ndarray):
        unit = vectors / longest
        lift = np.sqrt(np.maximum(0.0, 1.0 - np.einsum("ij,ij->i", unit, unit)))
        at = np.column_stack([unit, lift]) @ directions
        self.order = np.argsort(at, axis=0, kind="stable").T.copy()
        self.sorted = np.sort(at, axis=0).T.copy()

    def windows(self, at: np.ndarray, width: np.ndarray) -> np.ndarray:
        """Bounds of every query's window on every line: ``(query, side, line)``."""
        return np.stack([[np.searchsorted(line, at[:, j] + side * width) for j, line in enumerate(self.sorted)]
                         for side in (-1, 1)]).transpose(2, 0, 1)

    def collisions(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """On how many lines each vector lies from ``low`` up to ``high``."""
        spans = [line[a:b] for line, a, b in zip(self.order, low.tolist(), high.tolist())]
        return np.bincount(np.concatenate(spans), minlength=self.order.shape[1])


class ProjectionIndex:
    """One block of vectors, in bands of similar length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: int, seed: int = 11):
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, lengths = ids[order], vectors[order], lengths[order]
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, lines))
        self.bands = []
        start = 0
        while start < len(lengths):
            end = int(np.searchsorted(-lengths, -BAND_RATIO * lengths[start], side="right"))
            end = min(max(end, start + SMALL_BAND), len(lengths))
            band = None if end - start <= SMALL_BAND else ProjectionBand(
                self.vectors[start:end], lengths[start], self.directions)
            self.bands.append((start, end, lengths[start], band))
            start = end

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float, miss: float, width: float):
        """For each query the ids and inner products of the ``k`` best vectors found, best first."""
        lines = self.directions.shape[1]
        reach, needed = window_reach(lines, share, miss), share * lines
        sizes = np.linalg.norm(queries, axis=1)
        at = (queries / sizes[:, None]) @ self.directions[:-1]
        nowhere = np.zeros(lines, np.int64)
        best = [(self.ids[:0], np.zeros(0))] * len(queries)
        kth = np.full(len(queries), -np.inf)

        def verify(q: int, rows: np.ndarray | slice) -> None:
            ids, scores = self.ids[rows], self.vectors[rows] @ queries[q]
            good = (ids != query_ids[q]) & (scores >= kth[q])
            ids, scores = np.concatenate([best[q][0], ids[good]]), np.concatenate([best[q][1], scores[good]])
            top = np.lexsort((ids, -scores))[:k]
            best[q] = ids[top], scores[top]
            if len(top) == k:
                kth[q] = scores[top[-1]]

        for start, end, longest, band in self.bands:
            asking = np.flatnonzero(kth <= sizes * longest * (1 + 1e-9))
            if band is None:
                for q in asking:
                    verify(q, slice(start, end))
                continue
            first = band.windows(at[asking], np.full(len(asking), width))
            counts, seen = [], []
            for q, (low, high) in zip(asking, first):
                count = band.collisions(low, high)
                likely = np.argpartition(-count, min(4 * k, len(count) - 1))[:4 * k]
                verify(q, start + likely)
                counts.append(count.astype(np.int16))
                seen.append(likely)
            cosine = np.maximum(kth[asking] / (sizes[asking] * longest), -1.0)
            wide = np.maximum(width, reach * np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosine)))
            for q, count, likely, (low, high), (lower, higher) in zip(
                    asking, counts, seen, first, band.windows(at[asking], wide)):
                n = end - start
                if (low - lower + higher - high).sum() < (lower + n - higher).sum():
                    count = count + band.collisions(lower, low) + band.collisions(high, higher)
                else:  # so wide that the rest is less to count
                    count = lines - band.collisions(nowhere, lower) - band.collisions(higher, nowhere + n)
                count[likely] = 0
                verify(q, start + np.flatnonzero(count >= needed))
        return best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, lines: int = 96, share: float = 0.7,
                       miss: float = 0.05, width: float = 0.3,
                       block_rows: int = 16_384, query_rows: int = 4_096) -> DataFrame:
    """The ``k`` nearest vectors found for every query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; the SQL condition ``is_query`` chooses
    the queries among them, and all other rows are candidates. ``score`` is the exact
    inner product in double precision; rank 1 is nearest, ties go to the smaller id.
    A vector is verified once it collides on ``share`` of the ``lines``. Windows start at
    ``width`` and widen until a vector as near as the ``k``-th best found so far would be
    left unverified with a chance of at most ``miss``; nearer ones are missed less often.

    Vectors that are null, all zero, or hold a null or non-finite component take no
    part, and vectors of different dimension never meet. Repeated rows are separate
    candidates. Fewer than ``k`` candidates are all returned; no vectors give no rows.
    """
    v = F.col("embedding")
    usable = vectors.select("vec_id", v.cast("array<double>").alias("embedding"), F.expr(is_query).alias("asks")).where(
        F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
        & F.exists(v, lambda x: x != 0))
    size = usable.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.count_if("asks"), F.lit(0)).alias("q")).first()
    blocks, parts = -(-size["n"] // block_rows) or 1, -(-size["q"] // query_rows) or 1

    def dealt(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

    rows = usable.select("vec_id", "embedding", F.size(v).alias("dim"), dealt(blocks).alias("block"),
                         every(parts).alias("part"))
    queries = usable.where("asks").select("vec_id", "embedding", F.size(v).alias("dim"), every(blocks).alias("block"),
                                          dealt(parts).alias("part"))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(block) and len(asked):
            data, wanted = _matrix(block["embedding"]), _matrix(asked["embedding"])
            ids, query_ids = block["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            best = ProjectionIndex(ids, data, lines).nearest(query_ids, wanted, k, share, miss, width)
            out = [(np.full(len(near), query), near, scores) for query, (near, scores) in zip(query_ids, best)]
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    key = ["dim", "block", "part"]
    found = rows.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
