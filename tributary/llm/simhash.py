"""Near-duplicate documents by SimHash fingerprints, matched with BK-trees.

A fingerprint has 64 bits. If two of them differ in at most four bits, then of six
blocks of bits at least two are equal in both, so every linked pair meets in one of
the fifteen shards that a fingerprint belongs to (one per pair of blocks). Each shard
is searched through a BK-tree: a child hangs below its parent under their Hamming
distance, and a search with radius r around distance d follows only the edges from
d - r to d + r. The trees are built by the tasks that hold the shards; fingerprints
never pass through the driver. All trees of a task are built and searched together,
one level at a time, as arrays.

Only distinct fingerprints are compared, and a shard returns a spanning set of links
instead of all pairs, so large groups of copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tributary.llm.identity import content_key
from tributary.operators.graph import connected_components
from tributary.operators.skew import lookup
from tributary.session import stored

#: Widths of the blocks of bits, lowest first.
BLOCKS = (11, 11, 11, 11, 10, 10)
#: With this many blocks, pairs at up to four differing bits share two blocks.
MAX_RADIUS = len(BLOCKS) - 2


def simhash(text: str, shingle: int = 4, seed: int = 42) -> int:
    """Fingerprint of one text; bit b is set if over half of the shingles' hashes have it.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    A text with fewer words than a shingle counts as one shingle; without words it gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - width + 1]
    stops = ends[width - 1:]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), 100_000):
        parts = [line[a:b] for a, b in zip(starts[k:k + 100_000].tolist(), stops[k:k + 100_000].tolist())]
        hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(seed)), "<u8", len(parts))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, *carry: str) -> DataFrame:
    """``(doc_id, fp bigint)`` of every whole text and the columns to ``carry``; a null text has fingerprint zero."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return docs.select("doc_id", *carry, fingerprint(F.coalesce("text", F.lit(""))).alias("fp"))


def _shard_keys(fp: Column) -> Column:
    """The fifteen shards of a fingerprint: each pair of blocks with the bits it holds."""
    starts = np.cumsum([0, *BLOCKS[:-1]]).tolist()
    part = [F.shiftrightunsigned(fp, s).bitwiseAND(F.lit((1 << w) - 1)) for s, w in zip(starts, BLOCKS)]
    return F.array(*(F.lit(n << 22) + F.shiftleft(part[a], 11) + part[b]
                     for n, (a, b) in enumerate(combinations(range(len(BLOCKS)), 2))))


def near_links(prints: DataFrame, radius: int = 4, shard_size: int = 50_000) -> DataFrame:
    """Links ``(src, dst)`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct fingerprints ``fp`` and an ``id`` for each. The links span
    the same components as all near pairs would. A shard of more than ``shard_size``
    fingerprints is dealt into parts, and every two parts meet in a task of their own.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {MAX_RADIUS} bits")
    keyed = prints.select("id", "fp", F.explode(_shard_keys(F.col("fp"))).alias("shard"))
    sizes = keyed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / shard_size)
    home = F.pmod(F.xxhash64("fp"), parts)
    met = (keyed.join(sizes, "shard").withColumn("home", home)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
           .select("shard", F.least("home", "other").alias("a"), F.greatest("home", "other").alias("b"), "id", "fp"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, ids, prints in _whole_trees(batches):
            first = bk_components(tree, prints.view(np.uint64), radius)
            linked = first != np.arange(len(first))
            yield pa.RecordBatch.from_arrays([pa.array(ids[first[linked]]), pa.array(ids[linked])], ["src", "dst"])

    return (met.repartition("shard", "a", "b").sortWithinPartitions("shard", "a", "b", "fp")
            .mapInArrow(link, "src bigint, dst bigint").distinct())


def _whole_trees(batches: Iterator[pa.RecordBatch], rows: int = 200_000) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows sorted by shard, in runs of ``rows`` or more that end where a shard ends."""
    held: list[np.ndarray] = []
    size = 0
    for batch in batches:
        table = np.stack([c.to_numpy() for c in batch.columns])
        held.append(table)
        size += table.shape[1]
        if size >= rows:
            table = np.concatenate(held, axis=1)
            cut = np.flatnonzero((table[:3, 1:] != table[:3, :-1]).any(0))
            at = int(cut[-1]) + 1 if len(cut) else 0
            if at:
                yield _numbered(table[:, :at])
            held, size = [table[:, at:]], table.shape[1] - at
    if size:
        yield _numbered(np.concatenate(held, axis=1))


def _numbered(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    new = np.concatenate([[0], (table[:3, 1:] != table[:3, :-1]).any(0)])
    return np.cumsum(new), table[3].copy(), table[4].copy()


def bk_components(tree: np.ndarray, prints: np.ndarray, radius: int, visits: int = 20_000_000) -> np.ndarray:
    """For each fingerprint the index of the first one it is connected to within its tree.

    ``tree`` numbers the trees in ascending order from 0. One BK-tree is grown per
    number, then every fingerprint searches its own tree; searches run in portions
    of at most about ``visits`` visited nodes to bound memory.
    """
    n = len(prints)
    root = np.flatnonzero(np.diff(tree, prepend=-1))[tree]
    edge = np.full(n, -1, np.int64)  # parent * 65 + distance to the parent
    at = root.copy()
    waiting = np.flatnonzero(at != np.arange(n))
    while len(waiting):
        key = at[waiting] * 65 + np.bitwise_count(prints[waiting] ^ prints[at[waiting]])
        edges, first, child = np.unique(key, return_index=True, return_inverse=True)
        nodes = waiting[first]
        edge[nodes] = edges
        at[waiting] = nodes[child]
        waiting = waiting[nodes[child] != waiting]
    children = np.argsort(edge, kind="stable")
    edges = edge[children]

    label = np.arange(n)
    reach = np.cumsum(np.bincount(tree)[tree])
    start = 0
    while start < n:
        stop = max(start + 1, int(np.searchsorted(reach, (reach[start - 1] if start else 0) + visits)))
        query = np.arange(start, stop)
        node = root[query]
        while len(query):
            distance = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
            near = distance <= radius
            _join(label, query[near], node[near])
            low = np.searchsorted(edges, node * 65 + np.maximum(distance - radius, 0))
            many = np.searchsorted(edges, node * 65 + np.minimum(distance + radius, 64), side="right") - low
            query = np.repeat(query, many)
            node = children[np.repeat(low - np.cumsum(many) + many, many) + np.arange(len(query))]
        start = stop
    return label


def _join(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give the components that hold ``left[i]`` and ``right[i]`` the smaller of their labels."""
    while True:
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != (jumped := label[label])).any():
            label[:] = jumped


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's
    own included. Null, empty and blank texts have fingerprint zero and are linked
    like any other. Rows that repeat are returned as often as they occur; a row
    without an id takes the group of its fingerprint.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n")), "distinct")
    named = distinct.where("id IS NOT NULL")
    links = stored(near_links(named, radius), "links")
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = distinct.join(connected_components(ends, links), "id", "left").select(
        "fp", "n", F.coalesce("component", "id").alias("component_id"))
    return lookup(prints, stored(groups, "groups"), "fp", "n").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs`` with one document left of each group: the one with the smallest id.

    Groups are made of texts, not of ids: different texts that share an id all stay, and a
    document without an id stays if no other of its group has one.
    """
    keyed = docs.withColumn("content_key", content_key("doc_id"))
    prints = fingerprints(keyed, shingle, "content_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "content_key")).alias("first")
    distinct = stored(prints.groupBy("fp").agg(first), "distinct")
    links = stored(near_links(distinct.select("fp", F.col("fp").alias("id")), radius), "links")
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = distinct.withColumnRenamed("fp", "id").join(connected_components(ends, links), "id", "left")
    kept = groups.groupBy(F.coalesce("component", "id")).agg(F.min("first").alias("first")).select("first.content_key")
    return keyed.join(kept, "content_key", "left_semi").dropDuplicates(["content_key"]).select(docs.columns)
