"""Remove passages that repeat, word for word, in an earlier document.

A passage counts from ``length`` words. Every document is laid out in blocks that do
not overlap, so short that any passage holds a whole one, and these blocks are the
index. All documents probe it with every window of a block's length. Around each hit
(an anchor) the comparison is extended word by word over all windows of ``length``
words that contain it, and windows that follow each other join to the longest exact
repeat.

Documents are dealt into parts of bounded size. A part sends each key once, however
often it occurs there, and asks only for the earliest document that has it; so a
passage found in a third of all documents costs one row per part, and no pairs of
documents are ever listed. Keys travel as arrays, one per part and bucket of keys.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

#: Characters of text in one part, and in the documents behind one bucket of keys.
PART_CHARS = 16_000_000
BUCKET_CHARS = 48_000_000

#: Multipliers of the hashes of windows: one for blocks, and two that together compare whole windows.
BLOCK_HASH, WINDOW_HASH, WINDOW_BUCKET = 0x2545F4914F6CDD1D, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F

_NO_ID = 2**63 - 1  # a document without an id comes after all others


class _Hashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value


@cache
def _hashes() -> _Hashes:
    return _Hashes()


class Words:
    """The words of several texts in one array of hashes."""

    def __init__(self, texts: pa.ChunkedArray):
        known = _hashes().__getitem__
        rows = [np.fromiter(map(known, text.as_py().split()), np.uint64) for text in texts]
        self.lengths = np.array([len(r) for r in rows], np.int64)
        self.hashes = np.concatenate([np.zeros(0, np.uint64), *rows])
        self.ends = np.cumsum(self.lengths)
        self.doc = np.repeat(np.arange(len(rows)), self.lengths)

    def windows(self, length: int, factor: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all runs of ``length`` words within one text, and a hash of each run."""
        n = len(self.hashes) - length + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        value = np.zeros(n, np.uint64)
        for k in range(length):
            value *= np.uint64(factor)
            value += self.hashes[k:k + n]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
        starts = np.flatnonzero(np.arange(length, n + length) <= self.ends[self.doc[:n]])
        return starts, value[starts]

    def anchor_keys(self, block: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the windows of a block's length, and their keys: the bucket, then 32 bits."""
        starts, value = self.windows(block, BLOCK_HASH)
        bucket = (value >> np.uint64(32)) % np.uint64(buckets)
        return starts, (bucket << np.uint64(32)) | (value & np.uint64(0xFFFFFFFF))


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values are in the sorted ``table``."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)


def _lists(groups: np.ndarray, at: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """The values of each group as a list; ``at`` is the group of each value, ascending."""
    ends = np.append(np.searchsorted(at, groups), len(at))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy() for c in column.chunks)]).astype(
        column.type.value_type.to_pandas_dtype())


def _sizes(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.diff(c.offsets.to_numpy()) for c in column.chunks])


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Cut from every text the passages of ``length`` words or more that an earlier document has too.

    ``docs`` has ``doc_id`` (integer) and ``text``; earlier means a smaller id. Words are
    runs of characters other than ASCII white space and count unchanged. All documents
    are compared as they came in, so a passage is kept in the earliest document only.
    Returns ``doc_id``, ``n_words``, ``removed`` (spans ``start`` to ``stop``, in words,
    ``stop`` excluded) and ``text`` (the words left, joined by one space), one row per
    input row. A null text has no words. A document without an id comes after all
    others; documents that share an id, or have none, keep what they have in common.
    """
    block = (length + 1) // 2  # any window of `length` words holds one whole block
    chars = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first()["n"]
    parts, buckets = chars // PART_CHARS + 1, chars // BUCKET_CHARS + 1
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("part"),
                        F.col("doc_id").cast("bigint").alias("doc_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text")).groupBy("part")

    def index(rows: pa.Table) -> pa.Table:
        """Each key of a part once: all windows, those that are blocks, and those in several of its documents."""
        words = Words(rows["text"])
        starts, keys = words.anchor_keys(block, buckets)
        doc = words.doc[starts]
        is_block = (starts - (words.ends - words.lengths)[doc]) % block == 0
        order = np.argsort(keys, kind="stable")  # documents stay in order within a key
        keys, doc, is_block = keys[order], doc[order], is_block[order]
        first = _runs(keys)
        shared = doc[first] != doc[np.append(first[1:], len(doc))[:len(first)] - 1]
        is_block = np.logical_or.reduceat(is_block, first) if len(first) else is_block
        keys = keys[first]
        bucket, low = (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32).view(np.int32)
        present = np.unique(bucket)
        return pa.table({"bucket": present, "part": np.full(len(present), rows["part"][0].as_py()),
                         "windows": _lists(present, bucket, low),
                         "blocks": _lists(present, bucket[is_block], low[is_block]),
                         "shared": _lists(present, bucket[shared], low[shared])})

    def probe(rows: pa.Table) -> pa.Table:
        """The keys of a bucket that are a block in one document and a window in another, for each part that has them."""
        windows = _flat(rows["windows"])
        ordered = np.sort(windows)
        twice = np.union1d(ordered[1:][ordered[1:] == ordered[:-1]], _flat(rows["shared"]))
        hit = _among(windows, np.intersect1d(twice, _flat(rows["blocks"])))
        at = np.repeat(np.arange(len(rows)), _sizes(rows["windows"]))[hit]
        asked = np.unique(at)
        return pa.table({"part": rows["part"].to_numpy()[asked], "bucket": rows["bucket"].to_numpy()[asked],
                         "anchors": _lists(asked, at, windows[hit])})

    def extend(rows: pa.Table, hits: pa.Table) -> pa.Table:
        """The windows around the anchors of a part, each with the first and last document that has it."""
        words = Words(rows["text"])
        bucket = np.repeat(hits["bucket"].to_numpy(), _sizes(hits["anchors"])) if len(hits) else np.zeros(0, np.int64)
        low = _flat(hits["anchors"]).astype(np.int32).view(np.uint32)
        anchors = np.sort((bucket.astype(np.uint64) << np.uint64(32)) | low)
        at, keys = words.anchor_keys(block, buckets)
        before = np.zeros(len(words.hashes) + 1, np.int64)
        before[at[_among(keys, anchors)] + 1] = 1
        before = np.cumsum(before)
        starts, keys = words.windows(length, WINDOW_HASH)
        near = before[starts + length - block + 1] > before[starts]
        starts, keys, bucket = starts[near], keys[near], words.windows(length, WINDOW_BUCKET)[1][near]
        ids = rows["doc_id"].fill_null(_NO_ID).to_numpy()[words.doc[starts]]
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        first = _runs(keys)
        last = np.append(first[1:], len(keys))[:len(first)] - 1
        bucket = (bucket[order][first] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bucket, first, last = bucket[order], first[order], last[order]
        present = np.unique(bucket)
        return pa.table({"bucket": present, "part": np.full(len(present), rows["part"][0].as_py()),
                         "windows": _lists(present, bucket, keys[first].view(np.int64)),
                         "first": _lists(present, bucket, ids[first]), "last": _lists(present, bucket, ids[last])})

    def earliest(rows: pa.Table) -> pa.Table:
        """The earliest document of every window, for the parts in which a later one has it."""
        windows, first, last = (_flat(rows[c]) for c in ("windows", "first", "last"))
        order = np.lexsort((first, windows))
        begins = _runs(windows[order])
        of_all = np.empty_like(first)
        of_all[order] = np.repeat(first[order][begins], np.diff(np.append(begins, len(order))))
        later = of_all < last
        at = np.repeat(np.arange(len(rows)), _sizes(rows["windows"]))[later]
        asked = np.unique(at)
        return pa.table({"part": rows["part"].to_numpy()[asked], "windows": _lists(asked, at, windows[later]),
                         "first": _lists(asked, at, of_all[later])})

    def cut(rows: pa.Table, known: pa.Table) -> pa.Table:
        """The documents of a part without the windows that an earlier document has."""
        words = Words(rows["text"])
        windows, first = _flat(known["windows"]).astype(np.int64).view(np.uint64), _flat(known["first"])
        order = np.argsort(windows)
        windows, first = windows[order], first[order]
        starts, keys = words.windows(length, WINDOW_HASH)
        found = _among(keys, windows)
        starts, first = starts[found], first[np.searchsorted(windows, keys[found])]
        starts = starts[first < rows["doc_id"].fill_null(_NO_ID).to_numpy()[words.doc[starts]]]
        change = np.zeros(len(words.hashes) + length + 1, np.int32)
        change[starts] += 1
        change[starts + length] -= 1
        gone = np.cumsum(change)[:len(words.hashes)] > 0
        texts, spans = [], []
        for text, end, n in zip(rows["text"], words.ends.tolist(), words.lengths.tolist()):
            mark = gone[end - n:end]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], mark, [False]]).astype(np.int8))).tolist()
            kept, parts = text.as_py().split(), []
            for a, b in zip([0, *edges[1::2]], [*edges[::2], n]):
                parts += kept[a:b]
            texts.append(b" ".join(parts))
            spans.append([{"start": a, "stop": b} for a, b in zip(edges[::2], edges[1::2])])
        return pa.table({"doc_id": rows["doc_id"], "n_words": words.lengths,
                         "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                         "text": pa.array(texts, pa.binary())})

    indexed = texts.applyInArrow(
        index, "bucket bigint, part bigint, windows array<int>, blocks array<int>, shared array<int>")
    anchors = indexed.groupBy("bucket").applyInArrow(probe, "part bigint, bucket bigint, anchors array<int>")
    around = texts.cogroup(anchors.groupBy("part")).applyInArrow(
        extend, "bucket bigint, part bigint, windows array<bigint>, first array<bigint>, last array<bigint>")
    known = around.groupBy("bucket").applyInArrow(earliest, "part bigint, windows array<bigint>, first array<bigint>")
    return texts.cogroup(known.groupBy("part")).applyInArrow(
        cut, "doc_id bigint, n_words bigint, removed array<struct<start: int, stop: int>>, text binary").withColumn(
        "text", F.col("text").cast("string"))
