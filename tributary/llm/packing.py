"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are cut. The packing is planned from the
histogram of piece lengths, which has no more rows than a sequence has tokens,
so planning costs the same for a thousand and for a billion documents:

1. large lengths are sorted and dealt into groups of equal size, and every piece
   counts as long as the longest of its group (linear grouping);
2. with so few sizes left, the fullest combinations are found by dynamic
   programming and repeated as often as the counts allow;
3. the real pieces take the places of their group, which leaves small gaps;
4. the small pieces go into the tightest gaps that hold them (best fit).

The plan says for every length which run of its pieces goes where. Each piece
knows its number among the pieces of its length, so it finds its place alone.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.bpe import SPLIT_PATTERN, id_table, load_tokens, read_vocabulary, special_tokens
from tributary.session import stored


@lru_cache(maxsize=2)
def _encoder(path: str, data: bytes) -> Callable[[str], bytes]:
    """Gives the ids of a text as little-endian uint32; special strings inside it are tokens of their own."""
    special = special_tokens(data)
    ranks = {token: i for i, token in enumerate(load_tokens(path, data)) if token and i not in dict(special).values()}
    library = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=dict(special))

    def encode(text: str) -> bytes:
        try:
            return library.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:  # white space without end exhausts the stack of the library's split pattern
            return id_table(path, data, special).values([text])[0]

    return encode


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Token pieces of every document, without the tokens themselves.

    A document is its token ids and then ``end_id``. One longer than ``capacity`` is
    cut from its end into full pieces, so only the first piece may be shorter.
    ``task`` and ``number`` (from 0) count the pieces of equal length in each task.
    """
    data = read_vocabulary(vocabulary)
    end = np.uint32(end_id).astype("<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary, data)
        task = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            if not len(batch):
                continue
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py()) + end
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((row, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]), seen[b - a]))
                    seen[b - a] += 1
            row, *columns = map(list, zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(columns[0], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[1:]), pa.array([task] * len(row), pa.int32())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "number", "task"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                "number bigint, task int")


class PackingPlan:
    """Where the pieces of each length go, as runs of pieces over runs of sequences."""

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = 512, small: int = 4):
        """``counts`` of pieces by length; lengths up to ``capacity / small`` are small."""
        self.capacity = capacity
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []  # length, first piece, first sequence, each, offset
        self._used: dict[int, int] = {}
        self._gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of sequences (first, how many)
        if full := counts.get(capacity):
            self._put(capacity, full, 0, 1, 0)
            self.sequences = full
        large = sorted((n for n in counts if capacity // small < n < capacity), reverse=True)
        self._place_large([(n, counts[n]) for n in large], groups)
        for n in sorted((n for n in counts if n <= capacity // small), reverse=True):
            self._best_fit(n, counts[n])
        table = np.array(sorted(self.runs), np.int64).reshape(-1, 5)
        self.keys = (table[:, 0] << 42) | table[:, 1]
        self.table = table

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the piece with each number among those of its length."""
        run = self.table[np.searchsorted(self.keys, (length << 42) | number, side="right") - 1]
        within = number - run[:, 1]
        return run[:, 2] + within // run[:, 3], run[:, 4] + within % run[:, 3] * length

    def _put(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        first = self._used.get(length, 0)
        self.runs.append((length, first, sequence, each, offset))
        self._used[length] = first + count

    def _leave(self, free: int, first: int, count: int) -> None:
        if free and count:
            self._gaps.setdefault(free, []).append((first, count))

    def _place_large(self, lengths: list[tuple[int, int]], groups: int) -> None:
        total = sum(c for _, c in lengths)
        per_group = max(1, -(-total // groups))
        sizes: list[int] = []
        members: list[list[list[int]]] = []  # per group: [length, pieces left], longest first
        room = 0
        for length, count in lengths:
            while count:
                if not room:
                    sizes.append(length)
                    members.append([])
                    room = per_group
                taken = min(count, room)
                members[-1].append([length, taken])
                room -= taken
                count -= taken
        left = [sum(c for _, c in m) for m in members]
        while any(left):
            chosen = self._fullest(sizes, left)
            times = min(left[g] // chosen.count(g) for g in set(chosen))
            for g in chosen:
                left[g] -= times
            self._substitute([members[g] for g in chosen], times)

    def _fullest(self, sizes: list[int], left: list[int]) -> list[int]:
        """The groups whose sizes fill one sequence best, the largest size left among them."""
        first = next(g for g, n in enumerate(left) if n)
        room = self.capacity - sizes[first]
        reached: dict[int, tuple[int, int]] = {0: (-1, 0)}  # sum -> last group added and the sum before it
        for g in range(first, len(sizes)):
            if room in reached:
                break
            spare = left[g] - (g == first)
            if not spare or sizes[g] > room:
                continue
            for before in list(reached):
                total = before
                for _ in range(min(spare, (room - before) // sizes[g])):
                    if total + sizes[g] in reached:
                        break
                    reached[total + sizes[g]] = (g, total)
                    total += sizes[g]
        chosen = [first]
        total = max(reached)
        while total:
            g, total = reached[total]
            chosen.append(g)
        return chosen

    def _substitute(self, slots: list[list[list[int]]], times: int) -> None:
        """Fill ``times`` sequences with the longest pieces left in the group of each slot."""
        while times:
            # A slot's pieces of one length serve all slots of its group in this run.
            share = {id(m): sum(m is other for other in slots) for m in slots}
            run = min(times, *(max(1, m[0][1] // share[id(m)]) for m in slots))
            offset = 0
            for m in slots:
                length = m[0][0]
                self._put(length, run, self.sequences, 1, offset)
                offset += length
                m[0][1] -= run
                if not m[0][1]:
                    m.pop(0)
            self._leave(self.capacity - offset, self.sequences, run)
            self.sequences += run
            times -= run

    def _best_fit(self, length: int, count: int) -> None:
        """Put the pieces of one small length into the tightest gaps, then into new sequences."""
        fitting = [free for free in self._gaps if free >= length]
        heapq.heapify(fitting)
        while count:
            if not fitting:
                each = self.capacity // length
                opened = -(-count // each)
                self._gaps.setdefault(self.capacity, []).append((self.sequences, opened))
                self.sequences += opened
                fitting = [self.capacity]
            free = fitting[0]
            runs = self._gaps[free]
            first, many = runs.pop()
            if not runs:
                del self._gaps[free]
                heapq.heappop(fitting)
            each = free // length
            full = min(many, count // each)
            if full:
                self._put(length, full * each, first, each, self.capacity - free)
                self._leave(free - each * length, first, full)
                count -= full * each
            if full < many and count:  # fewer pieces than one more gap could hold
                self._put(length, count, first + full, each, self.capacity - free)
                self._leave(free - count * length, first + full, 1)
                full, count = full + 1, 0
            if full < many:
                self._gaps.setdefault(free, []).append((first + full, many - full))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every document's tokens in training sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset``. The pieces of a
    sequence follow each other without gaps. A null or empty text is the end token alone.
    Rows that repeat are packed as often as they occur; no documents give no rows.
    """
    pieces = stored(cut_pieces(docs, vocabulary, capacity, end_id), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    plan = PackingPlan({r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n"))
                       .collect()}, capacity)

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        sequence, offset = plan.places(length.to_numpy(), number.to_numpy())
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    return (pieces.join(base, ["length", "task"])
            .withColumn("place", place("length", F.col("base") + F.col("number")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
