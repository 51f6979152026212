"""Rows of busy keys for keyed stream state, packed as Arrow data instead of handed over one by one.

Each task packs the rows it has by key (:func:`packed_by`), a key's state keeps the packs
until the watermark has passed their rows (:class:`PackedInEventTime`), and what it releases
may be packed again for :func:`unpacked`. So neither the way into a stateful operator nor the
way out costs Python time for every single row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessorHandle

from tributary.streaming.ordered import InEventTime, timer_at

#: Rows that a task groups by key at a time.
GROUPED = 500_000
#: Rows in one pack at most.
PACK = 50_000

_PACK = Row("rows")


def to_packs(table: pa.Table) -> Iterator[bytes]:
    for part in table.combine_chunks().to_batches(max_chunksize=PACK):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, part.schema) as stream:
            stream.write_batch(part)
        yield sink.getvalue().to_pybytes()


def from_packs(packs: list[bytes]) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(pack).read_all() for pack in packs])


def packed_by(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` packed by ``key``: each result row holds the key, and in ``rows`` the other columns of some of its rows."""

    def grouped(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        codes = table[key].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
        table = table.take(order).combine_chunks()
        ends = np.append(starts[1:], len(order))
        packs = [(start, pack) for start, end in zip(starts.tolist(), ends.tolist())
                 for pack in to_packs(table.slice(start, end - start).drop_columns(key))]
        keys = table[key].take(pa.array([start for start, _ in packs], pa.int64())).combine_chunks()
        return pa.record_batch([keys, pa.array([pack for _, pack in packs], pa.binary())], names=[key, "rows"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= GROUPED:
                yield grouped(held)
                held, n = [], 0
        if n:
            yield grouped(held)

    return rows.mapInArrow(pack, f"{key} {rows.schema[key].dataType.simpleString()}, rows binary")


def unpacked(packs: DataFrame, schema: str) -> DataFrame:
    """The rows in the column ``rows`` of ``packs``, whose columns are those of ``schema``."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack in batch["rows"]:
                yield from pa.ipc.open_stream(pack.as_buffer())

    return packs.mapInArrow(unpack, schema)


class PackedInEventTime(InEventTime):
    """Like :class:`InEventTime` for the rows of :func:`packed_by`; :meth:`release` gets them as one sorted table.

    ``order`` names the columns to sort by, nulls first; the first of them is ``at``.
    """

    def __init__(self, *order: str):
        self.order = [(name, "ascending") for name in order]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "rows binary")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        firsts, held, n = [], [], 0

        def keep() -> None:
            table = from_packs(held)
            firsts.append(pc.min(table["at"]).as_py())
            for pack in held if len(held) == 1 else to_packs(table):
                self.waiting.appendValue((pack,))

        for row in rows:
            held.append(row["rows"])
            n += len(held[-1])
            if n >= 1 << 20:  # a busy key's rows are never all in memory here
                keep()
                held, n = [], 0
        if held:
            keep()
        self.handle.registerTimer(timer_at(min(firsts), timerValues.getCurrentWatermarkInMs()))
        return iter(())

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        packs = [pack for (pack,) in self.waiting.get()]
        if not packs:  # an earlier timer of this batch has released them
            return
        table = from_packs(packs)
        due = pc.less_equal(table["at"], watermark * 1000)
        later = table.filter(pc.invert(due))
        if later.num_rows == table.num_rows:
            return
        if later.num_rows:
            self.waiting.put([(pack,) for pack in to_packs(later)])
            self.handle.registerTimer(timer_at(pc.min(later["at"]).as_py(), watermark))
            table = table.filter(due)
        else:
            self.waiting.clear()
        yield from self.release(key, table.take(pc.sort_indices(table, self.order, null_placement="at_start")), watermark)

    def release(self, key: Any, rows: pa.Table, watermark_ms: int) -> Iterator[Row]:
        """Results of the next rows of a key."""
        raise NotImplementedError

    @staticmethod
    def packs(rows: pa.Table) -> Iterator[Row]:
        """Results for :func:`unpacked`."""
        return map(_PACK, to_packs(rows))
