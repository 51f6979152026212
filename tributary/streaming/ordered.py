"""Keyed stream state with timers: rows handed on in event-time order, and what follows from it.

A row waits in its key's list until the watermark has passed it, so a result does not
depend on the order of arrival. Each key has its own timers and its own small state; a
micro-batch reads and writes only the keys that have new rows or a timer that is due.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice
from operator import itemgetter
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

#: Rows that a key takes in at a time.
PART = 10_000

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def keyed_state_store(spark: SparkSession) -> Iterator[None]:
    """Start streaming queries with the state store that keyed lists, maps and timers need."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def timer_at(micros: int, watermark_ms: int) -> int:
    """A timer, in milliseconds, for the moment when the watermark reaches ``micros``."""
    return max(-(-micros // 1000), watermark_ms + 1)


class InEventTime(StatefulProcessor):
    """Releases the rows of each key in the order of their first ``ordered`` columns, of which ``at`` is the first.

    ``at`` holds microseconds. Subclasses say in :meth:`release` what the rows lead to.
    """

    def __init__(self, rows: StructType, ordered: int):
        self.rows, self.ordered = rows, ordered

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "rows binary")  # each entry holds up to PART rows

    def waiting_rows(self) -> list[tuple]:
        return [row for (entry,) in self.waiting.get() for row in pickle.loads(entry)]

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        firsts = []
        while part := list(islice(rows, PART)):  # a busy key's rows are never all in memory here
            new = list(map(itemgetter(*map(part[0].__fields__.index, self.rows.names)), part))
            self.waiting.appendValue((pickle.dumps(new),))
            firsts.append(min(r[0] for r in new))
        self.handle.registerTimer(timer_at(min(firsts), timerValues.getCurrentWatermarkInMs()))
        return iter(())

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        due, later = [], []
        for row in self.waiting_rows():
            (due if row[0] <= watermark * 1000 else later).append(row)
        if due and later:
            self.waiting.put([(pickle.dumps(later),)])
            self.handle.registerTimer(timer_at(min(r[0] for r in later), watermark))
        elif due:
            self.waiting.clear()
        due.sort(key=lambda r: [(v is not None, v) for v in r[:self.ordered]])
        yield from self.release(key, due, watermark)

    def release(self, key: Any, rows: list[tuple], watermark_ms: int) -> Iterator[Row]:
        """Results of the next rows of a key; without rows when one of its own timers is due."""
        raise NotImplementedError


class _NextDecides(InEventTime):
    """Remembers a key's last opening row until its next row, or until the time limit is over."""

    def __init__(self, rows: StructType, ordered: int, result: list[str], limit_us: int):
        super().__init__(rows, ordered)
        self.result, self.limit_us = Row(*result), limit_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.opened = handle.getValueState("opened", self.rows)

    def release(self, key: Any, rows: list[tuple], watermark_ms: int) -> Iterator[Row]:
        n = self.ordered  # then come `first`, `then` and the columns to pass on
        before = opened = self.opened.get()
        for row in rows:
            if opened is not None:
                yield self.result(*key, opened[0], *opened[n + 2:], row[n + 1] and row[0] - opened[0] < self.limit_us)
            opened = row if row[n] else None
        if opened is not None:
            over = opened[0] + self.limit_us
            if over <= watermark_ms * 1000:  # whatever comes next comes too late
                yield self.result(*key, opened[0], *opened[n + 2:], False)
                opened = None
            else:
                self.handle.registerTimer(timer_at(over, watermark_ms))
        if opened is not None:
            self.opened.update(tuple(opened))
        elif before is not None:
            self.opened.clear()


def next_decides(events: DataFrame, key: str, time: str, first: Column, then: Column, limit_seconds: int,
                 order: tuple[str, ...] = ()) -> DataFrame:
    """Every event that meets ``first``, once, with ``answered``: whether the key's very next event answers it.

    The next event answers if it meets ``then`` and comes less than ``limit_seconds`` later.
    Events of a key are ordered by ``time``, then by the columns ``order``. ``events`` is a
    stream with a watermark on ``time``. An event is reported as soon as its answer is
    certain: with the next event, or once event time passes the limit. Start the query
    with :func:`keyed_state_store`. Returns the columns of ``events`` and ``answered``.
    """
    rest = [c for c in events.columns if c not in (key, time)]
    staged = events.select(
        key, time, F.unix_micros(time).alias("_at"), *[F.col(c).alias(f"_order_{c}") for c in order],
        F.coalesce(first, F.lit(False)).alias("_first"), F.coalesce(then, F.lit(False)).alias("_then"), *rest)
    rows = StructType([f for f in staged.schema if f.name not in (key, time)])
    out = StructType([staged.schema[key], staged.schema["_at"], *[staged.schema[c] for c in rest]]).add("answered", "boolean")
    decided = staged.groupBy(key).transformWithState(
        _NextDecides(rows, 1 + len(order), out.names, limit_seconds * 1_000_000), out, "append", "eventTime")
    return decided.withColumn(time, F.timestamp_micros("_at")).select(*events.columns, "answered")
