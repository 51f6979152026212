"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is heavy when it holds more than this part of all rows, so at most 1,000 keys are heavy.
HEAVY_PART = 1000


def lookup(rows: DataFrame, table: DataFrame, key: str, weight: str, total: int | None = None) -> DataFrame:
    """Inner join of ``rows`` with a ``table`` that has one row per key, safe for hot keys.

    ``weight`` is a column of ``table`` saying how many of ``rows`` have that key.
    The heavy keys - never more than :data:`HEAVY_PART`, whatever the data - are
    broadcast, so their rows stay where they are; all other keys meet in an
    ordinary shuffled join. ``total`` is the number of ``rows``, or a bound that they do not
    exceed; without it the weights are summed up first. Both inputs are read more than once and should be
    stored or cheap. Rows with a null key, or a key the table lacks, are left out.
    """
    if total is None:
        total = table.agg(F.coalesce(F.sum(weight), F.lit(0)).alias("n")).first()["n"]
    heavy = F.col(weight) * HEAVY_PART > F.lit(total)
    hot = F.broadcast(table.where(heavy))
    cold = table.where(~heavy)
    return rows.join(hot, key).unionByName(
        rows.join(F.broadcast(table.where(heavy).select(key)), key, "left_anti").join(cold, key))


def join_all_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str], pairs_per_task: int = 5_000_000) -> DataFrame:
    """Inner join in which a key with many rows on both sides is dealt to several tasks.

    A key with n rows on the left and m on the right gives n * m pairs, however small the rows
    are. Where that is more than ``pairs_per_task``, the left rows of the key are dealt into
    slots by a hash and its right rows go to every slot. Both inputs are read twice and should be stored
    or cheap; they may share no column but ``keys``.
    """
    keys = list(keys)
    sizes = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).join(
        right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m")), keys)
    slots = F.least("_n", F.ceil(F.col("_n") * F.col("_m") / pairs_per_task))
    busy = sizes.select(*keys, slots.alias("_slots")).where("_slots > 1")
    count = F.coalesce("_slots", F.lit(1).cast("bigint"))
    dealt = left.join(busy, keys, "left").withColumn("_slot", F.pmod(F.xxhash64(*left.columns), count)).drop("_slots")
    copied = right.join(busy, keys, "left").withColumn(
        "_slot", F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1))).drop("_slots")
    return dealt.join(copied, [*keys, "_slot"]).drop("_slot")
