"""Ordered per-key computations that stay parallel when one key is huge.

A running total "over all earlier rows of the same key" is naturally a window
``partitionBy(key).orderBy(time)``, which puts every row of a key into one
task. When one car, customer or grid cell holds a large share of the data
that task becomes the whole job. The helpers here split each key's timeline
into time buckets:

1. aggregate each ``(key, bucket)`` to one row (map-side partial aggregation),
2. run the per-key prefix over those bucket rows only (a key has one row per
   active bucket, however many events it has),
3. finish inside each ``(key, bucket)`` with an ordinary window.

The result equals the single-window form exactly; only the bucket width (a
parameter) bounds how many rows one task orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400
HOUR = 3600


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def running_sums_before(df: DataFrame, keys: Sequence[str], time_col: str, order: Sequence[Column],
                        values: dict[str, Column], bucket_seconds: int = DAY,
                        strict_time: bool = False) -> DataFrame:
    """Add, for each row, the sums of ``values`` over the earlier rows of its key.

    ``order`` is the full row order and must start with ``time_col``.
    "Earlier" means earlier in ``order`` (ties on every order column are not
    earlier), or with ``strict_time`` a strictly earlier ``time_col``. The
    added columns are named after the ``values`` keys and are 0 when nothing
    precedes.
    """
    keys = list(keys)
    tmp = {name: f"_v_{name}" for name in values}
    staged = df.select("*", *[expr.alias(tmp[n]) for n, expr in values.items()],
                       time_bucket(F.col(time_col), bucket_seconds).alias("_b"))
    per_bucket = staged.groupBy(*keys, "_b").agg(*[F.sum(tmp[n]).alias(tmp[n]) for n in values])
    carry_w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_b", *[F.coalesce(F.sum(tmp[n]).over(carry_w), F.lit(0))
                                             .alias(f"_c_{n}") for n in values])
    if strict_time:
        inner_w = (Window.partitionBy(*keys, "_b").orderBy(F.unix_micros(F.col(time_col)))
                   .rangeBetween(Window.unboundedPreceding, -1))
    else:
        inner_w = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = staged.select("*", *[F.coalesce(F.sum(tmp[n]).over(inner_w), F.lit(0)).alias(f"_i_{n}")
                                 for n in values])
    joined = inner.join(carry, [*keys, "_b"])
    return joined.select(*df.columns, *[(F.col(f"_c_{n}") + F.col(f"_i_{n}")).alias(n) for n in values])


def sequence_numbers(df: DataFrame, keys: Sequence[str], time_col: str, order: Sequence[Column],
                     name: str = "seq", bucket_seconds: int = DAY) -> DataFrame:
    """Position of each row within its key by ``order`` (starting at 1), computed per time bucket."""
    out = running_sums_before(df, keys, time_col, order, {"_n": F.lit(1).cast("bigint")}, bucket_seconds)
    return out.withColumn(name, F.col("_n") + 1).drop("_n")


def asof_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
              value: str, default: str | None = None, out: str | None = None,
              bucket_seconds: int = DAY) -> DataFrame:
    """Left as-of join: each left row gets ``value`` of the latest right row of its key with ts <= its ts.

    Among right rows sharing that timestamp the greatest ``value`` wins. Left
    rows without a match get ``default``. Every left row is kept (repeats
    included).

    Work is split by time bucket: within a ``(key, bucket)`` the right and
    left rows are merged in one ordered window (a right row at the same
    instant sorts before the left row); a left row with no right row earlier
    in its bucket takes the last right row of the key's previous buckets,
    found by a window over one row per ``(key, bucket)``.
    """
    out = out or value
    lcols = left.columns
    lt = left.select(*[F.col(c) for c in lcols], F.col(key).alias("_k"), F.col(left_ts).alias("_t"),
                     F.lit(1).alias("_side"), F.lit(None).cast("struct<t:timestamp,v:string>").alias("_r"))
    rt = right.select(*[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols],
                      F.col(key).alias("_k"), F.col(right_ts).alias("_t"), F.lit(0).alias("_side"),
                      F.struct(F.col(right_ts).alias("t"), F.col(value).cast("string").alias("v")).alias("_r"))
    u = lt.unionByName(rt).withColumn("_b", time_bucket(F.col("_t"), bucket_seconds))
    w = (Window.partitionBy("_k", "_b").orderBy("_t", "_side", F.col("_r.v"))
         .rowsBetween(Window.unboundedPreceding, 0))
    u = u.withColumn("_in", F.last("_r", ignorenulls=True).over(w))
    last_in_bucket = u.where(F.col("_side") == 0).groupBy("_k", "_b").agg(F.max("_r").alias("_m"))
    buckets = u.select("_k", "_b").distinct().join(last_in_bucket, ["_k", "_b"], "left")
    carry_w = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select("_k", "_b", F.last("_m", ignorenulls=True).over(carry_w).alias("_carry"))
    lefts = u.where(F.col("_side") == 1).join(carry, ["_k", "_b"], "left")
    got = F.coalesce(F.col("_in"), F.col("_carry"))
    val = F.col("_got.v")
    if default is not None:
        val = F.coalesce(val, F.lit(default))
    return lefts.withColumn("_got", got).select(*lcols, val.alias(out))


def next_times(df: DataFrame, key: str, time_col: str, order: Sequence[Column], name: str = "next_time",
               bucket_seconds: int = HOUR) -> DataFrame:
    """Add the time of the key's next row by ``order`` (null for its last row).

    Inside a bucket this is the following row; the last row of a bucket takes the
    first time of the key's next bucket. ``order`` must start with ``time_col``.
    """
    staged = df.withColumn("_b", time_bucket(F.col(time_col), bucket_seconds))
    firsts = staged.groupBy(key, "_b").agg(F.min(time_col).alias("_first"))
    later = firsts.select(key, "_b", F.lead("_first").over(Window.partitionBy(key).orderBy("_b")).alias("_later"))
    following = F.lead(time_col).over(Window.partitionBy(key, "_b").orderBy(*order))
    return (staged.withColumn("_next", following).join(later, [key, "_b"])
            .select(*df.columns, F.coalesce("_next", "_later").alias(name)))


def next_decides(df: DataFrame, key: str, time_col: str, first: Column, then: Column, limit_seconds: int,
                 order: Sequence[str] = (), bucket_seconds: int = HOUR) -> DataFrame:
    """Every row that meets ``first``, with ``answered``: whether the key's very next row answers it.

    The next row by ``time_col`` and the columns ``order`` answers if it meets ``then`` and
    comes less than ``limit_seconds`` later. Inside a time bucket this is the following
    row; the last row of a bucket looks at the first row of the key's next bucket, so no
    task orders all rows of a busy key.
    """
    at = F.struct(F.unix_micros(time_col).alias("at"), *order, F.coalesce(then, F.lit(False)).alias("then"))
    staged = df.select("*", at.alias("_row"), F.coalesce(first, F.lit(False)).alias("_first"),
                       time_bucket(F.col(time_col), bucket_seconds).alias("_b"))
    heads = staged.groupBy(key, "_b").agg(F.min("_row").alias("_head"))
    later = heads.select(key, "_b", F.lead("_head").over(Window.partitionBy(key).orderBy("_b")).alias("_later"))
    follows = F.lead("_row").over(Window.partitionBy(key, "_b").orderBy("_row"))
    answer = F.coalesce("_next", "_later")
    soon = answer["at"] - F.col("_row.at") < limit_seconds * 1_000_000
    return (staged.withColumn("_next", follows).where("_first").join(later, [key, "_b"])
            .select(*df.columns, F.coalesce(answer["then"] & soon, F.lit(False)).alias("answered")))
