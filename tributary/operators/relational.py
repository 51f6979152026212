"""General table operations: projections, filters, expansion, sampling, grouping.

These are thin, declarative compositions of DataFrame calls; the point of
having them is that every job spells the same semantics the same way (NULL
groups kept, sorted lists, deterministic tie-breaks).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def project_columns(df: DataFrame, *exprs: Column | str) -> DataFrame:
    """Pick and derive columns (SQL ``SELECT``)."""
    return df.select(*exprs)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep the rows where ``predicate`` is true; NULL counts as false."""
    return df.where(predicate)


def expand_rows(df: DataFrame, count_col: str, keep: Sequence[str], out_col: str = "i") -> DataFrame:
    """One row per ``i`` in ``0 .. n - 1`` for each row with count ``n``; none when n < 1 or NULL."""
    n = F.col(count_col).cast("int")
    return (df.where(n >= 1)
            .select(*keep, F.explode(F.sequence(F.lit(0), n - 1)).alias(out_col)))


def expand_nested(df: DataFrame, count_col: str, keep: Sequence[str], out_col: str = "items") -> DataFrame:
    """The same range as one sorted array per row; empty when n < 1 or NULL."""
    n = F.col(count_col).cast("int")
    seq = F.when(n >= 1, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return df.select(*keep, seq.alias(out_col))


def sample_rows(df: DataFrame, n: int, seed: int, key: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, repeatable per seed.

    Each row gets a seeded 64-bit hash of its key (all columns by default); the
    ``n`` smallest hashes win. The choice therefore depends only on the data and
    the seed, not on partitioning or order, and every row has the same chance.
    Spark plans this as a per-partition top-n followed by a merge of n-row lists.
    """
    cols = list(key) if key else df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return df.withColumn("_h", h).orderBy("_h", *cols).limit(n).drop("_h")


def sql_over_view(spark: SparkSession, df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``query`` against it."""
    df.createOrReplaceTempView(name)
    return spark.sql(query)


def count_rows(df: DataFrame, name: str = "cnt") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def apply_python_udf(df: DataFrame, name: str, fn, return_type, *cols: str) -> DataFrame:
    """Add column ``name`` computed by a caller's Python function of ``cols``.

    The function runs Arrow-batched in Python workers; prefer built-in column
    expressions where one exists, since they stay inside generated JVM code.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(name, udf(*[F.col(c) for c in cols]))


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "cnt") -> DataFrame:
    """Rows per key; NULL is a key of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, keys: Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """Sum of ``value`` per key (partial sums are combined map-side)."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name or f"sum_{value}"))


def collect_by_key(df: DataFrame, keys: Sequence[str], value: str, name: str = "values") -> DataFrame:
    """All non-NULL values of a key as one list, sorted ascending; repeats kept."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias(name))


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one that is smallest by ``order`` (then by all columns).

    ``min_by`` over a struct aggregates partially on the map side, so a key with
    many copies never gathers them in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in list(order) + [c for c in rest if c not in order]])
    best = F.min_by(F.struct(*[F.col(c) for c in rest]), ordering)
    return df.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in rest])


def equi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys; duplicate keys multiply."""
    return left.join(right, on, how)


def sort_limit(df: DataFrame, order: Sequence[Column | str], n: int | None = None) -> DataFrame:
    """Sort by several keys, each either way; keep the first ``n`` rows when given."""
    out = df.orderBy(*order)
    return out.limit(n) if n is not None else out
