"""Selecting the parsed (or the quarantined) rows of a parser's output.

Parsers compute a ``parsed`` flag from a chain of staged projections. A plain
``where(parsed)`` would be pushed below those projections with every alias
inlined, repeating the line's regular expressions many times inside one
predicate. Keeping rows through a generator (zero or one element per line)
leaves the staged projections intact, so each expression still runs once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, flag: Column, columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` where ``flag`` is true, with ``columns``."""
    return df.select(F.inline(F.when(flag, F.array(F.struct(*[F.col(c) for c in columns])))))
