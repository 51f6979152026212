"""Number formatting shared by the exporters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shortest_float_text(value: Column, max_fraction_digits: int = 10) -> Column:
    """Plain decimal text of a FLOAT with the fewest fraction digits that reads back as the same float.

    ``40.7`` stays ``40.7`` and ``61`` is written ``61.0``. NULL gives NULL. The
    candidates are the value rounded half-even to 1, 2, ... fraction digits; the
    first that parses back to the identical float wins. A value too large or too
    small for that is written with an exponent, so every finite float reads back.
    Up to 8 digits doubles hold the candidates closely enough to test them, and only the
    chosen one is made a decimal, which takes far longer.
    """
    v = value.cast("double")
    out = F.lit(None).cast("string")
    for k in range(max_fraction_digits, 0, -1):
        cand = F.bround(v, k).try_cast(f"decimal(38,{k})")
        near = F.rint(v * F.lit(10.0 ** k)) / F.lit(10.0 ** k) if k <= 8 else cand
        out = F.when(near.cast("float") == value, cand.cast("string")).otherwise(out)
    return F.coalesce(out, value.cast("float").cast("string"))
