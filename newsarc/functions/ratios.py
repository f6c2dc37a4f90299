"""Ratios rounded the way the reports print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` rounded half-up to two decimals; NULL for a zero denominator.

    The rounding is done in exact integer arithmetic, so 23/40 gives 0.58.
    """
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    n = n.cast("long")
    d = d.cast("long")
    hundredths = F.floor(F.try_divide(n * 200 + d, d * 2))
    return F.when(d != 0, hundredths.cast("double") / F.lit(100.0))
