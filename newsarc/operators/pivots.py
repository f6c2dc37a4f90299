"""Pivots: one column per value, either found in the data or fixed in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_sum(df: DataFrame, keys: Sequence[str], pivot_col: str, value: str) -> DataFrame:
    """Sum ``value`` per key with one column per value of ``pivot_col`` found in the data.

    A NULL value gets a column named ``null``.
    """
    return df.groupBy(*keys).pivot(pivot_col).agg(F.sum(value))


def pivot_first(df: DataFrame, key: str, pivot_col: str, values: Sequence, value: str) -> DataFrame:
    """One column per given value of ``pivot_col``, holding the single ``value`` of each cell."""
    return df.groupBy(key).pivot(pivot_col, list(values)).agg(F.first(value))
