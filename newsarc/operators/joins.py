"""Joins to lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_lookup(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str, how: str = "inner") -> DataFrame:
    """Equi-join ``df`` to a lookup keyed by ``right_key``; the lookup key column is dropped.

    No strategy is forced: Spark broadcasts the lookup while its size in bytes is under the session's
    threshold and shuffles both sides beyond it.
    """
    return df.join(lookup, df[left_key] == lookup[right_key], how).drop(lookup[right_key])
