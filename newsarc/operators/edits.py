"""Approximate joins of names through an index of names with one letter deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletions(name: Column) -> Column:
    """``array<struct<at, rest>>``: the name without its first, second, ... character, and without none (``at`` 0)."""
    def without(at: Column) -> Column:
        rest = F.concat(F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.length(name)))
        return F.struct(at.alias("at"), F.when(at == 0, name).otherwise(rest).alias("rest"))

    return F.transform(F.sequence(F.lit(0), F.length(name)), without)


def one_edit_apart(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Pairs of distinct names that inserting, deleting or replacing one character turns into each other.

    Two names are so near exactly if the same place was deleted in both and the same letters are left, or if one is what a
    deletion leaves of the other.  So both sides are joined on what is left, and no two names are compared
    that do not share it.  Characters are code points; NULL and empty names have no pairs.
    """
    def indexed(df: DataFrame, name: str, own: str, other: str) -> DataFrame:
        cut = df.select(F.col(name)).where(F.length(name) > 0).distinct().select(name, F.inline(deletions(F.col(name))))
        # A replaced letter is met at its place; a missing one where the whole name of one side meets a deletion of the other.
        slots = F.when(F.col("at") == 0, F.array(F.lit(own))).otherwise(F.array(F.lit(other), F.col("at").cast("string")))
        return cut.select(name, F.explode(slots).alias("slot"), "rest").distinct()

    one, two = indexed(left, left_name, "left", "right"), indexed(right, right_name, "right", "left")
    return one.join(two, ["slot", "rest"]).where(F.col(left_name) != F.col(right_name)).select(left_name, right_name).distinct()
