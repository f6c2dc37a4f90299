"""Bylines, given names and the name lexicon's keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_name(col: Column | str) -> Column:
    """Strip surrounding spaces (U+0020) and lower-case; accents stay."""
    return F.lower(F.trim(_c(col)))


def first_name(col: Column | str) -> Column:
    """The byline cut before its first space, stripped and lower-cased.

    The cut comes before any trimming, so ``' Ann Lee'`` gives ``''``; ``'By Ann'``
    gives ``'by'`` and ``'Lee, Ann'`` gives ``'lee,'``; a tab does not cut.
    """
    return normalize_name(F.substring_index(_c(col), " ", 1))


def byline(col: Column | str) -> Column:
    """The byline stripped of surrounding Unicode white space; NULL when nothing is left."""
    stripped = F.regexp_replace(_c(col), r"^(?U)\s+|(?U)\s+\z", "")
    return F.when(stripped != "", stripped)


def gender_label(col: Column | str) -> Column:
    """Recode ``M`` to ``male`` and ``F`` to ``female``; other labels stay as they are."""
    c = _c(col)
    return F.when(c == "M", "male").when(c == "F", "female").otherwise(c)


def people(col: Column | str) -> Column:
    """The people that a byline names, as an array of lower-cased names.

    White space is evened out, a leading ``By`` and all from the first ``|`` on are dropped.  ``Surname, Given``
    is one person; otherwise commas, ``and`` and ``&`` part people.
    """
    even = F.trim(F.regexp_replace(_c(col), r"(?U)\s+", " "))
    line = F.trim(F.regexp_replace(F.substring_index(even, "|", 1), r"^(?i)by ", ""))
    turned = F.regexp_replace(line, r"^([^ ,]+) ?, ?([^ ,]+)\z", "$2 $1")
    names = F.transform(F.split(turned, r"(?i),| and | & "), lambda name: F.lower(F.trim(name)))
    return F.filter(names, lambda name: name != "")
