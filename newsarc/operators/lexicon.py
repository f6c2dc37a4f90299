"""Normalising the name, country and term lexicons.

Each lexicon arrives dirty (case, padding, repeated rows, contradicting labels); the
functions here reduce it to one deterministic row per key with aggregations, which
Spark computes partially on each partition before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsarc.functions.bylines import normalize_name


def dedup_name_lexicon(names: DataFrame, normalize_first: bool = True) -> DataFrame:
    """One row per normalised name: ``(name, gender, rows)``.

    ``gender`` is the raw label carried by most of the name's rows (repeated rows
    count, NULL is a label), ties broken by the smaller label in code-point order
    with NULL last.  ``rows`` is the number of input rows of the name.  With
    ``normalize_first=False`` names are grouped as stored.
    """
    key = normalize_name("name") if normalize_first else F.col("name")
    votes = (names.select(key.alias("name"), F.col("gender"))
             .where(F.col("name").isNotNull())
             .groupBy("name", "gender").agg(F.count(F.lit(1)).alias("votes")))
    best = F.min(F.struct((-F.col("votes")).alias("neg_votes"),
                          F.col("gender").isNull().alias("is_null"),
                          F.col("gender").alias("gender")))
    return (votes.groupBy("name")
            .agg(best.alias("best"), F.sum("votes").alias("rows"))
            .select("name", F.col("best.gender").alias("gender"), "rows"))


def lexicon_names(names: DataFrame) -> DataFrame:
    """Distinct normalised names of the lexicon, whatever their label."""
    return names.select(normalize_name("name").alias("name")).where(F.col("name").isNotNull()).distinct()


def normalize_terms(terms: DataFrame) -> DataFrame:
    """``(language, term)`` pairs from the term lexicon.

    ``language`` is the lower-cased code (not trimmed) and ``term`` the lower-cased
    translation; terms that are empty after removing white space are dropped, and
    repeated pairs are kept once.
    """
    return (terms.select(F.lower("country_code").alias("language"),
                         F.lower("translation").alias("term"))
            .where(F.col("language").isNotNull() & F.col("term").isNotNull())
            .where(F.regexp_replace("term", r"(?U)\s", "") != "")
            .distinct())
