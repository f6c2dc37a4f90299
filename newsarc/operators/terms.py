"""Tagging articles with the topic terms of their own language.

The lexicon is small and fixed (a few hundred terms), while the archive is huge.  So
the per-language patterns are built with Spark and collected once to become literal arguments of a ``CASE language WHEN ... THEN
rlike(plain_text, <pattern>)`` expression.  A literal pattern is compiled once per
task, the expression stays inside whole-stage code generation, and the archive is
read in a single pass with ``language IN (...)`` pushed down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsarc.functions.patterns import guarded_pattern, language_pattern, term_alternative
from newsarc.operators.lexicon import normalize_terms


def build_term_patterns(terms: DataFrame, mode: str = "ascii") -> DataFrame:
    """``(language, terms, term_count, pattern)``: one search pattern per language.

    ``terms`` is the distinct normalised terms sorted by code point, and the pattern
    joins them as parenthesised alternatives in that order.
    """
    pairs = normalize_terms(terms)
    return (pairs.groupBy("language")
            .agg(F.sort_array(F.collect_set("term")).alias("terms"))
            .select("language", "terms",
                    F.size("terms").alias("term_count"),
                    language_pattern(F.col("terms"), mode).alias("pattern")))


def _language_terms(terms: DataFrame) -> list:
    """One row per language with its sorted terms; a lexicon is written by hand, so its rows fit the driver."""
    return normalize_terms(terms).groupBy("language").agg(F.sort_array(F.collect_set("term")).alias("terms")).collect()


def _pattern_chain(patterns: dict, language: Column, text: Column) -> Column:
    expr = None
    for lang, pattern in patterns.items():
        hit = F.coalesce(text.rlike(pattern), F.lit(False))
        expr = F.when(language == lang, hit) if expr is None else expr.when(language == lang, hit)
    return F.lit(False) if expr is None else expr.otherwise(F.lit(False))


def with_term_match(articles: DataFrame, terms: DataFrame, mode: str = "ascii",
                    keep_all_languages: bool = False) -> DataFrame:
    """Add ``is_match``: the text contains a term of the article's own language.

    Rows whose language has no terms are dropped unless ``keep_all_languages``; a
    NULL text or language never matches.  Each language's terms become one literal,
    guarded pattern (:func:`~newsarc.functions.patterns.guarded_pattern`).
    """
    patterns = {r["language"]: guarded_pattern(r["terms"], mode) for r in _language_terms(terms)}
    df = articles if keep_all_languages else articles.where(F.col("language").isin(list(patterns)))
    return df.withColumn("is_match", _pattern_chain(patterns, F.col("language"), F.col("plain_text")))


def with_matched_terms(articles: DataFrame, terms: DataFrame, mode: str = "ascii") -> DataFrame:
    """Add ``matched_terms``: the distinct terms of the article's language found in its text.

    The language's guarded pattern is tested first; only texts that contain some
    term are then tested term by term, each term being its own literal pattern.
    Rows of languages without terms are dropped.
    """
    rows = _language_terms(terms)
    flags = "(?iu)" if mode == "unicode" else "(?i)"
    text = F.col("plain_text")
    expr = None
    for r in rows:
        tests = [F.when(F.coalesce(text.rlike(flags + _literal_alternative(t, mode)), F.lit(False)), F.lit(t))
                 for t in r["terms"]]
        any_hit = F.coalesce(text.rlike(guarded_pattern(r["terms"], mode)), F.lit(False))
        found = F.when(any_hit, F.array_compact(F.array(*tests))).otherwise(F.array().cast("array<string>"))
        cond = F.col("language") == r["language"]
        expr = F.when(cond, found) if expr is None else expr.when(cond, found)
    langs = [r["language"] for r in rows]
    return (articles.where(F.col("language").isin(langs))
            .withColumn("matched_terms", expr if expr is not None else F.array().cast("array<string>")))


def _literal_alternative(term: str, mode: str) -> str:
    quoted = r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"
    if mode == "whole_words":
        return r"(?<![\p{L}\p{N}])(" + quoted + r")(?![\p{L}\p{N}])"
    if mode == "literal":
        return "(" + quoted + ")"
    return "(" + term + ")"


__all__ = ["build_term_patterns", "with_term_match", "with_matched_terms", "term_alternative"]
