"""Finding phrases in texts by joining their word runs with the phrases.

Unlike search patterns, whose cost grows with the number of phrases, every text is read once and its word
runs are looked up by an equi-join, so a list of many thousand phrases costs hardly more than a short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}]+"


def words(text: Column) -> Column:
    """Maximal runs of Unicode letters or digits, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def as_phrase(text: Column) -> Column:
    """The words of a text joined by one space; empty without words."""
    return F.array_join(words(text), " ")


def word_places(text: Column, longest: int) -> Column:
    """``array<struct<key, run>>``: for each word of the text, the word alone, and the word with the next one.

    ``run`` holds up to ``longest`` words from there on, joined by one space; beside a word alone it is that word.
    """
    def places(found: Column) -> Column:
        alone = F.transform(found, lambda word: F.struct(word.alias("key"), word.alias("run")))
        pairs = F.transform(F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0))), lambda word, i: F.struct(
            F.concat(word, F.lit(" "), F.get(found, i + 1)).alias("key"), F.array_join(F.slice(found, i + 1, longest), " ").alias("run")))
        return F.concat(alone, pairs) if longest > 1 else alone

    # The words are the variable of a lambda, so that they are extracted once and not for every place.
    return F.flatten(F.transform(F.array(words(text)), places))


def phrase_mentions(articles: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(language, phrase)`` beside the other columns of ``articles`` (without ``plain_text``), once for each place of the phrase.

    ``phrases`` has distinct pairs of ``language`` and ``phrase``, as :func:`as_phrase` gives it.  Only texts of exactly that language are
    looked at.  A phrase is looked up by its first two words and then compared with what follows them.
    """
    shapes = phrases.groupBy("language").agg(F.max(F.size(F.split("phrase", " "))).alias("n")).collect()  # a row per language
    read = articles.where(F.col("language").isin([r["language"] for r in shapes]) & F.col("plain_text").isNotNull())
    # The outer form keeps Spark from evaluating the places once more to filter texts without words; those rows match nothing.
    places = F.inline_outer(word_places(F.col("plain_text"), max((r["n"] for r in shapes), default=1)))
    found = read.select(*[c for c in articles.columns if c != "plain_text"], places)
    keyed = phrases.select("language", "phrase", F.substring_index("phrase", " ", 2).alias("key"))
    met = found.join(keyed, ["language", "key"]).where(F.startswith(F.concat("run", F.lit(" ")), F.concat("phrase", F.lit(" "))))
    return met.select("language", "phrase", *[c for c in articles.columns if c not in ("language", "plain_text")])
