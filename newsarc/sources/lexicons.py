"""Lexicon files as analysts keep them: CSV with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsarc.schemas import COUNTRY_LOOKUP, TERM_LEXICON

# Country of each publisher host suffix, as the country reports use by default.
DEFAULT_COUNTRIES = [
    ("au", "Australia"), ("br", "Brazil"), ("ca", "Canada"), ("cn", "China"), ("de", "Germany"),
    ("es", "Spain"), ("fi", "Finland"), ("fr", "France"), ("in", "India"), ("it", "Italy"),
    ("jp", "Japan"), ("kr", "South Korea"), ("mx", "Mexico"), ("nl", "Netherlands"), ("no", "Norway"),
    ("ru", "Russia"), ("se", "Sweden"), ("uk", "United Kingdom"), ("us", "United States"),
    ("za", "South Africa"),
]

# Language codes a glossary entry may start with (English is not one of them).
DEFAULT_GLOSSARY_CODES = ["BG", "CS", "DA", "DE", "EL", "ES", "ET", "FI", "FR", "GA", "HU",
                          "IT", "LT", "LV", "MT", "NL", "PL", "PT", "RO", "SK", "SL", "SV"]


def read_term_lexicon_csv(spark: SparkSession, path: str) -> DataFrame:
    """``(country_code, translation)`` from a CSV whose first line is a header.

    Fields are read by position; the quote character is ``|`` so a ``"`` inside a
    term is literal.
    """
    return (spark.read.schema(TERM_LEXICON).option("header", True).option("quote", "|")
            .option("encoding", "UTF-8").csv(path))


def read_name_lexicon_csv(spark: SparkSession, path: str) -> DataFrame:
    """A given-name lexicon CSV with a header; only ``name`` and ``gender`` are needed."""
    return spark.read.option("header", True).csv(path).select("name", "gender")


def read_country_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """``(domain, country)`` from a CSV with a header; the fields are read by position."""
    return spark.read.schema(COUNTRY_LOOKUP).option("header", True).csv(path)


def country_lookup(spark: SparkSession, mapping=None) -> DataFrame:
    """``(domain, country)`` from pairs, by default :data:`DEFAULT_COUNTRIES`."""
    rows = list(mapping.items()) if isinstance(mapping, dict) else list(mapping or DEFAULT_COUNTRIES)
    return spark.createDataFrame(rows, COUNTRY_LOOKUP)


def normalize_country_lookup(countries: DataFrame) -> DataFrame:
    """One country per domain (the smallest name if a domain is listed twice)."""
    return (countries.where(F.col("domain").isNotNull())
            .groupBy("domain").agg(F.min("country").alias("country")))
