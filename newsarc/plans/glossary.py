"""Glossary extraction: turning glossary page text into a term lexicon.

The page text of glossary documents is segmented into entries tagged with a
language code; the result can be written as a lexicon CSV and compared with the
lexicon the term searches use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsarc.operators.glossary import drop_trailing_pages, extract_entries, page_lines, segment_entries, strip_unicode
from newsarc.operators.phrases import as_phrase, phrase_mentions
from newsarc.session import ensure_checkpoint_dir, new_work_dir
from newsarc.sources import tables
from newsarc.sources.lexicons import DEFAULT_GLOSSARY_CODES
from newsarc.sources.sinks import write_csv

LEXICON_HEADER = ["Country Code", "Translation"]


def extract_glossary(pages: DataFrame, codes: Sequence[str] = DEFAULT_GLOSSARY_CODES,
                     skip_last_pages: int = 3) -> DataFrame:
    """``(doc_id, page_no, entry_no, code, translation)`` of every glossary document."""
    return extract_entries(pages, codes, skip_last_pages)


def extract_glossary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the entries and save them as a lexicon CSV under the shared folder."""
    ensure_checkpoint_dir(spark)
    entries = extract_glossary(tables.glossary_pages(spark, tables_dir)).checkpoint()
    write_glossary_lexicon(entries, new_work_dir(spark, "glossary-lexicon"))
    return entries


def write_glossary_lexicon(entries: DataFrame, path: str) -> None:
    """Write entries as lexicon CSV files (header ``Country Code,Translation``), in page order from file to file."""
    ordered = entries.orderBy("doc_id", "page_no", "entry_no").select("code", "translation")
    write_csv(ordered, path, header_names=LEXICON_HEADER)


def glossary_topic_search(pages: DataFrame, articles: DataFrame, codes: Sequence[str] = DEFAULT_GLOSSARY_CODES,
                          skip_last_pages: int = 3) -> DataFrame:
    """``(language, term, entries, articles, first_year, last_year)``: where the archive mentions what the glossaries name.

    A term is the words of an entry's translation; an article of the entry's language mentions it if its text has these words
    one after the other, whatever their case and the punctuation between them.  Terms without articles stay.
    """
    named = extract_entries(pages, codes, skip_last_pages).select(F.lower("code").alias("language"), as_phrase(F.col("translation")).alias("phrase"))
    terms = named.where("phrase <> ''").groupBy("language", "phrase").agg(F.count(F.lit(1)).alias("entries"))
    ensure_checkpoint_dir(pages.sparkSession)
    terms = terms.checkpoint()
    found = phrase_mentions(articles.select("article_id", "archive_year", "language", "plain_text"), terms)
    by_term = found.groupBy("language", "phrase").agg(F.count_distinct("article_id").alias("articles"), F.min("archive_year").alias("first_year"),
                                                      F.max("archive_year").alias("last_year"))
    return terms.join(by_term, ["language", "phrase"], "left").select(
        "language", F.col("phrase").alias("term"), "entries", F.coalesce("articles", F.lit(0).cast("long")).alias("articles"), "first_year", "last_year")


def glossary_topic_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return glossary_topic_search(tables.glossary_pages(spark, tables_dir), tables.articles(spark, tables_dir))


def glossary_entries_by_code(pages: DataFrame, codes: Sequence[str] = DEFAULT_GLOSSARY_CODES,
                             skip_last_pages: int = 3) -> DataFrame:
    """``(doc_id, code, entries, pages, headerless_pages)``: every code for every document with a page that is read.

    ``headerless_pages`` counts the document's pages that hold text but no entry, a sign of lost headers.
    """
    unique = pages.select("doc_id", "page_no", "text").repartition("doc_id").dropDuplicates(["doc_id", "page_no"])
    read = drop_trailing_pages(unique, skip_last_pages)
    lines = page_lines(read)
    entries = segment_entries(lines, codes)
    by_code = entries.groupBy("doc_id", "code").agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("page_no").alias("pages"))
    headerless = (lines.select("doc_id", "page_no").distinct().join(entries, ["doc_id", "page_no"], "left_anti")
                  .groupBy("doc_id").agg(F.count(F.lit(1)).alias("headerless_pages")))
    every = read.select("doc_id").distinct().select("doc_id", F.explode(F.array(*map(F.lit, codes))).alias("code"))
    return every.join(by_code, ["doc_id", "code"], "left").join(headerless, "doc_id", "left").fillna(0)


def glossary_entries_by_code_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return glossary_entries_by_code(tables.glossary_pages(spark, tables_dir))


def glossary_lexicon_diff(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """``(language, term, in_glossary, in_lexicon)`` for every pair on either side.

    Both sides are lower-cased and stripped; pairs with an empty term are dropped.
    """
    def norm(df, lang, term):
        return (df.select(F.lower(strip_unicode(F.col(lang))).alias("language"),
                          F.lower(strip_unicode(F.col(term))).alias("term"))
                .where(F.col("term").isNotNull() & (F.col("term") != "") & F.col("language").isNotNull())
                .distinct())
    glossary = norm(extract_glossary(pages), "code", "translation").withColumn("g", F.lit(True))
    lexicon = norm(terms, "country_code", "translation").withColumn("x", F.lit(True))
    return (glossary.join(lexicon, ["language", "term"], "full_outer")
            .select("language", "term", F.coalesce("g", F.lit(False)).alias("in_glossary"),
                    F.coalesce("x", F.lit(False)).alias("in_lexicon")))


def glossary_lexicon_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return glossary_lexicon_diff(tables.glossary_pages(spark, tables_dir), tables.term_lexicon(spark, tables_dir))
