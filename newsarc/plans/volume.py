"""Article volume: how many articles per month of the year and language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsarc.functions.dates import lenient_month
from newsarc.plans.sql_parts import LENIENT_MONTH, fill
from newsarc.sources import tables


def monthly_language_counts(articles: DataFrame) -> DataFrame:
    """``(month, language, total_article_count)`` pooled over all archive years.

    ``month`` is the month of the lenient reading of ``published_date`` (NULL when it
    cannot be read); NULL months and languages are groups of their own.  One
    ``groupBy`` with partial aggregation: every partition pre-counts its rows, so only
    (month, language) partials are shuffled, however skewed the languages are.
    """
    return (articles
            .select(lenient_month("published_date").alias("month"), "language")
            .groupBy("month", "language")
            .agg(F.count(F.lit(1)).alias("total_article_count")))


def monthly_language_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_language_counts(tables.articles(spark, tables_dir)).orderBy("language", "month")


MONTHLY_LANGUAGE_COUNTS_SQL = f"""
SELECT CAST({fill(LENIENT_MONTH, x='published_date')} AS INTEGER) AS month, language,
       count(*) AS total_article_count
FROM news_articles GROUP BY ALL
"""
