"""Byline reports: shapes of bylines, most frequent bylines, distinct bylines.

A byline here is the author value stripped of surrounding white space (NULL and
empty bylines are not bylines).  Exact distinct counts use Spark's two-level
distinct aggregation; the estimated counts use HyperLogLog sketches that are
merged across partitions, so a publisher carrying a large share of rows costs one
small sketch, not a large set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsarc.functions.bylines import byline, first_name
from newsarc.operators.ranking import top_k_per_group
from newsarc.sources import tables

# Relative standard deviation of the distinct-count sketches: 1% keeps every
# estimate well inside 5% of the exact count.
SKETCH_RSD = 0.01
# The same error for sketches that start as a short list and grow with their group: 2**13 registers.
SKETCH_LOG2_REGISTERS = 13


def byline_form(col: str = "author") -> F.Column:
    """The first shape that applies: null, blank, leading_space, by_prefix, several, comma, tab,
    single_word or plain."""
    a = F.col(col)
    stripped = F.regexp_replace(a, r"^(?U)\s+|(?U)\s+$", "")
    return (F.when(a.isNull(), "null")
            .when(stripped == "", "blank")
            .when(a.startswith(" "), "leading_space")
            .when(a.rlike("^(?i)by "), "by_prefix")
            .when(a.contains(" and ") | a.contains(" & ") | a.contains(" | "), "several")
            .when(a.contains(","), "comma")
            .when(a.contains("\t"), "tab")
            .when(~stripped.contains(" "), "single_word")
            .otherwise("plain"))


def byline_form_profile(articles: DataFrame) -> DataFrame:
    """``(archive_year, form, rows)``: how many bylines of each shape per folder year."""
    return (articles.select("archive_year", byline_form().alias("form"))
            .groupBy("archive_year", "form").agg(F.count(F.lit(1)).alias("rows")))


def byline_form_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return byline_form_profile(tables.articles(spark, tables_dir))


def top_authors_per_publisher(articles: DataFrame, k: int = 5) -> DataFrame:
    """``(publisher, author, articles, rank)``: each publisher's k most frequent bylines."""
    counted = (articles.where(F.col("publisher").isNotNull())
               .select("publisher", byline("author").alias("author")).where(F.col("author").isNotNull())
               .groupBy("publisher", "author").agg(F.count(F.lit(1)).alias("articles")))
    return top_k_per_group(counted, ["publisher"], [F.col("articles").desc(), F.col("author").asc()], k,
                           rank_col="rank")


def top_authors_per_publisher_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_authors_per_publisher(tables.articles(spark, tables_dir))


def distinct_bylines_by_publisher_year(articles: DataFrame) -> DataFrame:
    """``(archive_year, publisher, articles, distinct_articles, bylines)``, exact counts."""
    return (articles.where(F.col("publisher").isNotNull())
            .select("archive_year", "publisher", "article_id", byline("author").alias("b"))
            .groupBy("archive_year", "publisher")
            .agg(F.count(F.lit(1)).alias("articles"), F.count_distinct("article_id").alias("distinct_articles"),
                 F.count_distinct("b").alias("bylines")))


def distinct_bylines_by_publisher_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_bylines_by_publisher_year(tables.articles(spark, tables_dir))


def approx_distinct_bylines_by_publisher_year(articles: DataFrame, log2_registers: int = SKETCH_LOG2_REGISTERS) -> DataFrame:
    """``(archive_year, publisher, est_bylines)`` from mergeable sketches.

    Most publishers have few bylines a year, so the sketches are of the kind that stays small for them.
    """
    return (articles.where(F.col("publisher").isNotNull())
            .select("archive_year", "publisher", byline("author").alias("b"))
            .groupBy("archive_year", "publisher")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("b", log2_registers)).cast("double").alias("est_bylines")))


def approx_distinct_bylines_by_publisher_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_bylines_by_publisher_year(tables.articles(spark, tables_dir))


def approx_distinct_first_names_by_year(articles: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """``(archive_year, est_first_names)``: estimated distinct byline first names per folder year."""
    return (articles.where(F.col("author").isNotNull())
            .select("archive_year", first_name("author").alias("f"))
            .groupBy("archive_year").agg(F.approx_count_distinct("f", rsd).cast("double").alias("est_first_names")))


def approx_distinct_first_names_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_first_names_by_year(tables.articles(spark, tables_dir))


_BYLINE = "nullif(regexp_replace(author, '^\\s+|\\s+$', '', 'g'), '')"

BYLINE_FORM_PROFILE_SQL = """
SELECT archive_year, CASE
  WHEN author IS NULL THEN 'null'
  WHEN regexp_full_match(author, '\\s*') THEN 'blank'
  WHEN starts_with(author, ' ') THEN 'leading_space'
  WHEN regexp_matches(author, '^[Bb][Yy] ') THEN 'by_prefix'
  WHEN contains(author, ' and ') OR contains(author, ' & ') OR contains(author, ' | ') THEN 'several'
  WHEN contains(author, ',') THEN 'comma'
  WHEN contains(author, chr(9)) THEN 'tab'
  WHEN NOT contains(regexp_replace(author, '^\\s+|\\s+$', '', 'g'), ' ') THEN 'single_word'
  ELSE 'plain' END AS form, count(*) AS rows
FROM news_articles GROUP BY ALL
"""

TOP_AUTHORS_PER_PUBLISHER_SQL = f"""
SELECT publisher, author, articles, CAST(rn AS INTEGER) AS rank FROM (
  SELECT publisher, author, articles,
         row_number() OVER (PARTITION BY publisher ORDER BY articles DESC, author ASC) AS rn
  FROM (SELECT publisher, {_BYLINE} AS author, count(*) AS articles FROM news_articles
        WHERE publisher IS NOT NULL AND {_BYLINE} IS NOT NULL GROUP BY ALL))
WHERE rn <= 5
"""

DISTINCT_BYLINES_BY_PUBLISHER_YEAR_SQL = f"""
SELECT archive_year, publisher, count(*) AS articles, count(DISTINCT article_id) AS distinct_articles,
       count(DISTINCT {_BYLINE}) AS bylines
FROM news_articles WHERE publisher IS NOT NULL GROUP BY ALL
"""
