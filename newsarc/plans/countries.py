"""Publishing countries: which countries publish most, and how suffixes map.

A publisher's country comes from the trailing ASCII-letter run of its host name,
looked up in a small country table.  That table is joined through a size-checked
broadcast, so the archive side is never shuffled for the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsarc.functions.dates import prefix_year, repaired_date
from newsarc.functions.publishers import host_suffixes, publisher_suffix, site_host
from newsarc.operators.joins import join_lookup
from newsarc.operators.ranking import top_k_per_group
from newsarc.plans.sql_parts import REPAIRED_DATE, SUFFIX, fill
from newsarc.sources import tables
from newsarc.sources.lexicons import normalize_country_lookup


def with_country(df: DataFrame, countries: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``country`` from the publisher suffix; ``inner`` drops unmapped rows."""
    keyed = df.withColumn("_domain", publisher_suffix("publisher"))
    lookup = normalize_country_lookup(countries).withColumnRenamed("domain", "_cd")
    return join_lookup(keyed, lookup, "_domain", "_cd", how).drop("_domain")


def country_volume_by_site_list(articles: DataFrame, countries: DataFrame, sites: DataFrame) -> DataFrame:
    """``(archive_year, country, articles, hosts, share)`` with a list of sites beside the country suffixes.

    ``sites`` has the columns ``domain`` and ``country``; a domain may have any number of parts.  The longest domain that a host
    equals or ends in (after a dot) gives its country, and ``sites`` wins over an equal suffix of ``countries``.
    Distinct articles without such a domain or without a host have a NULL country.
    """
    own = normalize_country_lookup(sites.select(F.lower("domain").alias("domain"), "country"))
    lookup = own.unionByName(normalize_country_lookup(countries).join(own, "domain", "left_anti"))
    units = articles.select("article_id", "archive_year", site_host("publisher", "requested_url").alias("host")).dropDuplicates(["article_id"])
    by_host = units.groupBy("archive_year", "host").agg(F.count(F.lit(1)).alias("articles"))
    suffixes = by_host.select("host").distinct().select("host", F.explode(host_suffixes("host")).alias("domain"))
    placed = suffixes.join(lookup, "domain").groupBy("host").agg(F.max_by("country", F.length("domain")).alias("country"))
    counted = by_host.join(placed, "host", "left").groupBy("archive_year", "country").agg(
        F.sum("articles").alias("articles"), F.count("host").alias("hosts"))
    return counted.withColumn("share", F.col("articles") / F.sum("articles").over(Window.partitionBy("archive_year")))


def country_language_mismatch(articles: DataFrame, countries: DataFrame, languages: DataFrame) -> DataFrame:
    """``(article_id, country, language, main_language)``: articles not in the main language of their publisher's country.

    Articles without a language or a mapped country are left out; repeated rows appear once.
    """
    placed = with_country(articles.select("article_id", "publisher", "language"), countries)
    main = languages.select("country", F.col("language").alias("main_language"))
    found = placed.join(main, "country").where(F.col("language") != F.col("main_language"))
    return found.select("article_id", "country", "language", "main_language").dropDuplicates(["article_id"])


def country_language_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    languages = spark.read.parquet(tables.table_path(tables_dir, "country_languages"))
    return country_language_mismatch(tables.articles(spark, tables_dir), tables.country_domains(spark, tables_dir), languages)


def top_countries_per_year(articles: DataFrame, countries: DataFrame, k: int = 5) -> DataFrame:
    """``(year, country, count)``: the k countries with most rows per date-prefix year.

    ``year`` is the first four characters of ``published_date`` (NULL stays a
    group).  Ties are broken by country ascending.  Counting is partial per
    partition; the ranking window then sees one row per (year, country).
    """
    counted = (with_country(articles.select(prefix_year("published_date").alias("year"), "publisher"), countries)
               .groupBy("year", "country").agg(F.count(F.lit(1)).alias("count")))
    return top_k_per_group(counted, ["year"], [F.col("count").desc(), F.col("country").asc()], k)


def top_countries_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (top_countries_per_year(tables.articles(spark, tables_dir), tables.country_domains(spark, tables_dir))
            .orderBy(F.col("year").desc(), F.col("count").desc(), F.col("country")))


def publisher_suffix_coverage(articles: DataFrame, countries: DataFrame) -> DataFrame:
    """``(suffix, articles, country)`` for every suffix that occurs, NULL and '' included."""
    counted = (articles.select(publisher_suffix("publisher").alias("suffix"))
               .groupBy("suffix").agg(F.count(F.lit(1)).alias("articles")))
    lookup = normalize_country_lookup(countries).withColumnRenamed("domain", "_cd")
    return join_lookup(counted, lookup, "suffix", "_cd", "left").select("suffix", "articles", "country")


def publisher_suffix_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publisher_suffix_coverage(tables.articles(spark, tables_dir), tables.country_domains(spark, tables_dir))


def top_publishers_per_country_year(articles: DataFrame, countries: DataFrame, k: int = 3) -> DataFrame:
    """``(archive_year, country, publisher, articles, rank)``: top k publishers as stored."""
    counted = (with_country(articles.select("archive_year", "publisher"), countries)
               .groupBy("archive_year", "country", "publisher").agg(F.count(F.lit(1)).alias("articles")))
    return top_k_per_group(counted, ["archive_year", "country"],
                           [F.col("articles").desc(), F.col("publisher").asc()], k, rank_col="rank")


def top_publishers_per_country_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_publishers_per_country_year(tables.articles(spark, tables_dir),
                                           tables.country_domains(spark, tables_dir))


def monthly_counts_by_country(articles: DataFrame, countries: DataFrame) -> DataFrame:
    """``(month, country, articles)``: rows per publication month (repaired dates) and country."""
    dated = (articles.select(F.trunc(repaired_date("published_date"), "month").alias("month"), "publisher")
             .where(F.col("month").isNotNull()))
    return with_country(dated, countries).groupBy("month", "country").agg(F.count(F.lit(1)).alias("articles"))


def monthly_counts_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_counts_by_country(tables.articles(spark, tables_dir), tables.country_domains(spark, tables_dir))


def article_counts_rollup(articles: DataFrame, countries: DataFrame) -> DataFrame:
    """Counts by (archive_year, country, language) with subtotals and a grand total.

    ``country`` is ``'unmapped'`` without a match; ``level`` is the number of
    rolled-up (NULL) columns, so a NULL language at level 0 is a real group.
    """
    mapped = (with_country(articles.select("archive_year", "publisher", "language"), countries, "left")
              .withColumn("country", F.coalesce("country", F.lit("unmapped"))))
    return (mapped.rollup("archive_year", "country", "language")
            .agg(F.count(F.lit(1)).alias("articles"), F.grouping_id().alias("_gid"))
            .select("archive_year", "country", "language",
                    F.bit_count("_gid").cast("int").alias("level"), "articles"))


def article_counts_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_counts_rollup(tables.articles(spark, tables_dir), tables.country_domains(spark, tables_dir))


TOP_COUNTRIES_PER_YEAR_SQL = f"""
WITH c AS (
  SELECT substr(published_date, 1, 4) AS year, d.country, count(*) AS count
  FROM news_articles a JOIN country_domains d ON {fill(SUFFIX, x='a.publisher')} = d.domain
  GROUP BY ALL)
SELECT year, country, count FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY count DESC, country ASC) AS rn FROM c)
WHERE rn <= 5
"""

PUBLISHER_SUFFIX_COVERAGE_SQL = f"""
SELECT s.suffix, s.articles, d.country FROM (
  SELECT {fill(SUFFIX, x='publisher')} AS suffix, count(*) AS articles FROM news_articles GROUP BY ALL) s
LEFT JOIN country_domains d ON s.suffix = d.domain
"""

TOP_PUBLISHERS_PER_COUNTRY_YEAR_SQL = f"""
WITH c AS (
  SELECT archive_year, d.country, publisher, count(*) AS articles
  FROM news_articles a JOIN country_domains d ON {fill(SUFFIX, x='a.publisher')} = d.domain
  GROUP BY ALL)
SELECT archive_year, country, publisher, articles, CAST(rn AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY archive_year, country ORDER BY articles DESC, publisher ASC) AS rn FROM c)
WHERE rn <= 3
"""

MONTHLY_COUNTS_BY_COUNTRY_SQL = f"""
SELECT CAST(date_trunc('month', {fill(REPAIRED_DATE, x='published_date')}) AS DATE) AS month, d.country,
       count(*) AS articles
FROM news_articles a JOIN country_domains d ON {fill(SUFFIX, x='a.publisher')} = d.domain
WHERE {fill(REPAIRED_DATE, x='published_date')} IS NOT NULL
GROUP BY ALL
"""

ARTICLE_COUNTS_ROLLUP_SQL = f"""
WITH m AS (
  SELECT archive_year, coalesce(d.country, 'unmapped') AS country, language
  FROM news_articles a LEFT JOIN country_domains d ON {fill(SUFFIX, x='a.publisher')} = d.domain)
SELECT archive_year, country, language, 0 AS level, count(*) AS articles FROM m GROUP BY ALL
UNION ALL SELECT archive_year, country, NULL, 1, count(*) FROM m GROUP BY archive_year, country
UNION ALL SELECT archive_year, NULL, NULL, 2, count(*) FROM m GROUP BY archive_year
UNION ALL SELECT NULL, NULL, NULL, 3, count(*) FROM m
"""
